"""Phrases whose words stand together more often than apart.

Frequent phrases are found by partitioning: the input's splits form a few shards,
each shard is mined completely at a support lowered in proportion, and what is
frequent in any shard is then counted exactly over all rows. A phrase that reaches
the support overall must reach the lowered one in some shard, so none is missed.
Shards are mined length by length: only phrases whose parts are frequent go on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.frequent import PACKED, KeyFilter, frequent_keys, pack_keys, slice_bits, text_bytes
from touchline.llm.text import WordHashes, mixed
from touchline.session import materialize, run_dir

# Tasks share the work within a shard; fewer shards let fewer rare phrases through.
SHARDS = 2
LONGEST = 4
# Parts of a language's phrases that are ranked on their own first.
RANKED_PARTS = 64
UNKNOWN = "und"
# Bytes of text that a task handles at once.
CHUNK = 1 << 21

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_PIECES = bytes.maketrans(_UPPER + b".,;:!?\v\f\r", _LOWER + b"\n" * 9)
# Stands between pieces; no UTF-8 text contains this byte.
_BREAK = b"\xff"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _chunks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """(lang, words) of many texts at once, with a break between pieces."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def words():
        for lang, texts in held.items():
            yield lang, b"\n".join(texts).translate(_PIECES).replace(b"\n", b" " + _BREAK + b" ").split()

    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"]):
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size >= CHUNK:
                yield from words()
                held, size = {}, 0
    yield from words()


def _phrase_keys(lang: str, words: list[bytes], hashes: WordHashes, frequent: list[KeyFilter],
                 longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, keys, starts) of phrases whose known parts may all be frequent.

    ``frequent`` holds filters for one word, two words, and more than two.
    """
    h = hashes.of(words)
    inside = h != np.uint64(xxhash.xxh3_64_intdigest(_BREAK))
    key = mixed(h ^ np.uint64(xxhash.xxh3_64_intdigest(lang)))
    passed = inside
    for length in range(1, longest + 1):
        if length > 1:
            key = mixed(key[:-1] * _STEP + h[length - 1:])
            # Both parts that are one word shorter have passed.
            passed = passed[:-1] & passed[1:] if length < 4 else pairs[:-2] & pairs[1:-1] & pairs[2:]
        starts = np.flatnonzero(passed)
        yield length, key[starts], starts
        if length <= 2 and len(frequent) >= length:
            passed = passed.copy()
            passed[starts] = frequent[length - 1].passes(key[starts])
        if length == 2:
            pairs = passed


def _mine(docs: DataFrame, lengths: tuple[int, ...], frequent: list[KeyFilter], bits: int, least: int) -> KeyFilter:
    """Filter of the phrases of these lengths that are frequent in some shard."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, shard = WordHashes(), TaskContext.get().partitionId() % SHARDS
        for lang, words in _chunks(frames):
            found = [keys for length, keys, _ in _phrase_keys(lang, words, hashes, frequent, lengths[-1])
                     if length in lengths]
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            if len(keys):
                yield pack_keys(keys, counts, bits, shard)

    return frequent_keys(docs.mapInPandas(count, PACKED), bits, math.ceil(least / SHARDS))


def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """(lang, phrase, length, n): phrases of up to four words found ``least`` times.

    The row of length 0 counts all words of its language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    texts = texts.where("octet_length(text) > 0")
    bits = slice_bits(text_bytes(docs) // 5)
    frequent: list[KeyFilter] = []
    for lengths in ((1,), (2,), (3, 4)):
        frequent.append(_mine(texts, lengths, frequent, bits, least))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for lang, words in _chunks(frames):
            for length, keys, starts in _phrase_keys(lang, words, hashes, frequent, LONGEST):
                if length == 1:
                    yield pd.DataFrame({"lang": [lang], "phrase": [b""], "length": [0], "n": [len(starts)]})
                on = frequent[min(length, 3) - 1].passes(keys)
                _, first, n = np.unique(keys[on], return_index=True, return_counts=True)
                yield pd.DataFrame({
                    "lang": lang, "phrase": [b" ".join(words[i:i + length]) for i in starts[on][first].tolist()],
                    "length": length, "n": n})

    counted = texts.mapInPandas(count, "lang string, phrase binary, length int, n bigint")
    total = counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "length").agg(F.sum("n").alias("n"))
    return total.where((F.col("n") >= least) | (F.col("length") == 0))


def _part(first, length) -> F.Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    ``docs`` needs lang and text; other columns are ignored. Texts are lower-cased
    (A-Z) and cut into pieces at ``.,;:!?`` and line ends; words are parted by blanks
    and tabs. Cutting a phrase found a times leaves parts found l and r times; its
    score is floor(2000000 a / (l + r)) at the lowest-scoring cut. Phrases that mostly
    occur inside one longer phrase (at least 80% of the time) are left out.

    Null and empty texts have no phrases; a null language is ``und``; repeated rows
    count each time. Ties go to the more frequent, then to the first phrase in byte
    order. Without frequent phrases the result is empty.
    """
    counts = materialize(phrase_counts(docs, least), run_dir(docs.sparkSession, "phrase-counts"))
    found = counts.where("length > 1").select("lang", "phrase", F.col("n").alias("a"), "length",
                                              F.split("phrase", " ").alias("words"))
    parts = counts.where("length between 1 and 3")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"),
        _part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]) \
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Products may pass 64 bits, so they are decimals.
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div cast(l + r as decimal(20, 0))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    longer = found.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    longer = longer.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    inside = longer.groupBy("lang", _part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    alone = scored.select("lang", "phrase", "cut.*").join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20,0)") < 80 * F.col("a").cast("decimal(20,0)")))

    # The best of each part first, so that no task ranks all phrases of a language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = alone.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for parts in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*parts).orderBy(*order))
        best = best.withColumn("rank", place).where(F.col("rank") <= top)
    words = counts.where("length = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase",
                                           "a", "l", "r", "n", "score")
