"""Document fingerprints by consistent weighted sampling.

Words are terms, their counts are weights. For each sample every term draws
gamma-distributed values that depend on the term and the sample alone; the term
with the least value is taken together with the weight step it fell on. Two
fingerprints agree in a sample with a probability equal to the generalised
Jaccard similarity of the two bags of words (sum of the smaller counts over sum
of the larger ones).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import mixed, spaced_words

SAMPLES = 64
# Words whose draws are remembered, and terms of a text looked at together.
TERMS_AT_ONCE = 1 << 14
# 64-bit values from which a word's draws in each sample derive: five 32-bit numbers a sample.
_KEYS = mixed(np.arange(1, 5 * SAMPLES // 2 + 1, dtype=np.uint64))


class WeightedSampler:
    """Draws fingerprints. What a word draws follows from its 64-bit hash and the sample's number alone."""

    def __init__(self):
        self.slots: dict[bytes, int] = {}
        self.hashes = np.empty(TERMS_AT_ONCE, np.uint64)
        self.r, self.log_c, self.beta = (np.empty((TERMS_AT_ONCE, SAMPLES), np.float32) for _ in range(3))

    def _slots_of(self, words: list[bytes]) -> np.ndarray:
        """Where the draws of these words (TERMS_AT_ONCE at most) stand; missing ones are made."""
        new = [w for w in words if w not in self.slots]
        if len(self.slots) + len(new) > TERMS_AT_ONCE:
            self.slots.clear()
            new = words
        if new:
            start, end = len(self.slots), len(self.slots) + len(new)
            self.slots.update(zip(new, range(start, end)))
            h = self.hashes[start:end] = np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64, len(new))
            u = (mixed(h[:, None] ^ _KEYS).view(np.uint32).reshape(len(new), 5, SAMPLES) + 0.5) / 2 ** 32
            # The sum of two exponential values is gamma-distributed with shape 2.
            self.r[start:end] = -np.log(u[:, 0] * u[:, 1])
            self.log_c[start:end] = np.log(-np.log(u[:, 2] * u[:, 3]))
            self.beta[start:end] = u[:, 4]
        return np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))

    def fingerprint(self, text: str) -> np.ndarray:
        """16 bits a sample; a text without words has all bits zero."""
        counts = Counter(spaced_words(text))
        if not counts:
            return np.zeros(SAMPLES, np.uint16)
        words, columns = list(counts), np.arange(SAMPLES)
        log_n = np.log(np.fromiter(counts.values(), np.float32, len(words)))[:, None]
        best, code = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
        for at in range(0, len(words), TERMS_AT_ONCE):
            terms = self._slots_of(words[at:at + TERMS_AT_ONCE])
            r, beta = self.r[terms], self.beta[terms]
            step = np.floor(log_n[at:at + TERMS_AT_ONCE] / r + beta)
            value = self.log_c[terms] - r * (step - beta + 1)
            least = value.argmin(axis=0)
            value, step = value[least, columns], step[least, columns].astype(np.uint64)
            code = np.where(value < best, mixed(self.hashes[terms[least]] + step), code)
            best = np.minimum(best, value)
        return (code >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated generalised Jaccard similarity of two fingerprinted texts."""
    return float((a == b).mean())


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Rows (part, is_next, doc_id, text), in order of descending doc_id within each part.

    Rows are dealt to ranges of doc_id. Each range ends with a copy (``is_next``)
    of the first row of the next range, and the last range with the very first
    row, so that every row's successor follows it in the same task. Only one
    number per range reaches the driver.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("_at"))
    cuts = rows.where("doc_id is not null").approxQuantile("_at", [i / parts for i in range(parts)], 1 / (4 * parts))
    split = Bucketizer(splits=[float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")], inputCol="_at", outputCol="_part")
    tops = split.transform(rows.select("_at")).groupBy("_part").agg(F.max("_at")).orderBy(F.desc("_part")).collect()
    follows = [(top, part) for (part, _), (_, top) in zip(tops, tops[1:] + tops[:1])]
    follows = spark.createDataFrame(follows, "_at double, _before double")
    place = lambda part, is_next: F.struct(F.col(part).alias("part"), F.lit(is_next).alias("is_next"))
    places = F.when(F.col("_before").isNull(), F.array(place("_part", False))).otherwise(
        F.array(place("_part", False), place("_before", True)))
    return (split.transform(rows).join(F.broadcast(follows), "_at", "left")
            .select(F.inline(places), "doc_id", "text")
            .repartition(parts, "part")
            .sortWithinPartitions("part", "is_next", F.desc_nulls_last("doc_id"), F.desc("text")))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and the text after its last third gave way to the next one's start.

    The next document is the one with the next lower doc_id, after the last the
    first; a single document follows itself. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint (hexadecimal), near_edited and
    near_next (likeness to the edited and to the next text). A null text counts
    as empty; rows without a doc_id come last; rows that repeat one are ordered
    by their text.
    """
    import hashlib

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Ids travel as text: pandas would turn a column with nulls into floats.
        sampler, held = WeightedSampler(), None
        for batch in batches:
            out = []
            for is_next, doc_id, text in zip(batch["is_next"], batch["doc_id"], batch["text"]):
                if is_next and held is None:
                    continue
                mark = sampler.fingerprint(text)
                if held is not None:
                    own_id, own, own_mark = held
                    cut = len(own) // 3
                    edited = own[:len(own) - cut] + text[:cut]
                    edited_mark = sampler.fingerprint(edited)
                    out.append((None if own_id is None else int(own_id), len(own), hashlib.sha256(edited.encode()).hexdigest(),
                                own_mark.tobytes().hex(), edited_mark.tobytes().hex(),
                                likeness(own_mark, edited_mark), likeness(own_mark, mark)))
                held = None if is_next else (doc_id, text, mark)
            frame = pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint",
                                               "edited_fingerprint", "near_edited", "near_next"])
            yield frame.astype({"doc_id": "Int64"})

    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_next(docs, parts).selectExpr("is_next", "cast(doc_id as string) doc_id", "text").mapInPandas(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
