"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

The alphabet is words, not characters. Patterns of one length m are searched
together: a shift table tells for the last two words of the current position
how far the search may move on without missing a pattern; where the shift is
zero, a bucket keyed by the last and the first two words names the passages to
compare word by word. Most documents are read in steps of m - 1 words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import plain_words

WINDOW = 13
# Words of benchmark text that are searched in one pass and sent to every task.
# A larger benchmark takes more passes; no passage is left out.
BLOCK_WORDS = 300_000
PASSAGES = "n_words bigint, spans array<int>, items array<string>"


class PhraseSearch:
    """Patterns of ``length`` consecutive words."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, list[tuple[str, list[bytes], int]]] = defaultdict(list)

    def add(self, item: str, words: list[bytes]) -> None:
        """Add every window of ``length`` words."""
        m, b = self.length, self.block
        for end in range(b, len(words) + 1):
            block = tuple(words[end - b:end])
            self.shift[block] = min(self.shift.get(block, self.farthest), max(0, m - end))
            if end >= m:
                self.buckets[block + tuple(words[end - m:end - m + b])].append((item, words, end - m))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, str]]:
        """(first word, item) of every occurrence."""
        m, b, farthest, shift, buckets = self.length, self.block, self.farthest, self.shift, self.buckets
        end, n = m, len(words)
        while end <= n:
            block = tuple(words[end - b:end])
            skip = shift.get(block, farthest)
            if skip:
                end += skip
                continue
            start = end - m
            for item, passage, at in buckets.get(block + tuple(words[start:start + b]), ()):
                if passage[at:at + m] == words[start:end]:
                    yield start, item
            end += 1


def searches(items: list[tuple[str, list[bytes]]], window: int = WINDOW) -> list[PhraseSearch]:
    """One search per pattern length: ``window``, and the length of each shorter item."""
    by_length: dict[int, PhraseSearch] = {}
    for item, words in items:
        if words:
            m = min(window, len(words))
            by_length.setdefault(m, PhraseSearch(m)).add(item, words)
    return list(by_length.values())


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Benchmark items with their words, in blocks of a bounded number of words; at least one."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator()
    for item, text in rows:
        words = plain_words(text)
        block.append((item, words))
        size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def _union(spans: list[int]) -> list[int]:
    """Merge overlapping spans, kept flat as start, end, start, end..."""
    out: list[int] = []
    for start, end in sorted(zip(spans[::2], spans[1::2])):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Mark benchmark passages in documents; keeps every input row and column.

    Adds ``passages``, a struct of n_words, spans (start and end of each hit
    stretch of words, flat, end exclusive) and items (ids whose windows occur).
    A null or wordless text has no words and no hits; benchmark items without
    words are never found; an item without an id counts under the empty id. An
    existing column ``passages`` is replaced.
    """
    spark = docs.sparkSession
    found = docs.withColumn("passages", F.lit(None).cast(f"struct<{PASSAGES}>"))
    for block in _blocks(benchmark, block_words):
        shared = spark.sparkContext.broadcast(searches(block, window))
        found = found.withColumn("passages", _searcher(shared)("text", "passages"))
    return found


def _searcher(shared: Broadcast):
    """Adds one block's finds to those of the blocks before."""

    @F.pandas_udf(PASSAGES)
    def search(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, spans, items in zip(texts, before["spans"], before["items"]):
            words = plain_words(text)
            spans, items = list(spans if spans is not None else ()), set(items if items is not None else ())
            for s in shared.value:
                for start, item in s.find(words):
                    items.add(item)
                    if spans and spans[-2] <= start <= spans[-1]:
                        spans[-1] = max(spans[-1], start + s.length)
                    else:
                        spans += [start, start + s.length]
            rows.append((len(words), _union(spans), sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: how many words lie in benchmark passages, and the verdict.

    Returns the input columns plus n_words, n_hit, n_items, items_sha256 (of the
    sorted, comma-joined item ids) and contaminated (hits cover a twentieth of
    the words or more). Input columns of these names are replaced.
    """
    p = F.col("passages")
    found = find_passages(docs, benchmark, window)
    places = F.sequence(F.lit(0), F.size(p["spans"]) - 2, F.lit(2))
    covered = F.when(F.size(p["spans"]) > 0,
                     F.aggregate(places, F.lit(0).cast("bigint"),
                                 lambda n, i: n + F.get(p["spans"], i + 1) - F.get(p["spans"], i))).otherwise(0)
    return (found.withColumns({
        "n_words": F.coalesce(p["n_words"], F.lit(0)).cast("bigint"),
        "n_hit": F.coalesce(covered, F.lit(0)).cast("bigint"),
        "n_items": F.greatest(F.size(p["items"]), F.lit(0)).cast("bigint"),
        "items_sha256": F.sha2(F.concat_ws(",", F.array_sort(p["items"])), 256)})
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
        .drop("passages"))
