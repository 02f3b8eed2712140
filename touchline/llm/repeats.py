"""Removing long passages that an earlier document holds already.

Runs of k words are edges of a de Bruijn graph, from their first k-1 words to their
last. Only edges that several documents share are gathered, with the edges before
and after them. Where every occurrence goes on the same way, a path does not branch
and all its edges lie in the same documents; documents are therefore cut only where
paths start or branch, and one row per path is joined instead of one per edge. Each
joined span is compared, by a digest of its words, with the span at its source.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.frequent import PACKED, KeyFilter, frequent_keys, key_filter, pack_keys, slice_bits, text_bytes
from touchline.llm.text import WordHashes, mixed
from touchline.session import materialize, run_dir

# Words of the shortest passage that counts as repeated.
PASSAGE = 13
# Bytes of text that a task handles at once.
CHUNK = 1 << 19
# Rows that a task takes from a batch at once.
ROWS = 500

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# No edge has this key: the neighbour of an edge at the end of a shared run.
_NONE = np.uint64(0)
# Tells "branches after this edge" from "starts at this edge" in one filter.
_AFTER = np.uint64(0xD6E8FEB86659FD93)

KEPT = pa.schema([("doc_id", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])


class _Edges(NamedTuple):
    """Edges of many documents, in order; ``key`` is 0 where a document ends first."""

    ids: list
    words: list[bytes]
    document: np.ndarray
    at: np.ndarray
    key: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)))


def _edges(frames: Iterator[pd.DataFrame], k: int) -> Iterator[_Edges]:
    hashes = WordHashes()

    def chunk(ids, texts):
        split = [t.split() for t in texts]
        sizes = np.array([len(w) for w in split])
        words = [w for s in split for w in s]
        document = np.repeat(np.arange(len(ids)), sizes)
        at = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        key = np.zeros(len(words), np.uint64)
        n = len(words) - k + 1
        if n > 0:
            # Sums of hashes times powers; dividing by the first power makes them alike anywhere.
            sums = np.cumsum(np.append(np.uint64(0), hashes.of(words) * _powers(_BASE, len(words))))
            whole = document[:n] == document[k - 1:]
            key[:n][whole] = np.maximum(mixed((sums[k:] - sums[:-k]) * _powers(_INVERSE, n)), 1)[whole]
        return _Edges(ids, words, document, at, key)

    ids, texts, size = [], [], 0
    for frame in frames:
        for doc_id, text in zip(frame["doc_id"], frame["text"]):
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size >= CHUNK:
                yield chunk(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield chunk(ids, texts)


def _scan(texts: DataFrame, first: KeyFilter, k: int, work, schema: str) -> DataFrame:
    """Apply ``work`` to the edges of documents that are not copies of earlier ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frames():
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    frame = batch.slice(start, ROWS).to_pandas()
                    yield frame[first.passes(frame["key"].to_numpy(np.int64).view(np.uint64))]

        for e in _edges(frames(), k):
            made = work(e)
            if made is not None:
                yield pa.RecordBatch.from_pandas(made, preserve_index=False)

    return texts.mapInArrow(run, schema)


def _shared_keys(texts: DataFrame, first: KeyFilter, k: int, bits: int) -> KeyFilter:
    """Filter of the edges that lie in more than one document."""
    def count(e: _Edges) -> pd.DataFrame | None:
        on = np.flatnonzero(e.key)
        if not len(on):
            return None
        on = on[np.argsort(e.key[on], kind="stable")]
        key, document = e.key[on], e.document[on]
        new = np.append(True, key[1:] != key[:-1])
        last = np.append(new[1:], True)
        return pack_keys(key[new], 1 + (document[new] != document[last]), bits)

    return frequent_keys(_scan(texts, first, k, count, PACKED), bits, 2)


def _shared_edges(texts: DataFrame, first: KeyFilter, k: int, shared: KeyFilter) -> DataFrame:
    """(key, first, starts, branches) of each edge that several documents share.

    ``first`` is the smallest doc_id; ``starts`` tells that occurrences come from
    different edges, ``branches`` that they go on to different ones.
    """
    def find(e: _Edges) -> pd.DataFrame:
        key = np.where((e.key != 0) & shared.passes(e.key), e.key, _NONE)
        on = np.flatnonzero(key)
        around = np.concatenate(([_NONE], key, [_NONE])).view(np.int64)
        return pd.DataFrame({"key": key.view(np.int64)[on], "doc_id": np.array(e.ids, np.int64)[e.document[on]],
                             "before": around[on], "after": around[on + 2]})

    found = _scan(texts, first, k, find, "key bigint, doc_id bigint, before bigint, after bigint")
    edges = found.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
        (F.min("before") != F.max("before")).alias("starts"), (F.min("after") != F.max("after")).alias("branches"))
    return edges.where("first < last").drop("last")


def _cuts(edges: DataFrame, bits: int) -> KeyFilter:
    """Filter of the edges at which paths start, and after which they branch."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            key = f["key"].to_numpy(np.int64).view(np.uint64)
            keys = np.unique(np.concatenate((key[f["starts"].to_numpy(bool)],
                                             mixed(key[f["branches"].to_numpy(bool)] ^ _AFTER))))
            if len(keys):
                yield pack_keys(keys, 1, bits)

    return frequent_keys(edges.where("starts or branches").select("key", "starts", "branches")
                         .mapInPandas(pack, PACKED), bits, 1)


def _digest(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def _paths(texts: DataFrame, first: KeyFilter, k: int, shared: KeyFilter, cuts: KeyFilter) -> DataFrame:
    """(doc_id, key, at, words, digest): the spans of each document along one path."""
    def find(e: _Edges) -> pd.DataFrame:
        on = np.flatnonzero((e.key != 0) & shared.passes(e.key))
        key = e.key[on]
        new = np.append(True, np.diff(on) > 1) | cuts.passes(key) if len(on) else np.zeros(0, bool)
        new[1:] |= cuts.passes(mixed(key[:-1] ^ _AFTER))
        starts = np.flatnonzero(new)
        begin = on[starts]
        words = np.diff(np.append(starts, len(on))) + k - 1
        return pd.DataFrame({
            "doc_id": np.array(e.ids, np.int64)[e.document[begin]], "key": e.key.view(np.int64)[begin],
            "at": e.at[begin].astype(np.int32), "words": words.astype(np.int32),
            "digest": np.array([_digest(e.words[a:a + n]) for a, n in zip(begin.tolist(), words.tolist())], object)})

    return _scan(texts, first, k, find, "doc_id bigint, key bigint, at int, words int, digest binary")


def _with_key(docs: DataFrame) -> DataFrame:
    """doc_id, text and key, a hash of both; null texts are empty."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")).withColumn(
        "key", F.xxhash64(F.md5("text"), "doc_id"))


def _first_copies(docs: DataFrame) -> KeyFilter:
    """Filter of the documents whose text no smaller doc_id has.

    What it stops is certainly a copy, whose words an earlier document holds.
    """
    copies = docs.where("doc_id is not null").groupBy(F.md5("text").alias("digest")).agg(F.min("doc_id").alias("doc_id"))
    return key_filter(copies.select(F.xxhash64("digest", "doc_id").alias("key")))


def repeated_spans(docs: DataFrame, first: KeyFilter, k: int = PASSAGE) -> DataFrame:
    """(doc_id, at, words, digest): spans that a document with a smaller doc_id holds.

    ``docs`` has doc_id, text and key; of copies, only those that ``first`` lets pass
    are searched. ``at`` is the span's first word, from 0. Spans may overlap.
    """
    texts = docs.where("doc_id is not null")
    bits = slice_bits(text_bytes(docs) // 5)
    out = run_dir(docs.sparkSession, "repeats")
    shared = _shared_keys(texts, first, k, bits)
    edges = materialize(_shared_edges(texts, first, k, shared), f"{out}/edges")
    paths = materialize(_paths(texts, first, k, shared, _cuts(edges, bits)), f"{out}/paths")
    found = paths.join(edges.select("key", "first"), "key")
    sources = found.where("doc_id = first").select("key", "digest").distinct()
    return found.where("doc_id > first").join(sources, ["key", "digest"], "left_semi") \
        .select("doc_id", "at", "words", "digest")


def _left(doc_id: str | None, text: bytes, spans, copy: bool, k: int) -> dict:
    """A document's row of ``KEPT``; copies of earlier documents keep no passage."""
    words = text.split()
    n = len(words)
    keep = np.full(n, n < k or not copy)
    for s in spans if spans is not None else ():
        a, b = s["at"], s["at"] + s["words"]
        if _digest(words[a:b]) == s["digest"]:
            keep[a:b] = False
    if not keep.all():
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return {"doc_id": doc_id, "n_words": n, "n_removed": n - len(words), "kept": b" ".join(words)}


def without_repeats(docs: DataFrame, k: int = PASSAGE) -> DataFrame:
    """Each document without the words of passages that an earlier document holds.

    A passage is ``k`` consecutive words (parted by ASCII white space, otherwise
    unchanged); earlier means a smaller doc_id. Passages are judged on the input, so
    removing one never brings another about. Returns doc_id, n_words, n_removed and
    kept, the words left, joined by blanks; other columns of ``docs`` are ignored.

    Null and empty texts have no words. Rows without doc_id keep all their words and
    remove none elsewhere. Rows that share a doc_id are one document: they do not
    remove each other's words, and each of them gives one row.
    """
    texts = _with_key(docs)
    first = _first_copies(texts)
    spans = materialize(repeated_spans(texts, first, k), run_dir(docs.sparkSession, "repeated-spans"))
    by_doc = spans.groupBy("doc_id").agg(F.collect_set(F.struct("at", "words", "digest")).alias("spans"))
    # Only documents that may have spans are shuffled to meet them.
    known = key_filter(by_doc.select(F.xxhash64("doc_id").alias("key")))

    @F.pandas_udf("boolean")
    def may_have_spans(keys: pd.Series) -> pd.Series:
        return pd.Series(known.passes(keys.to_numpy(np.int64).view(np.uint64)))

    def remove(met: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    f = batch.slice(start, ROWS).to_pandas()
                    if not met:
                        f = f[~known.passes(f["id_key"].to_numpy(np.int64).view(np.uint64))]
                    copies = f["doc_id"].notna().to_numpy() & ~first.passes(f["key"].to_numpy(np.int64).view(np.uint64))
                    spans = f["spans"] if met else [None] * len(f)
                    rows = [_left(*row, k) for row in zip(f["doc_id"], f["text"], spans, copies)]
                    yield pa.RecordBatch.from_pylist(rows, KEPT)
        return run

    # As text, doc_ids keep all digits beside null ones.
    every = texts.withColumns({"id_key": F.xxhash64("doc_id")})
    as_text = F.col("doc_id").cast("string").alias("doc_id")
    with_spans = every.where(may_have_spans("id_key")).join(by_doc, "doc_id", "left").select(as_text, "text", "key", "spans")
    schema = "doc_id string, n_words bigint, n_removed bigint, kept binary"
    left = with_spans.mapInArrow(remove(True), schema).union(
        every.select(as_text, "text", "key", "id_key").mapInArrow(remove(False), schema))
    return left.withColumns({"doc_id": F.col("doc_id").cast("bigint"), "kept": F.col("kept").cast("string")})
