"""Token counts with a digest cache.

A cache table holds one count per digest of a text and version of a tokenizer.
Counting joins the documents' digests to it, encodes each distinct missing text
once, and appends the new counts, so that copies and earlier runs cost nothing.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import MAX_REMEMBERED

# How byte-level BPE vocabularies of this family cut a text before merging; no
# token crosses a cut.
BYTE_LEVEL_CUTS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_version(path: str) -> str:
    """Digest of the vocabulary file; a new file never meets old counts."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()[:32]


def _is_plain_byte_level(settings: dict) -> bool:
    cuts = settings.get("pre_tokenizer") or {}
    return (settings.get("normalizer") is None and cuts.get("type") == "ByteLevel"
            and cuts.get("use_regex", True) and not cuts.get("add_prefix_space"))


class _PieceCounts(dict):
    """Tokens of each piece between two cuts, encoded when first met."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def learn(self, pieces: set[str]) -> None:
        if len(self) > MAX_REMEMBERED:
            self.clear()
            missing = list(pieces)
        else:
            missing = [p for p in pieces if p not in self]
        encoded = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
        self.update(zip(missing, map(len, encoded)))


def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts as the file's library does.

    ``.model`` files go to sentencepiece and ``.json`` files to tokenizers, with
    no begin, end or other added tokens, no truncation and no padding. Plain
    byte-level vocabularies are counted piece by piece, each distinct piece
    encoded once; a text that contains a special token's string goes to the
    library whole.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import regex
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    with open(path, encoding="utf-8") as f:
        settings = json.load(f)

    def whole(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not _is_plain_byte_level(settings):
        return whole
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    cuts, counts = regex.compile(BYTE_LEVEL_CUTS), _PieceCounts(tokenizer)

    def by_piece(texts: list[str]) -> list[int]:
        out = []
        for at in range(0, len(texts), 256):
            cut = [None if any(s in t for s in special) else cuts.findall(t) for t in texts[at:at + 256]]
            counts.learn(set().union(*filter(None, cut)))
            out += [sum(map(counts.__getitem__, pieces)) if pieces is not None else whole([text])[0]
                    for pieces, text in zip(cut, texts[at:at + 256])]
        return out

    return by_piece


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row, through the cache in ``cache_dir``.

    A null text counts as empty. Rows may repeat. The cache folder must be one
    that all executors share; it is created when missing and only appended to.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = token_counter(tokenizer_path)
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": count(batch["text"].tolist())})

    misses = rows
    try:
        misses = rows.join(_cached(spark, cache_dir, version), "digest", "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    (misses.groupBy("digest").agg(F.first("text").alias("text"))
     .mapInPandas(encode, "digest binary, n_tokens bigint")
     .withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache_dir))
    return (rows.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest")
            .join(_cached(spark, cache_dir, version), "digest", "left").drop("digest"))


def _cached(spark, cache_dir: str, version: str) -> DataFrame:
    """Counts of one tokenizer version; one row a digest even after two runs appended the same text."""
    stored = spark.read.schema("digest binary, n_tokens bigint, tokenizer string").parquet(cache_dir)
    return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
