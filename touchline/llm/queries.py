"""Runnable jobs of this package: each takes (spark, data_dir).

``data_dir`` holds the tables documents, benchmark, labels and pages as Parquet.
Intermediate tables and models go below the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import contamination
from touchline.llm.fingerprints import fingerprint_edits
from touchline.llm.language import identify_language, train_language_model as train_languages
from touchline.llm.language_model import score_texts, train_language_model
from touchline.llm.licenses import scan_licenses
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.phrases import collocations
from touchline.llm.quality import score_quality, train_quality_model
from touchline.llm.repeats import without_repeats
from touchline.llm.subwords import round_trips
from touchline.llm.token_counts import count_tokens
from touchline.llm.url_filters import judge_urls
from touchline.session import read_table, shared_dir

# Longest context of the models that the texts are prepared for.
TOKEN_LIMIT = 1024


def _held_out(parts: int, part: int):
    """Rows kept from training, by a checksum of their doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document names, and where."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity-preserving fingerprints, compared with an edited and with another text."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _held_out(3, 1))
    model = train_languages(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, learned from the judged ones."""
    docs = read_table(spark, data_dir, "documents")
    judged = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    model = train_quality_model(docs, judged)
    return score_quality(docs, model).select("doc_id", "text_quality", "page_quality", "quality", "accepted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, and the one to keep of each."""
    return near_duplicates(read_table(spark, data_dir, "documents"), k=2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under models of six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", _held_out(7, 2).alias("held_out"))
    return score_texts(docs, train_language_model(docs.where("not held_out"))).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to allow and which to block, by their URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed one context.

    Counts stay in one folder below the shared one, so later runs encode new texts only.
    """
    counted = count_tokens(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"),
                           f"{shared_dir(spark)}/touchline/token-counts")
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def subword_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to exactly its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trips(docs, vocabulary("piece_bpe_32k.model")).select(
        "doc_id", F.greatest(F.size("pieces"), F.lit(0)).cast("bigint").alias("n_pieces"), "pieces",
        "decoded_sha256", "exact")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return contamination(docs, read_table(spark, data_dir, "benchmark")).drop("text")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier ones hold."""
    left = without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
