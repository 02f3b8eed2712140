"""Turn raw documents into training data, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all documents that the one
before kept. Its result is written as Parquet and read again, so a lost executor
costs no more than the stage at hand. All stages but the last return the columns
of ``documents``; the last adds the encoded text. Every stage takes
rows with nulls, copies of rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import contamination
from touchline.llm.language import identify_language, train_language_model
from touchline.llm.near_duplicates import first_of_each_group
from touchline.llm.quality import score_quality, train_quality_model
from touchline.llm.queries import vocabulary
from touchline.llm.subwords import encode_texts
from touchline.session import materialize, read_table, run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the judged ones, rejects."""
    judged = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    scored = score_quality(docs, train_quality_model(docs, judged))
    return scored.where("accepted").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no known language is recognised: without letters, or undecided.

    If no document has both a text and a language, there is none to recognise, and
    all documents with letters are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = identify_language(docs, model)
    return named.where("lang_pred <> 'und' and score >= 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its runs of five words."""
    return first_of_each_group(docs, k=5)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return contamination(docs, read_table(spark, data_dir, "benchmark")).where("not contaminated").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the ids of each text's subword pieces."""
    return encode_texts(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("subword encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result lies in the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), run_dir(spark, name.replace(" ", "-")))
    return docs
