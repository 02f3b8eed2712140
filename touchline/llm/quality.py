"""Quality classifier by co-training.

Two classifiers look at different sides of a document: one at its words, one at
what is known about the page (source, language, size and layout). Each round,
both score all documents that nobody has judged, and a bounded sample of the
confident verdicts of one, spread over sources, become training rows of the
other. At last both views are calibrated and combined on judged rows that
neither has learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import materialize, run_dir

# Words and runs of symbols.
TOKEN = r"\p{L}+|[^\p{L}\s]{1,8}"
TEXT_FEATURES = 1 << 16
ROUNDS = 2
# Most judged documents to learn from, and most verdicts that one view passes on in a round.
MOST_JUDGED = 16_000
MOST_PASSED_ON = 8_000
# Sources are dealt to so many groups, each of which gives as many verdicts where it can.
SOURCE_GROUPS = 32
# Partitions of the bounded sample: few, as every training step visits all.
SAMPLE_PARTS = 6
# A verdict this sure is passed on to the other view.
CONFIDENT = 0.97
# Weight of such a verdict beside a judged document.
PSEUDO_WEIGHT = 0.3
# Documents of a lower quality are rejected.
LEAST_QUALITY = 0.3

PAGE_NUMBERS = ["log_chars", "log_lines", "line_chars", "capitals", "symbols", "variety"]


@dataclass
class QualityModel:
    """Both views and their combination."""

    text: LogisticRegressionModel
    page: LogisticRegressionModel
    combined: LogisticRegressionModel


def _views(docs: DataFrame, keep: list) -> DataFrame:
    """``keep`` and the features of both views, text_facts and page_facts; missing values are ordinary ones."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))
    share = lambda others: F.length(F.regexp_replace(text, others, "")) / F.greatest(F.length(text), F.lit(1))
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1
    raw = docs.select(
        *keep, words.alias("words"), F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("lang", F.lit("")).alias("lang"), F.log1p(F.length(text)).alias("log_chars"),
        F.log1p(lines).alias("log_lines"), F.log1p(F.length(text) / lines).alias("line_chars"),
        share(r"[^\p{Lu}]+").alias("capitals"), share(r"[\p{L}\p{N}\s.,;:'\-]+").alias("symbols"),
        (F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1))).alias("variety"))
    text_view = HashingTF(inputCol="words", outputCol="text_facts", numFeatures=TEXT_FEATURES, binary=True)
    page_view = FeatureHasher(inputCols=["source", "lang", *PAGE_NUMBERS], outputCol="page_facts", numFeatures=1 << 10)
    return page_view.transform(text_view.transform(raw)).drop("words", "source", "lang", *PAGE_NUMBERS)


def _fit(rows: DataFrame, view: str) -> LogisticRegressionModel:
    return LogisticRegression(
        featuresCol=f"{view}_facts", labelCol="good", weightCol="weight", maxIter=20, regParam=0.001,
        standardization=view == "page", probabilityCol=f"{view}_p", rawPredictionCol=f"{view}_raw",
        predictionCol=f"{view}_good").fit(rows)


def _draw(salt: str):
    """A number from 0 to 1 that depends on the doc_id alone."""
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) / 1_000_000


def _with_views(docs: DataFrame, chosen: DataFrame, name: str) -> DataFrame:
    """The documents of a bounded list (doc_id, good, weight, ...) with their features, in few partitions."""
    rows = docs.join(F.broadcast(chosen), "doc_id")  # the list is bounded, so documents are not shuffled
    return materialize(_views(rows, chosen.columns).repartition(SAMPLE_PARTS), run_dir(docs.sparkSession, name))


def _passed_on(docs: DataFrame, judged: DataFrame, text: LogisticRegressionModel, page: LogisticRegressionModel) -> DataFrame:
    """Let both views judge every unjudged document; return the verdicts to pass on, with features and ``view``."""
    group = F.pmod(F.xxhash64(F.coalesce("source", F.lit(""))), F.lit(SOURCE_GROUPS)).alias("sources")
    sure = lambda p: F.when(p >= CONFIDENT, 1.0).when(p <= 1 - CONFIDENT, 0.0)
    scored = page.transform(text.transform(_views(docs.where("doc_id is not null"), ["doc_id", group])))
    verdicts = scored.select("doc_id", "sources", F.explode(F.create_map(
        F.lit("text"), sure(vector_to_array("text_p")[1]), F.lit("page"), sure(vector_to_array("page_p")[1]))).alias("view", "good"))
    verdicts = materialize(verdicts.where("good is not null"), run_dir(docs.sparkSession, "verdicts"))
    verdicts = verdicts.dropDuplicates(["doc_id", "view"]).join(judged, "doc_id", "left_anti")
    kinds = ["view", "sources", "good"]
    shares = verdicts.groupBy(*kinds).agg((MOST_PASSED_ON / (2 * SOURCE_GROUPS) / F.count(F.lit(1))).alias("share"))
    chosen = verdicts.join(F.broadcast(shares), kinds).where(_draw("passed on") < F.col("share"))
    return _with_views(docs, chosen.select("doc_id", "good", F.lit(PSEUDO_WEIGHT).alias("weight"), "view"), "passed-on")


def train_quality_model(docs: DataFrame, judged: DataFrame) -> QualityModel | None:
    """Learn from ``judged`` (doc_id, good), of which about MOST_JUDGED rows are used, and from ``docs``.

    Rows with nulls teach nothing, and of a doc_id judged twice one verdict
    counts. None if the judged documents are not of both kinds.
    """
    judged = judged.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    present = judged.join(docs.select("doc_id"), "doc_id", "left_semi")
    share = MOST_JUDGED / max(1, present.count())
    chosen = present.where(_draw("sample") < share).select("doc_id", F.col("good").cast("double"), F.lit(1.0).alias("weight"))
    known = _with_views(docs, chosen, "judged")
    held = F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(5)) == 0
    base, last = known.where(~held), known.where(held)
    if base.select("good").distinct().count() < 2 or last.select("good").distinct().count() < 2:
        return None

    text, page = _fit(base, "text"), _fit(base, "page")
    for _ in range(ROUNDS):
        passed_on = _passed_on(docs, judged, text, page)
        taught = lambda by: base.unionByName(passed_on.where(F.col("view") == by).drop("view"))
        text, page = _fit(taught("page"), "text"), _fit(taught("text"), "page")
    combined = LogisticRegression(featuresCol="views", labelCol="good", probabilityCol="p", rawPredictionCol="raw",
                                  predictionCol="kept", regParam=0.001).fit(_both(text, page, last))
    return QualityModel(text, page, combined)


def _both(text: LogisticRegressionModel, page: LogisticRegressionModel, views: DataFrame) -> DataFrame:
    """Add ``views``, the log odds of both classifiers."""
    odds = page.transform(text.transform(views)).withColumns({
        "text_odds": vector_to_array("text_raw")[1], "page_odds": vector_to_array("page_raw")[1]})
    return VectorAssembler(inputCols=["text_odds", "page_odds"], outputCol="views").transform(odds)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add text_quality, page_quality, quality (both combined) and accepted to every row.

    Values run from 0 to 1. Without a model they are null and every document is
    accepted. Null columns are judged as empty ones; input columns named like
    the new ones are replaced.
    """
    names = ["text_quality", "page_quality", "quality"]
    docs = docs.drop(*names, "accepted")
    if model is None:
        return docs.withColumns({n: F.lit(None).cast("double") for n in names}).withColumn("accepted", F.lit(True))
    scored = model.combined.transform(_both(model.text, model.page, _views(docs, [F.struct("*").alias("row")])))
    p = lambda column: vector_to_array(column)[1]
    return scored.select("row.*", p("text_p").alias("text_quality"), p("page_p").alias("page_quality"),
                         p("p").alias("quality"), (p("p") >= LEAST_QUALITY).alias("accepted"))
