"""Training, evaluation, persistence and scoring of the home-win classifier.

The classifier is boosted trees (:mod:`touchline.operators.boosting`) over the 31
features in model order. Splits and folds are exact and depend only on row keys and the
seed (see :mod:`touchline.operators.ranking`), so results do not change with
partitioning. Metrics are one aggregate over the scored rows.
"""

from __future__ import annotations

import json
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.boosting import feature_vector, fit_trees, probability
from touchline.operators.ranking import split_exact, split_latest, stratified_folds
from touchline.operators.scaling import MODEL_FEATURES
from touchline.session import materialize, run_dir, shared_dir

KEY = ["file_id", "line_no"]

# Boosting parameters of the home-win model: rounds, learning rate, tree depth,
# row and feature sampling rates, and seed.
GBT_PARAMS = {
    "maxIter": 1000,
    "stepSize": 0.01,
    "maxDepth": 7,
    "subsamplingRate": 0.8,
    "featureRate": 0.8,
    "seed": 42,
}
SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 5


def target_label(df: DataFrame) -> DataFrame:
    """Target = 1 when FTHG > FTAG with missing goals read as 0."""
    h = F.coalesce(F.col("FTHG"), F.lit(0))
    a = F.coalesce(F.col("FTAG"), F.lit(0))
    return df.withColumn("Target", F.when(h > a, 1).otherwise(0))


def training_set(features: DataFrame, names: list[str] = MODEL_FEATURES) -> DataFrame:
    """Key, the features in model order, and Target."""
    return target_label(features).select(*KEY, *names, "Target")


def train_test_split(training: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add split 'train'/'test'; exactly ceil(test_fraction N) test rows."""
    return split_exact(training, KEY, seed, test_fraction)


def chronological_split(training: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add split: the latest ceil(test_fraction N) rows by (Date, key) are 'test'."""
    return split_latest(training, ["Date", *KEY], test_fraction)


class Classifier(NamedTuple):
    """A fitted model: its features in order, and its trees."""

    names: list[str]
    trees: DataFrame


def _fit(rows: DataFrame, names: list[str], models: F.Column, params: dict | None) -> DataFrame:
    # Fits of the same rows and parameters share a folder, so a stopped one goes on.
    folder = f"{shared_dir(rows.sparkSession)}/touchline/boosted-trees"
    return fit_trees(rows, KEY, names, models, GBT_PARAMS if params is None else params, folder)


def fit_classifier(train_rows: DataFrame, names: list[str] = MODEL_FEATURES, params: dict | None = None) -> Classifier:
    """Fit the boosted-tree classifier of Target on ``names``.

    The same rows and parameters always give the same model.
    """
    return Classifier(list(names), _fit(train_rows, names, F.array(F.lit(0)), params))


def fit_with_folds(with_folds: DataFrame, names: list[str] = MODEL_FEATURES, params: dict | None = None,
                   k: int = N_FOLDS, whole: bool = True) -> list[Classifier]:
    """One model for each fold, without its rows, and last one of all rows if ``whole``.

    All models grow in the same jobs.
    """
    models = F.filter(F.sequence(F.lit(0), F.lit(k if whole else k - 1)), lambda m: m != F.col("fold"))
    trees = _fit(with_folds, names, models, params)
    return [Classifier(list(names), trees.where(F.col("model") == m)) for m in range(k + whole)]


def score(model: Classifier, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add prob (probability of class 1) and prediction (prob > 0.5) to rows.

    A map-only transform: every row is scored independently.
    """
    keep = rows.columns if keep is None else keep
    prob = probability(rows.sparkSession, model.trees)(feature_vector(model.names))
    return rows.select(*keep, prob.alias("prob")).withColumn("prediction", F.when(F.col("prob") > 0.5, 1).otherwise(0))


def classification_metrics(scored: DataFrame, label: str = "Target") -> DataFrame:
    """Confusion counts, accuracy, and class-1 precision, recall and F1 (0 on a
    zero denominator) in one aggregate."""
    p, y = F.col("prediction"), F.col(label)
    m = scored.agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"), F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"), F.count_if((p == 0) & (y == 0)).alias("tn"))

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return m.select(
        tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"), tn.cast("bigint").alias("tn"),
        ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        ratio(2 * precision * recall, precision + recall).alias("f1"))


def folds(train_rows: DataFrame, k: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Add fold 0..k-1, stratified by Target."""
    return stratified_folds(train_rows, KEY, "Target", k, seed)


def fold_accuracy(with_folds: DataFrame, models: list[Classifier]) -> DataFrame:
    """fold, n_rows and accuracy of each fold's model on its held-out rows."""
    right = (F.col("prediction") == F.col("Target")).cast("double")
    scored = [score(model, with_folds.where(F.col("fold") == fold), ["Target"]).agg(
        F.lit(fold).alias("fold"), F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.avg(right), F.lit(0.0)).alias("accuracy"))
        for fold, model in enumerate(models)]
    return reduce(DataFrame.union, scored)


def cross_validate(with_folds: DataFrame, names: list[str] = MODEL_FEATURES,
                   params: dict | None = None, k: int = N_FOLDS) -> DataFrame:
    """One fresh fit per fold on the other folds; accuracy on the held-out fold."""
    return fold_accuracy(with_folds, fit_with_folds(with_folds, names, params, k, whole=False))


def cv_summary(cv: DataFrame) -> DataFrame:
    """Mean fold accuracy and twice its population deviation."""
    return cv.agg(F.avg("accuracy").alias("cv_mean"),
                  (2 * F.stddev_pop("accuracy")).alias("cv_spread"))


# ---------------------------------------------------------------- persistence

def save_model(model: Classifier, stats: DataFrame, path: str) -> None:
    """Save the trees, the ordered feature names and the scaling statistics under
    ``path`` (trees/, features/, scaling_stats/)."""
    spark = stats.sparkSession
    model.trees.write.mode("overwrite").parquet(f"{path}/trees")
    spark.createDataFrame([(json.dumps(model.names),)], "names string") \
        .coalesce(1).write.mode("overwrite").json(f"{path}/features")
    stats.write.mode("overwrite").parquet(f"{path}/scaling_stats")


class SavedModel:
    """A model reloaded from :func:`save_model`."""

    def __init__(self, spark: SparkSession, path: str):
        self.features = json.loads(spark.read.json(f"{path}/features").first()["names"])
        self.model = Classifier(self.features, spark.read.parquet(f"{path}/trees"))
        self.stats = spark.read.parquet(f"{path}/scaling_stats")

    def align(self, df: DataFrame, keep: list[str] = KEY) -> DataFrame:
        """Project ``df`` to the key and the saved features in saved order;
        fail naming every saved feature ``df`` lacks (case-sensitive)."""
        return align_features(df, self.features, keep)

    def score(self, df: DataFrame, keep: list[str] = KEY) -> DataFrame:
        return score(self.model, self.align(df, keep), keep)


def align_features(df: DataFrame, names: list[str], keep: list[str] = KEY) -> DataFrame:
    """Project to ``keep`` plus ``names`` in order; raise naming absent features."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"input lacks model feature(s): {', '.join(missing)}")
    return df.select(*keep, *[F.col(f"`{n}`") for n in names])


def label_outcome(scored: DataFrame, keep: list[str] = KEY) -> DataFrame:
    """home_win_probability = prob, away_win_probability = 1 - prob (draw or
    away win), predicted_winner 'Home Team' when prob > 0.5 else 'Away Team'."""
    p = F.col("prob")
    return scored.select(*keep, p.alias("home_win_probability"), (1 - p).alias("away_win_probability"),
                         F.when(p > 0.5, F.lit("Home Team")).otherwise(F.lit("Away Team")).alias("predicted_winner"))


# ---------------------------------------------------------------- whole job

def train_and_evaluate(training: DataFrame, model_dir: str, stats: DataFrame,
                       params: dict | None = None, chronological: bool = False) -> DataFrame:
    """Split, fit on the train rows, evaluate on the test rows and by k-fold
    cross-validation of the train rows, save the model; one metrics row.

    ``training`` holds key, features, Target (and Date when chronological).
    """
    spark = training.sparkSession
    split = chronological_split(training) if chronological else train_test_split(training)
    split = materialize(split, run_dir(spark, "split"))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    with_folds = materialize(folds(train), run_dir(spark, "folds"))
    *held_out, model = fit_with_folds(with_folds, MODEL_FEATURES, params)
    save_model(model, stats, model_dir)
    metrics = classification_metrics(score(model, test, ["Target"])).first()
    cv = fold_accuracy(with_folds, held_out).orderBy("fold").collect()
    scores = [float(r["accuracy"]) for r in cv]
    n = len(scores)
    mean = sum(scores) / n
    spread = 2 * (sum((s - mean) ** 2 for s in scores) / n) ** 0.5
    counts = split.groupBy("split").count().collect()
    sizes = {r["split"]: int(r["count"]) for r in counts}
    row = (sizes.get("train", 0), sizes.get("test", 0), float(metrics["accuracy"]),
           float(metrics["precision"]), float(metrics["recall"]), float(metrics["f1"]),
           scores, mean, spread)
    return spark.createDataFrame(
        [row], "n_train bigint, n_test bigint, accuracy double, precision double, recall double, "
               "f1 double, cv_scores array<double>, cv_mean double, cv_spread double")
