"""What to know about a model before trusting it: drift, importance, and the market."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.boosting import Trees, feature_vector
from touchline.operators.ranking import global_position, seeded_hash
from touchline.plans.model import KEY, SEED, Classifier


def largest_gaps(counts: DataFrame) -> DataFrame:
    """position and max_gap, the Kolmogorov-Smirnov distance of two sets of values.

    ``counts`` has position, value, a and b: how often each set holds the value. Values
    are dealt by range, so running counts need no task that sees a whole feature.
    """
    n = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(n, "position", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    # One row for each feature and partition.
    parts = ranged.groupBy("position", "part").agg(F.sum("a").alias("part_a"), F.sum("b").alias("part_b"))
    before = Window.partitionBy("position").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("position")
    offsets = parts.select("position", "part", *[F.coalesce(F.sum(f"part_{c}").over(before), F.lit(0)).alias(f"before_{c}")
                                                 for c in "ab"], *[F.sum(f"part_{c}").over(whole).alias(f"all_{c}") for c in "ab"])
    so_far = Window.partitionBy("position", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = [(F.sum(c).over(so_far) + F.col(f"before_{c}")) / F.nullif(F.col(f"all_{c}"), F.lit(0)) for c in "ab"]
    gaps = ranged.join(offsets, ["position", "part"]).select("position", F.abs(share[0] - share[1]).alias("gap"))
    return gaps.groupBy("position").agg(F.max("gap").alias("max_gap"))


def feature_drift(history: DataFrame, fixtures: DataFrame, names: list[str]) -> DataFrame:
    """How far each feature of ``fixtures`` lies from that of ``history``.

    Values are compared to six decimals. Without fixtures, mean and gap are null.
    """
    def counted(rows: DataFrame, own: str, other: str) -> DataFrame:
        value = F.posexplode(F.array(*[F.round(F.col(n).cast("double"), 6) + 0.0 for n in names])).alias("at", "value")
        return rows.select(value).groupBy((F.col("at") + 1).alias("position"), "value").agg(
            F.count(F.lit(1)).alias(own), F.lit(0).cast("bigint").alias(other))

    def sizes(rows: DataFrame, side: str) -> DataFrame:
        means = F.array(*[F.avg(F.col(n).cast("double")) for n in names])
        return rows.agg(F.count(F.lit(1)).alias(f"n_{side}"), means.alias("means")).select(
            f"n_{side}", F.posexplode("means").alias("at", f"{side}_mean"))

    counts = counted(history, "a", "b").unionByName(counted(fixtures, "b", "a")).groupBy("position", "value").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"))
    table = sizes(history, "history").join(sizes(fixtures, "fixtures"), "at").withColumn("position", F.col("at") + 1)
    feature = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("position"))
    return table.join(largest_gaps(counts), "position", "left").select(
        "position", feature.alias("feature"), "n_history", "n_fixtures", "history_mean",
        F.col("fixtures_mean").alias("fixture_mean"), "max_gap")


def scrambled(rows: DataFrame, names: list[str], seed: int = SEED) -> DataFrame:
    """x, the features, and other, the same ones with each permuted among all rows.

    Each feature has an order of its own, by a hash of key, feature and seed; a row
    takes the value at its own place in the order of feature 0, the rows themselves.
    """
    data = rows.select(*KEY, "Target", feature_vector(names).alias("x"))
    orders = data.select(*KEY, "Target", "x", F.explode(F.sequence(F.lit(0), F.lit(len(names)))).alias("feature"))
    orders = orders.withColumns({"h": seeded_hash(seed, "feature", *KEY),
                                 "value": F.when(F.col("feature") > 0, F.get("x", F.col("feature") - 1)),
                                 "row": F.when(F.col("feature") == 0, F.struct("Target", "x"))}).drop("x", "Target")
    placed = global_position(orders, ["feature", "h", *KEY], "place", "n")
    place = (F.col("place") - 1) % F.floor(F.col("n") / (len(names) + 1))
    together = placed.groupBy(place.alias("place")).agg(
        F.max("row").alias("row"), F.array_sort(F.collect_list(F.when(F.col("feature") > 0, F.struct("feature", "value")))).alias("others"))
    return together.select("row.Target", "row.x", F.col("others.value").alias("other"))


def feature_importance(model: Classifier, rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Accuracy on ``rows``, and what is left of it when one feature is scrambled."""
    shared = rows.sparkSession.sparkContext.broadcast(Trees.of(model.trees.toPandas()))

    @F.pandas_udf("array<int>")
    def wins(x: pd.Series, other: pd.Series) -> pd.Series:
        own, mixed = (np.array(c.tolist()).reshape(len(c), -1) for c in (x, other))
        # Rows that got their own value again, or an equal one, need no second look.
        row, feature = np.nonzero(mixed != own)
        changed = own[row]
        changed[np.arange(len(row)), feature] = mixed[row, feature]
        # All rows are judged in one call, as many cost little more than few.
        win = shared.value.margins(np.concatenate([own, changed])) > 0
        found = np.tile(win[:len(own)], (own.shape[1] + 1, 1))
        found[feature + 1, row] = win[len(own):]
        return pd.Series(list(found.T.astype(np.int32)))

    n = rows.sparkSession.sparkContext.defaultParallelism
    judged = scrambled(rows, model.names, seed).repartition(n).select("Target", F.posexplode(wins("x", "other")).alias("position", "win"))
    right = judged.groupBy("position").agg(F.avg((F.col("win") == F.col("Target")).cast("double")).alias("right"))
    whole = right.where("position = 0").select(F.col("right").alias("accuracy"))
    feature = F.element_at(F.array(*[F.lit(n) for n in model.names]), F.col("position"))
    # The whole accuracy is one row.
    return right.where("position > 0").crossJoin(F.broadcast(whole)).select(
        "position", feature.alias("feature"), "accuracy", F.col("right").alias("shuffled_accuracy"),
        (F.col("accuracy") - F.col("right")).alias("importance"))


def brier_by_year(scored: DataFrame, base_rate: float) -> DataFrame:
    """Mean squared error of three forecasts of Target, by calendar year of Date.

    ``scored`` has Date, Target, prob and the odds B365H, B365D and B365A. Rows without
    all odds, or with odds below 1, are left out. Odds become the market's probability
    by their inverses' shares.
    """
    odds = ["B365H", "B365D", "B365A"]
    market = 1 / F.col("B365H") / sum((1 / F.col(c) for c in odds), F.lit(0.0))
    fair = F.least(*[F.coalesce(F.col(c), F.lit(0.0)) for c in odds]) >= 1

    def error(p: F.Column) -> F.Column:
        return F.avg((p - F.col("Target")) * (p - F.col("Target")))

    return scored.where(fair & F.col("Date").isNotNull()).groupBy(F.year("Date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("Target").cast("bigint").alias("home_wins"),
        error(F.col("prob")).alias("model_brier"), error(market).alias("bookmaker_brier"),
        error(F.lit(base_rate)).alias("base_brier"))
