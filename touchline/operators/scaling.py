"""Zero-filling, feature selection and z-scoring with the population deviation.

Scaling statistics come from one grouped-less aggregate (partial on every
executor) and reach the driver as four numbers per feature; they are applied
as literals, so scoring new rows needs no join and no second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Substrings that make a column a model feature (case-sensitive).
FEATURE_MARKERS = ("Form", "ScoringRate", "ConcedingRate", "H2H_", "Season")

ROLLING_WINDOWS = (3, 5, 10)

# The 31 model features in model order.
ROLLING_FORM = [f"{side}TeamForm_{n}" for n in ROLLING_WINDOWS for side in ("Home", "Away")]
ROLLING_GOALS = [f"{side}Team{kind}_{n}" for n in ROLLING_WINDOWS
                 for side in ("Home", "Away") for kind in ("ScoringRate", "ConcedingRate")]
ROLLING_FEATURES = ROLLING_FORM + ROLLING_GOALS
H2H_FEATURES = [
    "H2H_HomeGoals_Mean", "H2H_HomeGoals_Std", "H2H_Matches", "H2H_AwayGoals_Mean",
    "H2H_AwayGoals_Std", "H2H_HomeWinRate", "H2H_AwayWinRate", "H2H_DrawRate",
]
SEASON_FEATURES = ["Season", "SeasonHomeGoals", "SeasonHomeWinRate", "SeasonAwayGoals", "SeasonAwayWinRate"]
MODEL_FEATURES = ROLLING_FEATURES + H2H_FEATURES + SEASON_FEATURES


def select_features(columns: list[str], markers=FEATURE_MARKERS) -> list[str]:
    """Columns, in table order, whose name contains one of ``markers``."""
    return [c for c in columns if any(m in c for m in markers)]


def feature_positions(spark, columns: list[str]) -> DataFrame:
    """The feature list as a table: position (1-based) and feature name."""
    names = select_features(columns)
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature string")


def fill_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace null (and NaN) by 0 in numeric columns; other columns untouched."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    cols = numeric if columns is None else [c for c in columns if c in numeric]
    return df.fillna(0, subset=cols)


def scaling_stats(df: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: position, feature, mean, std (population), min, max."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f"`{f}`").cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"),
                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, f in enumerate(features)])
    return row.select(F.inline(entries))


def moments(df: DataFrame, features: list[str], by: str) -> DataFrame:
    """Per value of ``by`` and feature: n_rows, mean, squares (summed squared distances
    from the mean), min and max, from which :func:`settling_stats` needs no rows again."""
    x = [F.col(f"`{f}`").cast("double") for f in features]
    groups = df.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows"), *[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"), F.avg(v).alias("mean"),
                 (F.var_pop(v) * F.count(v)).alias("squares"), F.min(v).alias("min"), F.max(v).alias("max")).alias(f"f{i}")
        for i, (f, v) in enumerate(zip(features, x))])
    return groups.select(by, "n_rows", F.inline(F.array(*[f"f{i}" for i in range(len(features))])))


def settling_stats(stored: DataFrame, by: str) -> DataFrame:
    """Statistics of each feature over all rows up to each value of ``by`` (nulls last), from stored moments."""
    feature = Window.partitionBy("position", "feature")
    so_far = feature.orderBy(F.col(by).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, off = F.sum("n_rows").over(so_far), F.col("mean") - F.col("centre")
    merged = (stored.withColumn("centre", F.avg("mean").over(feature))  # keeps the squares small
              .select(by, "position", "feature", n.alias("n_rows"), "centre",
                      (F.sum(F.col("n_rows") * off).over(so_far) / n).alias("shift"),
                      F.sum(F.col("squares") + F.col("n_rows") * off * off).over(so_far).alias("squares"),
                      F.min("min").over(so_far).alias("min"), F.max("max").over(so_far).alias("max")))
    variance = F.greatest(F.col("squares") / F.col("n_rows") - F.col("shift") * F.col("shift"), F.lit(0.0))
    return merged.select(by, "position", "feature", "n_rows", (F.col("centre") + F.col("shift")).alias("mean"),
                         F.when(F.col("min") == F.col("max"), 0.0).otherwise(F.sqrt(variance)).alias("std"), "min", "max")


def stats_to_dict(stats: DataFrame) -> dict[str, tuple[float, float, float, float]]:
    """Bring the per-feature statistics (four numbers per feature) to the driver."""
    return {r["feature"]: (r["mean"], r["std"], r["min"], r["max"]) for r in stats.collect()}


def scaled(feature: str, mean, std, lo, hi) -> F.Column:
    """(x - mean) / std, or 0 for a constant column (min = max or std 0)."""
    x = F.col(f"`{feature}`").cast("double")
    if mean is None or std is None or lo is None or hi is None or lo == hi or std == 0:
        return F.lit(0.0)
    return (x - F.lit(float(mean))) / F.lit(float(std))


def apply_scaling(df: DataFrame, stats: dict) -> DataFrame:
    """Replace each feature in ``stats`` by its z-score."""
    return df.withColumns({f: scaled(f, *v) for f, v in stats.items() if f in df.columns})
