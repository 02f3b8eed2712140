"""Feature engineering: 31 rolling, head-to-head and season features.

Two modes:

* ``engineer_features`` keeps the classic definitions: rolling frames include
  the match itself, and pair and season summaries span all history, so the
  features contain the result they are used to predict.
* ``point_in_time_features`` builds every feature from matches dated strictly
  before the row, the only mode fit for forecasting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.asof import asof_before
from touchline.operators.scaling import (
    H2H_FEATURES,
    MODEL_FEATURES,
    ROLLING_FEATURES,
    ROLLING_WINDOWS,
    SEASON_FEATURES,
    apply_scaling,
    fill_numeric,
    moments,
    scaling_stats,
    settling_stats,
    stats_to_dict,
)
from touchline.operators.summaries import (
    head_to_head_asof,
    head_to_head_before,
    head_to_head_state,
    join_summaries,
    outcome_flags,
    pair_summaries,
    season_state,
    season_stats_asof,
    season_stats_before,
)
from touchline.operators.windows import DEFAULT_BUCKET_ROWS, add_rolling_means
from touchline.session import materialize

KEY = ["file_id", "line_no"]
FLAGS = ["HomeTeamWin", "AwayTeamWin", "Draw"]
FEATURE_TABLE_HEAD = [*KEY, "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", *FLAGS]

# Per venue: club column, and for each rate the source column of the frame.
VENUES = {
    "Home": ("HomeTeam", {"Form": "HomeTeamWin", "ScoringRate": "FTHG", "ConcedingRate": "FTAG"}),
    "Away": ("AwayTeam", {"Form": "AwayTeamWin", "ScoringRate": "FTAG", "ConcedingRate": "FTHG"}),
}
RATES = ("Form", "ScoringRate", "ConcedingRate")
# Generic names of the nine per-venue rates in state tables.
STATE_NAMES = {"Form": "form", "ScoringRate": "scoring_rate", "ConcedingRate": "conceding_rate"}


def rolling_specs(side: str, rates=RATES, windows=ROLLING_WINDOWS):
    team, sources = VENUES[side]
    return team, [(f"{side}Team{r}_{n}", sources[r], n) for r in rates for n in windows]


def add_rolling(flagged: DataFrame, rates=RATES, bucket_rows: int = DEFAULT_BUCKET_ROWS,
                earlier_days: bool = False, days_from: DataFrame | None = None, sides=tuple(VENUES)) -> DataFrame:
    """Add home and away rolling rates. Frames include the current match, or with
    ``earlier_days`` only matches dated before it."""
    df = flagged
    for side in sides:
        team, specs = rolling_specs(side, rates)
        df = add_rolling_means(df, team, specs, bucket_rows, flagged if days_from is None else days_from, earlier_days)
    return df


def venue_state(rolled: DataFrame, side: str) -> DataFrame:
    """Per (club, Date) at one venue: the nine rates on the club's last row of
    that day."""
    team, _ = VENUES[side]
    names = {f"{side}Team{r}_{n}": f"{STATE_NAMES[r]}_{n}" for r in RATES for n in ROLLING_WINDOWS}
    last = F.max_by(F.struct(*[F.col(k).alias(v) for k, v in names.items()]), F.struct(*KEY))
    return (rolled.where(F.col(team).isNotNull() & F.col("Date").isNotNull())
            .groupBy(F.col(team).alias("team"), "Date").agg(last.alias("_s"))
            .select("team", "Date", "_s.*"))


def unscaled_features(processed: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Flags and the 31 features (whole-history mode), before filling."""
    base = outcome_flags(processed.select(*KEY, "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"))
    df = join_summaries(add_rolling(base, bucket_rows=bucket_rows), pair_summaries(base))
    return df.select(*FEATURE_TABLE_HEAD, *MODEL_FEATURES)


def filled(df: DataFrame) -> DataFrame:
    """Zero-fill goals, flags and features; features as DOUBLE."""
    out = fill_numeric(df, ["FTHG", "FTAG", *FLAGS, *MODEL_FEATURES])
    return out.withColumns({f: F.col(f).cast("double") for f in MODEL_FEATURES})


def scale_table(unscaled_filled: DataFrame, stats_source: DataFrame | None = None):
    """Z-score the features; statistics from ``stats_source`` (default: the
    table itself). Returns (scaled table, statistics DataFrame)."""
    stats = scaling_stats(stats_source if stats_source is not None else unscaled_filled, MODEL_FEATURES)
    stats = stats.cache()
    return apply_scaling(unscaled_filled, stats_to_dict(stats)), stats


def engineer_features(processed: DataFrame, out_dir: str,
                      bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Write the scaled feature table to ``out_dir``/features and its scaling
    statistics to ``out_dir``/scaling_stats; return the table as read back.

    The filled, unscaled table is written first (``out_dir``/unscaled) so the
    statistics and the scaled output read it instead of recomputing the
    windows.
    """
    spark = processed.sparkSession
    filled(unscaled_features(processed, bucket_rows)).write.mode("overwrite").parquet(f"{out_dir}/unscaled")
    base = spark.read.parquet(f"{out_dir}/unscaled")
    table, stats = scale_table(base)
    stats.write.mode("overwrite").parquet(f"{out_dir}/scaling_stats")
    table.write.mode("overwrite").parquet(f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features")


# ---------------------------------------------------------------- point in time

def matches_asked_for(matches: DataFrame, team: str, since: F.Column) -> DataFrame:
    """The dated matches on which rolling rates of days from ``since`` on rest: each club's
    latest ones before, as many as the longest frame holds, and all later ones."""
    dated = matches.where(F.col(team).isNotNull() & F.col("Date").isNotNull())
    newest_first = Window.partitionBy(team).orderBy(F.desc("Date"), F.desc("file_id"), F.desc("line_no"))
    # Spark also applies this limit before rows move.
    before = (dated.where(F.col("Date") < since).withColumn("_age", F.row_number().over(newest_first))
              .where(F.col("_age") <= max(ROLLING_WINDOWS)).drop("_age"))
    return before.union(dated.where(F.col("Date") >= since))


def venue_states(flagged: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS,
                 since: F.Column | None = None) -> tuple[DataFrame, DataFrame]:
    """:func:`venue_state` of both venues. With ``since`` they only answer for that date and
    later ones, and few matches are moved."""
    states = []
    for side, (team, _) in VENUES.items():
        matches = flagged if since is None else matches_asked_for(flagged, team, since)
        rolled = add_rolling(matches, bucket_rows=bucket_rows, days_from=flagged, sides=(side,))
        states.append(venue_state(rolled, side))
    return tuple(states)


def history_states(processed: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS, out_dir: str | None = None,
                   since: F.Column | None = None):
    """State tables from which any date's point-in-time features are looked up:
    (home venue state, away venue state, pair running sums, season running sums).

    Each has one row per key and day, so it is bounded by keys x calendar days. If no
    date before ``since`` will be looked up, the days before it are summed up as one.
    With ``out_dir`` they are written there once and read back, so several
    lookups do not recompute the windows.
    """
    base = outcome_flags(processed.select(*KEY, "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"))
    summed = years = base
    if since is not None:
        day = F.when(F.col("Date").isNotNull(), F.greatest("Date", F.date_sub(since, 1)))
        summed = base.withColumn("Date", day)
        years = base.where(F.year("Date") >= F.year(since)).withColumn("Date", day)
    states = (*venue_states(base, bucket_rows, since), head_to_head_state(summed), season_state(years))
    if out_dir is None:
        return states
    names = ("home_state", "away_state", "pair_state", "season_state")
    return tuple(materialize(st, f"{out_dir}/{name}") for name, st in zip(names, states))


def first_date(lookups: DataFrame) -> F.Column:
    """The earliest Date of ``lookups``, for ``since`` of :func:`history_states`."""
    # As text, since Python knows fewer years than Spark.
    return F.lit(lookups.agg(F.min("Date").cast("string")).first()[0]).cast("date")


def attach_history(lookups: DataFrame, states, date: str = "Date") -> DataFrame:
    """Attach the 31 features of each lookup row (HomeTeam, AwayTeam, ``date``)
    from history dated strictly before ``date``; nulls where there is none."""
    home_state, away_state, pair_state, year_state = states
    df = lookups
    for side, st in (("Home", home_state), ("Away", away_state)):
        team, _ = VENUES[side]
        names = {f"{STATE_NAMES[r]}_{n}": f"{side}Team{r}_{n}" for r in RATES for n in ROLLING_WINDOWS}
        s = st.withColumnRenamed("team", team)
        if date != "Date":
            s = s.withColumnRenamed("Date", date)
        df = asof_before(df, s, [team], date, list(names))
        df = df.withColumnsRenamed(names)
    df = head_to_head_asof(df, pair_state, date)
    df = season_stats_asof(df, year_state, date)
    return df.withColumn("Season", F.year(date))


def point_in_time_unscaled(processed: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Flags and the 31 features of each dated match from earlier dates only.

    Equal to :func:`attach_history` of the matches, but taken in windows over the matches
    themselves, so no state is stored or joined.
    """
    base = outcome_flags(processed.where(F.col("Date").isNotNull())
                         .select(*KEY, "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"))
    # The columns that take most room come last, as each step moves those before it.
    rolled = add_rolling(season_stats_before(base), bucket_rows=bucket_rows, earlier_days=True, days_from=base)
    return head_to_head_before(rolled, base).select(*FEATURE_TABLE_HEAD, *MODEL_FEATURES)


__all__ = [
    "ROLLING_FEATURES", "H2H_FEATURES", "SEASON_FEATURES", "MODEL_FEATURES",
    "add_rolling", "venue_state", "unscaled_features", "filled", "scale_table",
    "engineer_features", "history_states", "attach_history", "point_in_time_unscaled",
]


def store_yearly_moments(table: DataFrame, path: str) -> None:
    """Write the moments of every model feature per calendar year of ``table``'s Date.

    Only the years in ``table`` are written, so a new year is added to a folder of
    earlier ones without their rows.
    """
    (moments(filled(table).withColumn("year", F.year("Date")), MODEL_FEATURES, "year")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path))


def yearly_scaling_stats(spark: SparkSession, path: str) -> DataFrame:
    """Scaling statistics over all years up to each one, from the moments stored at ``path``."""
    stored = spark.read.parquet(path).withColumn("year", F.col("year").cast("int"))
    return settling_stats(stored, "year")
