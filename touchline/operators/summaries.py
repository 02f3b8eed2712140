"""Per-pairing and per-season summaries, whole-history and point-in-time.

Whole-history summaries are grouped aggregates (partial on every executor, so
a hot club or pairing never gathers in one task) joined back by key. The
point-in-time versions first reduce matches to one row per key and day, run
cumulative sums over days (a window bounded by the calendar, not by data
volume), and look the sums up with :func:`touchline.operators.asof.asof_before`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.asof import asof_before, sums_before

H2H_COLUMNS = [
    "H2H_HomeGoals_Mean", "H2H_HomeGoals_Std", "H2H_Matches", "H2H_AwayGoals_Mean",
    "H2H_AwayGoals_Std", "H2H_HomeWinRate", "H2H_AwayWinRate", "H2H_DrawRate",
]
SEASON_COLUMNS = ["SeasonHomeGoals", "SeasonHomeWinRate", "SeasonAwayGoals", "SeasonAwayWinRate"]
PAIR = ["HomeTeam", "AwayTeam"]


def outcome_flags(df: DataFrame) -> DataFrame:
    """HomeTeamWin, AwayTeamWin, Draw as 0/1; all 0 when a goal is missing."""
    h, a = F.col("FTHG"), F.col("FTAG")
    both = h.isNotNull() & a.isNotNull()
    return df.withColumns({
        "HomeTeamWin": F.when(both & (h > a), 1).otherwise(0),
        "AwayTeamWin": F.when(both & (h < a), 1).otherwise(0),
        "Draw": F.when(both & (h == a), 1).otherwise(0),
    })


def season_year(df: DataFrame) -> DataFrame:
    """Season: the calendar year of Date."""
    return df.withColumn("Season", F.year("Date"))


def head_to_head_stats(flagged: DataFrame) -> DataFrame:
    """One row per ordered (HomeTeam, AwayTeam) pair over all history."""
    return (flagged.where(F.col("HomeTeam").isNotNull() & F.col("AwayTeam").isNotNull())
            .groupBy(*PAIR)
            .agg(F.avg("FTHG").alias("H2H_HomeGoals_Mean"),
                 F.stddev_samp("FTHG").alias("H2H_HomeGoals_Std"),
                 F.count("FTHG").alias("H2H_Matches"),
                 F.avg("FTAG").alias("H2H_AwayGoals_Mean"),
                 F.stddev_samp("FTAG").alias("H2H_AwayGoals_Std"),
                 F.avg("HomeTeamWin").alias("H2H_HomeWinRate"),
                 F.avg("AwayTeamWin").alias("H2H_AwayWinRate"),
                 F.avg("Draw").alias("H2H_DrawRate")))


def join_head_to_head(flagged: DataFrame, h2h: DataFrame | None = None) -> DataFrame:
    """Attach the pair summary to every match (left join; null teams get nulls).

    The summary has one row per pairing; AQE broadcasts it at run time when its
    measured size is under the threshold and sort-merges otherwise.
    """
    h2h = head_to_head_stats(flagged) if h2h is None else h2h
    return flagged.join(h2h, PAIR, "left")


def season_home_stats(flagged: DataFrame) -> DataFrame:
    """Per (Season, HomeTeam): mean home goals and home win rate."""
    return (season_year(flagged) if "Season" not in flagged.columns else flagged) \
        .where(F.col("Season").isNotNull() & F.col("HomeTeam").isNotNull()) \
        .groupBy("Season", "HomeTeam") \
        .agg(F.avg("FTHG").alias("SeasonHomeGoals"), F.avg("HomeTeamWin").alias("SeasonHomeWinRate"))


def join_season_stats(flagged: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Attach the year's home record of the home club and of the visitor.

    Both lookups use the same home-record table: SeasonAway* is the visiting
    club's own *home* record that year.
    """
    df = season_year(flagged) if "Season" not in flagged.columns else flagged
    stats = season_home_stats(df) if stats is None else stats
    home = stats.select("Season", "HomeTeam", "SeasonHomeGoals", "SeasonHomeWinRate")
    away = stats.select("Season", F.col("HomeTeam").alias("AwayTeam"),
                        F.col("SeasonHomeGoals").alias("SeasonAwayGoals"),
                        F.col("SeasonHomeWinRate").alias("SeasonAwayWinRate"))
    return df.join(home, ["Season", "HomeTeam"], "left").join(away, ["Season", "AwayTeam"], "left")


def pair_summaries(flagged: DataFrame) -> DataFrame:
    """Per ordered pairing, null clubs included: its summary over all history, and both
    clubs' home records by year (``_home_years``, ``_away_years``)."""
    met = flagged.select(*PAIR).distinct()
    record = F.struct("Season", F.struct(F.col("SeasonHomeGoals").alias("goals"), F.col("SeasonHomeWinRate").alias("wins")))
    years = season_home_stats(flagged).groupBy("HomeTeam").agg(F.map_from_entries(F.collect_list(record)).alias("_home_years"))
    return (met.join(head_to_head_stats(flagged), PAIR, "left").join(years, "HomeTeam", "left")
            .join(years.withColumnsRenamed({"HomeTeam": "AwayTeam", "_home_years": "_away_years"}), "AwayTeam", "left"))


def join_summaries(matches: DataFrame, pairs: DataFrame) -> DataFrame:
    """The columns of :func:`join_head_to_head` and :func:`join_season_stats` from
    :func:`pair_summaries`, in one join, so that wide rows move once."""
    pairs = pairs.withColumnsRenamed({"HomeTeam": "_home", "AwayTeam": "_away"})
    df = season_year(matches.join(pairs, F.col("HomeTeam").eqNullSafe(F.col("_home"))
                                  & F.col("AwayTeam").eqNullSafe(F.col("_away")), "left"))
    for side in ("Home", "Away"):
        year = F.try_element_at(f"_{side.lower()}_years", F.col("Season"))
        df = df.withColumns({f"Season{side}Goals": year["goals"], f"Season{side}WinRate": year["wins"]})
    return df.drop("_home", "_away", "_home_years", "_away_years")


# ---------------------------------------------------------------- point in time

def _sq(c: str) -> F.Column:
    return F.col(c).cast("double") * F.col(c).cast("double")


def head_to_head_state(flagged: DataFrame) -> DataFrame:
    """Per (pair, Date): running sums over the pair's matches up to that day.

    Columns: HomeTeam, AwayTeam, Date, and the running rows, goal counts, sums,
    sums of squares and flag sums from which the summary is rebuilt.
    """
    daily = (flagged.where(F.col("HomeTeam").isNotNull() & F.col("AwayTeam").isNotNull()
                           & F.col("Date").isNotNull())
             .groupBy(*PAIR, "Date")
             .agg(F.count(F.lit(1)).alias("n"), F.count("FTHG").alias("nh"),
                  F.sum("FTHG").cast("double").alias("sh"), F.sum(_sq("FTHG")).alias("qh"),
                  F.count("FTAG").alias("na"),
                  F.sum("FTAG").cast("double").alias("sa"), F.sum(_sq("FTAG")).alias("qa"),
                  F.sum("HomeTeamWin").alias("hw"), F.sum("AwayTeamWin").alias("aw"),
                  F.sum("Draw").alias("dr")))
    w = Window.partitionBy(*PAIR).orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    sums = ["n", "nh", "sh", "qh", "na", "sa", "qa", "hw", "aw", "dr"]
    return daily.select(*PAIR, "Date", *[F.sum(c).over(w).alias(c) for c in sums])


def _mean(s: str, n: str) -> F.Column:
    return F.when(F.col(n) > 0, F.col(s) / F.col(n))


def _std(s: str, q: str, n: str) -> F.Column:
    # Sample deviation from count, sum and sum of squares; goals are integers,
    # so n*q - s*s is exact in double precision.
    num = F.col(n) * F.col(q) - F.col(s) * F.col(s)
    return F.when(F.col(n) >= 2, F.sqrt(F.greatest(num, F.lit(0.0)) / (F.col(n) * (F.col(n) - 1))))


def head_to_head_from_sums(df: DataFrame) -> DataFrame:
    """Rebuild the eight head-to-head columns from running sums."""
    has = F.col("n").isNotNull()
    return df.withColumns({
        "H2H_HomeGoals_Mean": _mean("sh", "nh"),
        "H2H_HomeGoals_Std": _std("sh", "qh", "nh"),
        "H2H_Matches": F.when(has, F.col("nh")).cast("bigint"),
        "H2H_AwayGoals_Mean": _mean("sa", "na"),
        "H2H_AwayGoals_Std": _std("sa", "qa", "na"),
        "H2H_HomeWinRate": _mean("hw", "n"),
        "H2H_AwayWinRate": _mean("aw", "n"),
        "H2H_DrawRate": _mean("dr", "n"),
    }).drop("n", "nh", "sh", "qh", "na", "sa", "qa", "hw", "aw", "dr")


def head_to_head_asof(lookups: DataFrame, h2h_state: DataFrame, date: str = "Date") -> DataFrame:
    """Attach the pair's summary over matches dated strictly before ``date``."""
    sums = ["n", "nh", "sh", "qh", "na", "sa", "qa", "hw", "aw", "dr"]
    st = h2h_state.withColumnRenamed("Date", date) if date != "Date" else h2h_state
    return head_to_head_from_sums(asof_before(lookups, st, PAIR, date, sums))


def head_to_head_before(matches: DataFrame, days_from: DataFrame | None = None) -> DataFrame:
    """:func:`head_to_head_asof` of flagged matches over their own history, in which each match
    moves once. ``days_from`` as in :func:`touchline.operators.asof.sums_before`."""
    def goals(c):
        return F.col(c).isNotNull().cast("int"), F.col(c).cast("double"), _sq(c)

    sums = dict(zip(["nh", "sh", "qh", "na", "sa", "qa"], goals("FTHG") + goals("FTAG")))
    sums |= {"n": F.lit(1), "hw": F.col("HomeTeamWin"), "aw": F.col("AwayTeamWin"), "dr": F.col("Draw")}
    return head_to_head_from_sums(sums_before(matches, PAIR, "Date", sums, days_from))


def season_state(flagged: DataFrame) -> DataFrame:
    """Per (club, Season, Date): running home-row count, goal count and sums, and
    home wins of the club in that calendar year up to that day."""
    daily = (flagged.where(F.col("HomeTeam").isNotNull() & F.col("Date").isNotNull())
             .groupBy(F.col("HomeTeam").alias("team"), F.year("Date").alias("Season"), "Date")
             .agg(F.count(F.lit(1)).alias("n"), F.count("FTHG").alias("ng"),
                  F.sum("FTHG").cast("double").alias("sg"), F.sum("HomeTeamWin").alias("hw")))
    w = Window.partitionBy("team", "Season").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("team", "Season", "Date", *[F.sum(c).over(w).alias(c) for c in ("n", "ng", "sg", "hw")])


def season_stats_asof(lookups: DataFrame, state: DataFrame, date: str = "Date") -> DataFrame:
    """Attach SeasonHome*/SeasonAway*: each club's home record in year(date),
    over its home matches of that year dated strictly before ``date``."""
    st = state.withColumnRenamed("Date", date) if date != "Date" else state
    df = lookups.withColumn("Season", F.year(date))
    for side, team in (("Home", "HomeTeam"), ("Away", "AwayTeam")):
        df = asof_before(df.withColumn("team", F.col(team)), st, ["team", "Season"], date,
                         ["n", "ng", "sg", "hw"])
        df = df.withColumns({
            f"Season{side}Goals": _mean("sg", "ng"),
            f"Season{side}WinRate": _mean("hw", "n"),
        }).drop("team", "n", "ng", "sg", "hw")
    return df


def season_stats_before(matches: DataFrame) -> DataFrame:
    """:func:`season_stats_asof` of flagged matches over their own history. Each match moves
    once a side; for the visitor's record it meets the home results of that club."""
    def sums(goals, win):
        return {"n": F.col(win).isNotNull().cast("int"), "ng": F.col(goals).isNotNull().cast("int"),
                "sg": F.col(goals).cast("double"), "hw": F.col(win)}

    def rates(df, side):
        return df.withColumns({f"Season{side}Goals": _mean("sg", "ng"), f"Season{side}WinRate": _mean("hw", "n")}) \
            .drop(*sums("", ""))

    years = season_year(matches)
    home = rates(sums_before(years, ["HomeTeam", "Season"], "Date", sums("FTHG", "HomeTeamWin"), years), "Home")
    results = years.where(F.col("HomeTeam").isNotNull() & F.col("Date").isNotNull()).select(
        F.col("HomeTeam").alias("AwayTeam"), "Season", "Date", F.col("FTHG").alias("_goals"),
        F.col("HomeTeamWin").alias("_win"))
    asked, asks = home.withColumn("_asked", F.lit(True)), years.select("AwayTeam", "Season", "Date")
    both = sums_before(asked.unionByName(results, allowMissingColumns=True), ["AwayTeam", "Season"], "Date",
                       sums("_goals", "_win"), asks.unionByName(results, allowMissingColumns=True))
    return rates(both.where("_asked"), "Away").drop("_asked", "_goals", "_win")
