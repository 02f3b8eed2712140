"""Cleaning: club-name standardisation, quarantine of unreadable lines, and
squad totals attached to matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import standardize_team
from touchline.functions.text import is_bad_date_text, is_bad_goal_text

TEAM_COLUMNS = ("HomeTeam", "AwayTeam", "Team")


def standardize_names(df: DataFrame, columns=TEAM_COLUMNS) -> DataFrame:
    """Apply the club-name aliases to whichever team columns ``df`` has."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: standardize_team(c) for c in present})


def quarantine_reason(raw_date: str = "raw_date", raw_fthg: str = "raw_fthg",
                      raw_ftag: str = "raw_ftag") -> F.Column:
    """'bad_date', 'bad_goals' or null for a line's delivered date and goal text."""
    return (F.when(is_bad_date_text(raw_date), F.lit("bad_date"))
            .when(is_bad_goal_text(raw_fthg) | is_bad_goal_text(raw_ftag), F.lit("bad_goals")))


def quarantine_bad_lines(typed_raw: DataFrame) -> DataFrame:
    """Lines whose date or goal text is present but unreadable, with the reason.

    ``typed_raw`` is a typed match scan with the delivered text kept
    (``typed_match_scan(..., keep_raw=True)``).
    """
    return (typed_raw.withColumn("reason", quarantine_reason())
            .filter(F.col("reason").isNotNull())
            .select("file_id", "line_no", "reason", "raw_date", "raw_fthg", "raw_ftag"))


def drop_quarantined(typed_raw: DataFrame) -> DataFrame:
    """Typed lines without the quarantined ones; the raw text columns dropped."""
    return (typed_raw.filter(quarantine_reason().isNull())
            .drop("raw_date", "raw_fthg", "raw_ftag"))


def team_player_totals(typed_players: DataFrame) -> DataFrame:
    """Per standardised club: total squad goals and assists (all-null sums to 0).

    A plain grouped sum: partial sums on every executor, so a large club's
    lines never gather in one task.
    """
    return (standardize_names(typed_players, ("Team",))
            .filter(F.col("Team").isNotNull())
            .groupBy("Team")
            .agg(F.coalesce(F.sum("Goals"), F.lit(0)).cast("bigint").alias("Goals"),
                 F.coalesce(F.sum("Assists"), F.lit(0)).cast("bigint").alias("Assists")))


def join_player_totals(matches: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach both clubs' squad totals; left joins, so the row count is kept.

    The totals table has one row per club; the planner's runtime size check
    (AQE) broadcasts it when small and sort-merges otherwise.
    """
    home = totals.select(F.col("Team").alias("HomeTeam"),
                         F.col("Goals").alias("HomeTeamGoals"), F.col("Assists").alias("HomeTeamAssists"))
    away = totals.select(F.col("Team").alias("AwayTeam"),
                         F.col("Goals").alias("AwayTeamGoals"), F.col("Assists").alias("AwayTeamAssists"))
    return matches.join(home, "HomeTeam", "left").join(away, "AwayTeam", "left")
