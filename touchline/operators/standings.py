"""League tables from match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def league_tables(results: DataFrame) -> DataFrame:
    """The final table of every division and season: one row per club with a match.

    ``results`` has division, season, HomeTeam, AwayTeam, FTHG and FTAG. Matches without
    both goals or two different clubs don't count. Clubs level on points, goal
    difference and goals share a position, and as many after it stay empty.
    """
    played = results.where("FTHG is not null and FTAG is not null and HomeTeam <> AwayTeam")
    home = F.struct(F.col("HomeTeam").alias("team"), F.col("FTHG").alias("own"), F.col("FTAG").alias("other"))
    away = F.struct(F.col("AwayTeam").alias("team"), F.col("FTAG").alias("own"), F.col("FTHG").alias("other"))
    clubs = (played.select("division", "season", F.inline(F.array(home, away))).groupBy("division", "season", "team")
             .agg(F.count(F.lit(1)).alias("played"), F.count_if(F.col("own") > F.col("other")).alias("won"),
                  F.count_if(F.col("own") == F.col("other")).alias("drawn"),
                  F.count_if(F.col("own") < F.col("other")).alias("lost"),
                  F.sum("own").alias("goals_for"), F.sum("other").alias("goals_against"))
             .withColumn("points", 3 * F.col("won") + F.col("drawn")))
    best_first = Window.partitionBy("division", "season").orderBy(
        F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"))
    return clubs.select("division", "season", "team", F.rank().over(best_first).alias("position"), "played", "won",
                        "drawn", "lost", "goals_for", "goals_against", "points")
