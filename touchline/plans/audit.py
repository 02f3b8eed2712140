"""Where every delivered match line went, and what re-delivered files changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.clean import quarantine_reason
from touchline.plans.process import match_results
from touchline.sources.catalog import LINE_KEY, file_status, valid_files


def reconcile_match_files(match_lines: DataFrame, season_files: DataFrame) -> DataFrame:
    """Per match file: how many of its delivered lines are copies, skipped with
    the file, quarantined, or processed. The four counts add up to n_delivered.

    Files of the catalogue without lines have zeros; lines of a file that the
    catalogue lacks are skipped, with status 'uncatalogued'.
    """
    bad = quarantine_reason("Date", "FTHG", "FTAG").isNotNull()
    lines = (match_lines.select(*LINE_KEY, bad.alias("bad"))
             .groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n"), F.bool_or("bad").alias("bad")))
    files = lines.groupBy("file_id").agg(
        F.sum("n").alias("n_delivered"), F.count(F.lit(1)).alias("n_lines"), F.count_if("bad").alias("n_bad"))
    known = file_status(season_files).select("file_id", "kind", "status")
    usable = F.coalesce((F.col("kind") == "matches") & (F.col("status") == "ok"), F.lit(False))
    return (files.join(known, "file_id", "full")
            .where(F.col("n_delivered").isNotNull() | (F.col("kind") == "matches"))
            .fillna(0, ["n_delivered", "n_lines", "n_bad"])
            .select("file_id", F.coalesce("status", F.lit("uncatalogued")).alias("status"), "n_delivered",
                    (F.col("n_delivered") - F.col("n_lines")).alias("n_copies"),
                    F.when(usable, F.lit(0)).otherwise(F.col("n_lines")).cast("bigint").alias("n_skipped"),
                    F.when(usable, F.col("n_bad")).otherwise(F.lit(0)).cast("bigint").alias("n_quarantined"),
                    F.when(usable, F.col("n_lines") - F.col("n_bad")).otherwise(F.lit(0)).cast("bigint")
                    .alias("n_processed")))


def result_corrections(match_lines: DataFrame, season_files: DataFrame) -> DataFrame:
    """Lines whose result a re-delivered season file amended, added or removed.

    Each version of a division's season is compared, line by line, with the one
    delivered just before it. A line is sent to the one or two comparisons that
    its file takes part in, so the lines are read and shuffled once.
    """
    in_order = Window.partitionBy("division", "season").orderBy("delivered_at", "file_id")
    versions = (valid_files(season_files, "matches").where(F.col("division").isNotNull())
                .select("file_id", F.lag("file_id").over(in_order).alias("before"),
                        F.lead("file_id").over(in_order).alias("after")))
    as_newer = versions.where(F.col("before").isNotNull()).select(
        "file_id", F.col("file_id").alias("newer"), F.col("before").alias("older"), F.lit(True).alias("is_new"))
    as_older = versions.where(F.col("after").isNotNull()).select(
        "file_id", F.col("after").alias("newer"), F.col("file_id").alias("older"), F.lit(False).alias("is_new"))
    lines = match_results(match_lines, season_files).select(*LINE_KEY, "FTHG", "FTAG")

    goals = F.struct("FTHG", "FTAG")
    compared = (lines.join(as_newer.unionByName(as_older), "file_id").groupBy("newer", "older", "line_no")
                .agg(F.max(F.when(F.col("is_new"), goals)).alias("new"),
                     F.max(F.when(~F.col("is_new"), goals)).alias("old")))
    same = F.col("old.FTHG").eqNullSafe(F.col("new.FTHG")) & F.col("old.FTAG").eqNullSafe(F.col("new.FTAG"))
    change = (F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed"))
              .when(~same, F.lit("amended")))
    return (compared.withColumn("change", change).where(F.col("change").isNotNull())
            .select(F.col("newer").alias("file_id"), F.col("older").alias("previous_file_id"), "line_no", "change",
                    F.col("old.FTHG").alias("old_fthg"), F.col("old.FTAG").alias("old_ftag"),
                    F.col("new.FTHG").alias("new_fthg"), F.col("new.FTAG").alias("new_ftag")))
