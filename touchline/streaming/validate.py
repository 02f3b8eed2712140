"""Validate catalogue entries as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.catalog import LINE_KEY, file_status


def line_counts(match_lines: DataFrame, player_lines: DataFrame, fixture_lines: DataFrame) -> DataFrame:
    """Distinct line numbers per (file_id, kind) over the three line tables."""
    lines = (match_lines.select(*LINE_KEY, F.lit("matches").alias("kind"))
             .unionByName(player_lines.select(*LINE_KEY, F.lit("players").alias("kind")))
             .unionByName(fixture_lines.select(*LINE_KEY, F.lit("fixtures").alias("kind"))))
    return lines.distinct().groupBy("file_id", "kind").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))


def validate_files_stream(catalogue: DataFrame, counts: DataFrame, out: str, checkpoint: str):
    """Start a query writing, for each arriving catalogue row, its status,
    missing columns and line count to Parquet at ``out`` (exactly once)."""
    status = file_status(catalogue)
    rows = (status.join(counts, ["file_id", "kind"], "left")
            .select("file_id", "path", "kind", "status", "missing_columns",
                    F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")))
    return (rows.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())
