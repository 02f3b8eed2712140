"""Ingest arriving match lines into the processed match table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.clean import (
    drop_quarantined,
    join_player_totals,
    quarantine_bad_lines,
    standardize_names,
)
from touchline.plans.process import PROCESSED_COLUMNS
from touchline.sources.catalog import typed_match_columns, valid_files
from touchline.streaming.common import only_new, write_batch


def typed_lines_stream(lines: DataFrame, season_files: DataFrame) -> DataFrame:
    """Arriving lines of valid season files, typed, raw text kept."""
    ok = valid_files(season_files, "matches").select("file_id")
    return lines.join(ok, "file_id", "left_semi").select(*typed_match_columns(), F.col("Date").alias("raw_date"),
                          F.col("FTHG").alias("raw_fthg"), F.col("FTAG").alias("raw_ftag"), "loaded_at")


def ingest_matches_stream(lines: DataFrame, season_files: DataFrame, totals: DataFrame,
                          out: str, quarantine_out: str, checkpoint: str):
    """Start a query appending processed rows to ``out`` and quarantined lines
    to ``quarantine_out``; both keyed by micro-batch, so restarts neither lose
    nor repeat rows."""
    typed = typed_lines_stream(lines, season_files)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = only_new(batch, batch_id, [out, quarantine_out]).cache()
        batch.count()  # the tables it was compared with are written to next
        write_batch(quarantine_bad_lines(batch), quarantine_out, batch_id)
        clean = standardize_names(drop_quarantined(batch).drop("loaded_at"))
        write_batch(join_player_totals(clean, totals).select(*PROCESSED_COLUMNS), out, batch_id)
        batch.unpersist()

    return (typed.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
