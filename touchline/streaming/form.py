"""Keep rolling venue form current while match lines arrive out of date order.

Each micro-batch appends its cleaned lines to a line table, then recomputes
the venue form of every club bucket the batch touched and replaces exactly
those buckets of the form table (dynamic partition overwrite). A late line
thus updates the later matches of its club; replaying a batch rewrites the
same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.clean import drop_quarantined, standardize_names
from touchline.operators.summaries import outcome_flags
from touchline.plans.features import rolling_specs
from touchline.streaming.common import only_new, write_batch
from touchline.streaming.ingest import typed_lines_stream

KEY = ["file_id", "line_no"]
CLUB_BUCKETS = 16


def club_bucket(team: str, buckets: int = CLUB_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(team)), F.lit(buckets)).cast("int")


def venue_form(lines: DataFrame, side: str) -> DataFrame:
    """Key, club bucket and the three form columns of one venue."""
    from touchline.operators.windows import add_rolling_means
    team, specs = rolling_specs(side, ("Form",))
    rolled = add_rolling_means(outcome_flags(lines), team, specs)
    return rolled.select(*KEY, club_bucket(team).alias("club_bucket"), *[s[0] for s in specs])


def rolling_form_stream(lines: DataFrame, season_files: DataFrame, line_table: str, form_out: str,
                        checkpoint: str):
    """Start a query maintaining ``form_out``/Home and ``form_out``/Away."""
    typed = typed_lines_stream(lines, season_files)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = standardize_names(drop_quarantined(only_new(batch, batch_id, [line_table])).drop("loaded_at")) \
            .select(*KEY, "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG").cache()
        if fresh.isEmpty():
            fresh.unpersist()
            return
        write_batch(fresh, line_table, batch_id)
        everything = spark.read.parquet(line_table).drop("batch")
        for side in ("Home", "Away"):
            team = f"{side}Team"
            touched = fresh.select(club_bucket(team).alias("club_bucket")).distinct()
            rows = everything.withColumn("club_bucket", club_bucket(team)) \
                .join(touched, "club_bucket", "left_semi").drop("club_bucket")
            (venue_form(rows, side).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("club_bucket").parquet(f"{form_out}/{side}"))
        fresh.unpersist()

    return (typed.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_form(spark, form_out: str) -> DataFrame:
    """The current form table: key and the six form columns."""
    home = spark.read.parquet(f"{form_out}/Home").drop("club_bucket")
    away = spark.read.parquet(f"{form_out}/Away").drop("club_bucket")
    cols = [f"{s}TeamForm_{n}" for n in (3, 5, 10) for s in ("Home", "Away")]
    return home.join(away, KEY).select(*KEY, *cols)
