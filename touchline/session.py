"""Session helpers: table loading and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Tables of the raw feed, one Parquet file or folder each under a data folder.
FEED_TABLES = ("match_lines", "player_lines", "fixture_lines", "season_files")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table from a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep intermediate tables, models and stream checkpoints below it, so
    they survive the loss of any executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/touchline/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage.

    Used before steps that read the same input many times (model fitting,
    scaling), so a lost executor recomputes from the written table rather than
    from the raw feeds.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
