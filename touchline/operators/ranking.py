"""Exact global positions, reproducible splits and stratified folds.

Splits and folds count rows by the first bits of a hash; only keys are read.

A bare ``row_number()`` over the whole table runs in one task. Here rows are
range-partitioned on the order key and sorted within partitions; each row's
rank inside its partition plus the row count of all earlier partitions (a
table with one row per partition) is its global position. The ranged rows are
checkpointed to the shared folder first, so the counts and the positions are
taken from the same materialised partitions even if executors are lost.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bits of a hash that one count tells apart.
COUNTED_BITS = 16
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_position(df: DataFrame, order: list, pos_col: str = "row_pos",
                    total_col: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``pos_col``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (unique per row). Optionally adds
    ``total_col``, the row count.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
                            F.sum("_cnt").over(Window.partitionBy()).alias("_total"))
    # One row per partition: a proven bound, safe to broadcast.
    out = ranged.join(F.broadcast(offsets), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _LOCAL_BITS)
    out = out.withColumn(pos_col, (F.col("_off") + local + 1).cast("bigint"))
    if total_col:
        out = out.withColumn(total_col, F.col("_total").cast("bigint"))
    return out.drop("_part", "_mid", "_off", "_total")


def seeded_hash(seed: int, *cols) -> F.Column:
    """A 64-bit pseudo-random value that depends only on the seed and ``cols``."""
    return F.xxhash64(F.lit(seed), *cols)


def hash_cuts(rows: DataFrame, ranks: dict[object, list[int]]) -> dict[object, list[int]]:
    """For each label, the values of ``h`` up to which exactly so many rows lie.

    ``rows`` has label and h, a 64-bit hash. Rows are counted by the first bits of h,
    and only the parts in which a cut lies are counted again by further bits; nothing
    is sorted. Rows of equal h stay together.
    """
    cuts = {(label, rank): -(1 << 63) for label, wanted in ranks.items() for rank in wanted}
    # (label, rank) -> first bits of its cut, and rows of that part up to the cut.
    open_cuts = {key: (None, key[1]) for key in cuts if key[1] > 0}
    bits = 0
    while open_cuts:
        bits += COUNTED_BITS
        part = F.shiftright("h", 64 - bits)
        near = rows
        if bits > COUNTED_BITS:
            near = rows.where(reduce(or_, [(F.col("label") == label) & (F.shiftright("h", 64 - bits + COUNTED_BITS) == first)
                                           for (label, _), (first, _) in open_cuts.items()]))
        # At most 2**COUNTED_BITS rows for each open cut.
        counts = near.groupBy("label", part.alias("part")).count().orderBy("part").collect()
        for (label, rank), (first, left) in list(open_cuts.items()):
            for r in counts:
                if r["label"] != label or first not in (None, r["part"] >> COUNTED_BITS):
                    continue
                if left <= r["count"]:
                    break
                left -= r["count"]
            if left == r["count"] or bits == 64:
                cuts[label, rank] = (r["part"] + 1 << 64 - bits) - 1
                del open_cuts[label, rank]
            else:
                open_cuts[label, rank] = r["part"], left
    return {label: [cuts[label, rank] for rank in wanted] for label, wanted in ranks.items()}


def split_exact(df: DataFrame, key: list[str], seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction * N) rows 'test', chosen by a
    seeded hash of the key; the rest 'train'. Only the key is read to find the cut,
    and no row moves. Keys must differ."""
    h = seeded_hash(seed, *key)
    rows = df.select(F.lit(0).alias("label"), h.alias("h"))
    cut = hash_cuts(rows, {0: [math.ceil(Decimal(str(test_fraction)) * rows.count())]})[0][0]
    return df.withColumn("split", F.when(h <= F.lit(cut), F.lit("test")).otherwise(F.lit("train")))


def split_latest(df: DataFrame, order: list, test_fraction: float = 0.2) -> DataFrame:
    """Add ``split``: the ceil(test_fraction * N) latest rows in ``order`` are
    'test', the rest 'train' (a chronological hold-out)."""
    pos = global_position(df, order, "_p", "_n")
    n_test = F.ceil(F.col("_n") * F.lit(test_fraction))
    return (pos.withColumn("split", F.when(F.col("_p") > F.col("_n") - n_test, F.lit("test"))
                           .otherwise(F.lit("train")))
            .drop("_p", "_n"))


def stratified_folds(df: DataFrame, key: list[str], label: str = "Target", k: int = 5,
                     seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: a seeded hash of the key cuts the rows of each label
    value into k parts whose sizes differ by at most one. Keys must differ; labels are
    few and not null."""
    h = seeded_hash(seed + 1, *key)
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    cuts = hash_cuts(df.select(F.col(label).alias("label"), h.alias("h")),
                     {value: [i * n // k for i in range(1, k)] for value, n in sizes.items()})
    fold = F.lit(0)
    for value, at in cuts.items():
        above = sum(((h > F.lit(cut)).cast("int") for cut in at), F.lit(0))
        fold = F.when(F.col(label) == value, above).otherwise(fold)
    return df.withColumn("fold", fold.cast("int"))
