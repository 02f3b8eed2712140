"""Rolling means over a club's history at one venue, safe under key skew.

A plain ``Window.partitionBy(team)`` sends all of one club's rows to a single
task, and one club may hold a tenth of all rows. The history of a club with more
than ``bucket_rows`` rows (ordered by Date with nulls last, then file_id, line_no)
is therefore cut into buckets of whole days:

1. count the club's rows per day; its undated lines, which may be many, are split
   further by runs of files;
2. a running sum over those counts gives each day's first position and with it the
   day's bucket;
3. days that frames of a later bucket reach are copied there as context;
4. the rolling frames run per (club, bucket), and the context copies are dropped.

All other clubs have one bucket, so rows move once. The result equals a single
window per club, but no task holds much more than ``bucket_rows`` rows of a club (or
a few of its days, if larger).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

DEFAULT_BUCKET_ROWS = 500_000

# Consecutive file ids whose undated lines of one club are ranked together.
UNDATED_FILES = 1000

# Helper keys of a club's day; see _helper_keys.
DAY = ["_tk", "_tn", "_dn", "_dk", "_fk"]


def _helper_keys(df: DataFrame, team: str, date: str) -> DataFrame:
    return df.withColumns({
        "_tn": F.col(team).isNull(),
        "_tk": F.coalesce(F.col(team), F.lit("")),
        "_dn": F.col(date).isNull(),
        "_dk": F.coalesce(F.col(date), F.lit("1970-01-01").cast("date")),
        "_fk": F.when(F.col(date).isNull(), F.coalesce(F.floor(F.col("file_id") / UNDATED_FILES), F.lit(-1))).otherwise(0),
    })


def _day_buckets(df: DataFrame, team: str, bucket_rows: int, reach: int) -> DataFrame:
    """Per day of each club with more than ``bucket_rows`` rows: ``_own``, the bucket of
    the day's rows, and ``_in``, all buckets whose frames may reach them.

    Such clubs are few, at most one per ``bucket_rows`` rows of ``df``.
    """
    k = _helper_keys(df.select(team, "Date", "file_id"), team, "Date")
    large = k.groupBy("_tk", "_tn").count().where(F.col("count") > bucket_rows).drop("count")
    days = k.join(F.broadcast(large), ["_tk", "_tn"], "left_semi").groupBy(*DAY).agg(F.count(F.lit(1)).alias("_n"))
    so_far = Window.partitionBy("_tk", "_tn").orderBy("_dn", "_dk", "_fk").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_end")
    own, after, last = (F.floor(at / bucket_rows) for at in (end - F.col("_n"), end, end + (reach - 1)))
    return days.withColumn("_end", F.sum("_n").over(so_far)).select(
        *DAY, own.alias("_own"), F.array_union(F.array(own), F.sequence(after, last)).alias("_in"))


def deal_histories(df: DataFrame, team: str, bucket_rows: int, reach: int,
                   days_from: DataFrame | None = None) -> tuple[DataFrame, WindowSpec]:
    """Move each row to its club's bucket, once, and return the window over a bucket in order
    of history. Rows with ``_ctx`` are copies that the ``reach`` rows after them need.

    Also adds ``_fk`` and ``_b``. ``days_from`` as in :func:`add_rolling_means`.
    """
    # The days of few clubs: small enough to broadcast, so that df moves only once.
    days = _day_buckets(df if days_from is None else days_from, team, bucket_rows, reach)
    k = _helper_keys(df, team, "Date").join(F.broadcast(days), DAY, "left")
    k = (k.withColumn("_b", F.explode(F.coalesce("_in", F.array(F.lit(0).cast("bigint")))))
         .withColumn("_ctx", F.col("_b") != F.coalesce("_own", F.lit(0)))
         .select(*df.columns, "_fk", "_b", "_ctx")
         .repartition(team, "_b"))  # before the windows add columns
    return k, Window.partitionBy(team, "_b").orderBy(F.col("Date").asc_nulls_last(), "_fk", "file_id", "line_no")


def add_rolling_means(df: DataFrame, team: str, specs, bucket_rows: int = DEFAULT_BUCKET_ROWS,
                      days_from: DataFrame | None = None, earlier_days: bool = False) -> DataFrame:
    """Add full-frame rolling means per club.

    ``specs`` is a list of ``(output, source, n)``: ``output`` is the mean of
    ``source`` over the row and the ``n - 1`` rows before it in the club's
    history, null unless all ``n`` rows exist and are non-null, and null when
    the club is null. ``days_from`` may name a cheaper frame with the same clubs, dates
    and file_ids to count the days of large clubs in. With ``earlier_days`` the mean is
    that of the ``n`` latest rows dated before the row's day, null for undated rows.
    """
    specs = list(specs)
    reach = max(n for _, _, n in specs) - (not earlier_days)
    if bucket_rows <= reach:
        raise ValueError(f"bucket_rows must exceed {reach}")
    k, w = deal_histories(df, team, bucket_rows, reach, days_from)
    out = {}
    for name, src, n in specs:
        frame = w.rowsBetween(-(n - 1), 0)
        out[name] = F.when(F.col(team).isNotNull() & (F.count(src).over(frame) == n),
                           F.avg(F.col(src).cast("double")).over(frame))
    k = k.withColumns(out)
    if earlier_days:
        # The means on the row before a day's first one hold for the whole day.
        new_day = ~F.col("Date").eqNullSafe(F.lag("Date").over(w))
        k = k.withColumn("_before", F.when(new_day, F.struct(*[F.lag(name).over(w).alias(name) for name in out])))
        latest = F.last("_before", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        k = k.withColumn("_before", latest).withColumns(
            {name: F.when(F.col("Date").isNotNull(), F.col("_before")[name]) for name in out}).drop("_before")
    return k.filter(~F.col("_ctx")).drop("_fk", "_b", "_ctx")
