"""Exponentially weighted venue form over a club's whole history.

EMA_t = sum_k r^k x_{t-k} / sum_k r^k with r = 1 - 2 / (span + 1), over every
earlier row of the club at that venue. The numerator obeys y_t = x_t + r y_{t-1},
a recurrence no window aggregate expresses exactly.

Skew-safe and exact: rows are dealt into buckets as in :mod:`touchline.operators.windows`,
with all earlier rows whose weight a double can tell from zero as context. Each task
runs the recurrence over its sorted rows in Arrow batches, many clubs at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.windows import DEFAULT_BUCKET_ROWS, deal_histories

SPANS = (3, 5, 10)


def _ratio(span: float) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def _weighted_sums(x: np.ndarray, place: np.ndarray, r: float, before: float) -> np.ndarray:
    """y_t = x_t + r y_{t-1} in each history; ``place`` is a row's place in its history, from
    0, and ``before`` the value of y on the row before the first one."""
    y, step = x.copy(), 1
    # After each turn, y covers twice as many rows.
    while step < len(y) and r**step > 0:
        y[step:] += np.where(place[step:] >= step, y[:-step] * r**step, 0.0)
        step *= 2
    at = np.arange(len(y))
    return y + np.where(place > at, r ** (at + 1.0) * before, 0.0)


def _means(spans) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the last two columns, a row's value and its place in its history, by the means."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = dict.fromkeys(spans, 0.0)
        for batch in batches:
            if not batch.num_rows:
                continue
            *kept, x, place = batch.columns
            x, place = (c.to_numpy(zero_copy_only=False) for c in (x, place))
            for s in spans:
                r = _ratio(s)
                y = _weighted_sums(x, place, r, last[s])
                last[s] = y[-1]
                kept.append(pa.array(y * (1 - r) / (1 - r ** (place + 1.0))))
            yield pa.RecordBatch.from_arrays(kept, [*batch.schema.names[:-2], *[f"_ema{s}" for s in spans]])

    return run


def add_ema(df: DataFrame, team: str, source: str, prefix: str, spans=SPANS,
            bucket_rows: int = DEFAULT_BUCKET_ROWS, days_from: DataFrame | None = None) -> DataFrame:
    """Add ``{prefix}_{span}`` EMA columns of ``source``, which has no nulls, per club
    ``team`` (null when the club is null). ``days_from`` as in
    :func:`touchline.operators.windows.add_rolling_means`."""
    # Rows further back weigh exactly 0.
    reach = next(k for k in count(1) if _ratio(max(spans)) ** k == 0)
    dealt, history = deal_histories(df, team, bucket_rows, reach, days_from)
    dealt = dealt.select(*df.columns, "_ctx", F.col(source).cast("double").alias("_x"),
                         (F.row_number().over(history) - 1).alias("_place"))
    kept = dealt.drop("_x", "_place")
    schema = kept.schema
    for s in spans:
        schema = schema.add(f"_ema{s}", "double")
    found = dealt.mapInArrow(_means(spans), schema).where(~F.col("_ctx"))
    return found.select(*df.columns, *[F.when(F.col(team).isNotNull(), F.col(f"_ema{s}")).alias(f"{prefix}_{s}") for s in spans])


def add_ema_form(flagged: DataFrame, spans=SPANS, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Key plus HomeEmaForm_s (HomeTeamWin by HomeTeam) and AwayEmaForm_s
    (AwayTeamWin by AwayTeam)."""
    matches = flagged.select("file_id", "line_no", "Date", "HomeTeam", "AwayTeam", "HomeTeamWin", "AwayTeamWin")
    home = add_ema(matches, "HomeTeam", "HomeTeamWin", "HomeEmaForm", spans, bucket_rows)
    both = add_ema(home.drop("HomeTeam", "HomeTeamWin"), "AwayTeam", "AwayTeamWin", "AwayEmaForm", spans, bucket_rows, matches)
    return both.drop("Date", "AwayTeam", "AwayTeamWin")
