"""Compare a Spark DataFrame with DuckDB SQL over the same feed tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

FEEDS = ("match_lines", "player_lines", "fixture_lines", "season_files")


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Equal as multisets of rows, floats within ``tol`` (relative)."""
    columns = list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(expected.columns) == columns, f"columns {columns} vs {list(expected.columns)}"
    a = sorted(_rows(got, columns), key=_key)
    b = sorted(_rows(expected, columns), key=_key)
    assert len(a) == len(b), f"row count {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {x} vs {y} in {ra}"
                else:
                    assert abs(x - y) <= tol * max(1.0, abs(x), abs(y)), f"{c}: {x} vs {y} in {ra}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r} in {ra}"


def rows_moved(df, column: str) -> int:
    """Rows with ``column`` that shuffles write while ``df`` is computed as first planned."""
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)

    def walk(node) -> int:
        below = sum(walk(node.children().apply(i)) for i in range(node.children().size()))
        if node.getClass().getSimpleName() == "ShuffleExchangeExec" and f"{column}#" in node.output().mkString(" "):
            return below + node.metrics().apply("shuffleRecordsWritten").value()
        return below

    return walk(df._jdf.queryExecution().executedPlan())
