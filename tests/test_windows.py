"""Skew-safe rolling means equal a plain per-club window."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from tests.compare import rows_moved
from touchline.operators.ema import add_ema
from touchline.operators.summaries import head_to_head_before
from touchline.operators.windows import add_rolling_means
from touchline.plans.features import add_rolling


def _history(spark, n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot club holds about half the rows; some clubs and dates are null.
        team = "Hot" if rng.random() < 0.5 else rng.choice(["A", "B", "C", None])
        day = None if rng.random() < 0.3 else f"2020-01-{rng.randint(1, 28):02d}"
        x = None if rng.random() < 0.1 else rng.randint(0, 4)
        rows.append((700 * rng.randint(1, 3), i, day, team, x))
    return spark.createDataFrame(rows, "file_id bigint, line_no int, Date string, team string, x int") \
        .selectExpr("file_id", "line_no", "CAST(Date AS DATE) AS Date", "team", "x")


def _brute(pdf: pd.DataFrame, n: int) -> dict:
    out = {}
    pdf = pdf.assign(_dn=pdf["Date"].isna()).sort_values(["team", "_dn", "Date", "file_id", "line_no"],
                                                           na_position="last")
    for team, g in pdf.groupby("team", dropna=False):
        xs = list(g["x"])
        for i, key in enumerate(zip(g["file_id"], g["line_no"])):
            frame = xs[max(0, i - n + 1): i + 1]
            ok = team is not None and not pd.isna(team) and len(frame) == n and all(not pd.isna(v) for v in frame)
            out[key] = sum(frame) / n if ok else None
    return out


@pytest.mark.parametrize("bucket_rows", [10, 37, 500_000])
def test_rolling_matches_plain_window(spark, bucket_rows):
    df = _history(spark)
    got = add_rolling_means(df, "team", [("m3", "x", 3), ("m10", "x", 10)], bucket_rows).toPandas()
    assert len(got) == df.count()
    pdf = df.toPandas()
    for name, n in (("m3", 3), ("m10", 10)):
        want = _brute(pdf, n)
        for r in got.itertuples():
            w, g = want[(r.file_id, r.line_no)], getattr(r, name)
            if w is None:
                assert pd.isna(g)
            else:
                assert g == pytest.approx(w)


@pytest.mark.parametrize("bucket_rows", [11, 37, 500_000])
def test_rolling_over_earlier_days(spark, bucket_rows):
    df = _history(spark)
    got = add_rolling_means(df, "team", [("m3", "x", 3), ("m10", "x", 10)], bucket_rows, earlier_days=True).toPandas()
    rows = df.collect()
    assert len(got) == len(rows)
    want = {}
    for r in rows:
        before = sorted((o.Date, o.file_id, o.line_no, o.x) for o in rows
                        if o.team == r.team and None not in (r.team, r.Date, o.Date) and o.Date < r.Date)
        for n in (3, 10):
            xs = [x for *_, x in before[-n:]]
            want[r.file_id, r.line_no, n] = sum(xs) / n if len(xs) == n and None not in xs else None
    for r in got.itertuples():
        for n, value in ((3, r.m3), (10, r.m10)):
            w = want[r.file_id, r.line_no, n]
            assert pd.isna(value) if w is None else value == pytest.approx(w)


def test_features_before_each_match_move_it_once_a_key(spark):
    df = _history(spark).selectExpr("file_id", "line_no", "Date", "team AS HomeTeam", "string(line_no % 3) AS AwayTeam",
                                    "x AS FTHG", "1 AS FTAG", "0 AS HomeTeamWin", "1 AS AwayTeamWin", "0 AS Draw")
    assert rows_moved(head_to_head_before(df), "FTHG") == df.count()
    assert rows_moved(add_rolling(df, earlier_days=True), "FTHG") == 2 * df.count()


def test_rolling_moves_rows_once(spark):
    df = _history(spark)
    assert rows_moved(add_rolling_means(df, "team", [("m3", "x", 3)]), "x") == df.count()


@pytest.mark.parametrize("bucket_rows", [5, 500_000])
def test_ema_matches_recurrence(spark, bucket_rows):
    df = _history(spark, n=200).fillna(0, subset=["x"])
    got = add_ema(df, "team", "x", "ema", (3, 10), bucket_rows).toPandas()
    pdf = df.toPandas()
    pdf = pdf.assign(_dn=pdf["Date"].isna()).sort_values(["team", "_dn", "Date", "file_id", "line_no"],
                                                           na_position="last")
    want = {}
    for team, g in pdf.groupby("team", dropna=False):
        for s in (3, 10):
            r = 1 - 2 / (s + 1)
            num = den = 0.0
            for key, x in zip(zip(g["file_id"], g["line_no"]), g["x"]):
                num, den = x + r * num, 1 + r * den
                want[(key, s)] = None if team is None or pd.isna(team) else num / den
    for row in got.itertuples():
        for s in (3, 10):
            w, g = want[((row.file_id, row.line_no), s)], getattr(row, f"ema_{s}")
            if w is None:
                assert pd.isna(g)
            else:
                assert g == pytest.approx(w, rel=1e-12)


def test_ema_moves_rows_once(spark):
    df = _history(spark).fillna(0, subset=["x"])
    assert rows_moved(add_ema(df, "team", "x", "ema"), "x") == df.count()


def test_ema_goes_on_from_batch_to_batch(spark):
    df = _history(spark).fillna(0, subset=["x"]).where("team is not null")
    whole = {tuple(r[:2]): r.ema_10 for r in add_ema(df, "team", "x", "ema").collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        parts = {tuple(r[:2]): r.ema_10 for r in add_ema(df, "team", "x", "ema").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert parts == pytest.approx(whole, rel=1e-12)
