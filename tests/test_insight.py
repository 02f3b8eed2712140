"""Drift, importance and market comparison against plain computations."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.plans import insight
from touchline.plans.model import GBT_PARAMS, fit_classifier

KEYED = ["id file_id", "cast(id % 3 as int) line_no"]


def test_gap_is_the_largest_difference_of_running_shares(spark):
    rng = np.random.default_rng(2)
    a = [(float(x), 1.0, float(i)) for i, x in enumerate(rng.integers(0, 40, 300))]
    b = [(float(x), 1.0, float(i + 1000)) for i, x in enumerate(rng.integers(5, 60, 70))]
    past, coming = (spark.createDataFrame(rows, "x double, same double, apart double") for rows in (a, b))
    got = {r.feature: r for r in insight.feature_drift(past, coming, past.columns).collect()}
    x, y = np.array(a)[:, 0], np.array(b)[:, 0]
    want = max(abs((x <= v).mean() - (y <= v).mean()) for v in range(60))
    assert got["x"].max_gap == pytest.approx(want) and (got["x"].n_history, got["x"].n_fixtures) == (300, 70)
    assert got["x"].fixture_mean == pytest.approx(y.mean())
    assert (got["same"].max_gap, got["apart"].max_gap) == (0, 1)
    back = {r.feature: r.max_gap for r in insight.feature_drift(coming, past, past.columns).collect()}
    assert back["x"] == pytest.approx(want)
    alone = insight.feature_drift(past, coming.where("false"), past.columns).collect()
    assert [(r.n_fixtures, r.fixture_mean, r.max_gap) for r in alone] == [(0, None, None)] * 3


def test_importance_of_used_unused_and_constant_features(spark):
    rows = spark.range(600).selectExpr(*KEYED, "cast(hash(id) % 9 as double) used", "cast(hash(id, 1) % 9 as double) idle",
                                       "2.0 same", "if(hash(id) % 9 > 0, 1, 0) Target")
    names = ["used", "idle", "same"]
    model = fit_classifier(rows, names, {**GBT_PARAMS, "maxIter": 5, "maxDepth": 2, "stepSize": 0.5, "featureRate": 1.0})
    mixed = insight.scrambled(rows, names).toPandas()
    assert sorted(v[0] for v in mixed["other"]) == sorted(v[0] for v in mixed["x"]) and len(mixed) == 600
    runs = [[tuple(r) for r in insight.feature_importance(model, rows.repartition(n)).orderBy("position").collect()] for n in (2, 5)]
    assert runs[0] == runs[1]
    assert [r[1] for r in runs[0]] == names and len({r[2] for r in runs[0]}) == 1
    assert runs[0][0][4] > 0.2 and runs[0][1][4] == runs[0][2][4] == 0


def test_brier_scores_by_hand(spark):
    day = datetime.date(2024, 5, 1)
    rows = [(day, 1, 0.5, 2.0, 4.0, 4.0), (day, 0, 0.0, 2.0, 4.0, 4.0), (day, 1, 0.9, 0.5, 4.0, 4.0), (day, 1, 0.9, None, 4.0, 4.0)]
    df = spark.createDataFrame(rows, "Date date, Target int, prob double, B365H double, B365D double, B365A double")
    r = insight.brier_by_year(df, 0.8).collect()
    assert [tuple(x) for x in r] == [(2024, 2, 1, 0.125, 0.25, pytest.approx((0.04 + 0.64) / 2))]
