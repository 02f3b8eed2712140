"""Approximate profiles stay within their error bounds of exact answers."""

from __future__ import annotations

import math

import numpy as np

from tests.compare import duck_frame
from touchline import jobs
from touchline.oracle import BASE


def _rank_ok(values: np.ndarray, v: float, q: float, slack: float) -> bool:
    """v occupies some rank within slack * n of ceil(q n) (ties allow any of their ranks)."""
    values = np.sort(values)
    n = len(values)
    lo = np.searchsorted(values, v, side="left") + 1
    hi = np.searchsorted(values, v, side="right")
    target = math.ceil(q * n)
    return lo <= target + slack * n and hi >= target - slack * n


def test_distinct_pairs_within_five_percent(spark, tiny_dir):
    exact = duck_frame(tiny_dir, BASE + """
        SELECT Season, count(*) AS n, count(DISTINCT CASE WHEN HomeTeam IS NOT NULL AND AwayTeam IS NOT NULL
                                          THEN HomeTeam || chr(1) || AwayTeam END) AS p
        FROM flagged WHERE Season IS NOT NULL GROUP BY Season""")
    want = {int(r.Season): (int(r.n), int(r.p)) for r in exact.itertuples()}
    got = {r.Season: (r.n_lines, r.approx_pairs) for r in jobs.approx_distinct_pairs(spark, tiny_dir).collect()}
    assert set(got) == set(want)
    for s, (n, p) in want.items():
        assert got[s][0] == n
        assert abs(got[s][1] - p) <= 0.05 * p


def test_lateness_quantiles_within_one_percent(spark, tiny_dir):
    from touchline.oracle import FILE_STATUS, TYPED, _with
    raw = duck_frame(tiny_dir, _with(FILE_STATUS, TYPED) + """
        SELECT Div, epoch_us(loaded_at - CAST(Date AS TIMESTAMP)) / 3.6e9 AS h FROM typed WHERE Date IS NOT NULL""")
    for r in jobs.lateness_quantiles(spark, tiny_dir).collect():
        vals = raw[raw.Div.isna()].h.to_numpy() if r.Div is None else raw[raw.Div == r.Div].h.to_numpy()
        assert r.n_lines == len(vals)
        assert abs(r.max_hours - vals.max()) < 1e-6
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, 0.01)


def test_feature_deciles_within_one_percent(spark, tiny_dir):
    filled = jobs.fill_numeric(spark, tiny_dir).toPandas()
    for r in jobs.approx_feature_quantiles(spark, tiny_dir).collect():
        assert _rank_ok(filled[r.feature].to_numpy(dtype=float), r.value, r.q, 0.01), (r.feature, r.q)
