"""A hand-worked eight-match case for the whole-history features."""

from __future__ import annotations

import datetime as dt

import pytest

from touchline.operators.clean import standardize_names
from touchline.plans.features import unscaled_features

ROWS = [
    (1, "2021-08-14", "Manchester City", "Newcastle", 2, 0),
    (2, "2021-09-11", "Man City", "Tottenham", 1, 1),
    (3, "2021-10-02", "Newcastle", "Man City", 0, 3),
    (4, "2021-12-18", "Manchester City", "Newcastle United", 4, 1),
    (5, "2022-01-15", "Man City", "Tottenham Hotspur", None, None),
    (6, "2022-02-12", "Man City", "Newcastle", 0, 2),
    (7, "2022-03-05", "Tottenham", "Man City", 1, 0),
    (8, "2022-03-12", None, "Newcastle", 1, 1),
]
# match -> (HomeTeamWin, Draw, HomeTeamForm_3, AwayTeamForm_3, HomeTeamScoringRate_3, H2H_Matches,
#           H2H_HomeGoals_Std, H2H_DrawRate, SeasonHomeGoals, SeasonAwayGoals)
EXPECTED = {
    1: (1, 0, None, None, None, 3, 2.0, 0.0, 7 / 3, 0.0),
    2: (0, 1, None, None, None, 1, None, 0.5, 7 / 3, None),
    3: (0, 0, None, None, None, 1, None, 0.0, 0.0, 7 / 3),
    4: (1, 0, 2 / 3, None, 7 / 3, 3, 2.0, 0.0, 7 / 3, 0.0),
    5: (0, 0, 1 / 3, None, None, 1, None, 0.5, 0.0, 1.0),
    6: (0, 0, 1 / 3, 1 / 3, None, 3, 2.0, 0.0, 0.0, None),
    7: (1, 0, None, None, None, 1, None, 0.0, 1.0, 0.0),
    8: (0, 1, None, 1 / 3, None, None, None, None, None, None),
}
COLUMNS = ["HomeTeamWin", "Draw", "HomeTeamForm_3", "AwayTeamForm_3", "HomeTeamScoringRate_3", "H2H_Matches",
           "H2H_HomeGoals_Std", "H2H_DrawRate", "SeasonHomeGoals", "SeasonAwayGoals"]


@pytest.mark.parametrize("bucket_rows", [500_000, 10])
def test_golden_features(spark, bucket_rows):
    rows = [(1, m, dt.date.fromisoformat(d), h, a, hg, ag) for m, d, h, a, hg, ag in ROWS]
    df = spark.createDataFrame(rows, "file_id bigint, line_no int, Date date, HomeTeam string, "
                                     "AwayTeam string, FTHG int, FTAG int")
    got = {r["line_no"]: tuple(r[c] for c in COLUMNS)
           for r in unscaled_features(standardize_names(df), bucket_rows).collect()}
    assert set(got) == set(EXPECTED)
    for m, exp in EXPECTED.items():
        for c, g, e in zip(COLUMNS, got[m], exp):
            if e is None:
                assert g is None, (m, c, g)
            else:
                assert g == pytest.approx(e), (m, c, g, e)
