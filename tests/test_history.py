"""Lookups in past matches read all of them but move only what answers can rest on."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_same_rows
from touchline.operators.scaling import MODEL_FEATURES
from touchline.operators.summaries import outcome_flags
from touchline.plans import features as feat


def _matches(spark, n=1500, seed=3):
    rng = random.Random(seed)
    clubs = ["A", "B", "C", "D", None]
    rows = [(rng.randint(1, 9), i, None if rng.random() < 0.1 else f"{rng.randint(2019, 2021)}-{rng.choice(['01-01', '03-05', '12-31'])}",
             rng.choice(clubs), rng.choice(clubs), rng.choice([None, 0, 1, 2, 3]), rng.randint(0, 3)) for i in range(n)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, Date string, HomeTeam string, AwayTeam string, "
                                       "FTHG int, FTAG int").selectExpr("* except (Date)", "date(Date) AS Date")


@pytest.mark.parametrize("first", ["2020-01-01", "2020-03-06"])
def test_states_since_a_date_answer_later_ones(spark, first):
    matches = _matches(spark).cache()
    days = spark.sql(f"SELECT date('{first}') AS Date UNION SELECT date('2021-03-05') UNION SELECT date('2031-06-01')").where(f"Date >= '{first}'")
    clubs = [spark.createDataFrame([("A",), ("B",), ("X",), (None,)], f"{side}Team string") for side in ("Home", "Away")]
    asked = days.crossJoin(clubs[0]).crossJoin(clubs[1])
    found = [feat.attach_history(asked, feat.history_states(matches, since=since)).select("Date", "HomeTeam", "AwayTeam", *MODEL_FEATURES)
             for since in (feat.first_date(asked), None)]
    assert_same_rows(found[0], found[1].toPandas())
