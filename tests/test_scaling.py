"""Scaling statistics from stored yearly moments."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from touchline.operators.scaling import MODEL_FEATURES, moments, settling_stats
from touchline.plans.features import store_yearly_moments, yearly_scaling_stats
from touchline.session import run_dir


def _matches(spark, values: dict):
    """Feature rows of one value each; a year of None leaves the date empty."""
    rows = [(year and datetime.date(year, 5, 1), float(v)) for year, all_ in values.items() for v in all_]
    return spark.createDataFrame(rows, "Date date, x double").select("Date", *[F.col("x").alias(c) for c in MODEL_FEATURES])


def test_a_year_is_added_without_the_rows_of_earlier_ones(spark):
    path = run_dir(spark, "moments-test")
    store_yearly_moments(_matches(spark, {2020: [5, 5], 2022: [1]}), path)
    store_yearly_moments(_matches(spark, {2021: [7, 1, 4], None: [1000]}), path)
    store_yearly_moments(_matches(spark, {2022: [3, 9]}), path)  # replaces the year
    got = [tuple(r) for r in yearly_scaling_stats(spark, path).where("position = 1").orderBy(F.col("year").asc_nulls_last())
           .select("year", "n_rows", "mean", "std", "min", "max").collect()]
    assert got[0] == (2020, 2, 5.0, 0.0, 5.0, 5.0)
    assert got[1] == pytest.approx((2021, 5, 4.4, 3.84 ** 0.5, 1.0, 7.0))
    assert got[2] == pytest.approx((2022, 7, 34 / 7, (206 / 7 - (34 / 7) ** 2) ** 0.5, 1.0, 9.0))
    assert got[3][:3] == (None, 8, pytest.approx(1034 / 8)) and got[3][5] == 1000.0


def test_no_rows_have_no_statistics(spark):
    nothing = spark.createDataFrame([], "year int, x double")
    assert settling_stats(moments(nothing, ["x"], "year"), "year").isEmpty()
