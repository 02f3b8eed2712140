"""Parsing of delivered text cells."""

from __future__ import annotations

import datetime as dt

from touchline.functions.text import (
    attendance_from_text,
    count_from_text,
    date_from_text,
    decimal_from_text,
    is_bad_date_text,
    is_bad_goal_text,
)


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_counts(spark):
    values = ["2", " 2", "2.0", "2 ", "NA", "NaN", "", None, "-1", "1e3", "2.5", "+3", "007", ".0"]
    assert _one_column(spark, values, count_from_text) == [2, 2, 2, 2, None, None, None, None, None, None,
                                                           None, None, 7, None]


def test_decimals(spark):
    values = ["2.50", "3", ".5", "5.", "NaN", "", None, "1e3", "-1.5", "1.2.3", " 1.75"]
    assert _one_column(spark, values, decimal_from_text) == [2.5, 3.0, 0.5, 5.0, None, None, None, None,
                                                             None, None, 1.75]


def test_attendance(spark):
    values = ["23,456", "1,234,567", "512", "12,34", "", None, "1,2345", "512\n"]
    assert _one_column(spark, values, attendance_from_text) == [23456, 1234567, 512, None, None, None, None, None]


def test_dates(spark):
    values = ["09/08/2014", "09/08/14", "2014-08-09", "31/02/2019", "TBC", "", None, "9/8/14", "2014-8-9"]
    d = dt.date(2014, 8, 9)
    assert _one_column(spark, values, date_from_text) == [d, d, d, None, None, None, None, None, None]


def test_bad_text_flags(spark):
    dates = ["09/08/14", "TBC", "", None, "31/02/2019"]
    assert _one_column(spark, dates, is_bad_date_text) == [False, True, False, False, True]
    goals = ["2", " 2.0", "NA", "N/A", "NaN", "nan", "null", "", None, "two", "2.5", "2\n"]
    assert _one_column(spark, goals, is_bad_goal_text) == [False, False, False, False, False, False, False,
                                                           False, False, True, True, True]
