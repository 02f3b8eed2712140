"""Published outputs are replaced as a whole, and a saved model forecasts the schedule."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from touchline import jobs
from touchline.session import run_dir

KEY = ["file_id", "line_no"]


def test_published_outputs(spark, tiny_dir):
    out = run_dir(spark, "publish-test")
    listed = {r.name: r for r in jobs.publish_outputs(spark, tiny_dir, out).collect()}
    assert listed["processed_historical_data"].n_rows == listed["engineered_features"].n_rows > 0
    assert listed["scaling_stats"].n_rows == 31
    skipped = spark.read.parquet(f"{out}/skipped_files")
    assert skipped.count() == jobs.validate_sources(spark, tiny_dir).where("status <> 'ok'").count()


def test_saved_model_forecasts_the_schedule(spark, tiny_dir):
    spark.conf.set("spark.touchline.gbt.maxIter", "2")
    try:
        feeds, processed, model_dir, out = jobs._trained(spark, tiny_dir, "forecast-test")
    finally:
        spark.conf.unset("spark.touchline.gbt.maxIter")
    got = {(r.file_id, r.line_no): r for r in jobs.forecast_schedule(spark, tiny_dir, model_dir).collect()}
    every = {(r.file_id, r.line_no): r for r in jobs._predict(feeds, processed, model_dir, out).collect()}
    dated = jobs.latest_fixture_schedule(spark, tiny_dir).where("Date is not null").select(*KEY).collect()
    assert set(got) == {(r.file_id, r.line_no) for r in dated}
    assert all(r.home_win_probability == pytest.approx(every[k].home_win_probability, abs=1e-12)
               for k, r in got.items())
    with pytest.raises(PySparkException):
        jobs.forecast_schedule(spark, tiny_dir, f"{model_dir}-absent")
