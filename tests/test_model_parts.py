"""Ranking, splits, folds, metrics, scaling, labels and feature alignment."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from touchline.operators.ranking import global_position, split_exact, stratified_folds
from touchline.operators.scaling import apply_scaling, scaling_stats, select_features, stats_to_dict
from touchline.plans import model
from touchline.plans.model import align_features, classification_metrics, label_outcome


def test_global_position_is_exact_and_partition_free(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id").alias("v"))
    for parts in (1, 7):
        got = global_position(df.repartition(parts), ["k", "v"], num_partitions=5).collect()
        assert sorted(r["row_pos"] for r in got) == list(range(1, 1001))
        assert all(r["row_pos"] == r["k"] + 1 for r in got)


def test_split_sizes_and_stability(spark):
    df = spark.range(0, 11).select(F.lit(1).cast("bigint").alias("file_id"), F.col("id").cast("int").alias("line_no"))
    a = {(r.file_id, r.line_no): r.split for r in split_exact(df, ["file_id", "line_no"]).collect()}
    b = {(r.file_id, r.line_no): r.split for r in split_exact(df.repartition(3), ["file_id", "line_no"]).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == 3


def test_stratified_folds_balanced(spark):
    df = spark.range(0, 203).select(F.lit(1).cast("bigint").alias("file_id"), F.col("id").cast("int").alias("line_no"),
                                    (F.col("id") % 3 == 0).cast("int").alias("Target"))
    got = stratified_folds(df, ["file_id", "line_no"]).groupBy("Target", "fold").count().collect()
    for t in (0, 1):
        sizes = [r["count"] for r in got if r["Target"] == t]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_metrics_example_and_zero_denominators(spark):
    pairs = [(1, 1)] * 2 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 3
    m = classification_metrics(spark.createDataFrame(pairs, "prediction int, Target int")).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (2, 1, 2, 3)
    assert m.accuracy == pytest.approx(5 / 8) and m.precision == pytest.approx(2 / 3)
    assert m.recall == pytest.approx(1 / 2) and m.f1 == pytest.approx(4 / 7)
    z = classification_metrics(spark.createDataFrame([(0, 1), (0, 0)], "prediction int, Target int")).first()
    assert z.precision == 0.0 and z.f1 == 0.0


def test_label_threshold(spark):
    df = spark.createDataFrame([(1, 1, 0.5), (1, 2, 0.7)], "file_id bigint, line_no int, prob double")
    got = {r.line_no: r for r in label_outcome(df).collect()}
    assert got[1].predicted_winner == "Away Team" and got[2].predicted_winner == "Home Team"
    assert got[2].away_win_probability == pytest.approx(0.3)


def test_population_scaling_and_constants(spark):
    df = spark.createDataFrame([(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "a double, c double")
    stats = stats_to_dict(scaling_stats(df, ["a", "c"]))
    got = apply_scaling(df, stats).collect()
    assert [round(r.a, 6) for r in got] == [-1.224745, 0.0, 1.224745]
    assert [r.c for r in got] == [0.0, 0.0, 0.0]
    assert not any(math.isnan(r.a) for r in got)


def test_select_features_by_name():
    cols = ["file_id", "FTHG", "HomeTeamForm_3", "Formation", "form", "H2H_Matches", "Season", "ScoringRateX"]
    assert select_features(cols) == ["HomeTeamForm_3", "Formation", "H2H_Matches", "Season", "ScoringRateX"]


def test_align_names_every_missing_feature(spark):
    df = spark.createDataFrame([(1, 1, 0.5)], "file_id bigint, line_no int, A double")
    with pytest.raises(ValueError, match="B, C"):
        align_features(df, ["A", "B", "C"])
    assert align_features(df, ["A"]).columns == ["file_id", "line_no", "A"]


def test_fitting_twice_gives_the_same_probabilities(spark):
    rows = spark.range(400).selectExpr("id file_id", "cast(id % 7 as int) line_no", "cast(hash(id) % 100 as double) x",
                                       "cast(hash(id, 1) % 100 as double) y", "if(hash(id) % 100 + id % 5 > 0, 1, 0) Target")
    params = {**model.GBT_PARAMS, "maxIter": 4, "maxDepth": 3}
    runs = []
    for parts in (3, 5):
        fitted = model.fit_classifier(rows.repartition(parts), ["x", "y"], params)
        runs.append({r.file_id: r.prob for r in model.score(fitted, rows).collect()})
    assert runs[0] == runs[1]


def test_cross_validation_scores_every_fold(spark):
    rows = spark.range(300).selectExpr("id file_id", "1 line_no", "cast(id % 2 as double) x", "cast(id % 2 as int) Target",
                                       "cast(id div 2 % 3 as int) fold")
    scores = model.cross_validate(rows, ["x"], {**model.GBT_PARAMS, "maxIter": 2, "maxDepth": 2}, k=3)
    assert [tuple(r) for r in scores.orderBy("fold").collect()] == [(f, 100, 1.0) for f in range(3)]
    summary = model.cv_summary(scores).first()
    assert (summary.cv_mean, summary.cv_spread) == (1.0, 0.0)
