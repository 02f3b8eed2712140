"""Boosted trees: accuracy, equal results however rows lie, and continued fits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from touchline.operators.ranking import hash_cuts
from touchline.plans.model import GBT_PARAMS

PARAMS = {**GBT_PARAMS, "maxIter": 6, "maxDepth": 3, "stepSize": 0.3}


def one():
    """Every row belongs to model 0."""
    return F.array(F.lit(0))


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(1200).selectExpr(
        "id", "cast(hash(id) % 50 as double) a", "cast(hash(id, 1) % 50 as double) b", "1.5 c",
        "if((hash(id) % 50 > 0) = (hash(id, 1) % 50 > 0), 1, 0) Target").cache()


def listed(trees):
    return sorted(map(tuple, trees.collect()), key=lambda t: t[:3])


def test_hash_cuts_count_exactly(spark):
    values = [-5, 3, 1 << 40, (1 << 40) + 1, (1 << 40) + 2, (1 << 40) + 2, -(1 << 62), 9]
    rows = spark.createDataFrame([(label, v) for label in (0, 1) for v in values], "label int, h bigint")
    cuts = hash_cuts(rows, {0: [0, 1, 3, 6, 8], 1: [5]})
    assert [sum(v <= c for v in values) for c in cuts[0]] == [0, 1, 3, 6, 8]
    assert [sum(v <= c for v in values) for c in cuts[1]] == [5]
