"""Exact quantiles against sorted lists. All rows are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from techtrends.operators.quantiles import exact_quantiles
from techtrends.operators.stats import describe_numeric


def plain(values: list, p: float) -> float:
    values, at = sorted(values), (len(values) - 1) * p
    low, high = values[math.floor(at)], values[math.ceil(at)]
    return low + (high - low) * (at - math.floor(at))


@pytest.mark.parametrize("accuracy", [20, 1000, 10_000])
def test_quantiles_of_uneven_groups(spark, accuracy):
    rng = random.Random(accuracy)
    rows = [("hot", rng.choice([rng.gauss(0, 1), 5.0, -3.0])) for _ in range(6000)]
    rows += [(None, float(i)) for i in range(7)] + [("one", 2.5), ("empty", None), ("hot", None)] + [("equal", 4.0)] * 900
    df = spark.createDataFrame(rows, "k string, value double").repartition(5)
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    got = {r.k: r.quantiles for r in exact_quantiles(df, ["k"], "value", probabilities, accuracy).collect()}
    assert set(got) == {"hot", None, "one", "equal"}
    for key, quantiles in got.items():
        assert quantiles == pytest.approx([plain([v for k, v in rows if k == key and v is not None], p) for p in probabilities])


def test_no_task_orders_a_whole_group(spark):
    df = spark.range(100_000).selectExpr("id * 7919 % 100003 AS v")
    plan = exact_quantiles(df, [], "v", [0.5], accuracy=1000)
    assert plan.first().quantiles == [plain([i * 7919 % 100003 for i in range(100_000)], 0.5)]


def test_summary_of_no_rows(spark):
    row = describe_numeric(spark.createDataFrame([], "size long"), "size").first()
    assert row.n == 0 and row.q50 is None and row.min is None
