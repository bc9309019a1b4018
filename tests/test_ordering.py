"""Partitioned window operators must match native window functions regardless of partition boundaries."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead

from rxtally.operators.ordering import (
    with_lead,
    with_lag,
    with_running_min,
    with_running_sums,
)
from rxtally.operators.quantiles import exact_quantiles, build_histogram
from tests.comparison import assert_same_rows


def ordered_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture(params=[(0, 4), (1, 4), (5, 16), (400, 1), (400, 23)], ids=str)
def rows(request, spark, settings):
    """Return a skewed DataFrame where about half the rows share one key and a fifth of the values are null."""
    num_rows, num_partitions = request.param
    settings({"spark.sql.shuffle.partitions": num_partitions})
    rng = random.Random(num_rows)
    values = [
        (
            rng.choice(["hot", str(rng.randrange(40))]),
            position,
            rng.choice([None, *rng.sample(range(99), 4)]),
        )
        for position in rng.sample(range(num_rows), num_rows)
    ]
    return spark.createDataFrame(values, "key string, position long, value long")


def test_lag(rows):
    result = with_lag(rows, ["key"], ["position"], {"before": "value"})

    assert_same_rows(
        result.collect(),
        rows.select("*", lag("value").over(ordered_window())).collect(),
    )


def test_lead(rows):
    result = with_lead(rows, ["key"], ["position"], {"after": "value"})

    assert_same_rows(
        result.collect(),
        rows.select("*", lead("value").over(ordered_window())).collect(),
    )


def test_running_min(rows):
    result = with_running_min(rows, ["key"], ["position"], least=col("value"))

    assert_same_rows(
        result.collect(),
        rows.select("*", F.min("value").over(ordered_window())).collect(),
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
def test_running_sums(rows, keys):
    result = with_running_sums(rows, keys, [desc("position")], so_far=col("position"))

    group_window = Window.partitionBy(*keys)
    sums = [
        F.sum("position").over(window)
        for window in (group_window.orderBy(desc("position")), group_window)
    ]
    expected = rows.select("*", *sums)
    assert_same_rows(
        result.select(*rows.columns, "so_far", "so_far_total").collect(),
        expected.collect(),
    )


def test_exact_quantiles(rows):
    non_null = rows.dropna()

    result = exact_quantiles(
        build_histogram(non_null, ["key"], col("value") / 10),
        ["key"],
        a=0.0,
        b=0.3,
        c=0.5,
        d=1.0,
    )

    expected = [
        (key, len(values), *np.quantile(values / 10, [0.0, 0.3, 0.5, 1.0]))
        for key, values in non_null.toPandas().groupby("key").value
    ]
    assert_same_rows(result.collect(), expected)
