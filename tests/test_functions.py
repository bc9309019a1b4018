"""Unit tests for column expressions using hand-picked values."""

import math
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from rxtally.functions.conversion import strip_leading_zeros, to_number, to_time
from rxtally.functions.money import money_sum, to_cents
from rxtally.functions.times import epoch_micros, timestamp_ntz_lit, whole_days_between


def apply_to_values(spark, function, values) -> dict:
    results = spark.range(1).select(
        *[function(lit(value)).alias(f"c{n}") for n, value in enumerate(values)]
    )
    return dict(zip(values, results.first()))


def test_to_number_accepts_only_finite_decimals(spark):
    valid = {
        "8.5": 8.5,
        " -20.25 ": -20.25,
        "+3": 3.0,
        "45e0": 45.0,
        "1.5E-3": 0.0015,
        ".5": 0.5,
        "5.": 5.0,
    }
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "2f",
        "30d",
        "0x1p3",
        "12,50",
        "$8",
        "1 2",
        "1\n",
        ".",
        "٣",
    ]

    assert apply_to_values(
        spark, to_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_to_time_parses_wall_clock_timestamps(spark):
    valid = {
        "2025-12-31": datetime(2025, 12, 31),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T10:00:00-05:30": datetime(2025, 1, 1, 10),
        "2025-01-01T10:00:00.5+0200": datetime(2025, 1, 1, 10, 0, 0, 500000),
        "2025-01-01T10:00:00.999999999999": datetime(2025, 1, 1, 10, 0, 0, 999999),
    }
    invalid = [
        "",
        "2025",
        "2025-1-1",
        "2025-02-29",
        "0000-01-01",
        "2025-01-01Z",
        "2025-01-01T",
        " 2025-01-01",
    ]
    invalid += [
        "2025-01-01T10:00",
        "2025-01-01T24:00:00",
        "2025-01-01T10:00:60",
        "03/01/2025",
        "1735689600",
        "now",
    ]

    assert apply_to_values(spark, to_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_to_time_accepts_additional_formats(spark):
    expected = {
        "03/09/2025 02:30": datetime(2025, 3, 9, 2, 30),
        "2025-01-02": datetime(2025, 1, 2),
    }
    expected |= dict.fromkeys(
        ["02/30/2025 00:00", "03/09/2025 02:30 and more", "3/9/25 2:30", "soon", ""]
    )

    assert (
        apply_to_values(
            spark, lambda text: to_time(text, ["MM/dd/yyyy HH:mm"]), expected
        )
        == expected
    )


def test_strip_leading_zeros_only_changes_numeric_codes(spark):
    expected = {
        "00150": "150",
        "000": "0",
        "0": "0",
        "": "",
        "01 ": "01 ",
        "01-2": "01-2",
        "01\n": "01\n",
        "0٣": "0٣",
    }

    assert apply_to_values(spark, strip_leading_zeros, expected) == expected


def test_to_cents_rounds_half_to_even_despite_float_error(spark):
    expected = {
        2.675: 2.68,
        2.6749999999999: 2.68,
        2.665: 2.66,
        0.125: 0.12,
        -0.135: -0.14,
        2.66500001: 2.67,
    }
    expected |= {1e307: 1e307, math.inf: math.inf}

    assert apply_to_values(spark, to_cents, expected) == expected
    assert str(apply_to_values(spark, to_cents, [-0.001])[-0.001]) == "0.0"


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_does_not_accumulate_float_error(spark, partitions):
    amounts = random.Random(1).choices([0.1, 2.675, 13.8, 9000.01], k=50_000)
    df = spark.createDataFrame(amounts, "double").repartition(partitions)

    assert df.agg(money_sum("value")).first()[0] == math.fsum(amounts)


def test_time_arithmetic_ignores_daylight_saving(spark):
    start = datetime(2025, 3, 8, 2, 30)
    in_dst_gap = datetime(2025, 3, 9, 2, 30)
    before_start = datetime(2025, 3, 8, 2, 29, 59, 999999)

    result = spark.range(1).select(
        *[
            whole_days_between(timestamp_ntz_lit(start), timestamp_ntz_lit(end))
            for end in (in_dst_gap, start, before_start)
        ],
        epoch_micros(timestamp_ntz_lit(datetime(2025, 3, 9, 2, 30, 0, 1))),
    )

    assert tuple(result.first()) == (1, 0, -1, 1_741_487_400_000_001)
