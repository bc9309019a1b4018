"""Weekly demand forecasting per drug."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    posexplode,
    try_divide,
    when,
)

from rxtally.operators.events import deduplicate_claims

_RECENT_WEEKS = 4

# Exponential decay factor for the long-run rate, with a half-life of nine weeks.
_WEEKLY_DECAY = 0.5 ** (1 / 9)

# A difference is treated as noise unless its square exceeds this multiple of its sampling variance.
_NOISE_MULTIPLE = 3.0
_WEEKLY_TREND_DAMPING = 0.7


def demand_forecast(claims: DataFrame, as_of: date, weeks: int = 4) -> DataFrame:
    """Forecast fills per drug for ``weeks`` weeks from ``as_of``, and return them alongside the actual fills.

    The forecast uses only claims filled before ``as_of``. Most drugs have such low volume that a monthly count
    is mainly noise, while a few are seasonal. The weekly rate therefore starts from the long-run average and
    adjusts for the last month's level and trend only to the extent that they exceed Poisson noise.

    ``expected_fills`` is that rate; use it when summing across drugs. ``forecast_fills`` is the median count at
    that rate, which is reached with at least 50% probability and minimizes the absolute error.

    A drug's time on sale is estimated as twice the median age of its claims, which is robust to outlier dates.
    Each drug is forecast independently.
    """
    week = col("week")
    weeks_on_sale = col("weeks_on_sale")
    past_fills = when(week < 0, col("fills"))
    half_total = F.sum(past_fills).over(Window.partitionBy("ndc")) / 2
    cum_fills = F.sum(past_fills).over(Window.partitionBy("ndc").orderBy(week.desc()))
    weekly = (
        deduplicate_claims(claims)
        .groupBy(
            "ndc", floor(datediff(col("ts").cast("date"), lit(as_of)) / 7).alias("week")
        )
        .agg(count("*").alias("fills"))
        .withColumn(
            "median_age",
            when(
                (cum_fills - past_fills < half_total) & (half_total <= cum_fills),
                -week - (cum_fills - half_total) / past_fills,
            ),
        )
    )

    def sum_fills(start: int, stop: int) -> Column:
        return F.sum(when((week >= start) & (week < stop), col("fills")).otherwise(0))

    history = (
        weekly.groupBy("ndc")
        .agg(
            greatest(2 * F.max("median_age"), lit(_RECENT_WEEKS)).alias(
                "weeks_on_sale"
            ),
            F.sum(past_fills * F.pow(_WEEKLY_DECAY, -week - 1)).alias("decayed_fills"),
            (sum_fills(-_RECENT_WEEKS, 0) / _RECENT_WEEKS).alias("recent"),
            (sum_fills(-2 * _RECENT_WEEKS, -_RECENT_WEEKS) / _RECENT_WEEKS).alias(
                "earlier"
            ),
            array(*[sum_fills(offset, offset + 1) for offset in range(weeks)]).alias(
                "actuals"
            ),
        )
        .filter(col("decayed_fills").isNotNull())
    )

    recent_rate = col("recent")
    long_run_rate = (
        col("decayed_fills")
        * (1 - _WEEKLY_DECAY)
        / (1 - F.pow(_WEEKLY_DECAY, weeks_on_sale))
    )
    # Impute pre-launch weeks at the recent rate so that they do not create a spurious trend.
    earlier_rate = col("earlier") + recent_rate * greatest(
        2 - weeks_on_sale / _RECENT_WEEKS, lit(0.0)
    )
    drug_estimates = history.withColumns(
        {
            "level": long_run_rate
            + _shrink_difference(
                recent_rate - long_run_rate,
                greatest(recent_rate, long_run_rate) / _RECENT_WEEKS,
            ),
            "trend": _shrink_difference(
                recent_rate - earlier_rate,
                2 * (recent_rate + earlier_rate) / _RECENT_WEEKS,
            )
            / _RECENT_WEEKS,
        }
    )

    weeks_since_level = col("ahead") + (_RECENT_WEEKS + 1) / 2
    damped_weeks = (1 - F.pow(_WEEKLY_TREND_DAMPING, weeks_since_level)) / (
        1 / _WEEKLY_TREND_DAMPING - 1
    )
    rate = greatest(col("level") + damped_weeks * col("trend"), lit(0.0))
    return drug_estimates.select(
        "*", posexplode("actuals").alias("ahead", "actual_fills")
    ).select(
        "ndc",
        date_add(lit(as_of), 7 * col("ahead")).alias("week_start"),
        _poisson_median(rate).alias("forecast_fills"),
        rate.alias("expected_fills"),
        "actual_fills",
    )


def _poisson_median(rate: Column) -> Column:
    """Return the standard closed-form approximation of the Poisson median (Choi, 1994)."""
    return when(rate > math.log(2), floor(rate + 1 / 3 - 0.02 / rate)).otherwise(0.0)


def _shrink_difference(difference: Column, variance: Column) -> Column:
    shrinkage_factor = 1 - try_divide(
        _NOISE_MULTIPLE * variance, difference * difference
    )
    return difference * greatest(shrinkage_factor, lit(0.0))
