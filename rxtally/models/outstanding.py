"""Estimates of the late-arriving claims and reverts outstanding at period close."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from rxtally.functions.times import month_start, timestamp_ntz_lit
from rxtally.operators.joins import lookup_join
from rxtally.operators.pharmacies import get_primary_chains
from rxtally.storage.scratch import materialize

# Extrapolate a lag only if at least this share of claims is old enough to observe it. Otherwise a few timestamps
# that are years too early would greatly inflate the late-arrival estimate for every claim.
_MIN_EXPOSED_SHARE = 0.05


def outstanding_at_close(
    claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame, close_date: date
) -> DataFrame:
    """Count unreverted claims at close (``standing``) per chain and fill month, and estimate how many of them
    will be reverted and how many more claims will arrive late.

    Uses only records received before ``close_date``. As in the chain-ladder method, arrival and revert rates for
    each day after the fill are estimated from older claims and applied to more recent ones.
    """
    received_before_close = col("received_at") < timestamp_ntz_lit(close_date)
    first_reverts = reverts.filter(received_before_close).groupBy(
        col("claim_id").alias("id")
    )
    first_reverts = first_reverts.agg(F.min("received_at").alias("undone"))
    chain_claims = lookup_join(
        claims.filter(
            received_before_close & (col("ts") < timestamp_ntz_lit(close_date))
        ),
        get_primary_chains(pharmacies),
        "npi",
    )
    lag_counts = materialize(
        lookup_join(chain_claims, first_reverts, "id", "left")
        .groupBy(
            "chain",
            month_start(col("ts")).alias("month_start"),
            (_days_after_fill(lit(close_date)) - 1).alias("age"),
            _days_after_fill(col("received_at")).alias("arrival"),
            _days_after_fill(col("undone")).alias("revert"),
        )
        .agg(count("*").alias("claims")),
        "development",
    )
    unreverted_count = when(col("revert").isNull(), col("claims")).otherwise(0)
    return (
        lookup_join(lag_counts, _estimate_rates_by_age(lag_counts), "age")
        .groupBy("chain", "month_start")
        .agg(
            F.sum(unreverted_count).alias("standing"),
            F.sum(unreverted_count * col("revert_chance")).alias("est_reverted"),
            F.sum(col("claims") * col("late_per_known")).alias("est_late"),
        )
    )


def _days_after_fill(timestamp: Column) -> Column:
    days = datediff(timestamp.cast("date"), col("ts").cast("date"))
    return when(days < 0, 0).otherwise(days)


def _estimate_rates_by_age(lag_counts: DataFrame) -> DataFrame:
    """Estimate ``late_per_known`` and ``revert_chance`` for claims observed for ``age`` days.

    The unpartitioned windows process only one row per lag day.
    """
    lag_columns = ["age", "arrival", "revert"]
    daily_counts = (
        lag_counts.unpivot("claims", lag_columns, "kind", "day")
        .dropna()
        .groupBy("day")
        .pivot("kind", lag_columns)
        .sum("claims")
    )
    running_window = Window.orderBy("day")
    following_window = running_window.rowsBetween(1, Window.unboundedFollowing)
    exposure = F.sum("age").over(Window.orderBy(desc("day")))
    has_min_exposure = exposure >= _MIN_EXPOSED_SHARE * F.sum("age").over(
        Window.partitionBy()
    )
    daily_rates = {
        name: zeroifnull(when(has_min_exposure, col(name) / exposure))
        for name in ("arrival", "revert")
    }

    late_ratio = try_divide(
        F.sum("arrival").over(following_window), F.sum("arrival").over(running_window)
    )
    revert_probability = try_divide(
        F.sum("revert").over(following_window), 1 - F.sum("revert").over(running_window)
    )
    return daily_counts.withColumns(daily_rates).select(
        col("day").alias("age"),
        zeroifnull(late_ratio).alias("late_per_known"),
        least(greatest(revert_probability, lit(0.0)), lit(1.0)).alias("revert_chance"),
    )
