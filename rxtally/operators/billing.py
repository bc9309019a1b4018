"""Accounting impact of reverts and duplicate billing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from rxtally.functions.money import money_sum, to_cents
from rxtally.functions.times import MICROS_PER_HOUR, micros_between, month_start
from rxtally.operators.events import (
    get_claim_outcomes,
    is_reverted,
    get_unreverted_claims,
)
from rxtally.operators.joins import lookup_join
from rxtally.operators.ordering import with_lag
from rxtally.operators.pharmacies import get_primary_chains
from rxtally.operators.quantiles import exact_quantiles, build_histogram
from rxtally.storage.scratch import materialize


def cancel_time() -> Column:
    """Return the later of the fill and first revert times of a ``get_claim_outcomes`` row, or null if unreverted."""
    return when(is_reverted(), greatest("ts", "first_revert_ts"))


def revert_delays(
    claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame
) -> DataFrame:
    """Compute revert counts and delay statistics per chain and fill month."""
    keys = ["chain", "month_start"]
    outcomes = lookup_join(
        get_claim_outcomes(claims, reverts), get_primary_chains(pharmacies), "npi"
    )
    delay_hours = micros_between(col("ts"), cancel_time()) / MICROS_PER_HOUR
    delay_histogram = materialize(
        build_histogram(
            outcomes.withColumn("month_start", month_start(col("ts"))),
            keys,
            delay_hours,
        ),
        "delays",
    )

    def count_claims_if(condition: Column) -> Column:
        return F.sum(when(condition, col("weight")).otherwise(0))

    hours = col("value")
    counts = delay_histogram.groupBy(*keys).agg(
        F.sum("weight").alias("fills"),
        count_claims_if(hours.isNotNull()).alias("reverted"),
        count_claims_if(hours <= 24).alias("within_1_day"),
        count_claims_if(hours <= 14 * 24).alias("within_14_days"),
    )
    medians = exact_quantiles(
        delay_histogram.filter(hours.isNotNull()), keys, median_hours=0.5
    ).drop("weight")
    return counts.join(medians, keys, "left")


def daily_net_ledger(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Return each pharmacy's daily billed and reversed amounts with a running balance.

    The balance is computed over daily totals, so each pharmacy has at most one row per calendar day.
    """

    def build_entry(timestamp: Column, is_reversal: bool) -> Column:
        return struct(
            timestamp.cast("date").alias("entry_date"),
            lit(is_reversal).alias("is_reversal"),
        )

    daily_totals = (
        get_claim_outcomes(claims, reverts)
        .select(
            "npi",
            "price",
            inline(
                array(build_entry(col("ts"), False), build_entry(cancel_time(), True))
            ),
        )
        .filter(col("entry_date").isNotNull())
        .groupBy("npi", "entry_date")
        .agg(
            money_sum("price", ~col("is_reversal")).alias("billed"),
            money_sum("price", col("is_reversal")).alias("reversed"),
        )
    )
    running_window = Window.partitionBy("npi").orderBy("entry_date")
    return daily_totals.withColumn(
        "balance", money_sum(col("billed") - col("reversed"), over=running_window)
    ).withColumns(
        {name: to_cents(col(name)) for name in ("billed", "reversed", "balance")}
    )


def month_end_restatement(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Return each pharmacy's net monthly fills and totals, both as of month-end close and as currently known."""
    revert_arrivals = reverts.groupBy(col("claim_id").alias("id")).agg(
        F.min("received_at").alias("revert_received_at")
    )
    close_ts = add_months("month_start", 1).cast("timestamp_ntz")
    is_unreverted = col("revert_received_at").isNull()
    included_at_close = (col("received_at") < close_ts) & (
        is_unreverted | (col("revert_received_at") >= close_ts)
    )
    return (
        lookup_join(claims, revert_arrivals, "id", "left")
        .withColumn("month_start", month_start(col("ts")))
        .groupBy("npi", "month_start")
        .agg(
            count_if(included_at_close).alias("closing_fills"),
            to_cents(money_sum("price", included_at_close)).alias("closing_total"),
            count_if(is_unreverted).alias("final_fills"),
            to_cents(money_sum("price", is_unreverted)).alias("final_total"),
        )
    )


def find_double_billed_claims(
    claims: DataFrame, reverts: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return unreverted claims matching a previous one on pharmacy, drug, price and quantity within ``max_gap``."""
    lagged_claims = with_lag(
        get_unreverted_claims(claims, reverts),
        ["npi", "ndc", "price", "quantity"],
        ["ts", "id"],
        {"previous_id": "id", "previous_ts": "ts"},
    )
    return lagged_claims.filter(col("ts") <= col("previous_ts") + max_gap)
