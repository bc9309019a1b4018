"""The pharmacy dimension: listed pharmacies and their current and historical chain membership."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
)

from rxtally.frames import union_all
from rxtally.functions.times import epoch_micros, month_start
from rxtally.operators.joins import lookup_join
from rxtally.operators.ordering import with_lead, with_lag, with_running_sums
from rxtally.storage.scratch import materialize


def count_listings(pharmacies: DataFrame) -> DataFrame:
    """Count the ``listings`` for each (npi, chain).

    Where a claim counts once per listing, weighting it by this count avoids duplicating it in the join.
    """
    return pharmacies.groupBy("npi", "chain").agg(count("*").alias("listings"))


def get_primary_chains(pharmacies: DataFrame) -> DataFrame:
    """Return one chain per pharmacy, taking the first by name if several are listed."""
    return pharmacies.groupBy("npi").agg(F.min("chain").alias("chain"))


def filter_listed_pharmacies(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Keep only the claims from listed pharmacies.

    This avoids a semi join, which the optimizer would push down between upstream steps that share a shuffle.
    """
    return lookup_join(claims, pharmacies.select("npi").distinct(), "npi")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each pharmacy's latest update by ``ts``; break ties by latest ``received_at``, then first chain name."""
    return (
        updates.groupBy("npi")
        .agg(_latest_update_agg().alias("update"))
        .select("npi", "update.*")
    )


def _latest_update_agg() -> Column:
    sort_key = struct(
        -epoch_micros(col("ts")), -epoch_micros(col("received_at")), "chain"
    )
    return min_by(struct("chain", "ts", "received_at"), sort_key)


def chain_periods(pharmacies: DataFrame, updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each pharmacy's chain membership; null bounds are open-ended."""
    deduped_updates = updates.groupBy("npi", col("ts").alias("valid_from")).agg(
        _latest_update_agg()["chain"].alias("chain")
    )
    timeline = union_all([get_primary_chains(pharmacies), deduped_updates])
    chain_changes = with_lag(
        timeline, ["npi"], ["valid_from"], {"chain_before": "chain"}
    ).filter(~col("chain").eqNullSafe(col("chain_before")))
    return with_lead(
        chain_changes.drop("chain_before"),
        ["npi"],
        ["valid_from"],
        {"valid_to": "valid_from"},
    )


def chain_history(pharmacies: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``chain_periods`` with a 1-based ``period_no`` per pharmacy."""
    numbered = with_running_sums(
        chain_periods(pharmacies, updates), ["npi"], ["valid_from"], period_no=lit(1)
    )
    return numbered.select(
        "npi", col("period_no").cast("int"), "chain", "valid_from", "valid_to"
    )


def with_chain_at_fill_time(claims: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the pharmacy's ``chain`` as of each claim's ``ts`` with a point-in-time join, dropping unmatched claims.

    A claim is compared only with the periods that overlap its month. The month is clamped between those of
    the pharmacy's first and last changes, so open-ended periods need no calendar table.
    """
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    ts = col("ts")
    default_month = lit("1970-01-01").cast("date")
    periods = materialize(periods, "chain-periods")
    month_bounds = periods.groupBy("npi").agg(
        coalesce(F.min(month_start(valid_from)), default_month).alias("first_month"),
        coalesce(F.max(month_start(valid_from)), default_month).alias("last_month"),
    )
    months = sequence(
        coalesce(month_start(valid_from), "first_month"),
        coalesce(month_start(valid_to), "last_month"),
        expr("INTERVAL 1 MONTH"),
    )
    monthly_periods = periods.join(month_bounds, "npi").select(
        "npi", explode(months).alias("month"), "chain", "valid_from", "valid_to"
    )
    claims_with_month = lookup_join(claims, month_bounds, "npi").withColumn(
        "month", least(greatest(month_start(ts), "first_month"), "last_month")
    )
    return (
        lookup_join(
            claims_with_month,
            materialize(monthly_periods, "monthly-periods"),
            ["npi", "month"],
        )
        .filter(
            (valid_from.isNull() | (valid_from <= ts))
            & (valid_to.isNull() | (ts < valid_to))
        )
        .select(*claims.columns, "chain")
    )
