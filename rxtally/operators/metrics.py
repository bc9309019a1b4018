"""The four core metrics: fills, total price, average unit price and reverts.

They are computed in two steps. *Totals* are additive partial aggregates that can be merged across loads,
batches or groups. ``finalize_metrics`` converts totals into the rounded values used in reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    grouping,
    lit,
    try_divide,
    when,
)

from rxtally.datasets import CLAIMS
from rxtally.functions.conversion import strip_leading_zeros
from rxtally.functions.money import money_sum, to_cents, unit_price
from rxtally.operators.events import get_claim_outcomes, is_reverted, with_reverts
from rxtally.operators.joins import lookup_join
from rxtally.operators.pharmacies import filter_listed_pharmacies, get_primary_chains

PHARMACY_DRUG_KEYS = ("npi", "ndc")

_GRAINS = {
    "chain_drug": ("chain", "ndc"),
    "chain": ("chain",),
    "pharmacy": ("npi",),
    "drug": ("ndc",),
    "total": (),
}


def price_aggregates() -> list[Column]:
    """Return the aggregate expressions over claims for all totals except ``reverted``."""
    return [
        count("price").alias("fills"),
        money_sum("price").alias("price_sum"),
        F.sum(unit_price()).alias("unit_price_sum"),
        count(unit_price()).alias("unit_price_count"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge rows of totals."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("fills", "unit_price_sum", "unit_price_count", "reverted")
    ]
    return [money_sum("price_sum").alias("price_sum"), *sum_exprs]


def mean_unit_price() -> Column:
    """Return the unrounded mean unit price for a row of totals. Claims are not weighted by quantity."""
    return try_divide("unit_price_sum", "unit_price_count")


def finalize_metrics(
    totals: DataFrame, by: Sequence[str] = PHARMACY_DRUG_KEYS
) -> DataFrame:
    """Convert totals into ``fills``, ``total_price``, ``avg_price`` and ``reverted``."""
    return totals.select(
        *by,
        "fills",
        to_cents(col("price_sum")).alias("total_price"),
        to_cents(mean_unit_price()).alias("avg_price"),
        "reverted",
    )


def _totals(claims: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    return claims.groupBy(*by).agg(
        *price_aggregates(), F.sum("reverted").alias("reverted"), *extra_aggs
    )


def claim_metrics(
    claims: DataFrame, reverts: DataFrame, by: Sequence[str] = PHARMACY_DRUG_KEYS
) -> DataFrame:
    """Compute metrics over all claim rows. ``reverted`` counts (claim, revert) pairs and can exceed ``fills``."""
    return finalize_metrics(_totals(with_reverts(claims, reverts), by), by)


def net_metrics(
    claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame
) -> DataFrame:
    """Compute metrics over listed pharmacies' deduplicated claims. Reverted claims count only toward ``reverted``."""
    outcomes = filter_listed_pharmacies(
        get_claim_outcomes(claims, reverts), pharmacies
    ).withColumns(
        {
            "price": when(~is_reverted(), col("price")),
            "reverted": is_reverted().cast("long"),
        }
    )
    return finalize_metrics(_totals(outcomes, PHARMACY_DRUG_KEYS))


def legacy_metrics(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Compute metrics compatible with tools that parse codes as numbers and allow division by zero.

    Leading zeros are stripped from codes, and any nonzero price with a quantity of 0 makes its group's average null.
    """
    normalized_claims = claims.withColumns(
        {key: strip_leading_zeros(col(key)) for key in PHARMACY_DRUG_KEYS}
    )
    is_avg_undefined = bool_or((col("quantity") == 0) & (col("price") != 0)).alias(
        "is_void"
    )
    totals = _totals(
        with_reverts(normalized_claims, reverts), PHARMACY_DRUG_KEYS, is_avg_undefined
    )
    return finalize_metrics(
        totals.withColumn(
            "unit_price_sum", when(~col("is_void"), col("unit_price_sum"))
        )
    )


def metrics_rollup(
    claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame
) -> DataFrame:
    """Roll up metrics to five grains from a single set of totals per pharmacy and drug."""
    dimensions = ("chain", "npi", "ndc")
    totals = _totals(with_reverts(claims, reverts), PHARMACY_DRUG_KEYS)
    grouping_flags = array(*[grouping(name) == 1 for name in dimensions])
    grain = coalesce(
        *[
            when(
                grouping_flags == lit([name not in columns for name in dimensions]),
                label,
            )
            for label, columns in _GRAINS.items()
        ]
    )
    rolled_up = (
        lookup_join(totals, get_primary_chains(pharmacies), "npi", "left")
        .groupingSets([list(columns) for columns in _GRAINS.values()], *dimensions)
        .agg(grain.alias("grain"), *rollup_aggregates())
    )
    return finalize_metrics(rolled_up, ("grain", *dimensions))


def claim_details(
    claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame
) -> DataFrame:
    """Return report details: one row per claim row and pharmacy listing, with chain, unit price and reverts."""
    return lookup_join(
        with_reverts(claims, reverts), pharmacies.select("npi", "chain"), "npi", "left"
    ).select(
        *CLAIMS.columns,
        "chain",
        unit_price().alias("unit_price"),
        "reverted",
        "first_revert_ts",
    )
