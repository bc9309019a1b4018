"""Queries for variants of the core metrics and prescribed quantity reports."""

from pyspark.sql import DataFrame, SparkSession

from rxtally.operators import metrics, quantities
from rxtally.operators.events import get_unreverted_claims
from rxtally.operators.pharmacies import filter_listed_pharmacies
from rxtally.sources.warehouse import Warehouse
from rxtally.storage.publishing import publish_table
from rxtally.storage.scratch import new_scratch_path


def net_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deduplicated metrics per listed pharmacy and drug, excluding reverted claims from the sums."""
    warehouse = Warehouse(spark, data_dir)
    return metrics.net_metrics(
        warehouse.claims(), warehouse.reverts(), warehouse.pharmacies()
    )


def legacy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute legacy-compatible metrics: no leading zeros, and no average for groups with a zero quantity."""
    warehouse = Warehouse(spark, data_dir)
    return metrics.legacy_metrics(warehouse.claims(), warehouse.reverts())


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics per chain and drug, per chain, per pharmacy, per drug and overall."""
    warehouse = Warehouse(spark, data_dir)
    return metrics.metrics_rollup(
        warehouse.claims(), warehouse.reverts(), warehouse.pharmacies()
    )


def claim_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the drill-down table for the reports: claims enriched with chain, unit price and reverts."""
    warehouse = Warehouse(spark, data_dir)
    details = metrics.claim_details(
        warehouse.claims(), warehouse.reverts(), warehouse.pharmacies()
    )
    return publish_table(
        details, output_dir or new_scratch_path(spark, "output"), "claim_details"
    )


def top_five_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently filled quantities for each drug."""
    return quantities.common_quantities(Warehouse(spark, data_dir).claims(), places=5)


def quantity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill count, rank and share of fills for each drug and quantity."""
    return quantities.quantity_frequency(Warehouse(spark, data_dir).claims())


def net_common_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each drug's quantities by frequency, using only unreverted claims from listed pharmacies."""
    warehouse = Warehouse(spark, data_dir)
    net_claims = filter_listed_pharmacies(
        get_unreverted_claims(warehouse.claims(), warehouse.reverts()),
        warehouse.pharmacies(),
    )
    return quantities.common_quantities(net_claims)
