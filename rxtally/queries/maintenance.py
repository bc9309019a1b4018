"""Queries that update a persisted table and return it.

The table is stored under ``output_dir``. Reuse the same directory to resume from the previous run. If it
is omitted, the table is rebuilt in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from rxtally.datasets import CLAIMS, PHARMACY_UPDATES, REVERTS
from rxtally.operators.pharmacies import chain_history
from rxtally.plans.incremental import MetricsStore, run_incremental_loads
from rxtally.plans.upserts import ClaimStore, PharmacyStore
from rxtally.sources.warehouse import Warehouse
from rxtally.storage.publishing import publish_table
from rxtally.storage.scratch import new_scratch_path


def incremental_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new claims and reverts into the stored metrics, batched by delivery quarter."""
    warehouse = Warehouse(spark, data_dir)
    store = MetricsStore(
        spark, f"{output_dir or new_scratch_path(spark, 'output')}/metrics_store"
    )
    return run_incremental_loads(store, warehouse.raw(CLAIMS), warehouse.raw(REVERTS))


def merge_claim_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert claims from input files into the claim store, marking each as inserted, replaced or kept."""
    warehouse = Warehouse(spark, data_dir)
    store = ClaimStore(
        spark, f"{output_dir or new_scratch_path(spark, 'output')}/claim_store"
    )
    store.initialize(warehouse.claims())
    store.merge_files(warehouse.archive(CLAIMS))
    return store.read()


def upsert_pharmacies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert updates into the stored pharmacy list, marking each pharmacy as added, changed or kept."""
    warehouse = Warehouse(spark, data_dir)
    store = PharmacyStore(
        spark, f"{output_dir or new_scratch_path(spark, 'output')}/pharmacy_store"
    )
    store.initialize(warehouse.pharmacies())
    return store.apply(warehouse.raw(PHARMACY_UPDATES))


def pharmacy_chain_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each pharmacy's chain membership history with validity periods."""
    warehouse = Warehouse(spark, data_dir)
    periods = chain_history(warehouse.pharmacies(), warehouse.pharmacy_updates())
    return publish_table(
        periods,
        output_dir or new_scratch_path(spark, "output"),
        "pharmacy_chain_history",
    )
