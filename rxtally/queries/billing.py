"""Queries on reverts, resubmissions and their accounting impact."""

from pyspark.sql import DataFrame, SparkSession

from rxtally.operators import billing, rebills
from rxtally.sources.warehouse import Warehouse


def revert_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims reverted within a day, within two weeks and overall, with the median delay, per chain and month."""
    warehouse = Warehouse(spark, data_dir)
    return billing.revert_delays(
        warehouse.claims(), warehouse.reverts(), warehouse.pharmacies()
    )


def daily_net_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pharmacy's daily billings, reversals and running balance."""
    warehouse = Warehouse(spark, data_dir)
    return billing.daily_net_ledger(warehouse.claims(), warehouse.reverts())


def month_end_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pharmacy's net totals at month-end close with the totals restated for late-arriving events."""
    warehouse = Warehouse(spark, data_dir)
    return billing.month_end_restatement(warehouse.claims(), warehouse.reverts())


def double_billed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unreverted claims that duplicate another claim under a new id within ten minutes."""
    warehouse = Warehouse(spark, data_dir)
    return billing.find_double_billed_claims(warehouse.claims(), warehouse.reverts())


def rebill_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last resubmission of each reverted claim, with its revert status and price."""
    warehouse = Warehouse(spark, data_dir)
    return rebills.rebill_sequences(warehouse.claims(), warehouse.reverts())
