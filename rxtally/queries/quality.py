"""Queries that measure data quality in the record-level tables or apply a single cleaning step."""

from pyspark.sql import DataFrame, SparkSession

from rxtally.datasets import CLAIMS, INPUT_DATASETS, REVERTS
from rxtally.frames import union_with_label
from rxtally.operators import audits, deliveries, events, repairs
from rxtally.operators.pharmacies import filter_listed_pharmacies
from rxtally.sources.warehouse import Warehouse


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, distinct and suspicious values for each required column."""
    warehouse = Warehouse(spark, data_dir)
    return union_with_label(
        {
            dataset.name: audits.field_profile(warehouse.raw(dataset), dataset)
            for dataset in INPUT_DATASETS
        }
    )


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claim and revert IDs, with the number of distinct versions of each."""
    warehouse = Warehouse(spark, data_dir)
    return union_with_label(
        {
            CLAIMS.name: audits.find_duplicate_ids(warehouse.claims(), CLAIMS),
            REVERTS.name: audits.find_duplicate_ids(warehouse.reverts(), REVERTS),
        }
    )


def revert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each revert's claim exists, is valid and was filled before the revert."""
    warehouse = Warehouse(spark, data_dir)
    return audits.revert_audit(warehouse.reverts(), warehouse.raw(CLAIMS))


def pharmacy_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted pharmacies with claims, duplicate listings and listed pharmacies with no claims."""
    warehouse = Warehouse(spark, data_dir)
    return audits.pharmacy_list_audit(warehouse.pharmacies(), warehouse.claims())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of arrival lag in days, for choosing watermarks and period-close cutoffs."""
    warehouse = Warehouse(spark, data_dir)
    return audits.compute_arrival_lags(
        union_with_label(
            {CLAIMS.name: warehouse.claims(), REVERTS.name: warehouse.reverts()}
        )
    )


def code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pharmacy and drug codes that appear to be padded, hyphenated or shortened variants of another."""
    return repairs.code_spellings(Warehouse(spark, data_dir).claims())


def mistyped_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reverts that fail to match a claim only due to case or spaces, incorrectly leaving it active."""
    warehouse = Warehouse(spark, data_dir)
    return repairs.mistyped_reverts(warehouse.reverts(), warehouse.claims())


def known_pharmacy_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim rows from listed pharmacies."""
    warehouse = Warehouse(spark, data_dir)
    return filter_listed_pharmacies(warehouse.claims(), warehouse.pharmacies()).select(
        *CLAIMS.columns
    )


def active_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim rows that have not been reverted."""
    warehouse = Warehouse(spark, data_dir)
    return events.without_reverted(warehouse.claims(), warehouse.reverts()).select(
        *CLAIMS.columns
    )


def dedupe_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate claims by ID, returning the earliest row and the original row count for each."""
    return events.deduplicate_by_id(
        Warehouse(spark, data_dir).claims(), events.CLAIM_ORDER
    )


def dedupe_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reverts by ID, returning the earliest row and the original row count for each."""
    return events.deduplicate_by_id(
        Warehouse(spark, data_dir).reverts(), events.REVERT_ORDER
    )


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between a pharmacy's deliveries that exceed both one day and ten times its typical interval."""
    return deliveries.delivery_gaps(Warehouse(spark, data_dir).claims())
