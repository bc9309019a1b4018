"""Queries for drug price levels, distributions and trends."""

from pyspark.sql import DataFrame, SparkSession

from rxtally.operators import chains, prices
from rxtally.sources.warehouse import Warehouse


def drug_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum of each drug's unit price."""
    return prices.price_spread(Warehouse(spark, data_dir).claims())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims with a unit price above five times, or below one fifth of, the drug's median."""
    return prices.price_outliers(Warehouse(spark, data_dir).claims())


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims where a pharmacy's unit price for a drug changed."""
    return prices.price_changes(Warehouse(spark, data_dir).claims())


def monthly_drug_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per drug and month, with the month-over-month change in average unit price."""
    warehouse = Warehouse(spark, data_dir)
    return prices.monthly_drug_trends(warehouse.claims(), warehouse.reverts())


def quantity_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in each drug's unit price when the quantity doubles."""
    return prices.quantity_discounts(Warehouse(spark, data_dir).claims())


def negotiation_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all (drug, quantity) pairs by spend to show where a discount would save the most."""
    warehouse = Warehouse(spark, data_dir)
    return prices.negotiation_targets(warehouse.claims(), warehouse.reverts())


def pharmacy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pharmacy's revert rate and the ratio of its prices to market prices for the same fills."""
    warehouse = Warehouse(spark, data_dir)
    return prices.pharmacy_scorecard(warehouse.claims(), warehouse.reverts())


def spend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each drug's month-over-month spend change into volume and price effects."""
    warehouse = Warehouse(spark, data_dir)
    return prices.spend_changes(warehouse.claims(), warehouse.reverts())


def chain_price_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per chain from like-for-like drug price comparisons."""
    warehouse = Warehouse(spark, data_dir)
    return chains.compute_price_index(warehouse.claims(), warehouse.pharmacies())
