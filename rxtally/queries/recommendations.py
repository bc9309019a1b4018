"""Queries that recommend the cheapest chains and pharmacies for each drug."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxtally.operators import chains, recommendations
from rxtally.sources.warehouse import Warehouse


def chain_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all chains that fill each drug by average unit price."""
    warehouse = Warehouse(spark, data_dir)
    return recommendations.chain_price_ranking(
        warehouse.claims(), warehouse.pharmacies()
    )


def net_top_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two cheapest chains per drug, excluding duplicate and reverted claims."""
    warehouse = Warehouse(spark, data_dir)
    return recommendations.net_top_chains(
        warehouse.claims(), warehouse.reverts(), warehouse.pharmacies()
    )


def monthly_top_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two cheapest chains per drug and month."""
    warehouse = Warehouse(spark, data_dir)
    return recommendations.monthly_top_chains(
        warehouse.claims(), warehouse.pharmacies()
    )


def top_chains_at_common_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two cheapest chains at each drug's most common quantity, to control for quantity discounts."""
    warehouse = Warehouse(spark, data_dir)
    return recommendations.top_chains_at_common_quantity(
        warehouse.claims(), warehouse.pharmacies()
    )


def top_chains_at_fill_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two cheapest chains per drug, using each pharmacy's chain as of the fill time."""
    warehouse = Warehouse(spark, data_dir)
    return recommendations.top_chains_at_fill_time(
        warehouse.claims(), warehouse.pharmacies(), warehouse.pharmacy_updates()
    )


def cheapest_pharmacies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cheapest listed pharmacies per drug."""
    warehouse = Warehouse(spark, data_dir)
    return recommendations.cheapest_pharmacies(
        warehouse.claims(), warehouse.pharmacies()
    )


def rolling_chain_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 30-day unit price per chain and drug, as of each day with a fill."""
    warehouse = Warehouse(spark, data_dir)
    return recommendations.rolling_chain_prices(
        warehouse.claims(), warehouse.pharmacies()
    )


def recommendation_changes(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 10, 1)
) -> DataFrame:
    """Find drugs whose current recommended chains differ from those of the run on ``as_of``."""
    warehouse = Warehouse(spark, data_dir)
    return recommendations.recommendation_changes(
        warehouse.claims(), warehouse.pharmacies(), earlier_run=as_of
    )


def savings_at_cheapest_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the savings per drug if unit prices were capped at the cheapest chain's average."""
    warehouse = Warehouse(spark, data_dir)
    return recommendations.savings_at_cheapest_chain(
        warehouse.claims(), warehouse.pharmacies()
    )


def median_top_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two cheapest chains per drug by median unit price, which is robust to billing errors."""
    warehouse = Warehouse(spark, data_dir)
    return recommendations.median_top_chains(warehouse.claims(), warehouse.pharmacies())


def recommendation_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price margin between each drug's two cheapest chains, with its uncertainty."""
    warehouse = Warehouse(spark, data_dir)
    return recommendations.recommendation_margins(
        warehouse.claims(), warehouse.pharmacies()
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the two chains recommended at the start of each month to check whether they remained cheap."""
    warehouse = Warehouse(spark, data_dir)
    return recommendations.recommendation_backtest(
        warehouse.claims(), warehouse.pharmacies()
    )


def preferred_chain_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank chains for inclusion in a preferred network by incremental savings."""
    warehouse = Warehouse(spark, data_dir)
    return chains.select_preferred_network(warehouse.claims(), warehouse.pharmacies())
