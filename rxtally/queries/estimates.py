"""Approximate and model-based queries.

Queries that take ``as_of`` train on data before that date and predict from that date onward.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxtally.models import (
    anomalies,
    demand,
    outstanding,
    price_levels,
    pricing,
    segments,
)
from rxtally.models.revert_risk import score_revert_risk
from rxtally.operators import peers, sketches
from rxtally.sources.warehouse import Warehouse

_TRAINING_CUTOFF = date(2025, 10, 1)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of unit price per drug and chain."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.estimate_price_quantiles(
        warehouse.claims(),
        warehouse.pharmacies(),
        p10_price=0.1,
        p50_price=0.5,
        p90_price=0.9,
    )


def approx_drug_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pharmacies and claims per drug, by month and overall."""
    return sketches.estimate_drug_reach(Warehouse(spark, data_dir).claims())


def approx_frequent_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which drug and quantity pairs account for at least 0.2% of all claims."""
    return sketches.find_frequent_prescriptions(Warehouse(spark, data_dir).claims())


def similar_pharmacies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five peers with a similar drug mix to benchmark each pharmacy against."""
    return peers.find_similar_pharmacies(Warehouse(spark, data_dir).claims())


def adjusted_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pharmacy's price level, adjusted for its drug mix."""
    return price_levels.fit_adjusted_price_levels(Warehouse(spark, data_dir).claims())


def pharmacy_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pharmacies into five segments by fill volume, reverts and prices."""
    warehouse = Warehouse(spark, data_dir)
    return segments.cluster_pharmacies(warehouse.claims(), warehouse.reverts())


def unusual_pharmacies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pharmacies for review by anomalies in their prices, quantities, hours or reverts."""
    warehouse = Warehouse(spark, data_dir)
    return anomalies.score_pharmacy_anomalies(
        warehouse.claims(), warehouse.reverts(), warehouse.pharmacies()
    )


def revert_risk(
    spark: SparkSession, data_dir: str, as_of: date = _TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each new claim will be reverted."""
    warehouse = Warehouse(spark, data_dir)
    return score_revert_risk(
        warehouse.claims(), warehouse.reverts(), warehouse.pharmacies(), as_of
    )


def expected_unit_price(
    spark: SparkSession, data_dir: str, as_of: date = _TRAINING_CUTOFF
) -> DataFrame:
    """Predict each new claim's unit price from its drug, pharmacy and quantity."""
    warehouse = Warehouse(spark, data_dir)
    return pricing.predict_unit_prices(
        warehouse.claims(), warehouse.pharmacies(), as_of
    )


def unseen_chain_prices(
    spark: SparkSession, data_dir: str, as_of: date = _TRAINING_CUTOFF
) -> DataFrame:
    """Predict each drug's unit price at chains that have never filled it."""
    warehouse = Warehouse(spark, data_dir)
    return pricing.predict_unseen_chain_prices(
        warehouse.claims(), warehouse.pharmacies(), as_of
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 1)
) -> DataFrame:
    """Forecast the median fill count per drug for each of the next four weeks."""
    return demand.demand_forecast(Warehouse(spark, data_dir).claims(), as_of).drop(
        "expected_fills"
    )


def outstanding_at_close(
    spark: SparkSession, data_dir: str, as_of: date = _TRAINING_CUTOFF
) -> DataFrame:
    """Estimate how many claims have yet to arrive or be reverted at period close, per chain and fill month."""
    warehouse = Warehouse(spark, data_dir)
    return outstanding.outstanding_at_close(
        warehouse.claims(), warehouse.reverts(), warehouse.pharmacies(), as_of
    )
