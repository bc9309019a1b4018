"""Pharmacy segmentation by volume, revert rate and price level."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    stddev_pop,
)

from rxtally.functions.money import is_priced, log_unit_price
from rxtally.operators.events import is_reverted, with_reverts
from rxtally.operators.joins import lookup_join
from rxtally.session import map_concurrently
from rxtally.storage.scratch import materialize, materialize_with_metrics

# A standard deviation this small is floating-point error on a constant feature.
_MIN_FEATURE_SPREAD = 1e-12


def build_pharmacy_profiles(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Return ``fills``, ``revert_rate`` and ``price_level`` (relative to per-drug geometric means) per pharmacy."""
    pair_stats = materialize(
        with_reverts(claims.filter(is_priced()), reverts)
        .groupBy("npi", "ndc")
        .agg(
            count("*").alias("fills"),
            count_if(is_reverted()).alias("reverted"),
            F.sum(log_unit_price()).alias("log_price_sum"),
        ),
        "pharmacy-drug-totals",
    )
    drug_means = pair_stats.groupBy("ndc").agg(
        (F.sum("log_price_sum") / F.sum("fills")).alias("drug_log_price")
    )
    log_markup = F.sum(
        col("log_price_sum") - col("fills") * col("drug_log_price")
    ) / F.sum("fills")
    return (
        lookup_join(pair_stats, drug_means, "ndc")
        .groupBy("npi")
        .agg(
            F.sum("fills").alias("fills"),
            (F.sum("reverted") / F.sum("fills")).alias("revert_rate"),
            exp(log_markup).alias("price_level"),
        )
    )


def cluster_pharmacies(
    claims: DataFrame,
    reverts: DataFrame,
    segments: int = 5,
    min_fills: int = 10,
    restarts: int = 3,
) -> DataFrame:
    """Return the profile and k-means ``segment`` of each pharmacy with at least ``min_fills`` fills.

    Features are standardized and constant features are dropped. K-means can converge to a poor local optimum,
    so it is run with several seeds and the model with the lowest training cost is used.
    """
    features = {
        "volume": log("fills"),
        "reverts": col("revert_rate"),
        "price": log("price_level"),
    }
    profiles, feature_stats = materialize_with_metrics(
        build_pharmacy_profiles(claims, reverts).filter(col("fills") >= min_fills),
        "pharmacy-profiles",
        **{f"{name}_mean": avg(feature) for name, feature in features.items()},
        **{f"{name}_spread": stddev_pop(feature) for name, feature in features.items()},
    )
    standardized = [
        (feature - feature_stats[f"{name}_mean"]) / feature_stats[f"{name}_spread"]
        for name, feature in features.items()
        if (feature_stats[f"{name}_spread"] or 0) > _MIN_FEATURE_SPREAD
    ]
    if not standardized:
        return profiles.withColumn("segment", lit(0))

    features_df = profiles.withColumn("features", array_to_vector(array(*standardized)))
    models = map_concurrently(
        claims.sparkSession,
        lambda seed: KMeans(
            k=segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        ).fit(features_df),
        range(restarts),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
