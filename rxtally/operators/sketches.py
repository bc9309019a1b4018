"""Single-pass approximate aggregations over claims that shuffle only fixed-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    date_format,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    size,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from rxtally.functions.money import is_priced, unit_price
from rxtally.functions.times import month_start
from rxtally.operators.joins import lookup_join
from rxtally.operators.pharmacies import count_listings

# Together these bound the rank error of a quantile by 1 / 1000 + 0.5 / 125, or half a percent.
_QUANTILE_ACCURACY = 1000
_GRID_POINTS = 125

# 2^13 registers give a standard error of about 1%, and small sets are counted almost exactly.
_HLL_PRECISION = 13

# Sketches are first merged in this many groups, so no single task merges the sketches of all input splits.
_MERGE_GROUPS = 256


def estimate_price_quantiles(
    claims: DataFrame, pharmacies: DataFrame, **probabilities: float
) -> DataFrame:
    """Estimate the named quantiles of unit price per drug and chain; each estimate is an observed price.

    Claims are weighted by listing count, but Spark's sketch does not support weights. To avoid duplicating
    claims, one sketch is built per listing count, and evenly spaced quantiles of the sketches are combined
    as a weighted mixture. Each chain has only a few distinct listing counts.
    """
    midpoints = [(i + 0.5) / _GRID_POINTS for i in range(_GRID_POINTS)]
    return (
        lookup_join(claims.filter(is_priced()), count_listings(pharmacies), "npi")
        .groupBy("ndc", "chain", "listings")
        .agg(
            F.sum("listings").alias("fills"),
            percentile_approx(unit_price(), midpoints, _QUANTILE_ACCURACY).alias(
                "points"
            ),
        )
        .groupBy("ndc", "chain")
        .agg(
            F.sum("fills").alias("fills"),
            collect_list(struct("fills", "points")).alias("parts"),
        )
        .select(
            "ndc",
            "chain",
            "fills",
            *[_mixture_quantile(p).alias(name) for name, p in probabilities.items()],
        )
    )


def _mixture_quantile(probability: float) -> Column:
    sketches = col("parts")

    def cumulative_weight(price: Column) -> Column:
        return aggregate(
            sketches,
            lit(0.0),
            lambda acc, sketch: acc
            + sketch["fills"] * size(F.filter(sketch["points"], lambda x: x <= price)),
        )

    target_weight = probability * _GRID_POINTS * col("fills")
    prices = array_distinct(flatten(sketches["points"]))
    weighted_quantile = array_min(
        F.filter(prices, lambda price: cumulative_weight(price) >= target_weight)
    )
    grid_index = max(math.ceil(probability * _GRID_POINTS) - 1, 0)
    return when(size(sketches) == 1, sketches[0]["points"][grid_index]).otherwise(
        weighted_quantile
    )


def estimate_drug_reach(claims: DataFrame) -> DataFrame:
    """Estimate each drug's distinct pharmacy and claim id counts per month, with an ``all`` rollup across months."""
    source_cols = {"pharmacies": "npi", "distinct_claims": "id"}
    # Hash the values first because the sketch ignores empty strings.
    monthly_sketches = claims.groupBy("ndc", month_start(col("ts")).alias("month")).agg(
        count("*").alias("fills"),
        *[
            hll_sketch_agg(xxhash64(column), _HLL_PRECISION).alias(name)
            for name, column in source_cols.items()
        ],
    )
    return (
        monthly_sketches.withColumn(
            "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("ndc", "period")
        .agg(
            F.sum("fills").alias("fills"),
            *[
                least(hll_sketch_estimate(hll_union_agg(name)), F.sum("fills")).alias(
                    name
                )
                for name in source_cols
            ],
        )
    )


def find_frequent_prescriptions(
    claims: DataFrame, min_share: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Find every drug and quantity pair that accounts for at least ``min_share`` of all claims.

    The count error is at most ``max_error`` of all claims, so no pair below ``min_share - 2 * max_error``
    is reported. The bound is deterministic: a frequent-items sketch tracking m items has an error below 3.5 / m.
    """
    max_items = lit(math.ceil(3.5 / max_error))
    threshold = min_share - max_error
    # The sketch does not support structs. Numbers never contain the space delimiter; adding 0.0 normalizes -0.0.
    item = concat_ws(" ", col("quantity") + 0.0, "ndc")
    merged_sketch = (
        claims.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("fills"),
            call_function("approx_top_k_accumulate", item, max_items).alias("sketch"),
        )
        # Unlike a global aggregate, grouping by a constant key returns no rows for empty input.
        .groupBy(lit("all"))
        .agg(
            F.sum("fills").alias("total_fills"),
            call_function("approx_top_k_combine", col("sketch"), max_items).alias(
                "sketch"
            ),
        )
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), max_items)
    fields = split("item", " ", 2)
    return (
        merged_sketch.select("total_fills", inline(estimates))
        .filter(col("count") >= threshold * col("total_fills"))
        .select(
            fields[1].alias("ndc"),
            fields[0].cast("double").alias("quantity"),
            col("count").alias("est_fills"),
            "total_fills",
        )
    )
