"""Exact quantiles per group, without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from rxtally.operators.ordering import with_running_sums


def build_histogram(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return one row per group and distinct ``value``, with its row count as ``weight``."""
    return df.groupBy(*keys, value.alias("value")).agg(count("*").alias("weight"))


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Compute each group's ``weight`` and the named quantiles from ``build_histogram`` output with no null values.

    The quantile at p is the value at position p * (weight - 1), linearly interpolated between adjacent values.
    """
    cumulative_counts = with_running_sums(
        counts, keys, ["value"], rows_so_far=col("weight")
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("weight").alias("weight"),
        *[
            _interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ],
    )


def _interpolate_quantile(probability: float) -> Column:
    position = probability * (col("rows_so_far_total") - 1)
    lower = F.min(when(col("rows_so_far") > floor(position), col("value")))
    upper = F.min(when(col("rows_so_far") > ceil(position), col("value")))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
