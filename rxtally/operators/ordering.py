"""Window operations for groups that may be too large for one task.

A standard window sends each group to a single task. Here the rows are range-partitioned on both the group
keys and the sort columns, which yields contiguous, evenly sized partitions regardless of skew. Windows run
within each partition, and the values needed from other partitions are propagated separately.

Keys must not be null, and ``order_by`` must uniquely identify each row within a group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from rxtally.functions.partitions import is_first_in_partition
from rxtally.storage.scratch import materialize


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add values from the previous row in each group; ``columns`` maps output names to source columns."""
    return _with_offset_values(df, keys, order_by, columns, offset=-1)


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add values from the next row in each group; ``columns`` maps output names to source columns."""
    return _with_offset_values(df, keys, order_by, columns, offset=1)


def _with_offset_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
    offset: int,
) -> DataFrame:
    """Add lag or lead values, temporarily copying each partition's boundary row to the adjacent partition.

    Range bounds are sampled from actual rows, so no intermediate partition is empty.
    """
    partitioned = (
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by, ascending=offset > 0)
        .select(
            "*",
            spark_partition_id().alias("_home"),
            is_first_in_partition(monotonically_increasing_id()).alias("_is_edge"),
        )
    )
    partition_id = col("_home")
    targets = when(
        col("_is_edge"), array(partition_id, partition_id - offset)
    ).otherwise(array(partition_id))
    partition_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    return (
        partitioned.withColumn("_slice", explode(targets))
        .withColumns(
            {
                name: lead(source, offset).over(partition_window)
                for name, source in columns.items()
            }
        )
        .filter(col("_slice") == partition_id)
        .drop("_home", "_is_edge", "_slice")
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **exprs: Column,
) -> DataFrame:
    """Add each named expression's running sum through the current row, and its group total as ``<name>_total``."""
    return _with_running_aggregate(
        df,
        keys,
        order_by,
        exprs,
        F.sum,
        lambda local, prefix: local + zeroifnull(prefix),
    )


def with_running_min(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **exprs: Column,
) -> DataFrame:
    """Add each named expression's running minimum through the current row, ignoring nulls."""
    return _with_running_aggregate(df, keys, order_by, exprs, F.min, least).drop(
        *[f"{name}_total" for name in exprs]
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    exprs: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    if not keys:
        # A constant key avoids Spark's unpartitioned window warning; that window has only one row per range partition.
        return _with_running_aggregate(
            df.withColumn("_all", lit(0)), ["_all"], order_by, exprs, agg_fn, merge_fn
        ).drop("_all")

    # Range bounds are sampled, so materialize to ensure both consumers below see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        ),
        "slices",
    )

    # After aggregation, each group has at most one row per range partition, regardless of its size.
    cross_partition_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = cross_partition_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = cross_partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_aggregates = (
        partitioned.groupBy("_slice", *keys)
        .agg(*[agg_fn(expr).alias(name) for name, expr in exprs.items()])
        .select(
            "_slice",
            *keys,
            *[
                agg_fn(name).over(preceding_window).alias(f"_carried_{name}")
                for name in exprs
            ],
            *[agg_fn(name).over(full_window).alias(f"{name}_total") for name in exprs],
        )
    )

    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumns(
            {name: agg_fn(expr).over(running_window) for name, expr in exprs.items()}
        )
        .join(prefix_aggregates, ["_slice", *keys])
        .withColumns(
            {name: merge_fn(col(name), col(f"_carried_{name}")) for name in exprs}
        )
        .drop("_slice", *[f"_carried_{name}" for name in exprs])
    )
