"""Backfill a streaming job from stored tables."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, percentile_approx, size

from rxtally.frames import union_all
from rxtally.functions.times import epoch_micros, timestamp_ntz_lit
from rxtally.session import map_concurrently
from rxtally.storage import filesystem
from rxtally.streaming.job import StreamJob, read_parquet_stream

ROWS_PER_CORE = 500_000


def replay(
    job: StreamJob,
    *tables: DataFrame,
    min_batches: int = 2,
    rows_per_core: int = ROWS_PER_CORE,
) -> DataFrame:
    """Replay ``tables``, one per job input, through a new job and return its result.

    Rows land under ``<job.path>/landing`` in ``received_at`` order, split into ``min_batches`` batches of similar
    size, or more if needed to stay near ``rows_per_core``. The job drains each batch and resumes from its
    checkpoint for the next, as in a scheduled run. The tables are copied only once, regardless of the batch count.
    """
    spark = job.spark
    inputs = {
        dataset.name: table for dataset, table in zip(job.inputs, tables, strict=True)
    }
    boundaries = _compute_batch_boundaries(
        tables, min_batches, rows_per_core * spark.sparkContext.defaultParallelism
    )
    boundary_timestamps = array(
        *[
            timestamp_ntz_lit(date(1970, 1, 1)) + timedelta(microseconds=micros)
            for micros in boundaries
        ]
    )
    batch_index_expr = size(
        F.filter(
            boundary_timestamps.cast("array<timestamp_ntz>"),
            lambda ts: ts <= col("received_at"),
        )
    )

    def stage_input(name: str) -> None:
        inputs[name].withColumn("wave", batch_index_expr).write.partitionBy(
            "wave"
        ).parquet(f"{job.path}/waiting/{name}")
        filesystem.make_folder(spark, f"{job.path}/landing/{name}")

    def read_landing_stream(name: str) -> DataFrame:
        return read_parquet_stream(
            spark,
            f"{job.path}/landing/{name}",
            inputs[name].schema,
            recursiveFileLookup="true",
        )

    map_concurrently(spark, stage_input, inputs)
    for batch_index in range(len(boundaries) + 1):
        for name in inputs:
            if filesystem.exists(
                spark, staging_path := f"{job.path}/waiting/{name}/wave={batch_index}"
            ):
                filesystem.move(
                    spark, staging_path, f"{job.path}/landing/{name}/{batch_index}"
                )
        job.drain(*map(read_landing_stream, inputs))
    return job.read()


def _arrival_micros() -> Column:
    return epoch_micros(col("received_at"))


def _compute_batch_boundaries(
    tables: Sequence[DataFrame], min_batches: int, rows_per_batch: int
) -> list[int]:
    arrivals_df = union_all(
        table.select(_arrival_micros().alias("arrival")) for table in tables
    )
    num_batches = max(min_batches, math.ceil(arrivals_df.count() / rows_per_batch))
    percentiles = [batch_index / num_batches for batch_index in range(num_batches)]
    batch_starts = (
        arrivals_df.agg(
            percentile_approx("arrival", percentiles, 50 * num_batches)
        ).first()[0]
        or []
    )
    return sorted(set(batch_starts))[1:]
