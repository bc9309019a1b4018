"""Shared sources, lifecycle management and exactly-once sinks for streaming jobs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rxtally.datasets import Dataset
from rxtally.operators.validation import is_valid
from rxtally.session import defaults_in_force
from rxtally.sources.deliveries import FILE_RETENTION_OPTIONS
from rxtally.storage.filesystem import escape_glob, read_parquet
from rxtally.storage.tables import AppendTable

log = logging.getLogger(__name__)

_POLL_INTERVAL_SECONDS = 5


def read_parquet_stream(
    spark: SparkSession, directory: str, schema: StructType, **options: str
) -> DataFrame:
    """Read the Parquet files in ``directory`` as a stream, passing ``options`` to Spark's file source.

    Adds a ``position`` column with the row's index in its file, so a salted join can distribute even identical rows.
    """
    df = (
        spark.readStream.schema(schema)
        .options(**FILE_RETENTION_OPTIONS, **options)
        .parquet(escape_glob(directory))
    )
    return df.withColumn("position", col("_metadata.row_index"))


def validate_stream(stream: DataFrame, dataset: Dataset) -> DataFrame:
    """Filter a stream to its valid rows, recording total and invalid row counts in each batch's progress report."""
    metrics = [count("*").alias("rows"), count_if(~is_valid(dataset)).alias("invalid")]
    return stream.observe(dataset.name, *metrics).filter(is_valid(dataset))


def monitor_queries(
    queries: Sequence[StreamingQuery],
    periodic_task: Callable[[], object] | None = None,
    interval_seconds: float = 0,
) -> None:
    """Log each batch's metrics until all queries terminate. Stop all queries on a failure or interrupt.

    If ``periodic_task`` is given, also run it indefinitely, sleeping ``interval_seconds`` between runs.
    """
    last_logged_batch = dict.fromkeys(queries, -1)
    try:
        while last_logged_batch or periodic_task:
            if periodic_task:
                periodic_task()
                sleep(interval_seconds)
            for query in list(last_logged_batch):
                terminated = query.awaitTermination(
                    timeout=0.01 if periodic_task else _POLL_INTERVAL_SECONDS
                )
                last_logged_batch[query] = _log_batches(
                    query, after=last_logged_batch[query]
                )
                if terminated:
                    del last_logged_batch[query]
    finally:
        for query in queries:
            query.stop()


def _log_batches(query: StreamingQuery, after: int) -> int:
    """Log non-empty batches with an ID greater than ``after`` and return the last logged batch ID."""
    for progress in query.recentProgress:
        if progress.batchId <= after or not progress.numInputRows:
            continue
        after = progress.batchId
        metrics = {name: row.asDict() for name, row in progress.observedMetrics.items()}
        log.info("Batch %d of %s: %s", progress.batchId, progress.name, metrics)
        if num_dropped := sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ):
            log.error(
                "%s ignored %d or more rows delivered out of received_at order",
                progress.name,
                num_dropped,
            )
    return after


class StreamJob(ABC):
    """One or more streaming queries whose tables and checkpoints are stored under ``path``.

    ``inputs`` lists the datasets of the unvalidated streams passed to ``start`` and ``drain``, in order.
    ``needs_arrival_order`` means that a batch must not contain rows received before those of an earlier batch.
    """

    inputs: tuple[Dataset, ...]
    needs_arrival_order = False

    def __init__(self, spark: SparkSession, path: str):
        if escape_glob(path) != path:
            # Spark ignores the file sink's metadata log for glob paths, which would expose uncommitted files.
            raise ValueError(
                f"the folder of a streaming job cannot have wildcard characters: {path}"
            )
        self.spark = spark
        self.path = path

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def _writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's writers by query name, fully configured except for the checkpoint and trigger."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writers = self._writers(*streams)
        trigger = trigger or {"processingTime": "0 seconds"}
        with defaults_in_force(self.spark):
            return [
                writer.trigger(**trigger).start(
                    queryName=f"{self.path}/{name}",
                    checkpointLocation=f"{self.path}/checkpoints/{name}",
                )
                for name, writer in writers.items()
            ]

    def drain(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(*streams, availableNow=True)
        monitor_queries(queries)
        return queries

    def _appending(self, df: DataFrame, table_name: str) -> DataStreamWriter:
        """Build a writer that appends to a Parquet table. The file sink's metadata log ensures exactly-once writes."""
        return df.writeStream.format("parquet").option(
            "path", f"{self.path}/{table_name}"
        )

    def _appended(self, table_name: str, schema: StructType | str) -> DataFrame:
        return read_parquet(self.spark, schema, f"{self.path}/{table_name}")


def build_upsert_writer(updates_df: DataFrame, table: AppendTable) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregation's updated groups into ``table`` after each batch."""
    return updates_df.writeStream.outputMode("update").foreachBatch(
        _make_idempotent_handler(table, table.merge)
    )


def build_overwrite_writer(
    aggregated_df: DataFrame,
    table: AppendTable,
    finalize: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a writer that applies ``finalize`` to the full aggregation and overwrites ``table`` after each batch."""

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(finalize(batch_df), batch_id)

    return aggregated_df.writeStream.outputMode("complete").foreachBatch(
        _make_idempotent_handler(table, overwrite_table)
    )


def _make_idempotent_handler(
    table: AppendTable, write_batch: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # This batch is being retried after a restart. It must still execute for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return handle_batch
