"""Ingest claim and revert files as they arrive."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct
from pyspark.sql.streaming import DataStreamWriter

from rxtally.datasets import CLAIMS, REVERTS, TIME, Dataset
from rxtally.frames import union_with_label
from rxtally.operators.validation import filter_valid_rows
from rxtally.sources.deliveries import FILES_SCHEMA, FolderSource, rate_limit_options
from rxtally.sources.records import (
    DEFAULT_READ_OPTIONS,
    Load,
    ReadOptions,
    validated_schema,
    parse_files,
)
from rxtally.storage import filesystem
from rxtally.storage.publishing import publish_table
from rxtally.streaming.job import StreamJob, read_parquet_stream

_FILES_PER_RETRY = 1000


class FileIngestStream(StreamJob):
    """Validates streams of (file_path, received_at, body) rows, and appends each record exactly once.

    Each dataset has one table, partitioned by ``status``, so valid records, quarantined records and the list of
    unreadable files come from a single parse and are committed together.
    """

    inputs = (CLAIMS, REVERTS)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: ReadOptions = DEFAULT_READ_OPTIONS,
    ):
        super().__init__(spark, path)
        self._options = options

    def load(self, dataset: Dataset) -> Load:
        """Return all ingested records for a dataset, with the same views as a batch load."""
        return Load(
            dataset,
            self._appended(dataset.name, validated_schema(dataset)),
            is_stored=True,
        )

    def drain_folders(self, source: FolderSource) -> DataFrame:
        """Ingest all available files, then refresh and return the ``unreadable_files`` table.

        Files that Spark's streaming source skips are fetched individually and ingested through a staging folder.
        Files that are empty or cannot be opened are reported, and retried on every later run.
        """
        listings = {dataset: source.listed(dataset) for dataset in self.inputs}
        streams = [
            source.stream(dataset).union(self._fetched_files(dataset))
            for dataset in self.inputs
        ]
        self.drain(*streams)
        if sum(
            self._fetch_missed(source, dataset, listing_df)
            for dataset, listing_df in listings.items()
        ):
            self.drain(*streams)
        return self._report(
            union_with_label(
                {
                    d.name: self.load(d).accounting_for(listings[d]).unreadable()
                    for d in self.inputs
                }
            )
        )

    def events(self, dataset: Dataset, **options: str) -> DataFrame:
        """Return the valid records as a stream for downstream jobs. ``received_at`` is the file's arrival time."""
        schema = validated_schema(dataset).add("received_at", TIME)
        records_df = read_parquet_stream(
            self.spark, f"{self.path}/{dataset.name}", schema, **options
        )
        # Don't filter by status: a stream that starts on an empty table never discovers its partition column.
        return filter_valid_rows(records_df, dataset).select(
            "file_path", "row_index", *dataset.columns, "received_at"
        )

    def inputs_for(self, job: StreamJob) -> list[DataFrame]:
        """Return the ``events`` streams for a job, rate-limited unless it requires arrival order.

        Files within an ingested batch are unordered, so such a job must read each ingested batch in full.
        """
        options = {} if job.needs_arrival_order else rate_limit_options(self.spark)
        return [self.events(dataset, **options) for dataset in job.inputs]

    def read(self) -> DataFrame:
        return union_with_label(
            {dataset.name: self.load(dataset).valid() for dataset in self.inputs}
        ).select(
            "dataset",
            "file_path",
            "row_index",
            "id",
            "claim_id",
            "npi",
            "ndc",
            "price",
            "quantity",
            "ts",
        )

    def _writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        counts = [
            count_if(col("status") == status).alias(status)
            for status in ("valid", "rejected", "unreadable")
        ]
        writers = {}
        for dataset, files_df in zip(self.inputs, streams):
            # The parser passes file_path through unchanged, so pack the arrival time into it as a struct.
            packed_df = files_df.withColumn(
                "file_path", struct("file_path", "received_at")
            )
            parsed_df = parse_files(
                packed_df, dataset, self._options
            ).records.withColumnRenamed("file_path", "file")
            records_df = (
                parsed_df.select("file.*", "*")
                .drop("file")
                .observe(dataset.name, *counts)
            )
            writers[dataset.name] = self._appending(
                records_df, dataset.name
            ).partitionBy("status")
        return writers

    def _side_folder(self, dataset: Dataset) -> str:
        return f"{self.path}/fetched/{dataset.name}"

    def _fetched_files(self, dataset: Dataset) -> DataFrame:
        folder = self._side_folder(dataset)
        filesystem.make_folder(self.spark, folder)
        return read_parquet_stream(
            self.spark, folder, FILES_SCHEMA, **rate_limit_options(self.spark)
        ).drop("position")

    def _fetch_missed(
        self, source: FolderSource, dataset: Dataset, listing_df: DataFrame
    ) -> bool:
        """Write the listed files that the stream skipped to the staging folder. Return whether any were fetched."""
        skipped_paths = (
            row.file_path
            for row in self.load(dataset).passed_over(listing_df).toLocalIterator()
        )
        fetched_any = False
        while paths := list(islice(skipped_paths, _FILES_PER_RETRY)):
            files_df = source.named(paths, dataset)
            if not files_df.isEmpty():
                files_df.write.mode("append").parquet(self._side_folder(dataset))
                fetched_any = True
        return fetched_any

    def _report(self, unreadable_df: DataFrame) -> DataFrame:
        """Publish the table only if it has changed, since every replaced version is retained."""
        if filesystem.exists(self.spark, path := f"{self.path}/unreadable_files"):
            published_df = filesystem.read_parquet(
                self.spark, unreadable_df.schema, path
            )
            if (
                published_df.exceptAll(unreadable_df)
                .union(unreadable_df.exceptAll(published_df))
                .isEmpty()
            ):
                return published_df
        return publish_table(unreadable_df, self.path, "unreadable_files")
