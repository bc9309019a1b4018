"""The ingestion step of every file-based job: parse files once and report rejected rows and skipped files."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size

from rxtally.datasets import Dataset
from rxtally.frames import union_with_label
from rxtally.session import map_concurrently, run_concurrently
from rxtally.sources.deliveries import FileSource
from rxtally.sources.records import Load
from rxtally.storage.publishing import publish_table

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "rejected_rows"
FILE_REPORT_TABLE = "file_report"
_MAX_LOGGED_FILES = 20


class IngestionResult:
    """Records from the given datasets' files, parsed and validated once."""

    def __init__(self, source: FileSource, datasets: Sequence[Dataset]):
        self.spark = source.spark
        materialized_loads = map_concurrently(
            self.spark, lambda dataset: source.load(dataset).stored(), datasets
        )
        self.loads = {load.dataset.name: load for load in materialized_loads}

    def valid(self, dataset: Dataset) -> DataFrame:
        return self.loads[dataset.name].valid()

    def create_views(self) -> None:
        """Register each dataset's valid records as a temporary view named after the dataset."""
        for name, load in self.loads.items():
            load.valid().createOrReplaceTempView(name)

    def account(self, report_dir: str) -> dict[str, int]:
        """Write the ingestion reports and return the number of valid records per dataset.

        Writes two tables to ``report_dir``: ``rejected_rows`` with every invalid record, and
        ``file_report`` with each file's row counts, missing columns or skip reason. Logs a summary.
        """
        file_report = union_with_label(
            {name: load.file_report() for name, load in self.loads.items()}
        )
        valid_counts, _ = run_concurrently(
            self.spark,
            lambda: _log_summary(
                publish_table(file_report, report_dir, FILE_REPORT_TABLE), report_dir
            ),
            lambda: publish_table(
                union_rejected_rows(self.loads), report_dir, QUARANTINE_TABLE
            ),
        )
        return {name: valid_counts.get(name, 0) for name in self.loads}


def ingest_datasets(
    source: FileSource, datasets: Sequence[Dataset], report_dir: str
) -> IngestionResult:
    """Read and validate the datasets' files, and write the ingestion reports to ``report_dir``."""
    result = IngestionResult(source, datasets)
    result.account(report_dir)
    return result


def union_rejected_rows(loads: Mapping[str, Load]) -> DataFrame:
    """Union the rejected records of all loads. The result is small, so it is rebalanced into fewer files."""
    return union_with_label(
        {name: load.rejected() for name, load in loads.items()}
    ).hint("rebalance")


def _log_summary(file_report: DataFrame, report_dir: str) -> dict[str, int]:
    """Log each dataset's counts and the first invalid files; return the valid record count per dataset."""
    has_missing_columns = size("missing_columns") > 0
    summary = (
        file_report.groupBy("dataset")
        .agg(
            count("*").alias("files"),
            count("reason").alias("unreadable"),
            count_if(has_missing_columns).alias("incomplete"),
            F.sum("valid_rows").alias("valid"),
            F.sum("invalid_rows").alias("rejected"),
        )
        .collect()
    )
    for row in sorted(summary):
        log.log(
            (
                logging.WARNING
                if row.unreadable or row.incomplete or row.rejected
                else logging.INFO
            ),
            "%(dataset)s: %(valid)d valid and %(rejected)d rejected records in %(files)d files, of which "
            "%(unreadable)d are unreadable and %(incomplete)d lack columns; details are in %(report_dir)s",
            row.asDict() | {"report_dir": report_dir},
        )
    if any(row.unreadable or row.incomplete for row in summary):
        invalid_files = file_report.filter(
            col("reason").isNotNull() | has_missing_columns
        )
        for file in invalid_files.orderBy("file_path").take(_MAX_LOGGED_FILES):
            if file.reason:
                log.warning("Skipped %s: %s", file.file_path, file.reason)
            else:
                log.warning(
                    "%s lacks the columns %s",
                    file.file_path,
                    ", ".join(file.missing_columns),
                )
    return {row.dataset: row.valid for row in summary}
