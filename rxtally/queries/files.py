"""Queries over archived input files: ingestion, data quality checks and JSON reports.

Queries that write output accept an ``output_dir``, which defaults to a new scratch directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rxtally.datasets import CLAIMS, INPUT_DATASETS, PHARMACIES, REVERTS, Dataset
from rxtally.frames import union_with_label
from rxtally.plans import intake, reports
from rxtally.sources import drift
from rxtally.sources.deliveries import ensure_min_partitions
from rxtally.sources.records import Load, recover_files
from rxtally.sources.warehouse import Warehouse
from rxtally.storage.publishing import publish_table
from rxtally.storage.scratch import new_scratch_path


def validate_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count valid pharmacy, claim and revert records, and report whether each dataset has any."""
    archive = Warehouse(spark, data_dir).archive(*INPUT_DATASETS)
    return reports.validate_inputs(
        archive, output_dir or new_scratch_path(spark, "output")
    )


def claim_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write metrics.json: fills, total price, average unit price and reverts per pharmacy and drug."""
    return _report(reports.METRICS, spark, data_dir, output_dir)


def top_chains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write top_chains.json: for each drug, the two chains that charge least per unit on average."""
    return _report(reports.TOP_CHAINS, spark, data_dir, output_dir)


def common_quantities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write most_prescribed_quantities.json: every quantity of each drug, from most to least frequent."""
    return _report(reports.QUANTITIES, spark, data_dir, output_dir)


def metrics_from_folder_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write metrics.json for listed pharmacies only, pooling the regular and the backfill folders."""
    return _report(
        reports.LISTED_METRICS, spark, data_dir, output_dir, roots=("input", "backfill")
    )


def run_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all three reports in a single pass over the files and return the union of their records."""
    archive = Warehouse(spark, data_dir).archive(*INPUT_DATASETS)
    return union_with_label(
        reports.run_all(archive, output_dir or new_scratch_path(spark, "output")),
        label="report",
    )


def load_claim_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid, typed claims from the input JSON files, with their source file and row index."""
    return _load_valid_records(CLAIMS, spark, data_dir, output_dir)


def load_revert_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid, typed reverts from the input JSON files, with their source file and row index."""
    return _load_valid_records(REVERTS, spark, data_dir, output_dir)


def load_pharmacy_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid pharmacies from the input CSV files, regardless of each file's column order."""
    return _load_valid_records(PHARMACIES, spark, data_dir, output_dir)


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input files that cannot be read or parsed, with the failure reason."""
    return _union_dataset_views(Load.unreadable, spark, data_dir)


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required columns entirely absent from each file, with the number of affected records."""
    return _union_dataset_views(Load.missing_columns, spark, data_dir)


def file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and valid record counts for each readable file."""
    return _union_dataset_views(Load.file_quality, spark, data_dir)


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid records to the quarantine table, with their source location and invalid columns."""
    archive = Warehouse(spark, data_dir).archive(*INPUT_DATASETS)
    rejected = intake.union_rejected_rows(
        {dataset.name: archive.load(dataset) for dataset in INPUT_DATASETS}
    )
    return publish_table(
        rejected,
        output_dir or new_scratch_path(spark, "output"),
        intake.QUARANTINE_TABLE,
    )


def recover_skipped_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid claims from files skipped because they contain a single JSON object or JSON Lines."""
    files = ensure_min_partitions(
        Warehouse(spark, data_dir).archive(CLAIMS).files(CLAIMS)
    )
    return (
        recover_files(files, CLAIMS)
        .valid()
        .withColumnRenamed("row_index", "line_index")
    )


def copied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates of earlier input files, which cause double counting in the reports."""
    archive = Warehouse(spark, data_dir).archive(*INPUT_DATASETS)
    return drift.copied_files(
        union_with_label(
            {dataset.name: archive.files(dataset) for dataset in INPUT_DATASETS}
        )
    )


def unexpected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields added or renamed upstream, which are silently dropped during ingestion."""
    archive = Warehouse(spark, data_dir).archive(*INPUT_DATASETS)
    return union_with_label(
        {
            d.name: drift.unexpected_fields(ensure_min_partitions(archive.files(d)), d)
            for d in INPUT_DATASETS
        }
    )


def _report(
    report: reports.Report,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    roots: tuple[str, ...] = ("input",),
) -> DataFrame:
    archive = Warehouse(spark, data_dir).archive(*report.inputs, roots=roots)
    return reports.run_report(
        report, archive, output_dir or new_scratch_path(spark, "output")
    )


def _load_valid_records(
    dataset: Dataset, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    archive = Warehouse(spark, data_dir).archive(dataset)
    report_dir = (
        f"{output_dir or new_scratch_path(spark, 'output')}/intake/{dataset.name}"
    )
    return intake.ingest_datasets(archive, [dataset], report_dir).valid(dataset)


def _union_dataset_views(
    view: Callable[[Load], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    archive = Warehouse(spark, data_dir).archive(*INPUT_DATASETS)
    return union_with_label(
        {dataset.name: view(archive.load(dataset)) for dataset in INPUT_DATASETS}
    )
