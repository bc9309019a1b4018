"""Batch jobs that build the three JSON reports from input files.

Each job writes its ingestion reports to ``<output>/intake/<job>``, overwrites its previous JSON report, and
returns the published report. Empty reports are not written.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rxtally.datasets import CLAIMS, INPUT_DATASETS, PHARMACIES, REVERTS, Dataset
from rxtally.frames import union_with_label
from rxtally.operators.metrics import claim_metrics
from rxtally.operators.pharmacies import filter_listed_pharmacies
from rxtally.operators.quantities import common_quantities
from rxtally.operators.recommendations import top_chains
from rxtally.plans.intake import IngestionResult
from rxtally.session import run_concurrently
from rxtally.sources.deliveries import FileSource
from rxtally.storage.publishing import publish_json
from rxtally.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 5

# Consumers must load a whole JSON array into memory, so limit each part file to tens of megabytes.
_RECORDS_PER_PART = 250_000


@dataclass(frozen=True)
class Report:
    """A report definition: ``compute`` takes the valid records of ``inputs``; the result is sorted by ``order``."""

    name: str
    inputs: tuple[Dataset, ...]
    compute: Callable[..., DataFrame]
    order: tuple[str, ...]


def _listed_metrics(
    claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame
) -> DataFrame:
    return filter_listed_pharmacies(claim_metrics(claims, reverts), pharmacies)


METRICS = Report("metrics", (CLAIMS, REVERTS), claim_metrics, ("npi", "ndc"))
LISTED_METRICS = Report(
    "metrics", (CLAIMS, REVERTS, PHARMACIES), _listed_metrics, ("npi", "ndc")
)
TOP_CHAINS = Report("top_chains", (CLAIMS, PHARMACIES), top_chains, ("ndc",))
QUANTITIES = Report(
    "most_prescribed_quantities", (CLAIMS,), common_quantities, ("ndc",)
)
ALL_REPORTS = (METRICS, TOP_CHAINS, QUANTITIES)


def validate_inputs(source: FileSource, output_dir: str) -> DataFrame:
    """Count each dataset's valid records. ``passed`` is true if all three datasets have at least one."""
    intake = IngestionResult(source, INPUT_DATASETS)
    empty_datasets = [
        name
        for name, count in intake.account(f"{output_dir}/intake/validate").items()
        if not count
    ]
    if empty_datasets:
        log.error(
            "Validation failed: no valid records for %s", ", ".join(empty_datasets)
        )
    else:
        log.info("Validation passed")
    counts = union_with_label(
        {
            d.name: intake.valid(d).agg(F.count("*").alias("valid_rows"))
            for d in INPUT_DATASETS
        }
    )
    return counts.withColumns(
        {"has_data": col("valid_rows") > 0, "passed": lit(not empty_datasets)}
    )


def run_report(
    report: Report, source: FileSource, output_dir: str, parts: int | None = None
) -> DataFrame:
    """Read only the datasets that ``report`` needs, and write it to ``<output>/<name>.json``."""
    [published] = _write_reports(
        [report], IngestionResult(source, report.inputs), report.name, output_dir, parts
    )
    return published


def run_all(
    source: FileSource, output_dir: str, parts: int | None = None
) -> dict[str, DataFrame]:
    """Read each dataset once, write all three reports, and log a preview of each dataset and report."""
    intake = IngestionResult(source, INPUT_DATASETS)
    published = _write_reports(ALL_REPORTS, intake, "all", output_dir, parts)
    for dataset in INPUT_DATASETS:
        _log_preview(dataset.name, intake.valid(dataset))
    for report, df in zip(ALL_REPORTS, published):
        _log_preview(report.name, df, report.order)
    return {report.name: df for report, df in zip(ALL_REPORTS, published)}


def _write_reports(
    reports: Sequence[Report],
    intake: IngestionResult,
    job_name: str,
    output_dir: str,
    parts: int | None,
) -> list[DataFrame]:
    tasks = [partial(_write, report, intake, output_dir, parts) for report in reports]
    _, *published = run_concurrently(
        intake.spark, partial(intake.account, f"{output_dir}/intake/{job_name}"), *tasks
    )
    return published


def _write(
    report: Report, intake: IngestionResult, output_dir: str, parts: int | None
) -> DataFrame:
    result = report.compute(*map(intake.valid, report.inputs))
    df, stats = materialize_with_metrics(result, report.name, records=F.count("*"))
    if not stats["records"]:
        log.error("The %s report is empty and was not written", report.name)
        return df
    parts = parts or math.ceil(stats["records"] / _RECORDS_PER_PART)
    published = publish_json(df, output_dir, f"{report.name}.json", report.order, parts)
    log.info("Wrote %s/%s.json", output_dir, report.name)
    return published


def _log_preview(title: str, df: DataFrame, sort_cols: Sequence[str] = ()) -> None:
    if log.isEnabledFor(logging.INFO):
        preview_rows = (df.orderBy(*sort_cols) if sort_cols else df).take(_PREVIEW_ROWS)
        log.info(
            "First rows of %s:%s",
            title,
            "".join(f"\n  {row.asDict(recursive=True)}" for row in preview_rows),
        )
