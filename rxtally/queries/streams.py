"""Queries that replay the warehouse tables through a new streaming job and return its stored output.

To run these jobs on live folders instead, see ``rxtally.streaming`` or the ``stream`` command.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxtally.datasets import CLAIMS, REVERTS
from rxtally.functions.times import timestamp_ntz_lit
from rxtally.sources.deliveries import ensure_min_partitions
from rxtally.sources.warehouse import Warehouse
from rxtally.storage.scratch import new_scratch_path
from rxtally.streaming.events import (
    ClaimStatusStream,
    DistinctEventsStream,
    PriceAlertsStream,
)
from rxtally.streaming.files import FileIngestStream
from rxtally.streaming.job import StreamJob
from rxtally.streaming.on_time import (
    DailyChainTotalsStream,
    RevertMatchesStream,
    Spread,
    estimate_num_buckets,
)
from rxtally.streaming.replay import replay
from rxtally.streaming.reports import MetricsStream, QuantitiesStream, TopChainsStream

_FILES_PER_CORE = 5000


def stream_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate claim and revert files as they arrive, and store each valid record once."""
    job = FileIngestStream(spark, new_scratch_path(spark, "stream"))
    archive = Warehouse(spark, data_dir).archive(*job.inputs)
    files = [ensure_min_partitions(archive.files(dataset)) for dataset in job.inputs]
    return replay(job, *files, rows_per_core=_FILES_PER_CORE)


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running metrics per pharmacy and drug, handling reverts that arrive before or after their claim."""
    return _replay_events(
        MetricsStream(spark, new_scratch_path(spark, "stream")), data_dir
    )


def stream_top_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the two cheapest chains per drug on each micro-batch of claims."""
    pharmacies = Warehouse(spark, data_dir).pharmacies()
    return _replay_events(
        TopChainsStream(spark, new_scratch_path(spark, "stream"), pharmacies), data_dir
    )


def stream_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each drug's quantities by frequency, updating on each micro-batch of claims."""
    return _replay_events(
        QuantitiesStream(spark, new_scratch_path(spark, "stream")), data_dir
    )


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each distinct claim and revert once, regardless of how late its duplicates arrive."""
    return _replay_events(
        DistinctEventsStream(spark, new_scratch_path(spark, "stream")), data_dir
    )


def stream_revert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reverts to claims filled up to 14 days earlier, keeping only recent events in state."""
    warehouse = Warehouse(spark, data_dir)
    job = RevertMatchesStream(
        spark,
        new_scratch_path(spark, "stream"),
        claim_spread=Spread.measured(warehouse.raw(CLAIMS), "id"),
        revert_spread=Spread.measured(warehouse.raw(REVERTS), "claim_id"),
        buckets=estimate_num_buckets(warehouse.raw(CLAIMS)),
    )
    return _replay_events(job, data_dir)


def stream_claim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current status of each claim ID: active, reverted, or a revert awaiting its claim."""
    return _replay_events(
        ClaimStatusStream(spark, new_scratch_path(spark, "stream")), data_dir
    )


def stream_daily_chain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fill counts and billed totals per chain and day, for claims that arrive within a week."""
    pharmacies = Warehouse(spark, data_dir).pharmacies()
    return _replay_events(
        DailyChainTotalsStream(spark, new_scratch_path(spark, "stream"), pharmacies),
        data_dir,
    )


def stream_price_alerts(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 7, 1)
) -> DataFrame:
    """Alert on claims received on or after ``as_of`` that are priced above twice the drug's historical median."""
    warehouse = Warehouse(spark, data_dir)
    is_historical = col("received_at") < timestamp_ntz_lit(as_of)
    job = PriceAlertsStream(
        spark,
        new_scratch_path(spark, "stream"),
        warehouse.claims().filter(is_historical),
    )
    return replay(job, warehouse.raw(CLAIMS).filter(~is_historical))


def _replay_events(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, *map(Warehouse(job.spark, data_dir).raw, job.inputs))
