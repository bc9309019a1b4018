"""Incremental updates of the metrics per pharmacy and drug."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc, zeroifnull

from rxtally.datasets import CLAIMS, REVERTS, Dataset
from rxtally.frames import union_with_label, union_all
from rxtally.functions.times import timestamp_ntz_lit
from rxtally.operators import metrics
from rxtally.operators.joins import lookup_join
from rxtally.operators.validation import filter_valid_rows
from rxtally.storage.scratch import materialize, materialize_with_metrics
from rxtally.storage.tables import AppendTable, BucketedTable, TotalsTable

log = logging.getLogger(__name__)

_EVENTS_SCHEMA = (
    "dataset string, id string, claim_id string, npi string, ndc string, price double, quantity double, "
    "ts timestamp_ntz, received_at timestamp_ntz"
)
_COUNTS_SCHEMA = "dataset string, id string, npi string, ndc string, copies long"
_TOTALS_SCHEMA = "npi string, ndc string, fills long, price_sum double, unit_price_sum double, unit_price_count long, reverted long"


class MetricsStore:
    """Persisted metric totals and the state needed to match claims and reverts across loads.

    Each load appends to three tables in order: its rows to a journal, their counts per claim id to a table
    bucketed by that id, and its aggregates to the totals. A revert can arrive any time before or after its claim,
    so counts can never be evicted. Bucketing ensures that only the current load's rows are shuffled.

    ``buckets`` applies only to a new store and defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_after: int = 50,
        buckets: int | None = None,
    ):
        self.spark = spark
        self._journal = AppendTable(
            spark, f"{path}/journal", _EVENTS_SCHEMA, compact_after
        )
        self._counts = BucketedTable(
            spark, f"{path}/counts", _COUNTS_SCHEMA, "id", buckets, compact_after
        )
        self._totals = TotalsTable(
            spark,
            f"{path}/totals",
            _TOTALS_SCHEMA,
            metrics.PHARMACY_DRUG_KEYS,
            compact_after,
        )
        if self._journal.version() is None and self.last_finished() is not None:
            raise ValueError(
                f"{path} has totals but no journal of the rows behind them; build the store anew"
            )

    def read(self) -> DataFrame:
        """Return the metrics across all completed loads."""
        return metrics.finalize_metrics(self._totals.read())

    def last_finished(self) -> int | None:
        return self._totals.version()

    def unfinished(self) -> int | None:
        """Return the id of the interrupted load, if any."""
        last_started = self._journal.version()
        return None if last_started == self.last_finished() else last_started

    def unseen(self, events: DataFrame) -> DataFrame:
        """Return the rows of an append-only ``union_events`` table that are not loaded yet, preserving duplicates.

        Deliveries with unchanged row counts per dataset and ``received_at`` are skipped. The rest are compared
        with the journal row by row, so a load may end mid-delivery and rows may arrive out of order.
        """
        events = events.select(*self._journal.schema.names)
        if self._journal.version() is None:
            return events
        delivery_keys = ["dataset", "received_at"]
        journal = self._journal.read()
        signed = union_all(
            [events.withColumn("sign", lit(1)), journal.withColumn("sign", lit(-1))]
        )
        changed = (
            signed.groupBy(*delivery_keys)
            .agg(F.sum("sign").alias("growth"))
            .filter("growth > 0")
            .drop("growth")
        )
        changed, stats = materialize_with_metrics(
            changed, "grown-deliveries", since=F.min("received_at").cast("string")
        )
        is_recent = col("received_at") >= lit(stats["since"]).cast("timestamp_ntz")
        incoming, existing = (
            lookup_join(df.filter(is_recent), changed, delivery_keys)
            for df in (events, journal)
        )
        return materialize(incoming.exceptAll(existing), "unseen-events")

    def apply(self, load: int, events: DataFrame) -> None:
        """Validate and merge ``union_events`` rows. Load ids must increase; an already merged load is skipped."""
        if self._totals.has(load):
            log.info("Load %d is merged already", load)
            return
        if (unfinished := self.unfinished()) not in (None, load):
            raise ValueError(
                f"load {unfinished} was interrupted and must be applied before load {load}"
            )

        self._journal.merge(events, load)
        claims, reverts = (
            filter_valid_rows(
                _filter_by_dataset(self._journal.last_changes(), dataset), dataset
            )
            for dataset in (CLAIMS, REVERTS)
        )
        claim_ids = union_all(
            [claims, reverts.select("dataset", col("claim_id").alias("id"))]
        )
        self._counts.merge(
            claim_ids.groupBy("dataset", "id", "npi", "ndc").agg(
                count("*").alias("copies")
            ),
            load,
        )
        with self._counts.in_buckets() as counts:
            grouped_changes = union_all([claims, new_matches(counts, load)]).groupBy(
                *metrics.PHARMACY_DRUG_KEYS
            )
            reverted = zeroifnull(F.sum("reverted")).alias("reverted")
            self._totals.merge(
                grouped_changes.agg(*metrics.price_aggregates(), reverted), load
            )


def union_events(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Union claims and reverts into one table or stream, labeled by a ``dataset`` column."""
    return union_with_label({CLAIMS.name: claims, REVERTS.name: reverts})


def new_matches(counts: DataFrame, load: int) -> DataFrame:
    """Return the matches a load adds: new claims joined to all reverts, and earlier claims joined to new reverts."""

    def count_matches(claims: DataFrame, reverts: DataFrame) -> DataFrame:
        matched = claims.join(
            reverts.groupBy("id").agg(F.sum("copies").alias("reverts")), "id"
        )
        return matched.select(
            "npi", "ndc", (col("copies") * col("reverts")).alias("reverted")
        )

    claims = _filter_by_dataset(counts, CLAIMS)
    reverts = _filter_by_dataset(counts, REVERTS)
    is_new = col("batch") == load
    return count_matches(claims.filter(is_new), reverts).union(
        count_matches(claims.filter(~is_new), reverts.filter(is_new))
    )


def run_incremental_loads(
    store: MetricsStore, claims: DataFrame, reverts: DataFrame, period: str = "quarter"
) -> DataFrame:
    """Merge unprocessed rows into the store, one load per ``period`` of ``received_at``, oldest first.

    A rerun first resumes any interrupted load from the journal. Returns the updated metrics.
    """
    events = union_events(claims, reverts)
    if (unfinished := store.unfinished()) is not None:
        store.apply(unfinished, events.limit(0))

    received_at = col("received_at")
    new_events = store.unseen(events)
    periods = new_events.groupBy(trunc(received_at.cast("date"), period)).agg(
        F.min(received_at), F.max(received_at)
    )
    for load, (_, min_ts, max_ts) in enumerate(
        sorted(periods.collect()), start=(store.last_finished() or 0) + 1
    ):
        log.info("Load %d has the deliveries from %s to %s", load, min_ts, max_ts)
        store.apply(
            load,
            new_events.filter(
                received_at.between(
                    timestamp_ntz_lit(min_ts), timestamp_ntz_lit(max_ts)
                )
            ),
        )
    return store.read()


def _filter_by_dataset(events: DataFrame, dataset: Dataset) -> DataFrame:
    return events.filter(col("dataset") == dataset.name)
