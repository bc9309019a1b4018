"""Streaming jobs with bounded lateness.

A row is *on time* if it was received between its ``ts`` and ``ts`` plus the allowed lateness, inclusive. Other
rows are quarantined in a ``set_aside`` table. Classifying rows by their own timestamps rather than by the
watermark makes the results independent of batch boundaries.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rxtally.datasets import CLAIMS, REVERTS, TEXT, Dataset
from rxtally.frames import union_with_label
from rxtally.functions.money import money_sum, to_cents
from rxtally.functions.times import as_utc_timestamp, epoch_micros
from rxtally.operators.joins import lookup_join, with_every_salt, with_one_salt
from rxtally.operators.pharmacies import get_primary_chains
from rxtally.operators.validation import is_valid
from rxtally.session import settings_in_force, stream_join_settings
from rxtally.storage.tables import AppendTable, TotalsTable
from rxtally.streaming.bundles import bundle_rows
from rxtally.streaming.job import StreamJob, validate_stream

ALLOWED_LATENESS = timedelta(days=7)

# Values that upstream systems send when the claim ID is unknown.
PLACEHOLDER_IDS = ("", "00000000-0000-0000-0000-000000000000")

CLAIMS_PER_BUNDLE = 32
DEFAULT_BUCKETS = 2**20

_BUNDLE_WINDOW = timedelta(days=14)
_STATE_KEY = ("bucket", "claim_salt", "revert_salt")
_COUNTING_BUCKETS = 2**14


@dataclass(frozen=True)
class Spread:
    """Salting configuration for claim IDs: ``hot_ways`` salts for ``hot_ids`` and ``ways`` salts for the rest.

    The other side of the join is replicated once per salt, so only hot keys get a high salt count.
    """

    ways: int = 2
    hot_ids: tuple[str, ...] = PLACEHOLDER_IDS
    hot_ways: int = 32

    @classmethod
    def measured(cls, history_df: DataFrame, id_col: str) -> "Spread":
        """Detect hot keys in ``history_df``. Each accounts for over 0.1% of the rows, so there are fewer than 1,000.

        The remaining keys are known to have few rows and are not salted.
        """
        is_hot = col("count") > max(history_df.count() / 1000, cls.hot_ways)
        # A hot key always falls in a hot bucket, so counting buckets first avoids shuffling all the other keys.
        ids_df = history_df.select(
            id_col, _hash_bucket(id_col, _COUNTING_BUCKETS).alias("bucket")
        ).dropna()
        hot_buckets = [
            row.bucket
            for row in ids_df.groupBy("bucket").count().filter(is_hot).collect()
        ]
        hot_ids_df = (
            ids_df.filter(col("bucket").isin(hot_buckets))
            .groupBy(id_col)
            .count()
            .filter(is_hot)
        )
        return cls(
            ways=1, hot_ids=tuple(sorted(row[id_col] for row in hot_ids_df.collect()))
        )

    def of(self, id_col: str) -> Column:
        return when(col(id_col).isin(list(self.hot_ids)), self.hot_ways).otherwise(
            self.ways
        )


def estimate_num_buckets(claims: DataFrame) -> int:
    """Estimate the bucket count that yields ``CLAIMS_PER_BUNDLE`` claims per bundle in the peak two-week window."""
    peak_count = (
        claims.groupBy(_bundle_window_index())
        .count()
        .agg(zeroifnull(F.max("count")))
        .first()[0]
    )
    return peak_count // CLAIMS_PER_BUNDLE + 1


def _hash_bucket(id_col: str, buckets: int) -> Column:
    return pmod(xxhash64(id_col), buckets)


def _bundle_window_index() -> Column:
    return floor(
        epoch_micros(col("ts")) / (_BUNDLE_WINDOW // timedelta(microseconds=1))
    )


class _OnTimeJob(StreamJob):
    def __init__(self, spark: SparkSession, path: str, lateness: timedelta):
        super().__init__(spark, path)
        self._lateness = lateness
        fields = {
            field.name: field
            for dataset in self.inputs
            for field in dataset.event_schema
        }
        self._set_aside_schema = (
            StructType(list(fields.values())).add("dataset", TEXT).add("reason", TEXT)
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows with their ``dataset`` and ``reason`` (invalid, early or late)."""
        return self._appended("set_aside", self._set_aside_schema)

    def _reason_to_set_aside(self, dataset: Dataset) -> Column:
        return (
            when(~is_valid(dataset), "invalid")
            .when(col("received_at") < col("ts"), "early")
            .when(col("received_at") > col("ts") + self._lateness, "late")
        )

    def _judged(self, *streams: DataFrame) -> DataFrame:
        """Union the streams, labeling each row with its ``dataset`` and quarantine ``reason`` (null if accepted)."""
        classified_dfs = {
            dataset.name: df.select(
                *dataset.event_schema.names,
                self._reason_to_set_aside(dataset).alias("reason"),
            )
            for dataset, df in zip(self.inputs, streams)
        }
        return union_with_label(classified_dfs)

    def _setting_aside(self, *streams: DataFrame) -> DataStreamWriter:
        metrics = [
            count_if(col("reason") == reason).alias(reason)
            for reason in ("invalid", "early", "late")
        ]
        quarantined_df = (
            self._judged(*streams)
            .filter(col("reason").isNotNull())
            .observe("set_aside", *metrics)
        )
        return self._appending(quarantined_df, "set_aside")

    def _on_time(self, df: DataFrame, dataset: Dataset) -> DataFrame:
        return validate_stream(df, dataset).filter(
            self._reason_to_set_aside(dataset).isNull()
        )


class RevertMatchesStream(_OnTimeJob):
    """Joins each on-time revert to the matching on-time claim rows that precede it by at most ``max_delay``.

    Rows are evicted from state once the watermark shows that they can no longer match. Both sides of the join
    are salted. The salting configuration and ``buckets`` determine the state key and must not change between runs.

    State overhead is per entry, and most claims are never reverted. IDs are therefore hashed into ``buckets``, and a
    batch's claims for one bucket and two-week window are bundled into one entry, which is searched for each revert.
    Use ``estimate_num_buckets`` to choose the bucket count; it does not affect the matches.

    Rows must arrive in ``received_at`` order, within the allowed lateness. ``set_aside`` lists those that do not.
    """

    inputs = (CLAIMS, REVERTS)
    needs_arrival_order = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_delay: timedelta = timedelta(days=14),
        lateness: timedelta = ALLOWED_LATENESS,
        claim_spread: Spread = Spread(),
        revert_spread: Spread = Spread(),
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, path, lateness)
        self._max_delay = max_delay
        self._buckets = buckets
        self._claim_salts = claim_spread.of("claim_id")
        self._revert_salts = revert_spread.of("claim_id")
        self._stragglers = AppendTable(
            spark, f"{path}/stragglers", self._set_aside_schema
        )
        self._progress = AppendTable(
            spark, f"{path}/progress", "dataset string, latest timestamp_ntz"
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows, plus on-time rows that arrived too far ``out_of_order`` to match reliably."""
        return super().set_aside().unionByName(self._stragglers.read())

    def read(self) -> DataFrame:
        return self._appended(
            "matches",
            "claim_id string, revert_id string, npi string, ndc string, price double, "
            "claim_ts timestamp_ntz, revert_ts timestamp_ntz",
        )

    def start(self, *streams: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        with settings_in_force(
            self.spark,
            stream_join_settings(self.spark, stops_soon="availableNow" in trigger),
        ):
            return super().start(*streams, **trigger)

    def _writers(
        self, claims: DataFrame, reverts: DataFrame
    ) -> dict[str, DataStreamWriter]:
        bundled_claims = self._claim_bundles(claims)
        salted_reverts = self._salted_reverts(reverts)
        # This range only tells Spark when to evict state. The one-day margin covers DST in the session time zone.
        dst_margin = timedelta(days=1)
        in_join_window = col("reverted_at").between(
            col("filled_at") - (_BUNDLE_WINDOW + dst_margin),
            col("filled_at") + (self._max_delay + dst_margin),
        )
        key_conditions = [
            bundled_claims[key] == salted_reverts[key] for key in _STATE_KEY
        ]
        contains_claim = array_contains("bundle.id", col("claim_id"))
        within_max_delay = col("revert_ts").between(
            col("ts"), col("ts") + self._max_delay
        )
        matches_df = (
            bundled_claims.join(
                salted_reverts, [*key_conditions, in_join_window, contains_claim]
            )
            .select("claim_id", "revert_id", "revert_ts", inline("bundle"))
            .filter((col("id") == col("claim_id")) & within_max_delay)
            .select(
                "claim_id",
                "revert_id",
                "npi",
                "ndc",
                "price",
                col("ts").alias("claim_ts"),
                "revert_ts",
            )
        )
        on_time_df = self._judged(claims, reverts).filter(col("reason").isNull())
        return {
            "matches": self._appending(matches_df, "matches"),
            "set_aside": self._setting_aside(claims, reverts),
            "stragglers": on_time_df.writeStream.foreachBatch(self._note_stragglers),
        }

    def _claim_bundles(self, claims: DataFrame) -> DataFrame:
        """Salt and bundle claims. ``filled_at`` is the latest claim's time, so state is kept while any can match."""
        salted_df = (
            self._on_time(claims, CLAIMS)
            .withColumn("claim_id", col("id"))
            .transform(with_one_salt, self._claim_salts, "claim_salt")
            .transform(with_every_salt, self._revert_salts, "revert_salt")
            .withColumns(
                {
                    "bucket": _hash_bucket("claim_id", self._buckets),
                    "period": _bundle_window_index(),
                }
            )
            .select(*_STATE_KEY, "period", "id", "npi", "ndc", "price", "ts")
        )
        return self._watermarked(
            bundle_rows(salted_df, [*_STATE_KEY, "period"]),
            "filled_at",
            array_max("bundle.ts"),
        )

    def _salted_reverts(self, reverts: DataFrame) -> DataFrame:
        return (
            self._watermarked(self._on_time(reverts, REVERTS), "reverted_at", col("ts"))
            .transform(with_one_salt, self._revert_salts, "revert_salt")
            .transform(with_every_salt, self._claim_salts, "claim_salt")
            .withColumn("bucket", _hash_bucket("claim_id", self._buckets))
            .withColumnsRenamed({"id": "revert_id", "ts": "revert_ts"})
        )

    def _watermarked(
        self, df: DataFrame, event_time_col: str, event_time: Column
    ) -> DataFrame:
        # The extra second keeps a row at exactly the allowed lateness ahead of the watermark.
        delay = self._lateness + timedelta(seconds=1)
        timestamped_df = df.withColumn(event_time_col, as_utc_timestamp(event_time))
        return timestamped_df.withWatermark(
            event_time_col, f"{delay.total_seconds()} seconds"
        )

    def _note_stragglers(self, on_time_df: DataFrame, batch_id: int) -> None:
        """Record out-of-order rows by tracking max event times, since Spark only counts rows behind its watermark."""
        max_ts_df = (
            self._progress.read(before=batch_id)
            .groupBy("dataset")
            .agg(F.max("latest").alias("latest"))
        )
        # The broadcast side has only one row per dataset.
        out_of_order_df = on_time_df.join(broadcast(max_ts_df), "dataset").filter(
            col("ts") < col("latest") - self._lateness
        )
        self._stragglers.merge(
            out_of_order_df.withColumn("reason", lit("out_of_order")), batch_id
        )
        self._progress.merge(
            on_time_df.groupBy("dataset").agg(F.max("ts").alias("latest")), batch_id
        )


class DailyChainTotalsStream(_OnTimeJob):
    """Aggregates daily fill counts and billed totals per chain from on-time claims and a static pharmacy list.

    Each batch adds its sums to a stored table. There is no state to evict, so claims can arrive in any order.
    """

    inputs = (CLAIMS,)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        pharmacies: DataFrame,
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, path, lateness)
        self._pharmacies = pharmacies
        self._table = TotalsTable(
            spark,
            f"{path}/daily_sums",
            "chain string, fill_date date, fills long, total_price double",
            keys=["chain", "fill_date"],
        )

    def read(self) -> DataFrame:
        return self._table.read().withColumn(
            "total_price", to_cents(col("total_price"))
        )

    def _writers(self, claims: DataFrame) -> dict[str, DataStreamWriter]:
        enriched_df = lookup_join(
            self._on_time(claims, CLAIMS), get_primary_chains(self._pharmacies), "npi"
        )
        return {
            "daily_sums": enriched_df.writeStream.foreachBatch(self._add),
            "set_aside": self._setting_aside(claims),
        }

    def _add(self, claims: DataFrame, batch_id: int) -> None:
        grouped = claims.groupBy("chain", col("ts").cast("date").alias("fill_date"))
        self._table.merge(
            grouped.agg(
                count("*").alias("fills"), money_sum("price").alias("total_price")
            ),
            batch_id,
        )
