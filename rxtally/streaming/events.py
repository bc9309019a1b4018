"""Streaming jobs that process individual events, regardless of how late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, when
from pyspark.sql.streaming import DataStreamWriter

from rxtally.datasets import CLAIMS, REVERTS, TEXT, TIME
from rxtally.frames import union_with_label, union_all
from rxtally.functions.money import round_for_comparison, is_priced
from rxtally.operators.events import CLAIM_ORDER
from rxtally.operators.prices import compute_median_prices, with_price_ratio
from rxtally.storage.tables import AppendTable, UpsertTable
from rxtally.streaming.job import StreamJob, build_upsert_writer, validate_stream


class DistinctEventsStream(StreamJob):
    """Deduplicates claims and reverts, appending only the first occurrence of each.

    State has one entry per distinct event and never expires. It is stored in RocksDB by default.
    """

    inputs = (CLAIMS, REVERTS)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._table = AppendTable(
            spark,
            f"{path}/events",
            "dataset string, id string, claim_id string, npi string, ndc string, price double, "
            "quantity double, ts timestamp_ntz",
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        events_df = union_with_label(
            {
                d.name: validate_stream(df, d).select(*d.columns)
                for d, df in zip(self.inputs, streams)
            }
        )
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. In a stream,
        # current_timestamp is the batch timestamp, which stays the same when a batch is replayed.
        new_events_df = (
            events_df.withColumn("batch", current_timestamp())
            .groupBy(*events_df.columns)
            .agg((F.min("batch") == F.max("batch")).alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )
        return {"events": build_upsert_writer(new_events_df, self._table)}


class ClaimStatusStream(StreamJob):
    """Tracks the status of each claim id: ``active``, ``reverted``, or ``awaiting_claim``.

    State has one entry per id and never expires. It is stored in RocksDB by default.
    """

    inputs = (CLAIMS, REVERTS)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = CLAIMS.schema.add("reverted_at", TIME).add("status", TEXT)
        self._table = UpsertTable(spark, f"{path}/status", schema, keys=["id"])

    def read(self) -> DataFrame:
        return self._table.read()

    def _writers(
        self, claims_df: DataFrame, reverts_df: DataFrame
    ) -> dict[str, DataStreamWriter]:
        valid_claims_df = validate_stream(claims_df, CLAIMS).select(
            "id", struct(*CLAIM_ORDER).alias("claim")
        )
        valid_reverts_df = validate_stream(reverts_df, REVERTS).select(
            col("claim_id").alias("id"), col("ts").alias("reverted_at")
        )
        status = (
            when(col("claim").isNull(), "awaiting_claim")
            .when(col("reverted_at").isNull(), "active")
            .otherwise("reverted")
        )
        status_df = (
            union_all([valid_claims_df, valid_reverts_df])
            .groupBy("id")
            .agg(
                F.min("claim").alias("claim"), F.min("reverted_at").alias("reverted_at")
            )
            .select("id", "claim.*", "reverted_at", status.alias("status"))
        )
        return {"status": build_upsert_writer(status_df, self._table)}


class PriceAlertsStream(StreamJob):
    """Appends claims whose unit price exceeds ``factor`` times their drug's baseline unit price.

    Baseline prices are the medians of the valid claims in ``history``. They are persisted on the first run,
    so that a restart uses the same baseline. The query is stateless.
    """

    inputs = (CLAIMS,)

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame, factor: float = 2.0
    ):
        super().__init__(spark, path)
        self._history = history
        self._factor = factor
        self._usual_prices = AppendTable(
            spark, f"{path}/usual_prices", "ndc string, median_price double"
        )

    def read(self) -> DataFrame:
        return self._appended(
            "alerts",
            "id string, npi string, ndc string, ts timestamp_ntz, unit_price double, usual_price double",
        )

    def _writers(self, claims_df: DataFrame) -> dict[str, DataStreamWriter]:
        if self._usual_prices.version() is None:
            self._usual_prices.replace(compute_median_prices(self._history), version=0)
        alerts_df = (
            with_price_ratio(
                validate_stream(claims_df, CLAIMS).filter(is_priced()),
                self._usual_prices.read(),
            )
            .filter(round_for_comparison(col("price_ratio")) > self._factor)
            .withColumnRenamed("median_price", "usual_price")
            .drop("price_ratio")
        )
        return {"alerts": self._appending(alerts_df, "alerts")}
