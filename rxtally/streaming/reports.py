"""Streaming jobs that incrementally update the three reports, with no limit on lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rxtally.datasets import CLAIMS, REVERTS
from rxtally.operators.quantities import quantity_counts, quantity_lists
from rxtally.operators.recommendations import chain_totals, recommend
from rxtally.plans.incremental import MetricsStore, union_events
from rxtally.storage.tables import AppendTable
from rxtally.streaming.job import StreamJob, build_overwrite_writer, validate_stream


class MetricsStream(StreamJob):
    """Maintains the metrics per pharmacy and drug.

    Each batch is one incremental load into a ``MetricsStore``. A stream-stream join would have to keep every event
    in executor state indefinitely, and would join all rows with a hot claim ID in a single task.
    """

    inputs = (CLAIMS, REVERTS)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._store = MetricsStore(spark, f"{path}/metrics")

    def read(self) -> DataFrame:
        return self._store.read()

    def _writers(
        self, claims: DataFrame, reverts: DataFrame
    ) -> dict[str, DataStreamWriter]:
        events_df = union_events(
            validate_stream(claims, CLAIMS), validate_stream(reverts, REVERTS)
        )
        return {
            "metrics": events_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: self._store.apply(batch_id, batch_df)
            )
        }


class TopChainsStream(StreamJob):
    """Maintains the two cheapest chains per drug for a static pharmacy list. State is one row per drug and chain."""

    inputs = (CLAIMS,)

    def __init__(self, spark: SparkSession, path: str, pharmacies: DataFrame):
        super().__init__(spark, path)
        self._pharmacies = pharmacies
        self._table = AppendTable(
            spark,
            f"{path}/top_chains",
            "ndc string, chain array<struct<name: string, avg_price: double>>",
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writers(self, claims: DataFrame) -> dict[str, DataStreamWriter]:
        totals_df = chain_totals(validate_stream(claims, CLAIMS), self._pharmacies)
        return {"top_chains": build_overwrite_writer(totals_df, self._table, recommend)}


class QuantitiesStream(StreamJob):
    """Maintains each drug's quantities, most frequent first. State is one count per drug and quantity."""

    inputs = (CLAIMS,)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._table = AppendTable(
            spark,
            f"{path}/quantities",
            "ndc string, most_prescribed_quantity array<double>",
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writers(self, claims: DataFrame) -> dict[str, DataStreamWriter]:
        counts_df = quantity_counts(validate_stream(claims, CLAIMS))
        return {
            "quantities": build_overwrite_writer(counts_df, self._table, quantity_lists)
        }
