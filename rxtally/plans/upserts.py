"""Persisted master tables of claims and pharmacies, updated by upserting new deliveries.

Each upsert is atomic and writes only the changed rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from rxtally.datasets import CLAIMS, PHARMACY_UPDATES, TEXT
from rxtally.frames import union_all
from rxtally.operators.events import CLAIM_ORDER, deduplicate_claims
from rxtally.operators.joins import prefilter_by_keys
from rxtally.operators.pharmacies import get_latest_updates, get_primary_chains
from rxtally.operators.validation import filter_invalid_rows, filter_valid_rows
from rxtally.plans.intake import ingest_datasets
from rxtally.sources.deliveries import FileSource
from rxtally.storage.publishing import publish_table
from rxtally.storage.tables import UpsertTable

_INITIAL_VERSION = 0


class ClaimStore:
    """The claims table, deduplicated by id to keep the first row by ``CLAIM_ORDER`` across all deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        schema = CLAIMS.schema.add("outcome", TEXT).add("merge_no", "long")
        self._table = UpsertTable(spark, f"{path}/claims", schema, keys=["id"])

    def initialize(self, claims: DataFrame) -> None:
        """Initialize the store from valid claims. Does nothing if the store already exists."""
        initial_rows = deduplicate_claims(claims).withColumn("outcome", lit("inserted"))
        self._merge(initial_rows, _INITIAL_VERSION)

    def merge_files(self, source: FileSource) -> None:
        """Upsert valid records from the source files; report rejected ones in the store's ``intake`` directory."""
        version = _next_version(self._table)
        incoming = ingest_datasets(
            source, [CLAIMS], f"{self.path}/intake/{version}"
        ).valid(CLAIMS)
        sort_key = struct(*CLAIM_ORDER)
        existing = prefilter_by_keys(self._table.read(), incoming, "id").select(
            "id", sort_key.alias("stored")
        )
        outcome = when(col("stored").isNull(), "inserted").when(
            sort_key < col("stored"), "replaced"
        )
        joined = (
            deduplicate_claims(incoming)
            .join(existing, "id", "left")
            .withColumn("outcome", outcome)
        )
        self._merge(joined.filter(col("outcome").isNotNull()), version)

    def read(self) -> DataFrame:
        """Return all claims with their ``outcome`` in the latest merge: inserted, replaced or kept."""
        in_last_merge = col("merge_no") == self._table.version()
        outcome = when(in_last_merge, col("outcome")).otherwise("kept")
        return self._table.read().select(*CLAIMS.columns, outcome.alias("outcome"))

    def _merge(self, df: DataFrame, version: int) -> None:
        self._table.merge(df.withColumn("merge_no", lit(version).cast("long")), version)


class PharmacyStore:
    """The pharmacy table, with one current chain per npi.

    Each row stores the timestamps of its latest update, so a late-arriving older update cannot overwrite it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._table = UpsertTable(
            spark, f"{path}/pharmacies", PHARMACY_UPDATES.event_schema, keys=["npi"]
        )

    def initialize(self, pharmacies: DataFrame) -> None:
        """Initialize the store from a valid pharmacy list. Does nothing if the store already exists."""
        null_ts = lit(None).cast("timestamp_ntz")
        initial_rows = get_primary_chains(pharmacies).withColumns(
            {"ts": null_ts, "received_at": null_ts}
        )
        self._table.merge(initial_rows, _INITIAL_VERSION)

    def apply(self, raw_updates: DataFrame) -> DataFrame:
        """Upsert valid updates, quarantine invalid ones, and return every pharmacy with its ``outcome``."""
        version = _next_version(self._table)
        publish_table(
            filter_invalid_rows(raw_updates, PHARMACY_UPDATES),
            f"{self.path}/rejected_updates",
            str(version),
        )

        existing = self._table.read()
        applied_updates = existing.filter(col("ts").isNotNull())
        latest_updates = get_latest_updates(
            union_all(
                [applied_updates, filter_valid_rows(raw_updates, PHARMACY_UPDATES)]
            )
        )
        self._table.merge(
            latest_updates.join(applied_updates, latest_updates.columns, "left_anti"),
            version,
        )

        outcome = (
            when(col("previous_chain").isNull(), "added")
            .when(col("chain") != col("previous_chain"), "changed")
            .otherwise("kept")
        )
        previous_chains = existing.select("npi", col("chain").alias("previous_chain"))
        return (
            self.read()
            .join(previous_chains, "npi", "left")
            .withColumn("outcome", outcome)
        )

    def read(self) -> DataFrame:
        return self._table.read().select("npi", "chain")


def _next_version(table: UpsertTable) -> int:
    return (table.version() or _INITIAL_VERSION) + 1
