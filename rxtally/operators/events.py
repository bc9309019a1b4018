"""Event deduplication and joins between claims and their reverts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from rxtally.operators.joins import lookup_join

# Sort keys for deduplication: the first row per id in this order is kept.
CLAIM_ORDER = ("ts", "npi", "ndc", "price", "quantity")
REVERT_ORDER = ("ts", "claim_id")


def deduplicate_by_id(events: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per ``id``, sorted by ``order_by``, with the original row count in ``copies``.

    Uses an aggregate instead of a window so that partial aggregation collapses hot keys before the shuffle.
    """
    columns = [
        col("first")[name].alias(name) for name in events.columns if name in order_by
    ]
    return (
        events.groupBy("id")
        .agg(F.min(struct(*order_by)).alias("first"), count("*").alias("copies"))
        .select("id", *columns, "copies")
    )


def deduplicate_claims(claims: DataFrame) -> DataFrame:
    """Deduplicate claims by ``id``, keeping the row with the earliest fill time."""
    return deduplicate_by_id(claims, CLAIM_ORDER).drop("copies")


def aggregate_reverts_by_claim(reverts: DataFrame) -> DataFrame:
    """Return the revert count (``reverted``) and ``first_revert_ts`` for each referenced claim ``id``.

    Joining to this aggregate instead of the revert rows avoids fan-out when a claim has multiple reverts.
    """
    return reverts.groupBy(col("claim_id").alias("id")).agg(
        count("*").alias("reverted"), F.min("ts").alias("first_revert_ts")
    )


def with_reverts(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Add the revert count (``reverted``) and ``first_revert_ts`` to every claim row."""
    return lookup_join(
        claims, aggregate_reverts_by_claim(reverts), "id", "left"
    ).fillna({"reverted": 0})


def get_claim_outcomes(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Return deduplicated claims with ``first_revert_ts``, which is null for unreverted claims.

    Both sides are unique by id, so the join cannot be skewed and reuses the partitioning of their aggregations.
    """
    return deduplicate_claims(claims).join(
        aggregate_reverts_by_claim(reverts).drop("reverted"), "id", "left"
    )


def is_reverted() -> Column:
    """Return whether a row from ``get_claim_outcomes`` or ``with_reverts`` has at least one revert."""
    return col("first_revert_ts").isNotNull()


def get_unreverted_claims(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Return deduplicated claims that have not been reverted."""
    return (
        get_claim_outcomes(claims, reverts)
        .filter(~is_reverted())
        .drop("first_revert_ts")
    )


def without_reverted(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Return claim rows with no matching revert, preserving duplicates."""
    return lookup_join(
        claims,
        reverts.select(col("claim_id").alias("id")).distinct(),
        "id",
        "left_anti",
    )
