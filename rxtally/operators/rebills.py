"""Trace reverted claims through their resubmissions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from rxtally.frames import union_all
from rxtally.functions.times import epoch_micros
from rxtally.operators.billing import cancel_time
from rxtally.operators.events import get_claim_outcomes, is_reverted
from rxtally.operators.joins import lookup_join
from rxtally.operators.ordering import with_running_min
from rxtally.storage.scratch import materialize, materialize_with_metrics

_PRESCRIPTION_KEYS = ["npi", "ndc", "quantity"]


def rebill_sequences(
    claims: DataFrame, reverts: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """For each reverted claim, return the final claim in its resubmission sequence and the number of ``hops``.

    A claim's successor is the first claim for the same pharmacy, drug and quantity submitted within
    ``max_gap`` after its cancellation.
    """
    outcomes = materialize(get_claim_outcomes(claims, reverts), "claim-outcomes")
    return _resolve_terminal_claims(_link_successors(outcomes, max_gap)).select(
        "id",
        col("target.id").alias("final_id"),
        "hops",
        col("target.price").alias("final_price"),
        col("target.reverted").alias("final_reverted"),
    )


def _link_successors(outcomes: DataFrame, max_gap: timedelta) -> DataFrame:
    """Link each reverted claim to a ``target``: its successor, or itself if it has none.

    Claims and cancellations are unioned into one timeline per prescription and scanned in reverse time
    order, so each cancellation is matched to at most one claim.
    """

    def time_bucket(ts: Column) -> Column:
        return floor(epoch_micros(ts) / (max_gap / timedelta(microseconds=1)))

    claim = struct("ts", "id", "price", is_reverted().alias("reverted"))
    event_time = col("moment")
    cancellations = outcomes.filter(is_reverted()).select(
        *_PRESCRIPTION_KEYS,
        cancel_time().alias("moment"),
        "id",
        claim.alias("cancelled")
    )
    buckets = sequence(time_bucket(event_time), time_bucket(event_time + max_gap))
    search_keys = cancellations.select(
        *_PRESCRIPTION_KEYS, explode(buckets).alias("period")
    ).distinct()
    candidates = lookup_join(
        outcomes.withColumn("period", time_bucket(col("ts"))),
        search_keys,
        [*_PRESCRIPTION_KEYS, "period"],
        "left_semi",
    ).select(
        *_PRESCRIPTION_KEYS, col("ts").alias("moment"), "id", claim.alias("submitted")
    )

    # Cancellations sort first on timestamp ties, so they match only strictly later claims.
    latest_first = [event_time.desc(), col("submitted").isNotNull(), desc("id")]
    timeline = with_running_min(
        union_all([cancellations, candidates]),
        _PRESCRIPTION_KEYS,
        latest_first,
        following=col("submitted"),
    )
    has_successor = coalesce(col("following.ts") <= event_time + max_gap, lit(False))
    return timeline.filter(col("cancelled").isNotNull()).select(
        "id",
        when(has_successor, col("following"))
        .otherwise(col("cancelled"))
        .alias("target"),
        has_successor.cast("int").alias("hops"),
        (has_successor & col("following.reverted")).alias("is_open"),
    )


def _resolve_terminal_claims(links: DataFrame) -> DataFrame:
    """Resolve each link to its terminal claim by pointer jumping.

    The distance covered doubles with every iteration, and links only point forward in time, so a sequence of
    n claims takes about log2(n) iterations. Each iteration rewrites only the unresolved (``is_open``) links.
    """
    is_open = col("is_open")
    resolved_dfs = []
    while True:
        links, metrics = materialize_with_metrics(
            links, "rebill-links", open=count_if(is_open)
        )
        resolved_dfs.append(links.filter(~is_open))
        if not metrics["open"]:
            return union_all(resolved_dfs)
        next_links = union_all([*resolved_dfs[:-1], links]).select(
            col("id").alias("via"), struct("target", "hops", "is_open").alias("onward")
        )
        links = lookup_join(
            links.filter(is_open).withColumn("via", col("target.id")), next_links, "via"
        ).select(
            "id",
            "onward.target",
            (col("hops") + col("onward.hops")).alias("hops"),
            "onward.is_open",
        )
