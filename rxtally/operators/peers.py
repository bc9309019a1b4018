"""Approximate nearest-neighbour search for pharmacies by the Jaccard similarity of the drugs they fill.

Comparing all pharmacies that share a drug is infeasible, since nearly all fill the common ones. The search is
iterative instead. Each iteration compares a pharmacy with its neighbours in new MinHash orderings, where similar
drug sets tend to be adjacent, and with its two-hop peers. This bounds the number of candidate pairs per pharmacy.

Each pharmacy's drug set is stored as a single array of hashes, bounded by the size of the drug catalogue.
"""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from rxtally.operators.joins import lookup_join
from rxtally.operators.ordering import with_lag
from rxtally.storage.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

ORDERINGS_PER_ITERATION = 32


def find_similar_pharmacies(
    claims: DataFrame, peers: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """For each pharmacy, find up to ``peers`` others that share a drug, with exact ``similarity`` and ``peer_rank``.

    Iteration stops when the relative increase in total similarity is at most ``tolerance``. Peer selection is
    approximate but deterministic.
    """
    drug_sets = _collect_drug_sets(claims)
    current_peers, previous_total = None, 0.0
    for iteration in count():
        pairs = _generate_candidate_pairs(drug_sets, iteration)
        if current_peers is not None:
            pairs = pairs.union(_expand_two_hop_pairs(current_peers))
        top_peers = _best_of(_score_pairs(pairs, drug_sets), peers)
        current_peers, metrics = materialize_with_metrics(
            top_peers, "peers", total=zeroifnull(F.sum("similarity"))
        )
        log.info(
            "After %d sweeps, the similarities sum to %.1f",
            iteration + 1,
            metrics["total"],
        )
        if metrics["total"] <= (1 + tolerance) * previous_total + 1e-9:
            return current_peers
        previous_total = metrics["total"]


def _collect_drug_sets(claims: DataFrame) -> DataFrame:
    """Collect each pharmacy's distinct ``drugs`` as 64-bit hashes of their codes."""
    pharmacy_drugs = claims.select("npi", xxhash64("ndc").alias("drug")).distinct()
    return materialize(
        pharmacy_drugs.groupBy("npi").agg(collect_list("drug").alias("drugs")),
        "assortments",
    )


def _generate_candidate_pairs(drug_sets: DataFrame, iteration: int) -> DataFrame:
    """Pair pharmacies that are adjacent in one of this iteration's orderings. Each pair shares at least one drug."""

    def seeded_hash(seed: int, value: Column | str) -> Column:
        return xxhash64(lit(seed), "order", value)

    def minhash(seed: int) -> Column:
        return array_min(transform("drugs", lambda drug: seeded_hash(seed, drug)))

    orderings = sequence(
        lit(iteration * ORDERINGS_PER_ITERATION),
        lit((iteration + 1) * ORDERINGS_PER_ITERATION - 1),
    )
    keys = {
        "bucket": minhash(0),
        "hash": minhash(1),
        "size": size("drugs"),
        "lot": seeded_hash(2, "npi"),
    }
    signatures = (
        _spread(drug_sets, "npi")
        .withColumn("order", explode(orderings))
        .withColumns(keys)
        .drop("drugs")
    )
    adjacent_pairs = with_lag(
        signatures,
        ["order", "bucket"],
        ["hash", "size", "lot", "npi"],
        {"peer_npi": "npi"},
    )
    return adjacent_pairs.select("npi", "peer_npi")


def _expand_two_hop_pairs(current_peers: DataFrame) -> DataFrame:
    pairs = current_peers.select("npi", "peer_npi")
    return pairs.union(
        lookup_join(
            pairs.toDF("npi", "via"), pairs.toDF("via", "peer_npi"), "via"
        ).drop("via")
    )


def _score_pairs(pairs: DataFrame, drug_sets: DataFrame) -> DataFrame:
    """Compute the Jaccard ``similarity`` once per unordered pair."""
    pair_keys = ("npi", "peer_npi")
    canonical_pairs = (
        pairs.filter("npi != peer_npi")
        .select(least(*pair_keys), greatest(*pair_keys))
        .toDF(*pair_keys)
    )
    with_drugs = lookup_join(
        _spread(canonical_pairs, *pair_keys).distinct(), drug_sets, "npi"
    )
    with_peer_drugs = lookup_join(
        with_drugs, drug_sets.toDF("peer_npi", "peer_drugs"), "peer_npi"
    )
    overlap_counts = with_peer_drugs.withColumn(
        "shared", size(array_intersect("drugs", "peer_drugs"))
    )
    union_size = size("drugs") + size("peer_drugs") - col("shared")
    return overlap_counts.select(
        *pair_keys, (col("shared") / union_size).alias("similarity")
    )


def _best_of(compared: DataFrame, peers: int) -> DataFrame:
    """Return the top ``peers`` matches for each pharmacy by similarity.

    Two-hop pairs may share no drugs. They rank last and are dropped after ranking, because filtering earlier
    would evaluate each similarity twice.
    """
    symmetric_pairs = explode(create_map("npi", "peer_npi", "peer_npi", "npi")).alias(
        "npi", "peer_npi"
    )
    similarity_window = Window.partitionBy("npi").orderBy(
        desc("similarity"), "peer_npi"
    )
    return (
        compared.select(symmetric_pairs, "similarity")
        .select(
            "npi",
            "peer_npi",
            row_number().over(similarity_window).alias("peer_rank"),
            "similarity",
        )
        .filter((col("peer_rank") <= peers) & (col("similarity") > 0))
    )


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce these small but compute-heavy partitions."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
