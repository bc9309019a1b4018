"""Test the pharmacy similarity search against a brute-force all-pairs comparison."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rxtally.operators import peers
from rxtally.operators.peers import find_similar_pharmacies
from rxtally.queries import estimates
from tests.comparison import assert_same_rows, select


def assert_near_optimal_peers(result: pd.DataFrame, claims: pd.DataFrame) -> None:
    """Assert that Jaccard similarities are exact, correctly ranked, and sum to at least 95% of the true top five."""
    (rows, npis), (columns, drugs) = claims.npi.factorize(), claims.ndc.factorize()
    fills = np.zeros((len(npis), len(drugs)), dtype=np.float32)
    fills[rows, columns] = 1
    intersections = (fills @ fills.T).astype(float)
    sizes = fills.sum(axis=1, dtype=float)
    similarities = intersections / (sizes[:, None] + sizes - intersections) - np.eye(
        len(fills)
    )

    result = result.sort_values(["similarity", "peer_npi"], ascending=[False, True])
    assert (result.peer_rank == result.groupby("npi").cumcount() + 1).all() and (
        result.peer_rank <= 5
    ).all()
    assert (
        not result.duplicated(["npi", "peer_npi"]).any()
        and (result.similarity > 0).all()
    )
    assert (
        result.similarity
        == similarities[npis.get_indexer(result.npi), npis.get_indexer(result.peer_npi)]
    ).all()
    assert result.similarity.sum() >= 0.95 * np.sort(similarities)[:, -5:].sum()


def test_peers_are_near_optimal(spark, data_dir):
    result = estimates.similar_pharmacies(spark, data_dir).toPandas()

    assert_near_optimal_peers(result, select(data_dir, "SELECT * FROM valid_claims"))


def test_excludes_transitive_peers_without_shared_drug(spark):
    claims = spark.createDataFrame(
        [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2")], "npi string, ndc string"
    )
    expected = [
        ("a", "b", 1, 0.5),
        ("b", "a", 1, 0.5),
        ("b", "c", 2, 0.5),
        ("c", "b", 1, 0.5),
    ]

    assert_same_rows(find_similar_pharmacies(claims).collect(), expected)


@pytest.mark.parametrize(
    ("second_drug", "similarity"), [("string(id)", 1 / 3), ("'also common'", 1.0)]
)
def test_drug_shared_by_all_pharmacies_does_not_generate_all_pairs(
    spark, second_drug, similarity
):
    claims = spark.range(60_000).selectExpr(
        "string(id) AS npi", f"explode(array('common', {second_drug})) AS ndc"
    )

    counts = find_similar_pharmacies(claims).groupBy("similarity").count()

    assert_same_rows(counts.collect(), [(similarity, 5 * 60_000)])


def test_comparisons_scale_linearly_with_highly_overlapping_drug_sets(
    spark, monkeypatch
):
    original, pair_counts = peers._best_of, []
    monkeypatch.setattr(
        peers,
        "_best_of",
        lambda pairs, k: pair_counts.append(pairs.count()) or original(pairs, k),
    )

    def count_comparisons(num_pharmacies: int) -> int:
        samples = np.random.default_rng(1).random((2, 400 * num_pharmacies))
        codes = {"npi": samples[0] ** 3 * num_pharmacies, "ndc": 3000 ** samples[1]}
        claims = pd.DataFrame(codes).astype(int).drop_duplicates().astype(str)
        pair_counts.clear()
        result = find_similar_pharmacies(
            spark.createDataFrame(pa.Table.from_pandas(claims, preserve_index=False))
        )
        assert_near_optimal_peers(result.toPandas(), claims)
        return max(pair_counts)

    assert count_comparisons(1500) < 4 * count_comparisons(500)
