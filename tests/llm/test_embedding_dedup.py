import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from rxtally.llm.embedding_dedup import CELL_SIZE, Search, find_near_duplicate_vectors
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import reference_connected_components, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("cell_size", [CELL_SIZE, 32])
def test_clusters_and_duplicate_counts_match_brute_force(spark, cell_size):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(300, 32))[
        np.r_[np.zeros(400, int), rng.integers(300, size=700)]
    ]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.1, 0.25], size=(len(centroids), 1)
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    embeddings_df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result_df = find_near_duplicate_vectors(
        embeddings_df, recall=1 - 1e-7, cell_size=cell_size
    )

    assert collect_sorted_rows(result_df) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize("vectors", [1000, 10**6, 10**9])
def test_pairs_at_threshold_meet_target_recall_at_any_scale(vectors):
    rng = np.random.default_rng(1)
    left = l2_normalize(rng.normal(size=(1500, 64)))
    noise = rng.normal(size=(1500, 64))
    right = 0.95 * left + math.sqrt(1 - 0.95**2) * l2_normalize(
        noise - (noise * left).sum(axis=1, keepdims=True) * left
    )
    search = Search.calibrated(vectors, 0.95, 0.95, CELL_SIZE)

    meets_min_collisions = search.collisions(left, right) >= search.min_collisions
    shares_cell = np.equal(
        *[search.cells(pa.array(side.tolist())).to_pylist() for side in (left, right)]
    ).any(axis=1)

    assert (meets_min_collisions.diagonal() & shares_cell).mean() > 0.93
    assert (
        meets_min_collisions.sum() - meets_min_collisions.trace()
        < 1e-4 * meets_min_collisions.size
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_vectors = {
        20: [1.0, 0.0],
        21: [1.0, -0.0],
        22: [1e300, 1e298],
        23: [1e-300, 0.0],
        24: [-1.0, 0.0],
        25: [1.0, 0.0, 0.0],
    }
    rows = [
        *enumerate(invalid_vectors),
        *valid_vectors.items(),
        (20, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]

    result_df = find_near_duplicate_vectors(
        table(spark, rows, VECTORS_SCHEMA).withColumn("copies", lit("mine"))
    )

    assert collect_sorted_rows(result_df) == [
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        *[(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 22, 23)],
        *[(vec_id, 0, vec_id, True) for vec_id in (24, 25)],
    ]
    assert find_near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)).isEmpty()
