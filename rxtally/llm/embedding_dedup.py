"""Detect near-duplicate vectors by counting collisions in random projections (Huang et al., 2015).

Vectors are sorted along many random directions. Two vectors collide in a projection if one lies in the window
centred on the other. Similar vectors collide in nearly all projections and unrelated ones in about a third, so
cosine similarity is computed only for pairs that reach a collision count calibrated to the target recall.

A window covers a fixed fraction of its input, so counting over the whole table would be quadratic. Vectors are
therefore partitioned by random hyperplanes into cells (LSH buckets) of a target size, and collisions are counted
within each cell. The partitioning is repeated until the target recall is reached; the ``deal`` column holds the
partitioning index. Pairs are never shuffled: each task outputs only per-vector edge counts and a spanning forest.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
    zeroifnull,
)

from rxtally.frames import union_all
from rxtally.llm.components import connected_components, find_component_roots
from rxtally.llm.frames import deduplicate_by_key, workspace
from rxtally.operators.joins import lookup_join
from rxtally.storage.scratch import materialize

PROJECTIONS = 32
CELL_SIZE = 512

# Window half-width, in standard deviations of the projected distance between two vectors at the threshold.
_HALF_WINDOW = 2.0
# Oversized cells are split into chunks of this many times the cell size. Each pair of chunks is processed as a tile.
_CELLS_PER_CHUNK = 3
# Limits how many copies of the vectors are shuffled at once.
_PARTITIONINGS_PER_PASS = 3


@dataclass(frozen=True)
class Search:
    """Parameters and executor-side logic for the similarity search."""

    threshold: float
    planes: int
    deals: int
    min_collisions: int
    seed: int

    @classmethod
    def calibrated(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        cell_size: int,
        seed: int = 0,
    ) -> "Search":
        """Build a search that finds pairs at the threshold with probability ``recall`` (higher for closer pairs)."""
        max_miss_prob = (1 - recall) / 2
        num_planes = (max(num_vectors - 1, 0) // cell_size).bit_length()
        split_prob = 1 - (1 - math.acos(threshold) / math.pi) ** num_planes
        num_partitionings = (
            math.ceil(math.log(max_miss_prob, split_prob)) if split_prob else 1
        )
        collision_prob = math.erf(_HALF_WINDOW / math.sqrt(2))
        pmf = (
            math.comb(PROJECTIONS, n)
            * collision_prob**n
            * (1 - collision_prob) ** (PROJECTIONS - n)
            for n in range(PROJECTIONS)
        )
        return cls(
            threshold,
            num_planes,
            num_partitionings,
            sum(miss_prob <= max_miss_prob for miss_prob in accumulate(pmf)),
            seed,
        )

    def cells(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's cell id per partitioning, built from its hyperplane sign bits and its dimension."""
        dims = vectors.value_lengths().to_numpy()
        cell_ids = np.empty((len(vectors), self.deals), np.int64)
        for dim in np.unique(dims).tolist():
            rows = np.flatnonzero(dims == dim)
            normals = np.random.default_rng([self.seed, dim]).normal(
                size=(dim, self.deals * self.planes)
            )
            sign_bits = (_normalize_rows(vectors.take(rows)) @ normals > 0).reshape(
                len(rows), self.deals, self.planes
            )
            cell_ids[rows] = sign_bits @ (1 << np.arange(self.planes)) + (
                dim << self.planes
            )
        return pa.FixedSizeListArray.from_arrays(cell_ids.ravel(), self.deals).cast(
            pa.list_(pa.int64())
        )

    def collisions(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Count, for each (query, point) pair, the projections in which the point falls in the query's window."""
        directions = np.random.default_rng([self.seed, points.shape[1], 1]).normal(
            size=(PROJECTIONS, points.shape[1])
        )
        half_window = _HALF_WINDOW * math.sqrt(2 - 2 * self.threshold)
        rank_dtype = np.min_scalar_type(2 * len(points))
        counts = np.zeros((len(queries), len(points)), np.uint8)
        for query_proj, point_proj in zip(
            directions @ queries.T, directions @ points.T
        ):
            sorted_proj = np.sort(point_proj)
            ranks = np.searchsorted(sorted_proj, point_proj).astype(rank_dtype)
            lo = np.searchsorted(sorted_proj, query_proj - half_window, "left").astype(
                rank_dtype
            )[:, None]
            hi = np.searchsorted(sorted_proj, query_proj + half_window, "right").astype(
                rank_dtype
            )[:, None]
            # Unsigned subtraction wraps around for ranks below the window, so one comparison checks both bounds.
            counts += (ranks - lo < hi - lo).view(np.uint8)
        return counts

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return ``vec_id``, ``links`` (edge count) and component ``root`` for each vector with an edge in the tile."""
        tile = tile.sort_by("vec_id")
        partitioning_idx, low_chunk, high_chunk = (
            tile[name][0].as_py() for name in ("deal", "low", "high")
        )
        ids, copy_counts, chunk_ids = (
            tile[name].to_numpy() for name in ("vec_id", "copies", "chunk")
        )
        unit_vectors = _normalize_rows(tile["embedding"].combine_chunks())
        left = np.flatnonzero(chunk_ids == low_chunk)
        right = np.flatnonzero(chunk_ids == high_chunk)

        candidate_mask = (
            self.collisions(unit_vectors[left], unit_vectors[right])
            >= self.min_collisions
        )
        if low_chunk == high_chunk:
            candidate_mask = np.triu(candidate_mask, 1)
        rows = candidate_mask.any(axis=1)
        columns = candidate_mask.any(axis=0)
        left, right = left[rows], right[columns]
        edge_mask = candidate_mask[rows][:, columns] & (
            unit_vectors[left] @ unit_vectors[right].T >= self.threshold
        )
        # Avoid double counting: assign each pair to the first partitioning in which it shares a cell.
        for cell_ids in (
            tile["cells"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
            .T[:partitioning_idx]
        ):
            edge_mask &= cell_ids[left, None] != cell_ids[right]

        rows, columns = np.nonzero(edge_mask)
        left, right = left[rows], right[columns]
        edge_counts = np.bincount(left, copy_counts[right], len(tile)) + np.bincount(
            right, copy_counts[left], len(tile)
        )
        roots = ids[find_component_roots(left, right, len(tile))]
        return pa.table(
            {"vec_id": ids, "links": edge_counts.astype(np.int64), "root": roots}
        ).filter(edge_counts > 0)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    cell_size: int = CELL_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows by ``embedding`` and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each id.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. Each such pair is
    found with probability at least ``recall``, and exact duplicates are always found. ``component_id`` is the
    smallest id in the connected component, and only that vector is marked ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors
    of different dimensions. Duplicate ids are reduced to one row with the greatest vector. Rows with a null id are
    dropped, and other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    with workspace(embeddings.sparkSession, "vectors") as scratch:
        embeddings = deduplicate_by_key(embeddings, "vec_id", "embedding")
        valid_df = embeddings.filter(_is_finite_nonzero(col("embedding")))
        search = Search.calibrated(
            embeddings.count(), threshold, recall, cell_size, seed
        )

        distinct_df = valid_df.groupBy("embedding").agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        )
        cells_udf = arrow_udf(lambda vectors: search.cells(vectors), "array<long>")
        distinct_df = scratch.save(
            distinct_df.withColumn("cells", cells_udf("embedding"))
        )
        canonical_df = distinct_df.filter("copies > 1").select(
            "embedding", col("vec_id").alias("original"), "copies"
        )
        duplicates_df = scratch.save(
            lookup_join(valid_df, canonical_df, "embedding").drop("embedding")
        )

        oversized_df = scratch.save(
            _find_oversized_cells(distinct_df, _CELLS_PER_CHUNK * cell_size)
        )
        passes = [
            range(start, start + _PARTITIONINGS_PER_PASS)
            for start in range(0, search.deals, _PARTITIONINGS_PER_PASS)
        ]
        edges_df = union_all(
            [
                scratch.save(
                    _find_edges_in_cells(
                        distinct_df, oversized_df, partitionings, search
                    )
                )
                for partitionings in passes
            ]
        )
        roots_df = connected_components(
            edges_df.select("vec_id", "root").union(
                duplicates_df.select("vec_id", "original")
            ),
            scratch,
        )

        edge_counts_df = edges_df.groupBy(col("vec_id").alias("original")).agg(
            F.sum("links").alias("links")
        )
        vectors_df = embeddings.select("vec_id").join(duplicates_df, "vec_id", "left")
        vectors_df = vectors_df.join(roots_df.toDF("vec_id", "root"), "vec_id", "left")
        vectors_df = lookup_join(
            vectors_df.withColumn("original", coalesce("original", "vec_id")),
            edge_counts_df,
            "original",
            "left",
        )
        result_df = vectors_df.select(
            "vec_id",
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            coalesce("root", "vec_id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
        return materialize(result_df, "near-duplicate-vectors")


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    return forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _find_oversized_cells(vectors_df: DataFrame, chunk_size: int) -> DataFrame:
    grouped_by_cell = vectors_df.select(
        posexplode("cells").alias("deal", "cell")
    ).groupBy("deal", "cell")
    return grouped_by_cell.agg(ceil(count("*") / chunk_size).alias("chunks")).filter(
        "chunks > 1"
    )


def _find_edges_in_cells(
    vectors_df: DataFrame,
    oversized_df: DataFrame,
    partitionings: Sequence[int],
    search: Search,
) -> DataFrame:
    exploded_df = vectors_df.select(
        "*", posexplode("cells").alias("deal", "cell")
    ).filter(col("deal").isin(*partitionings))
    exploded_df = lookup_join(
        exploded_df, oversized_df, ["deal", "cell"], "left"
    ).fillna({"chunks": 1})
    exploded_df = exploded_df.withColumn("chunk", pmod(xxhash64("vec_id"), "chunks"))
    exploded_df = exploded_df.withColumn(
        "partner", explode(sequence(lit(0), col("chunks") - 1))
    )
    tiles = exploded_df.withColumns(
        {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
    )
    tiles = tiles.drop("chunks", "partner").groupBy("deal", "cell", "low", "high")
    return tiles.applyInArrow(
        lambda tile: search.link_tile(tile), "vec_id long, links long, root long"
    )
