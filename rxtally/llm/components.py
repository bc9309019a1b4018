"""Distributed connected components, computed without collecting edges to the driver."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from rxtally.llm.arrays import coalesce_batches
from rxtally.llm.frames import Workspace
from rxtally.operators.joins import lookup_join

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, workspace: Workspace, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns of long IDs. Edge direction is ignored and duplicates are allowed. The result is
    also an edge list, so it can be unioned with more edges and passed in again.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star, which takes
    few iterations even on long paths. Between iterations, each task locally contracts about ``links_per_task``
    edges. To handle skew, edges of high-degree nodes are pre-aggregated and their joins are split.
    """
    while True:
        edges = workspace.save(edges.toDF("node", "root"))
        edges = edges.coalesce(1 + edges.count() // links_per_task)
        edges = workspace.save(
            edges.mapInArrow(
                partial(_contract_edges, links_per_task), "node long, root long"
            )
        )
        neighbor_bounds = (
            _symmetrize_edges(edges)
            .groupBy("node")
            .agg(F.min("root").alias("least"), F.max("root").alias("greatest"))
        )
        neighbor_bounds = workspace.save(neighbor_bounds.filter("least < node"))
        if neighbor_bounds.filter("least < greatest").isEmpty():
            return neighbor_bounds.select("node", col("least").alias("root"))
        edges = _small_star(_large_star(edges, neighbor_bounds))


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """For each node in ``range(num_nodes)``, return the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _contract_edges(
    links_per_task: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, links_per_task):
        nodes, endpoint_indices = np.unique(
            np.concatenate([edges["node"], edges["root"]]), return_inverse=True
        )
        roots = nodes[find_component_roots(*np.split(endpoint_indices, 2), len(nodes))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _large_star(edges: DataFrame, neighbor_bounds: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to its smallest neighbor."""
    min_neighbors = neighbor_bounds.select(col("node").alias("root"), "least")
    return (
        lookup_join(edges, min_neighbors, "root", "left")
        .select("node", coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of those neighbors."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return lookup_join(edges, min_neighbors, "node").select(new_src, "least")
