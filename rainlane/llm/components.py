"""Connected components by distributed union-find.

Upstream tasks already reduce the edges they generate to spanning trees. Each subsequent pass
partitions the edges by node, runs union-find within each partition, and replaces each node with
one of its assigned roots. Roots are chosen by a hash that is reseeded on every pass, so long
chains shrink by a constant factor per pass regardless of their ids (Lacki, Mirrokni and
Wlodarczyk, "Connected components at scale via local contractions", 2018).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.llm.arrays import mix64
from rainlane.llm.frames import Measured, materialize_with_stats
from rainlane.llm.workers import prepare_workers

EDGE_SCHEMA = "a bigint, b bigint"

# Union-find over this many edges uses about 50 MB of memory.
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> Measured:
    """Return ``(node, component)`` for every node with an edge ``(a, b)`` to another node.

    A component's id is the id of one of its nodes. Edges are undirected and may be duplicated;
    those with a null endpoint are ignored. The number of tasks per pass scales with the edge
    count, down to one in the final pass. No task holds much more than ``links_per_task`` edges,
    even under skew: range partitioning on ``(a, b)`` splits high-degree nodes across tasks.
    """
    prepare_workers(edges.sparkSession)
    remaining = materialize_with_stats(edges.select("a", "b").filter("a <> b"))
    parent_maps = []
    while remaining.n_rows > links_per_task:
        n_partitions = math.ceil(2 * remaining.n_rows / links_per_task)
        symmetric_edges = remaining.rows.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        roots = _union_find(
            symmetric_edges.repartitionByRange(n_partitions, "a", "b"), len(parent_maps)
        )
        parent_maps.append(
            materialize_with_stats(
                roots.groupBy("node").agg(F.min("component").alias("component"))
            )
        )
        relabeled = map_to_components(
            map_to_components(remaining.rows, "a", parent_maps[-1]),
            "b",
            parent_maps[-1],
        )
        contracted = relabeled.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        remaining = materialize_with_stats(contracted.distinct())

    components = materialize_with_stats(
        _union_find(remaining.rows.coalesce(1), len(parent_maps))
    )
    for parents in reversed(parent_maps):
        components = materialize_with_stats(
            map_to_components(parents.rows, "component", components)
        )
    return components


def map_to_components(df: DataFrame, node_col: str, *mappings: Measured) -> DataFrame:
    """Replace the node ids in ``node_col`` with component ids; unmapped nodes keep their own id."""
    for components in mappings:
        lookup = components.select(f"node AS {node_col}", "component AS _found")
        joined = lookup.onto(df, [node_col], "left")
        df = joined.withColumn(node_col, F.coalesce("_found", node_col)).select(
            *df.columns
        )
    return df


def spanning_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges ``(a, b)`` to a forest of node-to-root edges with the same connectivity."""
    nodes, roots = find_roots(a, b)
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def find_roots(
    a: np.ndarray, b: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and their roots. A root has the lowest hash in its component."""
    endpoints = np.concatenate([a, b]).astype(np.int64)
    hashes = mix64(endpoints.view(np.uint64) + np.uint64(seed))
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    left, right = np.split(inverse, 2)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    return nodes, nodes[parent]


def _union_find(edges: DataFrame, seed: int) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            table = pa.Table.from_batches(partition_batches)
            nodes, roots = find_roots(
                table["a"].to_numpy(), table["b"].to_numpy(), seed
            )
            yield pa.record_batch({"node": nodes, "component": roots})

    return edges.mapInArrow(union_find, "node bigint, component bigint")
