"""Connected components of a graph that is too large for one task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from touchtally.llm.batches import Batches, map_batches, rebatch_by_key
from touchtally.scale.skew import salted_join
from touchtally.storage.workspace import materialize, release

EDGES_SCHEMA = "node bigint, component bigint"
EDGES_PER_BATCH = 1_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on edges between indices below ``len(roots)``. Each set's root is its smallest member."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest, with one edge from each non-root node to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        union_sets(np.arange(len(nodes)), indices[: len(left)], indices[len(left) :])
    ]
    is_non_root = roots != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "component": roots[is_non_root]}
    )


def _contract_edges(batches: Batches) -> Batches:
    for edges in rebatch_by_key(batches, ["node"], EDGES_PER_BATCH):
        yield to_star_edges(edges["node"].to_numpy(), edges["component"].to_numpy())


def _find_shortcut_edges(forest: DataFrame) -> DataFrame:
    """Map each node that still belongs to several stars to the smallest of their roots."""
    members = forest.select(
        explode(array("node", "component")).alias("member"), "component"
    )
    return (
        members.groupBy("member")
        .agg(F.min("component").alias("shortcut"), F.max("component").alias("detour"))
        .filter(col("shortcut") < col("detour"))
        .select(col("member").alias("component"), "shortcut")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a bigint edge list with its ``component``, the smallest node reachable from it.

    Root nodes are omitted. Each iteration contracts the edges within every task to stars and then applies
    one step of pointer jumping, so paths shrink geometrically. Edges are partitioned by their larger
    endpoint, which has at most one edge per star, so a large component is never concentrated in one task.
    """
    edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("component")
    )
    to_release = []
    while True:
        forest = materialize(
            map_batches(
                edges.repartition("node").sortWithinPartitions("node"),
                _contract_edges,
                EDGES_SCHEMA,
            )
        )
        release(*to_release)
        shortcuts = materialize(_find_shortcut_edges(forest))
        if shortcuts.isEmpty():
            release(shortcuts)
            return forest
        joined = salted_join(forest, shortcuts, ["component"])
        edges = joined.select(
            "node", coalesce("shortcut", "component").alias("component")
        )
        to_release = [forest, shortcuts]
