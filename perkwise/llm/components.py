"""Distributed connected components, with no limit on graph or component size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, greatest, least

from perkwise.llm.arrays import coalesce_batches, columns_to_numpy
from perkwise.scale.hot_keys import lookup_join
from perkwise.sources.storage import checkpoint

FOREST_SCHEMA = "node long, root long"
CONTRACTION_BATCH_BYTES = 16 << 20


def build_star_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges into a star forest that links each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, CONTRACTION_BATCH_BYTES):
        yield pa.record_batch(
            list(build_star_forest(*columns_to_numpy(batch, "node", "root"))),
            ["node", "root"],
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given undirected edges as two long columns.

    Root nodes have no row of their own. Each iteration contracts edges into stars within each task,
    checkpoints the result and applies pointer jumping, until convergence. Edges are partitioned by leaf
    rather than by root, so a large star does not cause partition skew.
    """
    left, right = edges.columns
    edges = edges.select(
        greatest(left, right).alias("node"), least(left, right).alias("root")
    )
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        forest = checkpoint(partitioned.mapInArrow(_contract_edges, FOREST_SCHEMA))
        if _has_converged(forest):
            return forest.distinct()
        parents = forest.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        edges = forest.join(parents, "root", "left").select(
            "node", coalesce("above", "root").alias("root")
        )


def propagate_component_min(
    nodes: DataFrame, key: str, value: str, edges: DataFrame
) -> DataFrame:
    """Replace ``value`` with its minimum over each connected component. ``nodes`` must have one row per ``key``."""
    roots = connected_components(edges).withColumnRenamed("node", key)
    members = checkpoint(
        nodes.select(key, value)
        .join(roots, key, "left")
        .withColumn("root", coalesce("root", key))
    )
    minima = (
        members.groupBy("root")
        .agg(F.min(value).alias("least"), count("*").alias("size"))
        .where("size > 1")
    )
    min_by_node = lookup_join(
        members, minima, ["root"], "inner", scatter_by=key
    ).select(key, "least")
    return (
        nodes.join(min_by_node, key, "left")
        .withColumn(value, coalesce("least", value))
        .drop("least")
    )


def _has_converged(forest: DataFrame) -> bool:
    """Check that every node is assigned exactly one root, treating each root as assigned to itself."""
    assignments = forest.select(explode(array("node", "root")).alias("member"), "root")
    conflict_flags = assignments.groupBy("member").agg(
        (F.min("root") != F.max("root")).alias("disputed")
    )
    return conflict_flags.where("disputed").count() == 0
