"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tablewright.llm.ragged import rebatch_by_key
from tablewright.llm.skew import join_skewed
from tablewright.storage import checkpoint

# Each edge points from a node to one with a smaller id.
LINK_SCHEMA = "node long, parent long"
LINK_BATCH_SIZE = 500_000


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct ``node`` with a ``component_id``, the smallest ``name`` in its connected component.

    Names may be null or shared by several nodes. Sharing a name does not connect nodes.
    """
    roots = connected_components(edges).withColumnRenamed("component_id", "root")
    nodes_with_root = checkpoint(
        nodes.join(roots.hint("merge"), "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    min_names = nodes_with_root.groupBy("root").agg(
        F.min("name").alias("least"), count("*").alias("members")
    )
    labelled_nodes = join_skewed(
        nodes_with_root,
        checkpoint(min_names.filter("members > 1").drop("members")),
        "root",
    )
    return labelled_nodes.select(
        *nodes.columns, coalesce("least", "name").alias("component_id")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component_id``, the smallest id (the root) in its component.

    Two steps alternate until every node points directly to its root: each task contracts its local edges to stars,
    then each node is repointed to its parent's smallest parent (based on Kiveris et al. 2014, "Connected Components
    in MapReduce and Beyond"). Each iteration halves the path lengths. Edges are partitioned by their larger endpoint,
    so a large component is never concentrated in a single task.
    """
    while True:
        edges = checkpoint(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_partition, LINK_SCHEMA)
        )
        endpoints = edges.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (parent, above)"
        )
        parent_updates = checkpoint(
            endpoints.groupBy("parent")
            .agg(F.min("above").alias("above"), count("*").alias("links"))
            .filter("above IS NOT NULL AND links > 1")
        )
        if not parent_updates.count():
            return edges.withColumnRenamed("parent", "component_id")
        edges = join_skewed(edges, parent_updates, "parent").select(
            "node", coalesce("above", "parent").alias("parent")
        )


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract an in-memory edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, node_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_idx, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, ["node"], LINK_BATCH_SIZE):
        yield pa.record_batch(
            list(
                contract_to_stars(edges["node"].to_numpy(), edges["parent"].to_numpy())
            ),
            ["node", "parent"],
        )
