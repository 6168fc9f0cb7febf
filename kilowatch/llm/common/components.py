"""Distributed connected components for graphs too large for a single machine.

Each node is hashed to a home partition, and each iteration shuffles every edge to the partitions of
both endpoints. A partition finds the components of its local subgraph and rewires each as a
two-level star: a node points to the smallest node with the same home partition, which points to the
root. A root thus has one neighbour per partition, regardless of component size. The algorithm
converges when no edges are rewired, and each partition then has the roots of its own nodes. Based
on Kim et al., "UniCon: A unified star-operation to efficiently find connected components" (2022).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.session import get_shuffle_partitions
from kilowatch.storage.scratch import checkpoint_and_clean_shuffle

_EDGES_PER_PARTITION = 500_000
_REWIRED_SCHEMA = "a bigint, b bigint, root bigint, is_own boolean, is_new boolean"


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the component labels (minimum reachable index) after linking `left` to `right`."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _rewire_edges(
    homes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each node in this partition's subgraph with its new parent and its root."""
    non_empty_batches = [batch for batch in batches if batch.num_rows]
    if not non_empty_batches:
        return
    edges = pa.Table.from_batches(non_empty_batches)
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    partition_ids = np.empty(len(nodes), np.int64)
    partition_ids[endpoints] = np.concatenate([edges["home_a"], edges["home_b"]])
    left, right = np.split(endpoints, 2)

    index = np.arange(len(nodes))
    root = merge_labels(index, left, right)
    _, group_min, group_ids = np.unique(
        root * homes + partition_ids, return_index=True, return_inverse=True
    )
    parent = np.where(group_min[group_ids] == index, root, group_min[group_ids])

    existing_edges = np.maximum(left, right) * len(nodes) + np.minimum(left, right)
    is_new = (parent != index) & ~np.isin(index * len(nodes) + parent, existing_edges)
    is_local = partition_ids == edges["home"][0].as_py()
    yield pa.record_batch(
        {
            "a": nodes,
            "b": nodes[parent],
            "root": nodes[root],
            "is_own": is_local,
            "is_new": is_new,
        }
    )


def _node_partition(node_col: str, homes: int) -> Column:
    return (
        F.pmod(F.xxhash64(node_col), F.lit(homes)).cast("int").alias(f"home_{node_col}")
    )


def _reduce_hub_skew(edges: DataFrame, homes: int) -> DataFrame:
    """Limit each node to one larger neighbour per remote partition, preserving the components.

    The smallest such neighbour keeps its edge, and the others are redirected to that neighbour.
    """
    neighbour_window = Window.partitionBy("b", "home_a")
    keep_edge = (F.col("home_a") == _node_partition("b", homes)) | (
        F.col("a") == F.min("a").over(neighbour_window)
    )
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .select("*", _node_partition("a", homes))
        .repartition("home_a")
        .distinct()
        .withColumn(
            "b",
            F.when(keep_edge, F.col("b")).otherwise(F.min("a").over(neighbour_window)),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` (minimum reachable node) from bigint edges `a`, `b`.

    Duplicate edges are allowed. Nodes with no edge to another node are omitted. The edges are read
    twice, so they should be cheap to compute. A node may have any number of larger neighbours, but
    its smaller ones all go to one task, so the input should ideally be partial spanning forests.
    """
    num_partitions = max(
        get_shuffle_partitions(edges), edges.count() // _EDGES_PER_PARTITION
    )
    while True:
        partitioned_edges = (
            _reduce_hub_skew(edges, num_partitions)
            .select("a", "b", "home_a", _node_partition("b", num_partitions))
            .withColumn(
                "home", F.explode(F.array_distinct(F.array("home_a", "home_b")))
            )
            .repartitionById(num_partitions, "home")
        )
        edges = checkpoint_and_clean_shuffle(
            partitioned_edges.mapInArrow(
                partial(_rewire_edges, num_partitions), _REWIRED_SCHEMA
            )
        )
        if not edges.filter("is_new").count():
            return edges.filter("is_own").selectExpr("a AS node", "root AS component")
