"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.storage.scratch import staged

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the long columns `a` and `b` with its `component`'s representative node.

    Each iteration finds the components within each edge partition, then contracts them to single
    nodes. Edges are range-partitioned, which colocates most nodes with all their neighbours while
    splitting high-degree nodes across partitions. Each iteration is expected to eliminate a
    constant fraction of the nodes, even in a long chain, and is materialized to shared storage.
    """
    levels = []
    edges = staged(edges.select("a", "b").distinct())
    while True:
        labels = staged(
            _compute_partition_components(edges, edges_per_task, len(levels))
        )
        levels.append(labels.select("node", "component"))
        if labels.filter("disputed").isEmpty():
            break
        for endpoint in ("a", "b"):
            endpoint_labels = levels[-1].withColumnRenamed("node", endpoint)
            edges = (
                edges.join(endpoint_labels, endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = staged(edges.filter("a != b").select("a", "b").distinct())

    result = levels.pop()
    for labels in reversed(levels):
        joined = labels.join(result.toDF("component", "above"), "component", "left")
        result = joined.select(
            "node", F.coalesce("above", "component").alias("component")
        )
    return result


def propagate_min_labels(
    labels: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Merge edges (a, b) into `labels`, which maps each node to its component's minimum node."""
    while (labels_differ := labels[a] != labels[b]).any():
        a, b = a[labels_differ], b[labels_differ]
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of edges (a, b) and the minimum node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate((a, b)), return_inverse=True)
    return (
        nodes,
        nodes[
            propagate_min_labels(
                np.arange(len(nodes)), endpoints[: len(a)], endpoints[len(a) :]
            )
        ],
    )


def _compute_partition_components(
    edges: DataFrame, edges_per_task: int, seed: int
) -> DataFrame:
    """Label each node with a partition-local `component`, flagged `disputed` if partitions differ.

    The representative is the lowest-ranked node under a seed-dependent permutation of node IDs.
    """
    multiplier = pow(0x9E3779B97F4A7C15, seed + 1, 2**64)
    rank_factor, inverse_factor = np.array(
        [multiplier, pow(multiplier, -1, 2**64)], np.uint64
    ).view(np.int64)

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            a, b = (
                column.to_numpy() * rank_factor
                for column in pa.concat_batches(partition).columns
            )
            node_ranks, min_ranks = local_components(a, b)
            columns = [
                node_ranks * inverse_factor,
                min_ranks * inverse_factor,
                min_ranks,
            ]
            yield pa.record_batch(columns, ["node", "component", "rank"])

    n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    return (
        edges.union(edges.select("b", "a"))
        .repartitionByRange(n_partitions, "a", "b")
        .mapInArrow(label_partition, "node long, component long, rank long")
        .groupBy("node")
        .agg(
            F.min_by("component", "rank").alias("component"),
            (F.min("rank") != F.max("rank")).alias("disputed"),
        )
    )
