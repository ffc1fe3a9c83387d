"""Connected components of an arbitrarily large sparse graph, by iterative contraction."""

import math
import random
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from forecourt.operators.skew import join_back
from forecourt.session import register_pickle_by_value
from forecourt.sources.scratch import Scratch

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` label of each ``node`` that appears in ``edges`` (``a``, ``b``).

    Each task merges its edges into local components. A node in several local components links
    them, which yields a smaller, contracted graph for the next iteration. Local components are
    labelled by a random member, so even a long path shrinks by a steady fraction per iteration.
    Iteration stops when no edges remain. ``edges_per_task`` bounds a task's memory. The result
    reads from ``scratch``.
    """
    levels = []
    for seed in count():
        local_components = scratch.table(
            _merge_within_tasks(edges, seed, edges_per_task)
        )
        node_labels = local_components.groupBy("node").agg(
            min_by("piece", "rank").alias("component")
        )
        levels.append(node_labels)
        cross_edges = join_back(local_components, node_labels, ["node"]).filter(
            col("piece") != col("component")
        )
        cross_edges = scratch.table(
            cross_edges.selectExpr("component AS a", "piece AS b").distinct()
        )
        edge_count = cross_edges.count()
        if not edge_count:
            break
        edges = _partition_by_node(
            cross_edges, math.ceil(2 * edge_count / edges_per_task)
        )

    labels = levels.pop()
    for level in reversed(levels):
        merged = join_back(level, labels.toDF("component", "merged"), ["component"])
        labels = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def _partition_by_node(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Symmetrize edges and co-locate them by node, salting so high-degree nodes can be split."""
    symmetric_edges = edges.union(edges.select("b", "a"))
    return symmetric_edges.repartitionByRange(
        num_partitions, "a", pmod(xxhash64("b"), lit(num_partitions))
    )


def _merge_within_tasks(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    hash_multiplier = np.uint64(random.Random(seed).getrandbits(64) | 1)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch(batches, edges_per_task):
            endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
            hashes = (endpoints.view(np.uint64) * hash_multiplier).view(np.int64)
            ranks, first_idx, node_idx = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_idx]
            roots = label_components(len(nodes), *np.split(node_idx, 2))
            yield pa.record_batch(
                {"node": nodes, "piece": nodes[roots], "rank": ranks[roots]}
            )

    return edges.mapInArrow(merge_partition, "node bigint, piece bigint, rank bigint")


def _rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``target_rows`` rows, which bounds a task's memory."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def label_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the lowest node connected to it.

    ``a`` and ``b`` hold the endpoints of the edges.
    """
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root[root], root):
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return root


register_pickle_by_value(__name__)
