"""Cluster verified near-duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.components import connected_components, label_components
from forecourt.operators.skew import join_back
from forecourt.sources.scratch import Scratch


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the updated ``roots`` after adding edges between rows ``left`` and ``right``.

    ``roots`` maps each row to the lowest row index in its component. A task keeps only this
    union-find forest, so a cluster of n near-duplicates emits n - 1 edges instead of every pair.
    """
    left, right = roots[left], roots[right]
    disjoint = left != right
    return (
        label_components(len(roots), left[disjoint], right[disjoint])[roots]
        if disjoint.any()
        else roots
    )


def find_connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a ``component_id``, its minimum node."""
    members_df = scratch.table(connected_components(edges_df, scratch))
    component_ids_df = members_df.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return join_back(members_df, component_ids_df, ["component"]).select(
        "node", "component_id"
    )
