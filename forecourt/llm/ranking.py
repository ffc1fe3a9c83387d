"""Top-k selection per group, within a task and across tasks."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

_NUM_SALT_BUCKETS = 256


def top_k_indices(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of each group's top ``k`` scores in rank order; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, groups))
    groups = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(groups, groups) < k]


def top_k_per_group(
    df: DataFrame, keys: list[str], id_column: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows by ``score`` in each group, with a 1-based ``rank``.

    Ties go to the smaller id. Every search task produces candidates for every group, so groups are
    first salted and pruned per salt bucket. The final ranking then receives at most ``k`` rows per
    group from each bucket.
    """

    def keep_top_k(candidates: DataFrame, *salt: Column) -> DataFrame:
        window = Window.partitionBy(*keys, *salt).orderBy(desc("score"), id_column)
        return candidates.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= k
        )

    return keep_top_k(keep_top_k(df, pmod(xxhash64(id_column), lit(_NUM_SALT_BUCKETS))))
