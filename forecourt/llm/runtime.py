"""Spark helpers for the corpus operators: scratch tables, model broadcasts and grouped input."""

import ctypes
import pickle
import sys
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from forecourt.llm.arrays import run_start_mask
from forecourt.session import ARROW_BATCH_BYTES_SETTING, step_settings
from forecourt.sources.scratch import Scratch

# Arrow batches sent to Python are sized to fit a 16 MB buffer; a task holds several at once.
_DEFAULT_BATCH_BYTES = "15m"
# For tasks that hold a large model in memory alongside their input.
SMALL_BATCH_BYTES = "1900k"


class Workspace(Scratch):
    """Scratch space that limits executor disk and memory usage when writing tables."""

    # These tables are mostly packed data already, so use the session's faster default codec.
    write_options = {}

    def table(
        self, df: DataFrame, batch_bytes: str = _DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        """Materialize ``df`` with an Arrow batch size limit, then clean up its shuffle files."""
        settings = {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            ARROW_BATCH_BYTES_SETTING: batch_bytes,
        }
        with step_settings(df.sparkSession, settings):
            return super().table(df)


def release_memory() -> None:
    """Release this Python worker's freed memory to the operating system.

    Workers are reused, and the Arrow and libc allocators otherwise retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


class _CodeBundle:
    """Wrapper that unpickles to the wrapped value, even where this package is not installed."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model together with its code. The caller must limit the model's size."""
    return spark.sparkContext.broadcast(_CodeBundle(model))


def collect_distinct_blocks(
    df: DataFrame, weight: Column, limit: int
) -> Iterator[pa.Table]:
    """Collect distinct rows to the driver in blocks whose ``weight`` sums to about ``limit``."""
    num_blocks = (df.agg(F.sum(weight)).first()[0] or 0) // limit + 1
    block_col = pmod(xxhash64(*df.columns), lit(num_blocks))
    for block_id in range(num_blocks):
        yield df.filter(block_col == block_id).distinct().toArrow()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_group(df: DataFrame, keys: list[str], *sort_cols: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` and sort each partition by ``keys``, then ``sort_cols``.

    The partition count is explicit because these rows cost far more to process than their size
    suggests, and Spark would otherwise coalesce partitions by size.
    """
    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return repartitioned.sortWithinPartitions(*keys, *sort_cols)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Rebatch a partition from ``repartition_by_group`` so that no group spans two batches."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        last_group_start = group_offsets(pending, keys)[-2] if pending.num_rows else 0
        if last_group_start:
            yield pending.slice(0, last_group_start)
            pending = pending.slice(last_group_start)
    if pending is not None and pending.num_rows:
        yield pending


def iter_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Yield one table per group in a partition from ``repartition_by_group``."""
    for table in rebatch_by_group(batches, keys):
        offsets = group_offsets(table, keys)
        for start, end in zip(offsets, offsets[1:]):
            yield table.slice(start, end - start)


def group_offsets(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Return the start offset of each group in a sorted table, followed by the row count."""
    is_group_start = run_start_mask(*(table[key].to_numpy() for key in keys))
    return np.append(np.flatnonzero(is_group_start), table.num_rows)
