"""Shuffle helpers for counts that are too numerous to broadcast and too small for one row each.

Counts are hash-partitioned into buckets and shuffled as one binary value per bucket. The most
frequent are broadcast, and each block of texts sends one lookup request per bucket for the rest.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, posexplode

from forecourt.llm.arrays import CACHE_BLOCK_SIZE, lengths_to_offsets

# Counts are quantized on a log scale, with this many levels per doubling.
_LEVELS_PER_OCTAVE = 8
# Number of values split into byte planes at a time, small enough to stay in the L1 cache.
_SPLIT_BATCH_SIZE = 2048


def repartition_and_sort(
    df: DataFrame, num_partitions: int, key: str, *sort_columns: str
) -> DataFrame:
    """Repartition by ``key`` and sort partitions by ``key``, then ``sort_columns``, nulls first."""
    return df.repartition(num_partitions, key).sortWithinPartitions(
        key, *map(asc_nulls_first, sort_columns)
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, copying only a few at a time because rows can be large."""
    for batch in batches:
        for start in range(0, len(batch), 32):
            yield from batch.slice(start, 32).to_pylist()


def argsort_by_bucket(
    hashes: np.ndarray, buckets: int
) -> tuple[np.ndarray, dict[int, slice]]:
    """Return the indices that sort ``hashes`` by bucket, and each non-empty bucket's slice of them."""
    bucket_ids = (hashes % buckets).astype(np.min_scalar_type(buckets))
    bucket_sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(bucket_sizes)
    offsets = lengths_to_offsets(bucket_sizes[nonempty_buckets]).tolist()
    bucket_slices = dict(
        zip(nonempty_buckets.tolist(), map(slice, offsets, offsets[1:]))
    )
    return np.argsort(bucket_ids, kind="stable"), bucket_slices


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Map each count to a log-scale level. The mapping is monotonically non-decreasing."""
    return (_LEVELS_PER_OCTAVE * np.log2(counts)).astype(np.int16)


def frequent_level(buckets: DataFrame, capacity: int) -> int:
    """Return the lowest level that has at most ``capacity`` entries at or above it.

    Each row of ``buckets`` holds a histogram of entries per level in the ``levels`` array column.
    """
    histogram = buckets.select(posexplode("levels")).groupBy("pos").sum("col").collect()
    for level, num_entries in sorted(histogram, reverse=True):
        capacity -= num_entries
        if capacity < 0:
            return level + 1
    return 0


def packed(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array. Sorted numbers compress far better as byte planes."""
    value_bytes = values.view(np.uint8).reshape(-1, values.itemsize)
    planes = np.empty(value_bytes.T.shape, np.uint8)
    for start in range(0, len(value_bytes), _SPLIT_BATCH_SIZE):
        planes[:, start : start + _SPLIT_BATCH_SIZE] = value_bytes[
            start : start + _SPLIT_BATCH_SIZE
        ].T
    return zstandard.compress(planes.ravel(), 1)


def unpack_array(data: bytes, dtype: np.dtype | type) -> np.ndarray:
    """Deserialize an array produced by ``packed``."""
    itemsize = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(itemsize, -1)
    value_bytes = np.empty(planes.T.shape, np.uint8)
    for start in range(0, len(value_bytes), CACHE_BLOCK_SIZE):
        block = slice(start, start + CACHE_BLOCK_SIZE)
        for byte_index in range(itemsize):
            value_bytes[block, byte_index] = planes[byte_index, block]
    return value_bytes.ravel().view(dtype)


def pack_table(table: pa.Table) -> bytes:
    """Serialize an Arrow table to a compressed IPC stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write(table)
    return zstandard.compress(sink.getvalue(), 1)


def unpack_table(data: bytes) -> pa.Table:
    """Deserialize an Arrow table produced by ``pack_table``."""
    return pa.ipc.open_stream(zstandard.decompress(data)).read_all()
