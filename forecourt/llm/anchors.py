"""Find the positions of anchors (short hashed excerpts) that occur more than once in a corpus.

Repeated passages can only occur around these positions. There are about as many anchors as words,
so they are shuffled in compressed binary payloads at a few bytes per anchor, and only matching
anchors are expanded into rows.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    desc,
    octet_length,
    sort_array,
)

from forecourt.llm.arrays import find_sorted, run_start_mask, splitmix64
from forecourt.llm.runtime import (
    Workspace,
    iter_groups,
    repartition_by_group,
    get_shuffle_partitions,
)
from forecourt.llm.texts import Texts, text_blocks

ANCHORS_PER_BUCKET = 1 << 20
# Hot keys are broadcast; this limit caps them at 8 MB.
MAX_CROWDED = 1 << 20
# Hash bits that distinguish anchors within a bucket. A collision only adds a false candidate.
_KEY_BITS = 36
_ENTRY_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("count", "<i4"),
        ("indexed", "?"),
    ]
)
_MATCHES_SCHEMA = "doc_id long, position int, key long, count long"


class Anchors(NamedTuple):
    """The text index, position and hash of each anchor in a block of texts, in document order.

    All anchors probe the index, but only those flagged as ``indexed`` are stored in it.
    """

    text: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    indexed: np.ndarray


class HotAnchors(NamedTuple):
    """Anchors that are too frequent for a single task to compare all their surrounding text."""

    keys: np.ndarray
    buckets: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that belong to hot anchors."""
        return find_sorted(self.keys, _build_bucket_keys(hashes, self.buckets)) >= 0


def find_hits(
    docs: DataFrame,
    anchors_of: Callable[[Texts], Anchors],
    bytes_per_anchor: int,
    crowd: int,
    workspace: Workspace,
) -> tuple[DataFrame, HotAnchors]:
    """Return the documents with hits (``doc_id``, ``text``, ``hits``) and the hot anchors.

    ``hits`` is a sorted array of positions. It covers both sides of every match between an anchor
    and an indexed anchor, and may include false positives. An anchor is hot if it occurs more than
    ``crowd`` times. Only the ``MAX_CROWDED`` most frequent are treated as hot, a limit that can
    cause skew but does not affect results. ``bytes_per_anchor`` is the expected anchor spacing and
    is used to size the buckets.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    bytes_per_bucket = bytes_per_anchor * ANCHORS_PER_BUCKET
    buckets = num_partitions * math.ceil(
        total_bytes / bytes_per_bucket / num_partitions
    )

    # Task output depends on row order, so sort the input to keep task retries deterministic.
    emit_anchors = partial(_emit_anchor_batches, anchors_of=anchors_of, buckets=buckets)
    payloads = docs.sortWithinPartitions("doc_id").mapInArrow(
        emit_anchors, "bucket long, parcel binary"
    )
    match_anchors = partial(_find_matches, crowd=crowd)
    matches = workspace.table(
        repartition_by_group(payloads, ["bucket"]).mapInArrow(
            match_anchors, _MATCHES_SCHEMA
        )
    )

    hot_keys_df = (
        matches.filter("key IS NOT NULL")
        .orderBy(desc("count"), "key")
        .limit(MAX_CROWDED)
    )
    hot_keys = np.sort(
        hot_keys_df.select("key").toArrow()["key"].to_numpy().view(np.uint64)
    )
    positions = sort_array(array_distinct(collect_list("position")))
    hits = (
        matches.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(positions.alias("hits"))
    )
    matched_docs = docs.join(hits, "doc_id").dropDuplicates(["doc_id"])
    return matched_docs.sortWithinPartitions("doc_id"), HotAnchors(hot_keys, buckets)


def get_in_bounds_hits(
    batch: pa.RecordBatch, offsets: np.ndarray, span_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position of each hit whose ``span_length`` units fit in its text."""
    row_indices = np.repeat(
        np.arange(batch.num_rows), batch["hits"].value_lengths().to_numpy()
    )
    positions = batch["hits"].flatten().to_numpy()
    in_bounds = positions + span_length <= np.diff(offsets)[row_indices]
    return row_indices[in_bounds], positions[in_bounds]


def _build_bucket_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Build keys with the bucket id in the high bits and ``_KEY_BITS`` hash bits below it."""
    return hashes % np.uint64(buckets << _KEY_BITS)


def _emit_anchor_batches(
    batches: Iterator[pa.RecordBatch],
    anchors_of: Callable[[Texts], Anchors],
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered = [], 0
    for batch, texts in text_blocks(batches):
        anchors = anchors_of(texts)
        entries = np.empty(len(anchors.hash), _ENTRY_DTYPE)
        entries["key"] = _build_bucket_keys(anchors.hash, buckets)
        entries["doc_id"] = batch["doc_id"].to_numpy()[anchors.text]
        entries["position"], entries["indexed"] = anchors.position, anchors.indexed
        entries["count"] = 1
        buffer.append(entries)
        num_buffered += len(entries)
        if num_buffered >= ANCHORS_PER_BUCKET:
            yield _serialize_entries(
                _pre_aggregate_entries(np.concatenate(buffer), buckets)
            )
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _serialize_entries(
            _pre_aggregate_entries(np.concatenate(buffer), buckets)
        )


def _find_duplicate_keys(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of entries with duplicate keys, sorted by key, and each group's offset."""
    keys = np.ascontiguousarray(entries["key"])
    order = np.argsort(keys)
    is_group_start = run_start_mask(keys[order])
    is_unique = is_group_start & np.append(is_group_start[1:], True)
    return order[~is_unique], np.flatnonzero(is_group_start[~is_unique])


def _pre_aggregate_entries(entries: np.ndarray, buckets: int) -> np.ndarray:
    """Aggregate each key into one representative entry so frequent anchors do not skew a bucket.

    The remaining duplicates are known hits. They get a count of zero and are rebucketed by
    ``doc_id``.
    """
    duplicates, starts = _find_duplicate_keys(entries)
    if len(duplicates):
        representatives = duplicates[starts]
        others = np.delete(duplicates, starts)
        entries["count"][representatives] = np.diff(starts, append=len(duplicates))
        entries["indexed"][representatives] = np.logical_or.reduceat(
            entries["indexed"][duplicates], starts
        )
        entries["count"][others] = 0
        entries["key"][others] = (
            splitmix64(entries["doc_id"][others]) % buckets << _KEY_BITS
        )
    return entries


def _serialize_entries(entries: np.ndarray) -> pa.RecordBatch:
    """Serialize entries into one compressed payload per bucket.

    Entries are stored as byte planes in document order, so everything but the hash compresses well.
    """
    bucket_ids = (entries["key"] >> _KEY_BITS).astype(np.int64)
    order = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))) & 0xFFFFFFFF
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    entry_bytes = entries.view(np.uint8).reshape(len(entries), -1)
    compressor = zstandard.ZstdCompressor(1)
    byte_planes = (
        entry_bytes.take(indices, axis=0).T.copy()
        for indices in np.split(order, starts[1:])
    )
    payloads = [compressor.compress(planes.ravel()) for planes in byte_planes]
    return pa.record_batch({"bucket": bucket_ids[order[starts]], "parcel": payloads})


def _deserialize_entries(payloads: pa.ChunkedArray) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    byte_planes = [
        np.frombuffer(decompressor.decompress(payload.as_py()), np.uint8)
        for payload in payloads
    ]
    entry_bytes = np.empty(
        (sum(map(len, byte_planes)) // _ENTRY_DTYPE.itemsize, _ENTRY_DTYPE.itemsize),
        np.uint8,
    )
    np.concatenate(
        [planes.reshape(_ENTRY_DTYPE.itemsize, -1).T for planes in byte_planes],
        out=entry_bytes,
    )
    return entry_bytes.view(_ENTRY_DTYPE).ravel()


def _find_matches(
    batches: Iterator[pa.RecordBatch], crowd: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per hit and one row per hot key for each bucket."""
    for bucket in iter_groups(batches, ["bucket"]):
        entries = _deserialize_entries(bucket["parcel"])
        key_counts = entries["count"].astype(np.int64)
        indexed = entries["indexed"].copy()
        duplicates, starts = _find_duplicate_keys(entries)
        if len(duplicates):
            group_sizes = np.diff(starts, append=len(duplicates))
            key_counts[duplicates] = np.repeat(
                np.add.reduceat(key_counts[duplicates], starts), group_sizes
            )
            indexed[duplicates] = np.repeat(
                np.logical_or.reduceat(indexed[duplicates], starts), group_sizes
            )

        hits = entries[(entries["count"] == 0) | (key_counts > 1) & indexed]
        yield _build_match_batch(
            doc_id=hits["doc_id"].copy(), position=hits["position"].copy()
        )
        hot_keys, first_indices = np.unique(
            entries["key"][key_counts > crowd], return_index=True
        )
        yield _build_match_batch(
            key=hot_keys.view(np.int64),
            count=key_counts[key_counts > crowd][first_indices],
        )


def _build_match_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """Build a ``_MATCHES_SCHEMA`` batch from ``columns``, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    int64_nulls = pa.nulls(num_rows, pa.int64())
    int32_nulls = pa.nulls(num_rows, pa.int32())
    defaults = {
        "doc_id": int64_nulls,
        "position": int32_nulls,
        "key": int64_nulls,
        "count": int64_nulls,
    }
    return pa.record_batch(defaults | columns)
