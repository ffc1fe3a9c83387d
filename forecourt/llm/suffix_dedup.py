"""Byte-level substring deduplication using a distributed merge sort of suffixes.

Sorting every suffix would shuffle about a hundred times the corpus size, so this builds a sparse
suffix array that still finds every repeat:

1. Suffixes start at minimisers. These depend only on content, and every string of the minimum
   length contains one, so equal strings have one at the same offset. A suffix with a unique prefix
   cannot be part of a repeat and is skipped.
2. Each task sorts its suffixes, range-partitions them by the splitters and emits front-coded runs.
   Every suffix carries its left context (the preceding bytes) as a payload.
3. The runs of each range are merged with a loser tree, which also produces the longest common
   prefix (LCP) array.
4. Adjacent suffixes whose common prefix and common left context add up to the minimum length form
   a repeat. Those bytes are removed from all but the earliest occurrence.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.anchors import Anchors, find_hits, get_in_bounds_hits
from forecourt.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from forecourt.llm.runtime import (
    Workspace,
    iter_groups,
    repartition_by_group,
    broadcast_with_code,
    get_shuffle_partitions,
)
from forecourt.llm.spans import (
    SPAN_LIST_TYPE,
    SPANS_SCHEMA,
    iter_gaps,
    find_later_occurrences,
    merge_span_lists,
    merge_spans,
    with_spans,
)
from forecourt.llm.suffix_runs import (
    front_code,
    front_decode,
    merge_runs,
    compute_lcp_array,
)
from forecourt.llm.texts import (
    LOW_BYTE_MASKS,
    Texts,
    select_id_and_text,
    sliding_int_view,
    text_blocks,
)

SUFFIXES_PER_RUN = 120_000
SUFFIXES_PER_MERGE = 50_000
# Capped because splitters are broadcast. If more merges are needed, ranges are hash-bucketed.
MAX_RANGES = 4096
_SAMPLES_PER_RANGE = 32
_MERGES_PER_PARTITION = 4
_HITS_PER_BATCH = 500
# Fills positions outside a text. It never counts as a match, because lengths are tracked too.
_PADDING_BYTE = 0xFF
_LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("position", "<i4"), ("back", "u1"), ("ahead", "u1")]
)
_RUN_COLUMNS = ["shared", "tails", "leads", "places"]
_RUNS_SCHEMA = "merge long, " + ", ".join(f"{name} binary" for name in _RUN_COLUMNS)


class _MinimiserParams(NamedTuple):
    """Minimum repeat length and minimiser prefix length, in bytes.

    Any ``length`` bytes contain a minimiser at an offset of at most ``reach``, which leaves at
    least ``prefix`` bytes from the minimiser onwards.
    """

    length: int
    prefix: int

    @property
    def reach(self) -> int:
        return self.length - self.prefix


class _Suffixes(NamedTuple):
    """Suffixes truncated to the minimum length, with their reversed left context in ``leads``.

    ``places`` holds each suffix's location and the number of non-padding bytes before (``back``)
    and from (``ahead``) that position. Suffixes around a hot prefix are ``dense``: every position
    is included, so they need no left context.
    """

    texts: np.ndarray
    leads: np.ndarray
    places: np.ndarray
    dense: np.ndarray

    def take(self, rows: np.ndarray) -> "_Suffixes":
        return _Suffixes(*(field[rows] for field in self))

    def keys(self, shape: _MinimiserParams) -> np.ndarray:
        """Return partition keys, which co-locate suffixes that belong to the same repeat."""
        keys = self.texts.copy()
        keys[~self.dense, shape.prefix :] = 0
        return _as_byte_strings(keys)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    crowd: int = 2000,
    results: Workspace | None = None,
) -> DataFrame:
    """Remove the bytes flagged by ``find_repeated_bytes`` from each document.

    Returns ``doc_id``, the ``kept`` bytes, ``n_bytes`` before removal, ``n_removed`` and
    ``spans``, the maximal removed ranges as byte positions. ``kept`` is binary because a span may
    end inside a multi-byte character.

    A null text has no bytes. Among identical texts, the one with the smallest id keeps its bytes.
    Duplicate rows count as one document and get the same result, rows with a null id are dropped,
    and other columns are ignored.
    """
    spans_df = with_spans(
        select_id_and_text(docs), find_repeated_bytes(docs, length, crowd, results)
    )
    return spans_df.mapInArrow(
        _remove_spans,
        f"doc_id long, kept binary, n_bytes long, n_removed long, spans {SPAN_LIST_TYPE}",
    )


def find_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    crowd: int = 2000,
    results: Workspace | None = None,
) -> DataFrame:
    """Return possibly overlapping spans (``doc_id``, ``start``, ``end``) covering repeated bytes.

    A UTF-8 byte is repeated if it is part of a ``length``-byte substring of one document that also
    starts earlier, either in a document with a smaller id or in the same document (the occurrences
    may overlap). A prefix with more than ``crowd`` occurrences is treated as a hot key: every
    suffix around it is sorted to spread the load across merges, which does not affect the result.
    """
    if not 12 <= length <= 255:
        raise ValueError("length must be from 12 to 255 bytes.")
    spark = docs.sparkSession
    shape = _MinimiserParams(length, length // 3)
    with Workspace(spark) as scratch:
        anchor_fn = partial(_find_minimisers, shape=shape)
        hits_df, hot_keys = find_hits(
            select_id_and_text(docs), anchor_fn, shape.reach // 2, crowd, scratch
        )
        hits_df = scratch.table(hits_df)
        iter_chunks = partial(
            _iter_suffix_chunks,
            shape=shape,
            crowded=broadcast_with_code(spark, hot_keys),
        )
        splitters, n_buckets = _compute_range_bounds(
            hits_df, iter_chunks, shape, scratch
        )
        build_runs = partial(
            _build_sorted_runs,
            shape=shape,
            splitters=broadcast_with_code(spark, splitters),
            lanes=n_buckets,
        )
        runs_df = hits_df.mapInArrow(
            lambda batches: build_runs(iter_chunks(batches)), _RUNS_SCHEMA
        )
        spans_df = repartition_by_group(runs_df, ["merge"]).mapInArrow(
            partial(_merge_partition_runs, shape=shape), SPANS_SCHEMA
        )
        return (results or Workspace(spark)).table(spans_df)


def _sliding_window_reduce(
    values: np.ndarray, width: int, reduce_fn: np.ufunc
) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``width`` values by doubling the window."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reduce_fn(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_minimisers(texts: Texts, shape: _MinimiserParams) -> Anchors:
    """Find positions whose 4-byte hash is the minimum of some window of ``reach + 1`` positions."""
    rank = sliding_int_view(texts.data, np.uint32) * np.uint32(0x9E3779B1)
    positions = np.zeros(0, np.int64)
    if len(rank) >= shape.length:
        window_min = np.pad(
            _sliding_window_reduce(rank, shape.reach + 1, np.minimum), shape.reach
        )
        positions = np.flatnonzero(
            _sliding_window_reduce(window_min, shape.reach + 1, np.maximum) == rank
        )
    text_idx = np.searchsorted(texts.offsets, positions, "right") - 1
    is_valid = positions + shape.prefix <= texts.offsets[text_idx + 1]
    is_valid &= np.diff(texts.offsets)[text_idx] >= shape.length
    text_idx = text_idx[is_valid]
    positions = positions[is_valid]
    hashes = _hash_prefixes(texts, positions, shape.prefix)
    return Anchors(
        text_idx,
        positions - texts.offsets[text_idx],
        hashes,
        np.ones(len(text_idx), bool),
    )


def _hash_prefixes(texts: Texts, positions: np.ndarray, size: int) -> np.ndarray:
    uint64_view = sliding_int_view(texts.data, np.uint64)
    hashes = np.ones(len(positions), np.uint64)
    for offset in range(0, size, 8):
        hashes = splitmix64(
            hashes
            ^ uint64_view[positions + offset] & LOW_BYTE_MASKS[min(size - offset, 8)]
        )
    return hashes


def _as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to fixed-width strings that NumPy can sort and search."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _extract_suffixes(
    texts: Texts,
    padded: np.ndarray,
    ids: np.ndarray,
    shape: _MinimiserParams,
    at: np.ndarray,
    dense: bool,
) -> _Suffixes:
    """Extract the suffixes starting at positions ``at`` in a block of texts.

    ``padded`` holds the block's bytes, padded on both sides by the minimum length.
    """
    row = np.searchsorted(texts.offsets, at, "right") - 1
    locations = np.empty(len(at), _LOCATION_DTYPE)
    locations["doc_id"], locations["position"] = ids[row], at - texts.offsets[row]
    locations["back"] = np.minimum(locations["position"], 0 if dense else shape.reach)
    locations["ahead"] = np.minimum(texts.offsets[row + 1] - at, shape.length)
    windows = sliding_window_view(padded, shape.length)
    column_idx = np.arange(256, dtype=np.uint8)
    suffix_bytes = windows[at + shape.length]
    contexts = windows[at, : shape.prefix - 1 : -1]
    suffix_bytes[column_idx[: shape.length] >= locations["ahead"][:, None]] = (
        _PADDING_BYTE
    )
    contexts[column_idx[: shape.reach] >= locations["back"][:, None]] = _PADDING_BYTE
    suffixes = _Suffixes(suffix_bytes, contexts, locations, np.full(len(at), dense))
    return suffixes.take(locations["back"] >= shape.length - locations["ahead"])


def _iter_suffix_chunks(
    batches: Iterator[pa.RecordBatch], shape: _MinimiserParams, crowded: Broadcast
) -> Iterator[_Suffixes]:
    """Yield the suffixes for the hits in chunks of about ``SUFFIXES_PER_RUN``."""
    pending: list[_Suffixes] = []
    for rows, texts in text_blocks(batches):
        padded = np.pad(texts.codes(), shape.length)
        suffixes_at = partial(
            _extract_suffixes, texts, padded, rows["doc_id"].to_numpy(), shape
        )
        row, position = get_in_bounds_hits(rows, texts.offsets, shape.prefix)
        hits = texts.offsets[row] + position
        is_hot = crowded.value.holds(_hash_prefixes(texts, hits, shape.prefix))
        for start in range(0, len(hits), _HITS_PER_BATCH):
            positions, dense = (
                array[start : start + _HITS_PER_BATCH] for array in (hits, is_hot)
            )
            dense_starts = np.maximum(
                positions[dense] - shape.reach, np.append(0, positions[dense] + 1)[:-1]
            )
            pending.append(suffixes_at(positions[~dense], False))
            pending.append(
                suffixes_at(
                    concat_ranges(dense_starts, positions[dense] - dense_starts + 1),
                    True,
                )
            )
            if sum(len(part.dense) for part in pending) >= SUFFIXES_PER_RUN:
                chunk, pending = _Suffixes(*map(np.concatenate, zip(*pending))), []
                yield chunk
    if any(len(part.dense) for part in pending):
        yield _Suffixes(*map(np.concatenate, zip(*pending)))


def _flag_duplicate_suffixes(chunk: _Suffixes) -> np.ndarray:
    """Return a mask of suffixes identical to an earlier one, including their left context."""
    sizes = [chunk.places[name][:, None] for name in ("back", "ahead")]
    records = np.hstack([chunk.texts, chunk.leads, *sizes])
    buffers = [None, pa.py_buffer(records)]
    values = pa.Array.from_buffers(pa.binary(records.shape[1]), len(records), buffers)
    group_ids = values.dictionary_encode().indices.to_numpy()
    doc_id = chunk.places["doc_id"]
    position = chunk.places["position"]
    order = np.lexsort((position, doc_id))
    is_duplicate = np.zeros(len(records), bool)
    is_duplicate[find_later_occurrences(order, group_ids[order], doc_id, position)] = (
        True
    )
    return is_duplicate


def _compute_range_bounds(
    hits_df: DataFrame, chunks: partial, shape: _MinimiserParams, scratch: Workspace
) -> tuple[np.ndarray, int]:
    """Return splitters for balanced key ranges, and the number of hash buckets per range."""
    n_hits = hits_df.agg(F.sum(F.size("hits"))).first()[0] or 0
    n_merges = _MERGES_PER_PARTITION * get_shuffle_partitions(hits_df.sparkSession)
    n_merges = max(n_merges, math.ceil(n_hits / SUFFIXES_PER_MERGE))
    n_ranges = min(n_merges, MAX_RANGES)
    sample_size = n_ranges * _SAMPLES_PER_RANGE

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            indices = np.flatnonzero(~_flag_duplicate_suffixes(chunk))[
                :: max(n_hits // (2 * sample_size), 1)
            ]
            keys = chunk.take(indices).keys(shape).tolist()
            yield pa.record_batch({"key": pa.array(keys, pa.binary())})

    sample_df = scratch.table(hits_df.mapInArrow(sample_keys, "key binary"))
    sample_df = sample_df.sample(
        sample_size / max(sample_df.count(), sample_size), seed=0
    )
    keys = np.sort(np.array(sample_df.toArrow()["key"].to_pylist(), f"S{shape.length}"))
    return np.unique(keys[:: max(len(keys) // n_ranges, 1)]), math.ceil(
        n_merges / n_ranges
    )


def _build_sorted_runs(
    chunks: Iterator[_Suffixes],
    shape: _MinimiserParams,
    splitters: Broadcast,
    lanes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield sorted, front-coded runs for each merge group, with ``lanes`` hash buckets per range.

    Duplicates within a chunk skip the merge. Their spans are shuffled as a single row without
    suffixes, so even a passage found in a third of the corpus reaches its merge group only once
    per chunk.
    """
    compress = zstandard.ZstdCompressor(1).compress
    for chunk in chunks:
        is_duplicate = _flag_duplicate_suffixes(chunk)
        duplicates = chunk.places[is_duplicate]
        chunk = chunk.take(~is_duplicate)
        start = duplicates["position"] - duplicates["back"]
        end = duplicates["position"] + duplicates["ahead"]
        spans = np.array(
            merge_spans(duplicates["doc_id"], start, end).columns, np.int64
        )
        rows = [
            (
                ~abs(int(chunk.places["doc_id"][0])),
                None,
                None,
                None,
                compress(spans.tobytes()),
            )
        ]

        keys = chunk.keys(shape)
        starts = shape.length * np.arange(len(keys))
        bucket = (
            _hash_prefixes(Texts(keys.tobytes(), starts), starts, shape.length) % lanes
        )
        merge_id = np.searchsorted(
            splitters.value, keys, "right"
        ) * lanes + bucket.astype(np.int64)
        order = np.lexsort((_as_byte_strings(chunk.texts), merge_id))
        for indices in np.split(
            order, np.flatnonzero(run_start_mask(merge_id[order]))[1:]
        ):
            run = chunk.take(indices)
            parts = (*front_code(run.texts), run.leads.tobytes(), run.places.tobytes())
            rows.append((merge_id[indices[0]], *map(compress, parts)))
        columns = map(
            pa.array, zip(*rows), (pa.int64(), *[pa.binary()] * len(_RUN_COLUMNS))
        )
        yield pa.record_batch(list(columns), ["merge", *_RUN_COLUMNS])


def _merge_partition_runs(
    batches: Iterator[pa.RecordBatch], shape: _MinimiserParams
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for group in iter_groups(batches, ["merge"]):
        run_lcps, tails, contexts, locations = (
            [decompress(part) for part in group[name].drop_null().to_pylist()]
            for name in _RUN_COLUMNS
        )
        if not run_lcps:
            for spans in locations:
                yield merge_spans(*np.split(np.frombuffer(spans, np.int64), 3))
            continue
        run_offsets = lengths_to_offsets(list(map(len, run_lcps))).tolist()
        runs = list(
            map(front_decode, run_lcps, tails, [shape.length] * len(tails), run_offsets)
        )
        lcp, order = np.array([entry[1:] for entry in merge_runs(runs)]).T
        contexts = np.frombuffer(b"".join(contexts), np.uint8).reshape(len(order), -1)
        yield _find_repeated_spans(
            lcp,
            contexts[order],
            np.frombuffer(b"".join(locations), _LOCATION_DTYPE)[order],
            shape,
        )


def _find_repeated_spans(
    lcp: np.ndarray,
    contexts: np.ndarray,
    locations: np.ndarray,
    shape: _MinimiserParams,
) -> pa.RecordBatch:
    """Find the spans that merged suffixes share with earlier occurrences, using their LCP array.

    Two suffixes share n bytes if no LCP entry between them is below n. The same holds for their
    sorted left contexts, so each way of splitting the minimum length between context and suffix
    defines groups of equal substrings.
    """
    max_lcp = np.minimum(np.maximum(lcp, np.append(lcp[1:], 0)), locations["ahead"])
    candidates = np.flatnonzero(max_lcp + locations["back"] >= shape.length)
    lcp = np.minimum.reduceat(np.append(lcp, 0), np.append(0, candidates + 1))[:-1]
    contexts = contexts[candidates]
    max_lcp = max_lcp[candidates]
    context_size = locations["back"][candidates]
    doc_id = locations["doc_id"][candidates]
    position = locations["position"][candidates]
    context_order = np.argsort(_as_byte_strings(contexts), kind="stable")
    context_lcp = compute_lcp_array(contexts[context_order])
    context_rank = np.argsort(context_order)

    corpus_order = np.lexsort((position, doc_id))
    left = np.zeros_like(position)
    right = np.zeros_like(position)
    for n_left in range(shape.reach + 1):
        n_right = shape.length - n_left
        eligible = corpus_order[
            ((context_size >= n_left) & (max_lcp >= n_right))[corpus_order]
        ]
        group_ids = np.cumsum(lcp < n_right)[eligible] * (len(contexts) + 1)
        group_ids += np.cumsum(context_lcp < n_left)[context_rank[eligible]]
        repeated = find_later_occurrences(eligible, group_ids, doc_id, position)
        left[repeated], right[repeated] = n_left, np.maximum(right[repeated], n_right)
    has_match = right > 0
    return merge_spans(
        doc_id[has_match], (position - left)[has_match], (position + right)[has_match]
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        spans, n_bytes = merge_span_lists(rows["spans"]), np.diff(texts.offsets)
        deduped_texts = [
            b"".join(
                text[start:end] for start, end in iter_gaps(removed_spans, len(text))
            )
            for text, removed_spans in zip(texts.arrow().to_pylist(), spans.to_pylist())
        ]
        sizes = {
            "n_bytes": n_bytes,
            "n_removed": n_bytes - np.array([len(text) for text in deduped_texts]),
        }
        columns = {
            "doc_id": rows["doc_id"],
            "kept": pa.array(deduped_texts, pa.binary()),
        }
        yield pa.record_batch({**columns, **sizes, "spans": spans})
