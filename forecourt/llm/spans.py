"""Helpers for document spans that are marked for removal."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from forecourt.llm.arrays import run_start_mask

SPANS_SCHEMA = "doc_id long, start int, end int"
SPAN_LIST_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(
    doc_id: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent spans into sorted ``SPANS_SCHEMA`` rows."""
    order = np.lexsort((start, doc_id))
    doc_id = doc_id[order]
    start = start[order]
    end = end[order]
    doc_offset = np.cumsum(run_start_mask(doc_id)) << 32
    max_end = np.maximum.accumulate(end + doc_offset)
    is_new_span = np.ones(len(order), bool)
    is_new_span[1:] = (start + doc_offset)[1:] > max_end[:-1]
    end = (max_end - doc_offset)[np.roll(is_new_span, -1)].astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_id[is_new_span],
            "start": start[is_new_span].astype(np.int32),
            "end": end,
        }
    )


def find_later_occurrences(
    indices: np.ndarray, class_ids: np.ndarray, doc_id: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Return the ``indices`` whose equivalence class also occurs at an earlier location.

    ``indices`` must be in corpus order.
    """
    _, first_idx, inverse = np.unique(class_ids, return_index=True, return_inverse=True)
    earliest = indices[first_idx[inverse]]
    return indices[
        (doc_id[earliest] != doc_id[indices])
        | (position[earliest] != position[indices])
    ]


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add an unordered ``spans`` array to ``docs``; it is null for documents without spans."""
    doc_spans = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return docs.join(doc_spans, "doc_id", "left")


def merge_span_lists(span_lists: pa.Array) -> pa.ListArray:
    """Merge and sort each row's list of spans."""
    spans = span_lists.flatten()
    sizes = span_lists.value_lengths().fill_null(0).to_numpy()
    row_ids = np.repeat(np.arange(len(span_lists)), sizes)
    merged = merge_spans(
        row_ids, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )
    offsets = np.searchsorted(
        merged["doc_id"].to_numpy(), np.arange(len(span_lists) + 1)
    )
    return pa.ListArray.from_arrays(
        offsets, merged.select(["start", "end"]).to_struct_array()
    )


def iter_gaps(spans: list[dict[str, int]], length: int) -> Iterator[tuple[int, int]]:
    """Yield the ranges of ``[0, length)`` not covered by the merged, sorted ``spans``."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(min(span["start"], length) for span in spans), length]
    return ((start, end) for start, end in zip(starts, ends) if start < end)
