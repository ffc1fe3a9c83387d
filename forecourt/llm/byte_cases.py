"""Aggregate a corpus into byte prediction cases and their occurrence counts.

All predictions for a byte are determined by its *case*: the byte, its contexts and its echo value.
Most cases repeat, especially in a large corpus, so a sum over all bytes reduces to a much smaller
weighted sum over cases.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.arrays import splitmix64
from forecourt.llm.bit_predictors import (
    LONGEST_ORDER_INDEX,
    ORDERS,
    Stream,
    model_texts,
)
from forecourt.llm.exchange import (
    argsort_by_bucket,
    repartition_and_sort,
    iter_rows,
    packed,
    unpack_array,
)
from forecourt.llm.runtime import get_shuffle_partitions
from forecourt.llm.text_parts import Part, iter_parts

# Serialized case: 64 bits of history, then 64 bits with the count (high) and the mark (low).
_STORED = np.dtype("V16")
_MARK_BITS = 16
_BEYOND_ORDERS = 64 - 8 * ORDERS[LONGEST_ORDER_INDEX]
# Empty-slot sentinel. No case has this history, because after a space its oldest bytes are zeroed.
_VACANT = int.from_bytes(b" " * 8)
_BLOCK_BYTES = 1 << 19
_PART_CASES = 1 << 19
# Hash table sizes, in 16-byte slots, for map-side and reduce-side aggregation.
_TASK_SLOTS = 1 << 22
_BUCKET_SLOTS = 1 << 20
_TALLIED_AT_ONCE = 1 << 12


class Cases(NamedTuple):
    """A columnar batch of cases, each with a history, a mark and a count.

    ``history`` is zeroed beyond the bytes that any context uses. A mark is a bit field holding,
    from the lowest bit up, the byte (8 bits), its echo value (4 bits) and the word shift in bytes.
    """

    history: np.ndarray
    marks: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, part: Part) -> "Cases":
        """Build one case for each byte of ``part``."""
        stream = Stream.of(part.texts, part.lead)
        unused_bits = stream.word_shift.clip(0, _BEYOND_ORDERS).astype(np.uint64)
        marks = (stream.word_shift * 2 | stream.echoes()).astype(
            np.uint16
        ) << 8 | stream.symbols
        in_part = stream.inside()
        history = (stream.history >> unused_bits << unused_bits)[in_part]
        return cls(history, marks[in_part], np.ones(len(history), np.int64))

    @classmethod
    def from_row(cls, row: dict) -> "Cases":
        """Deserialize the cases in a row produced by ``build_case_rows``."""
        history, count_mark = (
            unpack_array(row["data"], _STORED).view(np.int64).reshape(-1, 2).T
        )
        return cls(
            history.astype(np.uint64),
            count_mark.astype(np.uint16),
            count_mark >> _MARK_BITS,
        )

    def stream(self) -> Stream:
        """Return a stream with one position per case."""
        symbols = self.marks.astype(np.uint8)
        word_shift = 8 * (self.marks >> 12).astype(np.uint8)
        return Stream(
            np.array([0]), np.array([len(symbols)]), symbols, self.history, word_shift
        )

    def echoes(self) -> np.ndarray:
        """Extract each case's echo value from its mark."""
        return self.marks >> 8 & 15

    def take(self, indices: np.ndarray) -> "Cases":
        """Return the cases at the given indices."""
        return Cases(*(column.take(indices) for column in self))

    def stored(self) -> np.ndarray:
        """Serialize the cases as a single array of 16-byte records to pass to ``packed``."""
        columns = self.history.view(np.int64), self.counts << _MARK_BITS | self.marks
        return np.column_stack(columns).view(_STORED)[:, 0]


def build_case_rows(texts_df: DataFrame, buckets: int) -> DataFrame:
    """Aggregate the cases of all bytes in ``texts_df`` into one row per ``block`` and ``part``.

    There are at most ``buckets`` blocks. A case's count is occasionally split over several entries.
    """
    cases_df = texts_df.mapInArrow(
        partial(_extract_cases, buckets=buckets), "block long, data binary"
    )
    shuffled_df = repartition_and_sort(
        cases_df,
        max(get_shuffle_partitions(texts_df.sparkSession), buckets // 2),
        "block",
    )
    return shuffled_df.mapInArrow(
        _merge_case_counts, "block long, part int, data binary"
    )


def _extract_cases(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    def partition_by_bucket(cases: np.ndarray) -> pa.RecordBatch:
        order, spans = argsort_by_bucket(
            splitmix64(cases.view(np.uint64)[::2] >> _BEYOND_ORDERS), buckets
        )
        data = [packed(cases.take(order[span])) for span in spans.values()]
        return pa.record_batch({"block": list(spans), "data": data})

    case_batches = map(Cases.of, iter_parts(batches, model_texts, _BLOCK_BYTES))
    return map(partition_by_bucket, _aggregate_into_parts(case_batches, _TASK_SLOTS))


def _merge_case_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, rows in groupby(iter_rows(batches), itemgetter("block")):
        for part_id, part in enumerate(
            _aggregate_into_parts(map(Cases.from_row, rows), _BUCKET_SLOTS)
        ):
            row = {
                "block": [block],
                "part": np.array([part_id], np.int32),
                "data": [packed(part)],
            }
            yield pa.record_batch(row)


def _aggregate_into_parts(
    found: Iterable[Cases], num_slots: int
) -> Iterator[np.ndarray]:
    """Hash-aggregate cases and yield them serialized, in parts of about ``_PART_CASES``."""
    buffer, num_buffered = [], 0
    for cases in _hash_aggregate_cases(found, num_slots):
        buffer.append(cases.stored())
        if (num_buffered := num_buffered + len(buffer[-1])) >= _PART_CASES:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def _hash_aggregate_cases(found: Iterable[Cases], num_slots: int) -> Iterator[Cases]:
    """Sum the counts of duplicate cases in a fixed-size hash table. A few duplicates may remain.

    Colliding cases are buffered until the table is flushed, then retried once with a second hash.
    """

    def flush() -> Iterator[Cases]:
        yield from primary.emptied()
        while overflow:
            yield secondary.absorb(overflow.pop())
        yield from secondary.emptied()

    table = np.zeros((num_slots + 1, 2), np.uint64)
    overflow = []
    overflow_size = 0
    table[:, 0] = _VACANT
    primary = _CountTable(table, 0x9E3779B97F4A7C15)
    secondary = _CountTable(table, 0xD6E8FEB86659FD93)
    for cases in found:
        overflow.append(primary.absorb(cases))
        if (overflow_size := overflow_size + len(overflow[-1].counts)) > num_slots // 2:
            yield from flush()
            overflow_size = 0
    if overflow:
        yield from flush()


class _CountTable:
    """A hash table of case counts, backed by a ``table`` of (history, count) rows.

    The last row is a dummy slot that discards the counts of colliding cases. A slot index is the
    history's hash XOR the mark, so the mark can be recovered from the index and the history. This
    requires the number of slots to be a power of two greater than any mark.
    """

    def __init__(self, table: np.ndarray, multiplier: int):
        self._table = table
        self._factor = multiplier
        self._slots = len(table) - 1

    def absorb(self, cases: Cases) -> Cases:
        """Add each case's count to its slot and return the cases that collided with another."""
        flat_table = self._table.ravel()
        collisions = [np.empty(0, np.int64)]
        for start in range(0, len(cases.counts), _TALLIED_AT_ONCE):
            history, marks, counts = (
                c[start : start + _TALLIED_AT_ONCE] for c in cases
            )
            offsets = (self._hashes(history) ^ marks) << 1
            existing = flat_table.take(offsets)
            misses = np.flatnonzero(existing != history)
            inserts = misses.compress(existing.take(misses) == _VACANT)
            flat_table[offsets.take(inserts)] = history.take(inserts)
            collided = misses.compress(
                flat_table.take(offsets.take(misses)) != history.take(misses)
            )
            offsets[collided] = 2 * self._slots
            np.add.at(flat_table[1:].view(np.int64), offsets, counts)
            collisions.append(start + collided)
        return cases.take(np.concatenate(collisions))

    def emptied(self) -> Iterator[Cases]:
        """Yield all stored cases and clear their slots."""
        for start in range(0, self._slots, 1 << _MARK_BITS):
            history, counts = self._table[start : start + (1 << _MARK_BITS)].T
            occupied = np.flatnonzero(history != _VACANT)
            keys = history[occupied]
            totals = counts[occupied].view(np.int64)
            history[occupied], counts[occupied] = _VACANT, 0
            yield Cases(keys, (self._hashes(keys) ^ occupied).astype(np.uint16), totals)

    def _hashes(self, history: np.ndarray) -> np.ndarray:
        hashes = history * self._factor
        hashes >>= 65 - self._slots.bit_length()
        return hashes.view(np.int64)
