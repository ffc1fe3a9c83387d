"""Bit-sliced Bloom signatures and exact term frequencies for a segment of documents.

Each document has a Bloom filter sized by its number of terms. Filters of the same width are stored
transposed, as one *slice* per filter bit with one bit per document. ANDing a term's few slices
gives a bitmap of the documents that may contain it, with no false negatives (Goodwin et al.,
"BitFunnel: Revisiting Signatures for Search", 2017).

A term is inserted once for each threshold in ``TERM_FREQUENCY_LEVELS`` that its frequency reaches,
so the signatures also give an upper bound on term frequency.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import (
    distinct_in_segments,
    find_sorted,
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    splitmix64,
)
from forecourt.llm.texts import Texts

TERM_FREQUENCY_LEVELS = (1, 2, 4, 16)
NUM_HASHES = 4
# Minimum filter bits per entry, which keeps the false positive rate below 1%.
BITS_PER_ENTRY = 12
_ARRAY_DTYPES = {
    "doc_ids": "<i8",
    "lengths": "<i8",
    "sizes": "<i4",
    "codes": "<i4",
    "counts": "<i4",
    "holders": "<i4",
    "widths": "<i8",
    "slices": "u1",
}
SEGMENT_SCHEMA = pa.schema(
    {"n_documents": pa.int64(), "n_terms": pa.int64(), "terms": pa.binary()}
    | dict.fromkeys(_ARRAY_DTYPES, pa.binary())
)


class _Layout(NamedTuple):
    """Storage layout of a segment's bit slices, grouped by filter width.

    Per distinct width: the size of one slice (``slice_bytes``) and the byte offset of its first
    slice (``starts``). Per document: its index into ``widths`` (``shelf``) and its bit position
    within that width's slices (``bit``).
    """

    widths: np.ndarray
    slice_bytes: np.ndarray
    starts: np.ndarray
    shelf: np.ndarray
    bit: np.ndarray

    @classmethod
    def of(cls, widths: np.ndarray) -> "_Layout":
        unique_widths, width_idx, counts = np.unique(
            widths, return_inverse=True, return_counts=True
        )
        bit = np.empty(len(widths), np.int64)
        bit[np.argsort(width_idx, kind="stable")] = concat_ranges(
            np.zeros_like(counts), counts
        )
        slice_bytes = (counts + 7) // 8
        return cls(
            unique_widths,
            slice_bytes,
            lengths_to_offsets(unique_widths * slice_bytes),
            width_idx,
            bit,
        )


def compute_bloom_probes(terms: pa.Array) -> np.ndarray:
    """Return Bloom bit positions indexed by (hash, level, term), before masking to a width."""
    hashes = Texts.of(terms).words().hashes()
    salts = np.arange(NUM_HASHES * len(TERM_FREQUENCY_LEVELS), dtype=np.uint64).reshape(
        NUM_HASHES, -1, 1
    )
    return (splitmix64(hashes ^ splitmix64(salts)) >> 1).view(np.int64)


def build_segment(doc_ids: np.ndarray, texts: Texts) -> pa.RecordBatch:
    """Encode a batch of documents as a single index row."""
    words = texts.terms()
    terms, codes = words.vocabulary()
    codes, counts, offsets = distinct_in_segments(codes, words.offsets)
    doc_indices = get_segment_ids(offsets)
    lengths = np.diff(words.offsets)
    probes = compute_bloom_probes(terms)
    entries_by_level = [
        np.flatnonzero(counts >= min_count) for min_count in TERM_FREQUENCY_LEVELS
    ]
    num_entries = sum(
        np.bincount(doc_indices[entries], minlength=len(doc_ids))
        for entries in entries_by_level
    )
    widths = 1 << np.ceil(np.log2(np.maximum(BITS_PER_ENTRY * num_entries, 1))).astype(
        np.int64
    )

    layout = _Layout.of(widths)
    first_bit = 8 * layout.starts[layout.shelf] + layout.bit
    slice_bits = 8 * layout.slice_bytes[layout.shelf]
    bits = np.zeros(8 * layout.starts[-1], bool)
    for level, entries in enumerate(entries_by_level):
        entry_docs = doc_indices[entries]
        entry_terms = codes[entries]
        base = first_bit[entry_docs]
        stride = slice_bits[entry_docs]
        mask = widths[entry_docs] - 1
        for probe in probes[:, level]:
            bits[base + stride * (probe[entry_terms] & mask)] = True

    doc_freqs = np.bincount(codes, minlength=len(terms))
    arrays = (
        doc_ids,
        lengths,
        np.diff(offsets),
        codes,
        counts,
        doc_freqs,
        widths,
        np.packbits(bits),
    )
    row = [
        np.count_nonzero(lengths),
        lengths.sum(),
        Texts.of(terms).words().spaced().data,
    ]
    row += [
        array.astype(dtype).tobytes()
        for array, dtype in zip(arrays, _ARRAY_DTYPES.values())
    ]
    return pa.record_batch([[value] for value in row], SEGMENT_SCHEMA)


def read_segment_terms(row: dict) -> tuple[pa.Array, np.ndarray]:
    """Return a segment's distinct terms and their document frequencies."""
    terms = Texts(row["terms"], np.array([0, len(row["terms"])])).words().each().arrow()
    return terms, np.frombuffer(row["holders"], _ARRAY_DTYPES["holders"])


class Segment:
    """A decoded, searchable index row. Documents are addressed by their index in ``doc_ids``."""

    def __init__(self, row: dict):
        arrays = {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        self.doc_ids = arrays["doc_ids"]
        self.lengths = arrays["lengths"]
        self.terms, _ = read_segment_terms(row)
        doc_indices = get_segment_ids(lengths_to_offsets(arrays["sizes"]))
        self._entries = doc_indices << 32 | arrays["codes"]
        self._counts = arrays["counts"]
        self._slices = arrays["slices"]
        self._layout = _Layout.of(arrays["widths"])
        byte_offsets = lengths_to_offsets(self._layout.slice_bytes)
        self.columns = 8 * byte_offsets[self._layout.shelf] + self._layout.bit

    def count_limits(self) -> np.ndarray:
        """Return per (level, document) an upper bound on term frequency below the next level."""
        max_counts = np.zeros(len(self.doc_ids), self._counts.dtype)
        np.maximum.at(max_counts, self._entries >> 32, self._counts)
        limits = [
            np.minimum(max_counts, min_count - 1)
            for min_count in TERM_FREQUENCY_LEVELS[1:]
        ]
        return np.array([*limits, max_counts], np.int64)

    def bitmaps(self, probes: np.ndarray) -> np.ndarray:
        """Return per (level, term) a packed bitmap of documents where the term may reach the level.

        ``columns`` gives each document's bit position.
        """
        parts = []
        for width, slice_bytes, start in zip(*self._layout[:3]):
            slices = self._slices[start : start + width * slice_bytes].reshape(
                width, slice_bytes
            )
            parts.append(np.bitwise_and.reduce(slices.take(probes & width - 1, axis=0)))
        bitmaps = np.concatenate(parts, axis=2)
        for level in range(1, len(TERM_FREQUENCY_LEVELS)):
            bitmaps[level] &= bitmaps[level - 1]
        return bitmaps

    def counts(self, doc_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return exact counts per (document, term). A code is an index into ``terms``, or -1."""
        positions = find_sorted(
            self._entries, (doc_indices[:, None] << 32 | codes).ravel()
        )
        counts = np.where(positions < 0, 0, self._counts[positions]).astype(np.int64)
        return counts.reshape(len(doc_indices), len(codes))
