"""NumPy helpers for ragged arrays, stored as flat values plus segment start offsets."""

from collections.abc import Iterator

import numpy as np

# Number of 64-bit values to process at a time so that the working set fits in the CPU cache.
CACHE_BLOCK_SIZE = 1 << 15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def get_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    dtype = np.int64 if values.dtype.kind in "biu" else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def distinct_in_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's distinct 32-bit values, their counts and the new segment offsets."""
    keys = np.sort(get_segment_ids(offsets) << 32 | values.astype(np.int64))
    run_starts = np.flatnonzero(run_start_mask(keys))
    new_offsets = np.searchsorted(keys[run_starts], np.arange(len(offsets)) << 32)
    return (
        keys[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(keys)),
        new_offsets,
    )


def slices_by_weight(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive segments with up to ``max_values`` values (at least one segment)."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_pair_batches(
    starts: np.ndarray, ends: np.ndarray, batch_size: int = 1 << 18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair row ``i`` with rows ``starts[i]:ends[i]``, in batches of about ``batch_size`` pairs."""
    counts = ends - starts
    for rows in slices_by_weight(lengths_to_offsets(counts), batch_size):
        left = np.repeat(np.arange(rows.start, rows.stop), counts[rows])
        yield left, concat_ranges(starts[rows], counts[rows])


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order."""
    values = np.sort(values)
    return values[np.flatnonzero(run_start_mask(values))]


def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit values and each input value's index into them.

    Every value is known to be present, so hash lookups need no key comparisons. The few keys that
    collide are resolved recursively in smaller tables. This is several times faster than argsort.
    """
    dictionary = sorted_distinct(values)

    def lookup(
        indices: np.ndarray, keys: np.ndarray, queries: np.ndarray, multiplier: int
    ) -> np.ndarray:
        table_bits = (3 * len(keys) + 1).bit_length()

        def hash_to_slots(numbers: np.ndarray) -> np.ndarray:
            hashes = numbers.view(np.uint64) * np.uint64(multiplier)
            hashes >>= 64 - table_bits
            return hashes.view(np.int64)

        table = np.empty(1 << table_bits, np.int32)
        key_slots = hash_to_slots(keys)
        table[key_slots] = indices
        table[key_slots[np.flatnonzero(table.take(key_slots) != indices)]] = -1
        blocks = np.split(
            queries, range(CACHE_BLOCK_SIZE, len(queries), CACHE_BLOCK_SIZE)
        )
        codes = np.concatenate([table.take(hash_to_slots(block)) for block in blocks])
        if len(collisions := np.flatnonzero(table.take(key_slots) < 0)):
            unresolved, multiplier = np.flatnonzero(
                codes < 0
            ), multiplier * 0xBF58476D1CE4E5B9 % (1 << 64)
            codes[unresolved] = lookup(
                indices[collisions], keys[collisions], queries[unresolved], multiplier
            )
        return codes

    indices = np.arange(len(dictionary), dtype=np.int32)
    return dictionary, lookup(indices, dictionary, values, 0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
