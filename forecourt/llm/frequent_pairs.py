"""Broadcast cache of predictions for the most frequent (context, byte) pairs.

Predictions are stored in set-associative hash tables with one row per slot, so most lookups take
one read and one comparison. On a collision, the more frequent pair keeps the slot and the other
probes a few adjacent slots. A pair that finds no slot is fetched like any rare pair, so collisions
never change a prediction.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from forecourt.llm.arrays import (
    CACHE_BLOCK_SIZE,
    dictionary_encode,
    run_start_mask,
    sorted_distinct,
)
from forecourt.llm.bit_predictors import (
    LONGEST_ORDER_INDEX,
    WORD_CONTEXT_INDEX,
    Stream,
    get_context_types,
    reduce_context_order,
)

ENTRY_DTYPE = np.dtype([("pair", "<i8"), ("prediction", "<i8"), ("level", "<i2")])
_EMPTY_SLOT = -1
# Associativity: the number of adjacent slots a pair can occupy. Must be a power of two.
_NUM_WAYS = 4
_READ_BATCH_SIZE = 1 << 13


class FrequentPairs(NamedTuple):
    """Two hash tables whose rows hold a pair followed by its predictions.

    A longest-order pair determines its shorter-order pairs, so rows of ``longest`` store the
    predictions for every order. Rows of ``others`` store a single prediction.
    """

    longest: np.ndarray
    others: np.ndarray

    @classmethod
    def of(
        cls, entry_batches: Iterable[np.ndarray], num_entries: int
    ) -> "FrequentPairs":
        """Build the tables from ``ENTRY_DTYPE`` arrays that hold ``num_entries`` entries in total.

        The entries must include the shorter-order pairs of every pair. The two tables have a
        combined ``num_entries`` rows, rounded up to a power of two.
        """
        num_slots = 1 << (max(num_entries, 2 * _NUM_WAYS) - 1).bit_length() - 1
        shorter_entries = [np.empty(0, ENTRY_DTYPE)]
        tables = cls(
            np.full((num_slots, 2 + LONGEST_ORDER_INDEX), _EMPTY_SLOT),
            np.full((num_slots, 2), _EMPTY_SLOT),
        )
        slot_levels = np.full((len(tables), num_slots), _EMPTY_SLOT, np.int16)
        for entries in entry_batches:
            context_types = get_context_types(entries["pair"])
            shorter_entries.append(entries[context_types < LONGEST_ORDER_INDEX])
            _insert_entries(
                entries[context_types == LONGEST_ORDER_INDEX],
                tables.longest,
                slot_levels[0],
            )
            _insert_entries(
                entries[context_types != LONGEST_ORDER_INDEX],
                tables.others,
                slot_levels[1],
            )
        _add_shorter_orders(tables.longest, np.concatenate(shorter_entries))
        return tables

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the tables as a plain tuple, which tasks can load without an extra copy."""
        return spark.sparkContext.broadcast(tuple(self))

    def without_predictions(self) -> "FrequentPairs":
        """Return a keys-only copy, which is all ``lacking`` needs and fits the CPU cache better."""
        return FrequentPairs(*(table[:, :1].copy() for table in self))

    def lacking(self, stream: Stream) -> np.ndarray:
        """Return the sorted, distinct cache misses that ``predict`` will have to fetch."""

        def find_missing(table: np.ndarray, pairs: np.ndarray) -> np.ndarray:
            return sorted_distinct(_look_up(table, pairs)[1])

        missing_by_order = [
            find_missing(self.longest, stream.pairs(LONGEST_ORDER_INDEX))
        ]
        pairs = missing_by_order[0]
        for context_type in reversed(range(LONGEST_ORDER_INDEX)):
            pairs = reduce_context_order(pairs, context_type)
            missing_by_order.insert(0, find_missing(self.others, pairs))
        return np.concatenate(
            [
                *missing_by_order,
                find_missing(self.others, stream.pairs(WORD_CONTEXT_INDEX)),
            ]
        )

    def predict(self, stream: Stream, fetch_missing: Callable, out: np.ndarray) -> None:
        """Write predictions to ``out[context, position]``, using ``fetch_missing`` for cache misses."""
        miss_positions, missing_pairs = _look_up(
            self.longest, stream.pairs(LONGEST_ORDER_INDEX), out[:WORD_CONTEXT_INDEX]
        )
        pairs, miss_codes = dictionary_encode(missing_pairs)
        predictions_by_order = np.empty((WORD_CONTEXT_INDEX, len(pairs)), np.int64)
        # One request per context type: (distinct pairs, target array, positions, dictionary codes).
        requests = [
            (pairs, predictions_by_order[LONGEST_ORDER_INDEX], slice(None), slice(None))
        ]

        def look_up_others(pairs: np.ndarray, target: np.ndarray) -> tuple:
            positions, missing_pairs = _look_up(self.others, pairs, target[None])
            distinct_pairs, codes = dictionary_encode(missing_pairs)
            return distinct_pairs, target, positions, codes

        for context_type in reversed(range(LONGEST_ORDER_INDEX)):
            pairs = reduce_context_order(pairs, context_type)
            requests.insert(
                0, look_up_others(pairs, predictions_by_order[context_type])
            )
        requests.append(
            look_up_others(stream.pairs(WORD_CONTEXT_INDEX), out[WORD_CONTEXT_INDEX])
        )

        fetched = fetch_missing(
            np.concatenate([distinct_pairs for distinct_pairs, *_ in requests])
        )
        for distinct_pairs, target, positions, codes in requests:
            target[positions], fetched = (
                fetched[: len(distinct_pairs)][codes],
                fetched[len(distinct_pairs) :],
            )
        for target, predictions in zip(out, predictions_by_order):
            target[miss_positions] = predictions.take(miss_codes)


def _slots(pairs: np.ndarray, num_slots: int) -> np.ndarray:
    hashes = pairs.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    hashes >>= 65 - num_slots.bit_length()
    return hashes.view(np.int64)


def _insert_entries(
    entries: np.ndarray, table: np.ndarray, slot_levels: np.ndarray
) -> None:
    """Insert entries, keeping the most frequent per slot. Displaced entries probe their next way."""
    pairs, predictions, levels = (entries[name].copy() for name in ENTRY_DTYPE.names)
    slots = _slots(pairs, len(table))
    while len(slots):
        candidates = np.flatnonzero(levels > slot_levels[slots])
        # If several entries outrank a slot's occupant, one is inserted now and the others retry.
        sort_keys = np.sort(slots[candidates] << 32 | candidates)
        selected = sort_keys[run_start_mask(sort_keys >> 32)] & 0xFFFFFFFF
        should_advance = np.ones(len(slots), bool)
        should_advance[candidates], should_advance[selected], target_slots = (
            False,
            True,
            slots[selected],
        )
        for stored, incoming in (
            (table[:, 0], pairs),
            (table[:, -1], predictions),
            (slot_levels, levels),
        ):
            stored[target_slots], incoming[selected] = (
                incoming[selected],
                stored[target_slots],
            )
        home_slots = _slots(pairs, len(table))
        ways = (slots ^ home_slots) + should_advance
        remaining = np.flatnonzero((ways < _NUM_WAYS) & (pairs != _EMPTY_SLOT))
        pairs = pairs[remaining]
        predictions = predictions[remaining]
        levels = levels[remaining]
        slots = (home_slots ^ ways)[remaining]


def _add_shorter_orders(longest_table: np.ndarray, entries: np.ndarray) -> None:
    sort_order = np.argsort(entries["pair"])
    sorted_pairs = entries["pair"][sort_order]
    predictions = entries["prediction"][sort_order]
    for block in np.split(
        longest_table, range(CACHE_BLOCK_SIZE, len(longest_table), CACHE_BLOCK_SIZE)
    ):
        occupied = np.flatnonzero(block[:, 0] != _EMPTY_SLOT)
        occupied = occupied[np.argsort(block[occupied, 0])]
        pairs = block[occupied, 0]
        for context_type in reversed(range(LONGEST_ORDER_INDEX)):
            pairs = reduce_context_order(pairs, context_type)
            block[occupied, 1 + context_type] = predictions[
                np.searchsorted(sorted_pairs, pairs)
            ]


def _look_up(
    table: np.ndarray, pairs: np.ndarray, out: Iterable[np.ndarray] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and pairs missing from ``table``, writing predictions for hits to ``out``."""
    miss_positions = [np.empty(0, np.int64)]
    missing_pairs = [pairs[:0]]
    for start in range(0, len(pairs), _READ_BATCH_SIZE):
        pending_pairs = pairs[start : start + _READ_BATCH_SIZE]
        positions = slice(start, start + len(pending_pairs))
        home_slots = _slots(pending_pairs, len(table))
        for way in range(_NUM_WAYS):
            rows = table.take(home_slots ^ way if way else home_slots, axis=0)
            for column, target in enumerate(out, 1):
                target[positions] = rows[:, column]
            (unmatched,) = (rows[:, 0] != pending_pairs).nonzero()
            positions = positions.take(unmatched) if way else start + unmatched
            pending_pairs = pending_pairs.take(unmatched)
            home_slots = home_slots.take(unmatched)
        miss_positions.append(positions)
        missing_pairs.append(pending_pairs)
    return np.concatenate(miss_positions), np.concatenate(missing_pairs)
