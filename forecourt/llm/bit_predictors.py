"""Context-based next-bit predictors that provide the inputs for context mixing.

A prediction is the log-odds of the actual next bit, in units of 1/16; negating it gives the
log-odds of the opposite bit. A table stores the eight bit predictions for each byte observed after
a context, so a single lookup covers a whole byte.
"""

import re
from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import (
    CACHE_BLOCK_SIZE,
    lengths_to_offsets,
    run_start_mask,
    slices_by_weight,
)
from forecourt.llm.texts import SPACE, WHITE_SPACE, Texts, sliding_int_view

# Context lengths in bytes. An additional context is the current word prefix, up to eight bytes.
ORDERS = (2, 4, 6)
LONGEST_ORDER_INDEX = len(ORDERS) - 1
WORD_CONTEXT_INDEX = len(ORDERS)
NUM_CONTEXTS = WORD_CONTEXT_INDEX + 1
# The match model predicts the byte that last followed a context of this length in the same text.
MATCH_MODEL_ORDER = 7
NUM_PREDICTORS = NUM_CONTEXTS + 1
LOGIT_SCALE = 1 / 16
# This byte never occurs in valid UTF-8.
END_MARKER = b"\xff"
# A pair packs a context key (high bits) and the byte that follows it (low byte).
PAIR_COUNT_DTYPE = np.dtype([("pair", "<i8"), ("count", "<i8")])
_KEY_BITS = 53
# Additive smoothing pseudocount for each bit value.
_PRIOR = 0.1
_CONTEXT_PADDING = END_MARKER * 7 + b" "
_NORMALIZATION_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE)).lower()
_REPEATED_SPACES_PATTERN = re.compile(b"   *")
# Indexed by predicted XOR actual byte: 1 for each leading matching bit, -1 at the first mismatch,
# and 0 after it.
_BIT_AGREEMENT_TABLE = np.array(
    [([1] * (8 - xor.bit_length()) + [-1] + [0] * 7)[:8] for xor in range(256)]
    + [[0] * 8],
    np.int8,
)
# Maps the same XOR to a match code, from 1 (all bits match) to 9 (the first bit differs). Code 0
# means there was no prediction.
_MATCH_CODE_TABLE = np.array([1 + xor.bit_length() for xor in range(256)], np.uint8)
# The eight bit predictions for each match code, packed into an int64.
MATCH_PREDICTIONS = (
    32 * _BIT_AGREEMENT_TABLE[[256, *(1 << n >> 1 for n in range(9))]]
).view(np.int64)[:, 0]


class Stream(NamedTuple):
    """Concatenated model input, in which text ``i`` spans ``starts[i]:ends[i]`` of the arrays.

    ``history`` holds the eight bytes before each position, with the most recent as the most
    significant. Shifting it right by ``word_shift`` leaves the current word and its leading space.
    """

    starts: np.ndarray
    ends: np.ndarray
    symbols: np.ndarray
    history: np.ndarray
    word_shift: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], prefix: bytes = b"") -> "Stream":
        """Build a stream from ``model_texts`` output, padded so contexts never span two texts.

        To continue a long text, pass the preceding eight bytes as ``prefix``.
        """
        data = (prefix or _CONTEXT_PADDING) + _CONTEXT_PADDING.join(texts)
        offsets = lengths_to_offsets(
            [len(_CONTEXT_PADDING) + len(text) for text in texts]
        )
        symbols = np.frombuffer(data, np.uint8)
        word_shift = np.zeros(len(data), np.uint8)
        is_space = (symbols == SPACE).view(np.uint8)
        for lag in range(1, 8):
            after_space = word_shift[lag:]
            np.maximum(
                after_space, is_space[:-lag] * np.uint8(64 - 8 * lag), out=after_space
            )
        history = sliding_int_view(bytes(8) + data, np.uint64)[: len(data)].copy()
        history[offsets[:-1, None] + np.arange(len(_CONTEXT_PADDING))] = int.from_bytes(
            END_MARKER * 8
        )
        return cls(
            offsets[:-1] + len(_CONTEXT_PADDING),
            offsets[1:],
            symbols,
            history,
            word_shift,
        )

    def inside(self) -> np.ndarray:
        """Return a boolean mask of the non-padding positions."""
        mask = np.ones(len(self.symbols), bool)
        mask[self.lead_ins()] = False
        return mask

    def lead_ins(self) -> np.ndarray:
        """Return the indices of the padding positions before each text."""
        return (self.starts[:, None] - 1 - np.arange(len(_CONTEXT_PADDING))).ravel()

    def pairs(self, context_type: int) -> np.ndarray:
        """Pack the context type, context bytes (or word hash) and next byte at each position."""
        pairs = np.empty(len(self.symbols), np.uint64)
        for start in range(0, len(pairs), CACHE_BLOCK_SIZE):
            block = slice(start, start + CACHE_BLOCK_SIZE)
            if context_type == WORD_CONTEXT_INDEX:
                shift = self.word_shift[block].astype(np.uint64)
                keys = self.history[block] >> shift
                keys <<= shift
                keys *= 0x9E3779B97F4A7C15
                keys >>= 64 - _KEY_BITS
            else:
                keys = self.history[block] >> 64 - 8 * ORDERS[context_type]
            keys |= context_type << _KEY_BITS
            keys <<= 8
            np.bitwise_or(keys, self.symbols[block], out=pairs[block])
        return pairs.view(np.int64)

    def echoes(self) -> np.ndarray:
        """Return each byte's match code against the last byte with the same context in its text."""
        match_codes = np.zeros(len(self.symbols), np.uint8)
        offsets = np.append(0, self.ends)
        for text_slice in slices_by_weight(offsets, CACHE_BLOCK_SIZE):
            block_offsets = offsets[text_slice.start : text_slice.stop + 1]
            block = slice(block_offsets[0], block_offsets[-1])
            earlier, later = _find_history_matches(
                self.history[block], np.diff(block_offsets)
            )
            symbols = self.symbols[block]
            match_codes[block][later] = _MATCH_CODE_TABLE.take(
                symbols.take(earlier) ^ symbols.take(later)
            )
        return match_codes


class Table(NamedTuple):
    """Lookup table of sorted (context, byte) pairs, each with eight packed bit predictions."""

    pairs: np.ndarray
    predictions: np.ndarray

    @classmethod
    def of(cls, pair_counts: np.ndarray, left_out: int = 0) -> "Table":
        """Build a table from a sorted ``PAIR_COUNT_DTYPE`` array.

        The array must include all pairs for each context it contains. Each pair is predicted with
        ``left_out`` of its own occurrences excluded from the counts.
        """
        pairs = pair_counts["pair"].copy()
        return cls(pairs, _log_odds(pairs, pair_counts["count"], left_out))

    def predict(self, pairs: np.ndarray) -> np.ndarray:
        """Return the packed predictions for ``pairs``, or zero where the context is unseen.

        A byte never observed after its context falls back to the observed byte with the longest
        common bit prefix, and gets even odds after the first differing bit.
        """
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64)
        indices = np.searchsorted(self.pairs, pairs)
        left_xor, right_xor = (
            pairs ^ self.pairs.take(neighbor, mode="clip")
            for neighbor in (indices - 1, indices)
        )
        nearest = self.predictions.take(indices - (left_xor < right_xor), mode="clip")
        min_xor = np.minimum(left_xor, right_xor)
        signs = _BIT_AGREEMENT_TABLE.view(np.uint64).take(min_xor, mode="clip")
        return (nearest.view(np.int8) * signs.view(np.int8)).view(np.int64)


def model_texts(texts: Texts) -> list[bytes]:
    """Normalize texts to ASCII-lowercased words, each followed by a space, then an end marker."""
    normalized = (
        Texts(texts.data.translate(_NORMALIZATION_TABLE), texts.offsets)
        .arrow()
        .to_pylist()
    )
    single_spaced = (
        _REPEATED_SPACES_PATTERN.sub(b" ", text.strip(b" ")) for text in normalized
    )
    return [text + b" " + END_MARKER if text else END_MARKER for text in single_spaced]


def get_context_types(pairs: np.ndarray) -> np.ndarray:
    """Return each pair's context type: an index into ``ORDERS``, or ``WORD_CONTEXT_INDEX``."""
    return (pairs >> 8 + _KEY_BITS).astype(np.int8)


def reduce_context_order(pairs: np.ndarray, context_type: int) -> np.ndarray:
    """Convert pairs of the next higher order to ``context_type`` by dropping the oldest bytes."""
    keys = (pairs >> 8 & (1 << _KEY_BITS) - 1) >> 8 * (
        ORDERS[context_type + 1] - ORDERS[context_type]
    )
    return (keys | context_type << _KEY_BITS) << 8 | pairs & 0xFF


def _find_history_matches(
    history: np.ndarray, text_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each position with the next one in its text that has the same history hash, if any."""
    keys = history >> 64 - 8 * MATCH_MODEL_ORDER
    keys *= 0x9E3779B97F4A7C15
    keys >>= 38
    keys = keys.view(np.int64)
    # Offset each text's keys by a stride that exceeds the hash range and also varies the low bits.
    keys += np.repeat(np.arange(len(text_lengths)) * 0x9E3779B, text_lengths)

    # Most positions have a unique hash table slot, so only those that collide need sorting.
    position_bits = len(keys).bit_length()
    positions = np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    slots = keys & (8 << position_bits) - 1
    table = np.empty(8 << position_bits, positions.dtype)
    table[slots] = positions
    stored_positions = table.take(slots)
    has_collision = stored_positions != positions
    has_collision.put(stored_positions.compress(has_collision), True)
    positions = np.flatnonzero(has_collision)
    keys = keys.take(positions) << position_bits | positions
    keys.sort()
    match_indices = np.flatnonzero(keys[1:] ^ keys[:-1] < 1 << position_bits)
    keys &= (1 << position_bits) - 1
    return keys.take(match_indices), keys[1:].take(match_indices)


def _log_odds(pairs: np.ndarray, counts: np.ndarray, left_out: int) -> np.ndarray:
    """Compute the eight packed log-odds for each pair.

    If a context has only one observed byte, all bits have the same odds. Other contexts are
    computed bit by bit.
    """

    def quantize_log_odds(
        bit_counts: np.ndarray, opposite_counts: np.ndarray | int
    ) -> np.ndarray:
        odds = bit_counts + (_PRIOR - left_out)
        odds /= opposite_counts + _PRIOR
        np.log(odds, out=odds)
        odds *= 1 / LOGIT_SCALE
        return np.rint(odds, out=odds).clip(-127, 127, out=odds).astype(np.int8)

    logits = np.repeat(quantize_log_odds(counts, 0), 8).reshape(-1, 8)
    is_context_start = run_start_mask(pairs >> 8)
    ambiguous = np.flatnonzero(~(is_context_start & np.roll(is_context_start, -1)))
    pairs, bit_counts = pairs[ambiguous], counts[ambiguous]
    cumulative_counts = lengths_to_offsets(bit_counts)
    bit_logits = np.empty((len(pairs), 8), np.int8)
    for bit in reversed(range(8)):
        offsets = np.append(
            np.flatnonzero(run_start_mask(pairs >> 8 - bit)), len(pairs)
        )
        prefix_counts = np.repeat(np.diff(cumulative_counts[offsets]), np.diff(offsets))
        bit_logits[:, bit], bit_counts = (
            quantize_log_odds(bit_counts, prefix_counts - bit_counts),
            prefix_counts,
        )
    predictions = logits.view(np.int64)[:, 0]
    predictions[ambiguous] = bit_logits.view(np.int64)[:, 0]
    return predictions
