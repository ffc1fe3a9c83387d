"""Per-class interpolated Kneser-Ney byte models with shared lower orders.

An n-gram is packed into a 64-bit integer, with the predicted byte in the least significant
position and its seven context bytes above it.
"""

from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import (
    find_sorted,
    get_segment_ids,
    run_start_mask,
    segment_sums,
)
from forecourt.llm.texts import LOW_BYTE_MASKS

ORDER = 8


class _NgramLevel(NamedTuple):
    """The discounted n-gram probabilities and per-context backoff weights for one order.

    ``shares`` and ``backoff`` each end with a default row for keys that are not listed.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


class KneserNey(NamedTuple):
    """One level per n-gram order, from unigrams up. Only the highest has a column per class."""

    levels: list[_NgramLevel]

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, discount: float
    ) -> "KneserNey":
        """Build the models from sorted ``ngrams`` and one column of ``counts`` per class.

        Lower orders use continuation counts: the number of distinct bytes that precede an n-gram
        in any class. An n-gram that a class has seen at most ``discount`` times is therefore
        scored from statistics pooled across all classes.
        """
        is_observed, levels = counts.any(axis=1), []
        ngrams = ngrams[is_observed]
        counts = counts[is_observed]
        for order in range(ORDER, 0, -1):
            levels.append(
                _build_ngram_level(ngrams, counts.astype(np.float32), discount)
            )
            ngrams, continuation_counts = np.unique(
                ngrams & LOW_BYTE_MASKS[order - 1], return_counts=True
            )
            counts = continuation_counts[:, None]
        return cls(levels[::-1])

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log probability of each n-gram's last byte given its context, per class."""
        probability = np.full((len(ngrams), 1), 1 / 256)
        for order, level in enumerate(self.levels, 1):
            suffixes, inverse = np.unique(
                ngrams & LOW_BYTE_MASKS[order], return_inverse=True
            )
            discounted_prob = level.shares[find_sorted(level.grams, suffixes)[inverse]]
            backoff = level.backoff[find_sorted(level.contexts, suffixes >> 8)[inverse]]
            probability = discounted_prob + backoff * probability
        return np.log(probability)


def _build_ngram_level(
    ngrams: np.ndarray, counts: np.ndarray, discount: float
) -> _NgramLevel:
    """Build one level, adding a backoff pseudocount per context so unseen ones back off fully."""
    offsets = np.append(np.flatnonzero(run_start_mask(ngrams >> 8)), len(ngrams))
    context_totals = segment_sums(counts, offsets) + 1
    discounted_probs = (
        np.maximum(counts - discount, 0) / context_totals[get_segment_ids(offsets)]
    )
    backoff = (segment_sums(np.minimum(counts, discount), offsets) + 1) / context_totals
    keep_ngram = discounted_probs.any(axis=1)
    keep_context = (backoff < 1).any(axis=1)
    return _NgramLevel(
        ngrams[keep_ngram],
        np.pad(discounted_probs[keep_ngram], ((0, 1), (0, 0))),
        ngrams[offsets[:-1]][keep_context] >> 8,
        np.pad(backoff[keep_context], ((0, 1), (0, 0)), constant_values=1),
    )
