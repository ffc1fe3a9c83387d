"""Exact containment join between token sets and templates.

Containment is the fraction of a template's tokens that appear in a set. Tokens are global frequency
ranks, rarest first. Pairs that require an overlap of ``needed`` tokens pass three filters before
verification (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection",
2008):

- Length: both sides have at least ``needed`` tokens.
- Prefix: they share a token among the first ``size - needed + 1`` of each.
- Position: the prefix overlap plus the maximum possible remaining overlap is at least ``needed``.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
    slices_by_weight,
)

_TOKEN_MASK = 0xFFFFFFFF
_PAIRS_PER_BATCH = 1 << 20


class TemplateIndex(NamedTuple):
    """Each template's sorted ``tokens`` and minimum overlap (``needed``), with a prefix index.

    ``postings[starts[t] : starts[t + 1]]`` are the positions in ``tokens`` where token ``t`` occurs
    in a template's prefix.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    needed: np.ndarray
    postings: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls,
        templates: Sequence[np.ndarray],
        thresholds: Sequence[float],
        vocabulary_size: int,
    ) -> "TemplateIndex":
        """Build the index from templates and their containment thresholds. None may be empty."""
        token_sets = [np.unique(template) for template in templates]
        sizes = np.array(list(map(len, token_sets)))
        tokens = np.concatenate(token_sets).astype(np.int64)
        min_overlap = np.maximum(
            np.ceil(np.round(sizes * np.array(thresholds), 9)), 1
        ).astype(np.int64)
        offsets = lengths_to_offsets(sizes)
        postings = concat_ranges(offsets[:-1], sizes - min_overlap + 1)
        postings = postings[np.argsort(tokens[postings], kind="stable")]
        starts = np.searchsorted(tokens[postings], np.arange(vocabulary_size + 1))
        return cls(tokens, offsets, min_overlap, postings, starts)

    def join(
        self, set_tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (set IDs, template IDs, containment) for pairs that meet the template's threshold.

        ``set_tokens`` holds ``set_id << 32 | token`` for all sets, sorted and deduplicated.
        """
        sizes = np.diff(self.offsets)
        for candidate_sets, candidate_templates in self.candidates(set_tokens):
            for batch in slices_by_weight(
                lengths_to_offsets(sizes[candidate_templates]), _PAIRS_PER_BATCH
            ):
                set_ids = candidate_sets[batch]
                template_ids = candidate_templates[batch]
                template_tokens = self.tokens[
                    concat_ranges(self.offsets[template_ids], sizes[template_ids])
                ]
                in_set = (
                    find_sorted(
                        set_tokens,
                        np.repeat(set_ids, sizes[template_ids]) << 32 | template_tokens,
                    )
                    >= 0
                )
                overlap = segment_sums(in_set, lengths_to_offsets(sizes[template_ids]))
                is_match = overlap >= self.needed[template_ids]
                yield set_ids[is_match], template_ids[is_match], (
                    overlap / sizes[template_ids]
                )[is_match]

    def candidates(
        self, set_tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (set IDs, template IDs) of pairs that pass all filters, in batches of whole sets."""
        set_offsets = np.append(
            np.flatnonzero(run_start_mask(set_tokens >> 32)), len(set_tokens)
        )
        posting_starts = self.starts[set_tokens & _TOKEN_MASK]
        hits = np.diff(self.starts)[set_tokens & _TOKEN_MASK]
        pos_to_set = get_segment_ids(set_offsets)
        pos_to_template = get_segment_ids(self.offsets)
        for batch in slices_by_weight(
            lengths_to_offsets(hits)[set_offsets], _PAIRS_PER_BATCH
        ):
            probes = np.arange(set_offsets[batch.start], set_offsets[batch.stop])
            set_pos = np.repeat(probes, hits[probes])
            template_pos = self.postings[
                concat_ranges(posting_starts[probes], hits[probes])
            ]
            set_idx = pos_to_set[set_pos]
            template_ids = pos_to_template[template_pos]
            passes_length = (
                set_offsets[set_idx + 1] - set_offsets[set_idx]
                >= self.needed[template_ids]
            )
            passes_prefix = (
                set_offsets[set_idx + 1] - set_pos >= self.needed[template_ids]
            )

            valid = np.flatnonzero(passes_length & passes_prefix)
            valid = valid[np.lexsort((template_ids[valid], set_idx[valid]))]
            pair_offsets = np.append(
                np.flatnonzero(run_start_mask(set_idx[valid], template_ids[valid])),
                len(valid),
            )
            last = valid[pair_offsets[1:] - 1]
            set_pos = set_pos[last]
            template_pos = template_pos[last]
            set_idx = set_idx[last]
            template_ids = template_ids[last]
            max_remaining = (
                np.minimum(
                    set_offsets[set_idx + 1] - set_pos,
                    self.offsets[template_ids + 1] - template_pos,
                )
                - 1
            )
            passes_position = (
                np.diff(pair_offsets) + max_remaining >= self.needed[template_ids]
            )
            yield set_tokens[set_pos[passes_position]] >> 32, template_ids[
                passes_position
            ]
