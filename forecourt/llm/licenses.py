"""Detect licence names and notices in a corpus using an exact set-similarity join.

The first pass counts template words across all documents and ranks them by ascending frequency.
The second splits each text into overlapping blocks and joins their word sets with the templates.
The template index is broadcast, so only word counts are shuffled.

A template's *stride* is its word count, rounded up to a power of two and to at least
``MIN_STRIDE``. Blocks start at every multiple of the stride and are two strides long, so any span
of the template's length is fully contained in some block.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.arrays import (
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    run_start_mask,
)
from forecourt.llm.containment import TemplateIndex
from forecourt.llm.license_templates import TEMPLATES, Template
from forecourt.llm.runtime import broadcast_with_code
from forecourt.llm.texts import Texts, select_id_and_text, index_in, text_blocks

MIN_STRIDE = 8
# Size limit for the broadcast templates: several times the full text of all SPDX licences.
MAX_TEMPLATE_BYTES = 32 << 20
_MATCH = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "containment": pa.float64(),
    }
)
_SCANS = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH)}
)


class _TemplateIndex(NamedTuple):
    """An index of the templates that share a ``stride``; ``numbers`` holds their global ids."""

    stride: int
    numbers: np.ndarray
    index: TemplateIndex


class _TemplateCatalogue(NamedTuple):
    """The vocabulary (rarest first), labels, ``phrases`` as word ranks, and per-stride indexes."""

    vocabulary: pa.Array
    labels: pa.Array
    phrases: dict[int, np.ndarray]
    shelves: list[_TemplateIndex]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``matches`` for each document.

    Words are runs of ASCII letters, digits and other scripts, with A to Z lowercased. A match has a
    ``label``, the index of its ``template`` in ``templates``, a word span from ``start`` to ``end``
    (exclusive), and a ``containment``: the fraction of the template's distinct words in that span.
    The span is a whole block or, for a verbatim template, one occurrence of the phrase. Matches are
    sorted by start position, then by template index.

    A null or empty text has no words and no matches, and a template without words matches nothing.
    Texts are never truncated. Duplicate rows get identical results, rows with a null id are
    dropped, and other columns are ignored.
    """
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_BYTES:,} bytes of templates at a time"
        )
    docs = select_id_and_text(docs)
    catalogue_bc = broadcast_with_code(
        docs.sparkSession, _build_catalogue(docs, templates)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            words = texts.terms()
            ranks = index_in(words.each().arrow(), catalogue_bc.value.vocabulary)
            matches = _match_templates(ranks, words.offsets, catalogue_bc.value)
            yield pa.record_batch(
                [rows["doc_id"], np.diff(words.offsets), matches], _SCANS
            )

    return docs.mapInArrow(scan_partition, from_arrow_schema(_SCANS))


def corpus_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Count the occurrences of each ``vocabulary`` word across ``docs``."""
    vocabulary_bc = broadcast_with_code(docs.sparkSession, vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary_bc.value), np.int64)
        for _, texts in text_blocks(batches):
            indices = index_in(texts.terms().each().arrow(), vocabulary_bc.value)
            counts += np.bincount(indices[indices >= 0], minlength=len(counts))
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts_df = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_partition, "word long, uses long")
    )
    frequencies = np.zeros(len(vocabulary), np.int64)
    for word_id, count in partial_counts_df.groupBy("word").sum("uses").collect():
        frequencies[word_id] = count
    vocabulary_bc.destroy()
    return frequencies


def get_block_stride(n_words: int) -> int:
    """Return the block stride for a template of ``n_words`` words."""
    return max(MIN_STRIDE, 1 << (n_words - 1).bit_length())


def _build_catalogue(
    docs: DataFrame, templates: Sequence[Template]
) -> _TemplateCatalogue:
    words = Texts.of(
        pa.array([template.text for template in templates], pa.string())
    ).terms()
    vocabulary, codes = words.vocabulary()
    rarest_first = np.argsort(corpus_frequencies(docs, vocabulary), kind="stable")
    ranks = np.split(np.argsort(rarest_first)[codes], words.offsets[1:-1])
    ids_by_stride: dict[int, list[int]] = {}
    for i in np.flatnonzero(np.diff(words.offsets)):
        ids_by_stride.setdefault(get_block_stride(len(ranks[i])), []).append(i)
    stride_indexes = []
    for stride, template_ids in ids_by_stride.items():
        thresholds = [templates[i].min_containment for i in template_ids]
        index = TemplateIndex.of(
            [ranks[i] for i in template_ids], thresholds, len(vocabulary)
        )
        stride_indexes.append(_TemplateIndex(stride, np.array(template_ids), index))
    return _TemplateCatalogue(
        vocabulary.take(rarest_first),
        pa.array([template.label for template in templates], pa.string()),
        {i: ranks[i] for i, template in enumerate(templates) if template.verbatim},
        stride_indexes,
    )


def _match_templates(
    ranks: np.ndarray, offsets: np.ndarray, catalogue: _TemplateCatalogue
) -> pa.ListArray:
    """Return the matches for each text, given its word ``ranks`` (-1 if out of vocabulary)."""
    match_chunks = [(*[np.empty(0, np.int64)] * 3, np.empty(0))]
    for stride_index in catalogue.shelves:
        for template_ids, starts, ends, containments in _find_similar_blocks(
            ranks, offsets, stride_index
        ):
            for template_id in np.unique(template_ids):
                mask = template_ids == template_id
                start = starts[mask]
                end = ends[mask]
                containment = containments[mask]
                if (phrase := catalogue.phrases.get(template_id)) is not None:
                    start = _find_phrase_positions(
                        ranks, phrase, start, end, stride_index.stride
                    )
                    end = start + len(phrase)
                    containment = np.ones(len(start))
                match_chunks.append(
                    (np.full(len(start), template_id), start, end, containment)
                )
    template_id, start, end, containment = map(np.concatenate, zip(*match_chunks))
    text_start = offsets[np.searchsorted(offsets, start, "right") - 1]
    columns = [catalogue.labels.take(template_id), template_id.astype(np.int32)]
    columns += [start - text_start, end - text_start, containment]
    order = np.lexsort((template_id, start))
    matches = pa.StructArray.from_arrays(columns, fields=_MATCH).take(order)
    return pa.ListArray.from_arrays(np.searchsorted(start[order], offsets), matches)


def _find_similar_blocks(
    ranks: np.ndarray, offsets: np.ndarray, stride_index: _TemplateIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield template ids, starts, ends and containments of blocks meeting a template's threshold.

    Out-of-vocabulary words cannot contribute to containment, so the blocks' word sets omit them.
    """
    positions = np.flatnonzero(ranks >= 0)
    text_idx = get_segment_ids(np.searchsorted(positions, offsets))
    block_offsets = lengths_to_offsets(-(-np.diff(offsets) // stride_index.stride))
    local_block_idx = (positions - offsets[text_idx]) // stride_index.stride
    block_words = (block_offsets[text_idx] + local_block_idx) << 32 | ranks[positions]
    block_words = np.sort(
        np.append(block_words, block_words[local_block_idx > 0] - (1 << 32))
    )
    for block_ids, template_idx, containments in stride_index.index.join(
        block_words[run_start_mask(block_words)]
    ):
        text_idx = np.searchsorted(block_offsets, block_ids, "right") - 1
        starts = (
            offsets[text_idx]
            + (block_ids - block_offsets[text_idx]) * stride_index.stride
        )
        ends = np.minimum(starts + 2 * stride_index.stride, offsets[text_idx + 1])
        yield stride_index.numbers[template_idx], starts, ends, containments


def _find_phrase_positions(
    ranks: np.ndarray,
    phrase: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    stride: int,
) -> np.ndarray:
    """Find where ``phrase`` starts, checking only each block's first half to avoid duplicates."""
    positions = concat_ranges(
        starts, np.clip(ends - starts - len(phrase) + 1, 0, stride)
    )
    for i, rank in enumerate(phrase):
        positions = positions[ranks[positions + i] == rank]
    return positions
