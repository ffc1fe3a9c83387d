"""Word-level substring deduplication using fixed-size blocks as anchors.

1. Each document is split into non-overlapping blocks of half a window, which are indexed. Every
   window contains a complete block, so probing the index with the block-sized n-gram at every
   position finds all repeats.
2. Occurrences of a matched block are grouped together with their surrounding words. Each is
   extended word by word in both directions for as long as it matches an earlier occurrence.
3. Matches that reach the window length are repeats. Matches from adjacent blocks overlap and are
   merged into maximal repeated passages.

Hashes are only used to select candidates. Match extension compares the actual words.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, when

from forecourt.llm.anchors import Anchors, find_hits, get_in_bounds_hits
from forecourt.llm.arrays import (
    get_segment_ids,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from forecourt.llm.runtime import (
    Workspace,
    repartition_by_group,
    release_memory,
    broadcast_with_code,
    rebatch_by_group,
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
from forecourt.llm.texts import (
    Texts,
    Words,
    get_escaped_columns,
    select_id_and_text,
    text_blocks,
)

_BYTES_PER_WORD = 6
_REMEMBERED_EXCERPTS = 200_000
_EXCERPTS_SCHEMA = "key long, words binary, before int, doc_id long, start int, end int"
_EXCERPT_COLUMNS = ["key", "words", "before", "doc_id", "start", "end"]


class _WindowParams(NamedTuple):
    """Window and block sizes, in words.

    Every window contains a complete block that starts at most ``block - 1`` words into it.
    """

    window: int
    block: int


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    crowd: int = 2000,
    results: Workspace | None = None,
) -> DataFrame:
    """Remove the words flagged by ``find_repeated_passages`` from each document.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_removed`` and
    ``spans``, the maximal removed ranges as word positions. A text without repeats is unchanged.
    Otherwise the remaining segments keep their formatting and are joined with a single space.

    A null, empty or blank text has no words. Among identical texts, the one with the smallest id
    keeps its words. Duplicate rows count as one document and get the same result, rows with a null
    id are dropped, and other columns are ignored.
    """
    spans_df = with_spans(
        select_id_and_text(docs), find_repeated_passages(docs, window, crowd, results)
    )
    return spans_df.select("doc_id", _text_without_spans()).select(
        "doc_id", "remainder.*"
    )


def deduplicate_passages(
    docs: DataFrame,
    window: int = 20,
    crowd: int = 2000,
    results: Workspace | None = None,
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_passages``, preserving all other columns.

    Documents that lose every word are dropped. Those without repeats are unchanged, even if their
    text is null.
    """
    is_null = col("text").isNull().alias("text")
    row = struct(*get_escaped_columns(docs.drop("text")), is_null).alias("row")
    spans_df = with_spans(
        select_id_and_text(docs, row),
        find_repeated_passages(docs, window, crowd, results),
    )
    deduped_df = spans_df.select("row", _text_without_spans().alias("left"))
    deduped_df = deduped_df.where("left.n_removed = 0 OR left.n_removed < left.n_words")
    updated_row = col("row").withField("text", when(~col("row.text"), col("left.text")))
    return (
        deduped_df.select(updated_row.alias("row"))
        .select("row.*")
        .select(get_escaped_columns(docs))
    )


def find_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    crowd: int = 2000,
    results: Workspace | None = None,
) -> DataFrame:
    """Return possibly overlapping spans (``doc_id``, ``start``, ``end``) covering repeated words.

    A word is repeated if it is part of a sequence of ``window`` words that also starts earlier,
    either in a document with a smaller id or in the same document. Words are split on ASCII
    whitespace and compared exactly. A block with more than ``crowd`` occurrences is treated as a
    hot key and spread across tasks, which does not affect the result.
    """
    spark = docs.sparkSession
    shape = _WindowParams(window, (window + 1) // 2)
    with Workspace(spark) as scratch:
        anchor_fn = partial(_extract_anchors, block=shape.block)
        hits_df, hot_keys = find_hits(
            select_id_and_text(docs), anchor_fn, _BYTES_PER_WORD, crowd, scratch
        )
        excerpt_fn = partial(
            _extract_excerpts, shape=shape, crowded=broadcast_with_code(spark, hot_keys)
        )
        excerpts_df = hits_df.mapInArrow(excerpt_fn, _EXCERPTS_SCHEMA)
        excerpts_df = repartition_by_group(
            excerpts_df, ["key"], "words", "before", "doc_id", "start"
        )
        spans_df = excerpts_df.mapInArrow(
            partial(_find_repeated_spans, shape=shape), SPANS_SCHEMA
        )
        return (results or Workspace(spark)).table(spans_df)


def _hash_blocks(word_hashes: np.ndarray, block: int) -> np.ndarray:
    """Compute a polynomial hash of the ``block`` words starting at each position."""
    count = max(len(word_hashes) - block + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(block):
        hashes *= 0x9E3779B97F4A7C15
        hashes += word_hashes[offset : offset + count]
    return splitmix64(hashes)


def _extract_anchors(texts: Texts, block: int) -> Anchors:
    words = texts.words()
    counts = np.maximum(np.diff(words.offsets) - block + 1, 0)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    starts = concat_ranges(words.offsets[:-1], counts)
    position = (starts - words.offsets[text_idx]).astype(np.int32)
    hashes = _hash_blocks(words.hashes(), block)[starts]
    return Anchors(text_idx, position, hashes, position % block == 0)


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], shape: _WindowParams, crowded: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the ``words`` around each hit, keyed by block hash; ``before`` precede the block.

    To mitigate skew, a hot block's excerpt is split into individual windows, each with its own
    key. An excerpt this task has already seen is a complete repeat, so only its span is shuffled,
    without the words.
    """
    first_seen: dict[bytes, int] = {}
    words_read = 0
    for rows, texts in text_blocks(batches):
        if len(first_seen) > _REMEMBERED_EXCERPTS:
            first_seen.clear()
        words = texts.words().spaced()
        build_batch = partial(
            _build_excerpt_batch,
            words,
            rows["doc_id"].to_numpy(),
            first_seen,
            words_read,
        )
        words_read += len(words.starts)

        row, position = get_in_bounds_hits(rows, words.offsets, shape.block)
        hit = words.offsets[row] + position
        first = hit - np.minimum(position, shape.block - 1)
        end = np.minimum(hit + shape.window, words.offsets[row + 1])
        hit, first, end = np.stack([hit, first, end])[:, end - first >= shape.window]
        hashes = _hash_blocks(words.hashes(), shape.block)
        excerpts, is_duplicate = build_batch(first, end, hashes[hit], hit - first)

        needs_split = crowded.value.holds(hashes[hit]) & ~is_duplicate
        starts = np.unique(
            concat_ranges(
                first[needs_split], (end - first)[needs_split] - shape.window + 1
            )
        )
        keys = splitmix64(hashes[starts]) ^ hashes[starts + shape.window - shape.block]
        windows, is_duplicate_window = build_batch(
            starts, starts + shape.window, keys, 0 * starts
        )

        yield excerpts.filter(~is_duplicate & ~needs_split)
        yield windows.filter(~is_duplicate_window)
        duplicates = pa.concat_batches(
            [excerpts.filter(is_duplicate), windows.filter(is_duplicate_window)]
        )
        spans = merge_spans(
            *(duplicates[name].to_numpy() for name in _EXCERPT_COLUMNS[3:])
        )
        placeholders = [
            pa.nulls(spans.num_rows, pa.binary()),
            np.zeros(spans.num_rows, np.int32),
        ]
        yield pa.record_batch(
            [spans["doc_id"], *placeholders, *spans.columns], _EXCERPT_COLUMNS
        )


def _build_excerpt_batch(
    words: Words,
    doc_ids: np.ndarray,
    first_met: dict[bytes, int],
    words_read: int,
    first: np.ndarray,
    end: np.ndarray,
    keys: np.ndarray,
    before: np.ndarray,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return a batch of excerpts and a mask of those seen at an earlier position.

    ``first_met`` caches the position where each excerpt was first seen and is updated in place.
    """
    bounds = zip(words.starts[first].tolist(), words.ends[end - 1].tolist())
    texts = [words.data[a:b] for a, b in bounds]
    positions = words_read + first
    is_duplicate = (
        np.array(list(map(first_met.setdefault, texts, positions.tolist()))) < positions
    )
    row = np.searchsorted(words.offsets, first, "right") - 1
    span = [(bound - words.offsets[row]).astype(np.int32) for bound in (first, end)]
    columns = [
        keys.view(np.int64),
        pa.array(texts, pa.binary()),
        before.astype(np.int32),
    ]
    return (
        pa.record_batch([*columns, doc_ids[row], *span], _EXCERPT_COLUMNS),
        is_duplicate,
    )


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], shape: _WindowParams
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans from sorted excerpts.

    Duplicates are streamed through, so only distinct excerpts are buffered.
    """
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if pending is None else pa.concat_tables([pending, table])
        is_repeated, is_redundant = _flag_duplicate_excerpts(table)
        yield merge_spans(
            *(table[name].to_numpy()[is_repeated] for name in _EXCERPT_COLUMNS[3:])
        )
        distinct = table.filter(~is_redundant).combine_chunks().to_batches()
        *complete, pending = list(rebatch_by_group(iter(distinct), ["key"])) or [None]
        for excerpts in complete:
            yield _extend_matches(excerpts, shape)
    if pending is not None:
        yield _extend_matches(pending, shape)


def _flag_duplicate_excerpts(excerpts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over sorted excerpts: complete repeats, and those needing no extension."""
    words = excerpts["words"]
    equals_previous = np.zeros(excerpts.num_rows, bool)
    equals_previous[1:] = pc.equal(words[1:], words[:-1]).fill_null(False).to_numpy()
    equals_previous &= ~run_start_mask(
        excerpts["key"].to_numpy(), excerpts["before"].to_numpy()
    )
    is_new_location = run_start_mask(
        excerpts["doc_id"].to_numpy(), excerpts["start"].to_numpy()
    )
    is_known_repeat = words.is_null().to_numpy()
    return (
        is_known_repeat | equals_previous & is_new_location,
        is_known_repeat | equals_previous,
    )


def _extend_matches(excerpts: pa.Table, shape: _WindowParams) -> pa.RecordBatch:
    """Extend each occurrence of a block for as long as it matches an earlier occurrence."""
    doc_id, start, end, before = (
        excerpts[name].to_numpy() for name in ("doc_id", "start", "end", "before")
    )
    words = Texts.of(excerpts["words"].combine_chunks()).words()
    vocabulary, word_ids = words.vocabulary()
    # One row per word position, aligned so that every excerpt's block starts at row ``max_left``.
    max_left = shape.block - 1
    word_matrix = np.full((max_left + shape.window, len(doc_id)), len(vocabulary))
    word_matrix[
        concat_ranges(max_left - before, end - start), get_segment_ids(words.offsets)
    ] = word_ids

    def group_by_prefix(word_rows: np.ndarray) -> list[np.ndarray]:
        """Return group ids per prefix length; entry n groups excerpts equal on the first n rows."""
        group_ids = [np.zeros(len(doc_id), np.int64)]
        for row in word_rows:
            group_ids.append(
                pd.factorize(group_ids[-1] * (len(vocabulary) + 1) + row)[0]
            )
        return group_ids

    left_groups = group_by_prefix(word_matrix[:max_left][::-1])
    right_groups = group_by_prefix(word_matrix[max_left:])
    anchor = start + before
    corpus_order = np.lexsort((anchor, doc_id))
    left = np.zeros_like(anchor)
    right = np.zeros_like(anchor)
    for n_left in range(max_left + 1):
        n_right = shape.window - n_left
        eligible = corpus_order[
            ((before >= n_left) & (end - anchor >= n_right))[corpus_order]
        ]
        group_ids = (
            left_groups[n_left][eligible] * len(doc_id)
            + right_groups[n_right][eligible]
        )
        repeated = find_later_occurrences(eligible, group_ids, doc_id, anchor)
        left[repeated], right[repeated] = n_left, np.maximum(right[repeated], n_right)
    has_match = right > 0
    return merge_spans(
        doc_id[has_match], (anchor - left)[has_match], (anchor + right)[has_match]
    )


def _text_without_spans() -> Column:
    """Return a struct column with ``spans`` removed from ``text``, plus removal statistics.

    The UDF is marked nondeterministic only so that a filter on the result does not re-evaluate it.
    """
    schema = f"text string, n_words long, n_removed long, spans {SPAN_LIST_TYPE}"
    return (
        arrow_udf(_remove_spans, schema)
        .asNondeterministic()("text", "spans")
        .alias("remainder")
    )


def _remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    release_memory()
    blocks = text_blocks([pa.record_batch({"text": text, "spans": spans})])
    return pa.concat_arrays(
        [_remove_spans_from_block(texts, rows["spans"]) for rows, texts in blocks]
    )


def _remove_spans_from_block(texts: Texts, spans: pa.Array) -> pa.StructArray:
    words = texts.words()
    spans = merge_span_lists(spans)
    deduped_texts = texts.arrow().to_pylist()
    n_words = np.diff(words.offsets)
    n_removed = np.zeros_like(n_words)
    for row, removed_spans in enumerate(spans.to_pylist()):
        if removed_spans:
            segments, base = (
                list(iter_gaps(removed_spans, n_words[row])),
                words.offsets[row],
            )
            n_removed[row] = n_words[row] - sum(end - start for start, end in segments)
            deduped_texts[row] = b" ".join(
                words.data[words.starts[base + start] : words.ends[base + end - 1]]
                for start, end in segments
            )
    columns = [
        pa.array(deduped_texts, pa.binary()).view(pa.string()),
        n_words,
        n_removed,
        spans,
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "spans"]
    )
