"""Detect verbatim and paraphrased benchmark items in a corpus.

Each document passage is embedded in a latent semantic space and looked up by cosine similarity in
an index of item passages. The words around each candidate are then verified against the whole item,
using the longest common subsequence (LCS), which tolerates substitutions, insertions and deletions,
and checking whether the item's answer is present. Heavy paraphrasing can leave no similar passage,
and a short item covers too little of one, so the same verification also runs wherever a document
quotes an answer or a short item. Long verbatim n-grams are looked up the same way and count as
leaks regardless of the item's length.
"""

import warnings
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, octet_length, struct
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.arrays import iter_pair_batches
from forecourt.llm.cells import CellIndex
from forecourt.llm.latent import (
    LatentSpace,
    Passages,
    split_into_passages,
    compute_svd,
    hashes_to_term_ids,
    tokenize_words,
    words_to_term_ids,
)
from forecourt.llm.runtime import (
    Workspace,
    collect_distinct_blocks,
    broadcast_with_code,
)
from forecourt.llm.texts import Texts, Words, select_id_and_text, text_blocks

# Items are broadcast in blocks of about this many bytes of text; each block costs one corpus scan.
ITEM_BLOCK_BYTES = 4 << 20
# An item without an answer is treated as a completion task, with this many last words as its answer.
COMPLETION_WORDS = 4
# Quoted text is looked up by a prefix of at most this many words, then compared in full.
_KEY_WORDS = 4
_FILTER_MASK = (1 << 20) - 1
_BLOCK_BYTES = 2 << 20
_PASSAGES_AT_ONCE = 1 << 16
_LEAKS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("position", pa.int64()),
        ("cosine", pa.float64()),
        ("overlap", pa.float64()),
        ("answer_found", pa.bool_()),
        ("by_cosine", pa.bool_()),
    ]
)


class LeakRules(NamedTuple):
    """Thresholds for leak detection.

    Passages of ``passage_words`` words become candidates at a similarity of ``min_cosine`` in a
    space of ``rank`` dimensions, whose index assigns each item passage to ``listings`` cells. A
    document leaks an item if it contains a ``min_overlap`` fraction of the item's words in order,
    or a ``min_overlap_with_answer`` fraction plus the answer, and in either case at least
    ``min_reworded`` words. An item with fewer words must appear verbatim, along with its answer. A
    document also leaks an item of any length if it contains ``min_run`` consecutive words of it.
    """

    passage_words: int = 16
    rank: int = 96
    min_cosine: float = 0.5
    listings: int = 24
    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.45
    min_reworded: int = 8
    min_run: int = 20


class _NgramIndex(NamedTuple):
    """Sorted hashes of n-grams of ``length`` words, with a prefilter on their low bits.

    Each hash maps to an item in ``items`` and a word offset within that item in ``leads``.
    """

    length: int
    keys: np.ndarray
    items: np.ndarray
    leads: np.ndarray
    possible: np.ndarray


class _BenchmarkItems(NamedTuple):
    """A block of items: ids, words, answers, passages with their embeddings, and search indexes."""

    ids: list[int | None]
    words: list[list[bytes]]
    answers: list[list[bytes]]
    passages: Passages
    vectors: np.ndarray
    index: CellIndex
    quotes: list[_NgramIndex]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    results: Workspace | None = None,
) -> DataFrame:
    """Return one row per document and benchmark item it leaks, materialized in ``results``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``; an item without an answer is
    treated as a completion task whose answer is its last four words. The result has ``doc_id``,
    ``item_id``, the word ``position`` of the best passage (the last one on ties), its ``cosine``,
    the ``overlap``, ``answer_found`` and whether the leak was found ``by_cosine``. Matching ignores
    case and punctuation, and in scripts without spaces each character is a word.

    A null or empty text leaks nothing. An item with no words besides its answer is indistinguishable
    from ordinary text, so it is skipped with a warning. Duplicate rows count once, documents with a
    null id are dropped, and other columns are ignored.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").try_cast("long").alias("item_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        coalesce(answer.cast("string"), lit("")).alias("answer"),
    )
    all_texts = docs.unionByName(items.select(lit(0).alias("doc_id"), "text"))
    space = compute_svd(all_texts, rules.passage_words, rules.rank).space()
    space_bc = broadcast_with_code(spark, space)
    block_leaks = []
    item_bytes = octet_length("text") + octet_length("answer") + 8
    with Workspace(spark) as scratch:
        for block in collect_distinct_blocks(items, item_bytes, ITEM_BLOCK_BYTES):
            items_bc = broadcast_with_code(
                spark, _prepare_items(_filter_valid_items(block), space, rules)
            )
            search = partial(
                _search_partition, space=space_bc, items=items_bc, rules=rules
            )
            block_leaks.append(
                scratch.table(docs.mapInArrow(search, from_arrow_schema(_LEAKS)))
            )
            items_bc.destroy()
        space_bc.destroy()
        best_match = F.max(
            struct("overlap", "answer_found", "cosine", "position")
        ).alias("best")
        leaks = reduce(DataFrame.union, block_leaks).groupBy("doc_id", "item_id")
        leaks = leaks.agg(best_match, bool_or("by_cosine").alias("by_cosine"))
        return (results or Workspace(spark)).table(
            leaks.select("*", "best.*").select(_LEAKS.names)
        )


def lcs_length(first: list, second: list) -> int:
    """Return the longest common subsequence length, computed bit-parallel over ``first``."""
    position_masks: dict = {}
    for position, element in enumerate(first):
        position_masks[element] = position_masks.get(element, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for match_mask in filter(None, map(position_masks.get, second)):
        matched = unmatched & match_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(first) - unmatched.bit_count()


def _has_common_ngram(first: list[bytes], second: list[bytes], length: int) -> bool:
    first_ngrams, second_ngrams = (
        zip(*(words[n:] for n in range(length))) for words in (first, second)
    )
    return not set(first_ngrams).isdisjoint(second_ngrams)


def _contains_phrase(words: list[bytes], phrase: list[bytes]) -> bool:
    return b" %b " % b" ".join(phrase) in b" %b " % b" ".join(words)


def _to_word_lists(column: pa.ChunkedArray) -> list[list[bytes]]:
    words = tokenize_words(Texts.of(column.combine_chunks()))
    flat_words = words.each().arrow().to_pylist()
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


def _filter_valid_items(block: pa.Table) -> pa.Table:
    texts = _to_word_lists(block["text"])
    answers = _to_word_lists(block["answer"])
    valid_mask = [
        len(text) > (0 if answer else COMPLETION_WORDS)
        for text, answer in zip(texts, answers)
    ]
    if invalid_ids := [
        id
        for id, is_valid in zip(block["item_id"].to_pylist(), valid_mask)
        if not is_valid
    ]:
        warnings.warn(
            f"Items without words besides their answer cannot be checked: {invalid_ids}"
        )
    return block.filter(pa.array(valid_mask, pa.bool_()))


def _prepare_items(
    block: pa.Table, space: LatentSpace, rules: LeakRules
) -> _BenchmarkItems:
    """Tokenize, embed and index a block of items.

    An item shorter than a passage covers only part of one, so its indexed vector is scaled up.
    """
    block = block.sort_by([(name, "ascending") for name in block.column_names])
    words = tokenize_words(Texts.of(block["text"].combine_chunks()))
    length = rules.passage_words
    passages = split_into_passages(
        words_to_term_ids(words), words.offsets, length, length // 2
    )
    item_lengths = np.diff(words.offsets)[passages.text]
    vectors = space.embed(passages.terms)
    scale = np.sqrt(length / np.minimum(item_lengths, length)) * (
        item_lengths >= rules.min_reworded
    )
    index = CellIndex.of(vectors * scale[:, None].astype(np.float32), rules.listings)
    texts = _to_word_lists(block["text"])
    given_answers = _to_word_lists(block["answer"])
    answers = [
        answer or text[-COMPLETION_WORDS:] for answer, text in zip(given_answers, texts)
    ]
    ngram_indexes = _build_ngram_indexes(texts, answers, rules)
    return _BenchmarkItems(
        block["item_id"].to_pylist(),
        texts,
        answers,
        passages,
        vectors,
        index,
        ngram_indexes,
    )


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of every n-gram of ``length`` words, built by repeated doubling."""
    span = 1
    while span < length:
        step = min(span, length - span)
        factor = np.uint64(pow(0x9E3779B97F4A7C15, span, 1 << 64))
        hashes = hashes[:-step] * factor + hashes[step:]
        span = span + step
    return hashes


def _build_ngram_indexes(
    items: list[list], answers: list[list], rules: LeakRules
) -> list[_NgramIndex]:
    """Index answer prefixes, short-item prefixes and long n-grams, with one index per length.

    An answer may appear before its item, after it, or wherever the item itself contains it.
    """
    joined_texts = pa.array([b" ".join(text) for text in items + answers], pa.binary())
    words = Texts.of(joined_texts).words()
    entries_by_length = defaultdict(list)
    indexes = []
    hashes = np.split(words.hashes(), words.offsets[1:-1])
    for item, (item_hashes, answer_hashes) in enumerate(
        zip(hashes[: len(items)], hashes[len(items) :])
    ):
        is_short = len(item_hashes) < rules.min_reworded
        prefix = (item_hashes if is_short else answer_hashes)[:_KEY_WORDS]
        [key] = _hash_ngrams(prefix, len(prefix))
        match_offsets = np.flatnonzero(_hash_ngrams(item_hashes, len(prefix)) == key)
        offsets = np.unique([0] if is_short else [0, len(item_hashes), *match_offsets])
        entries_by_length[len(prefix)].append(
            (np.full(len(offsets), key), np.full(len(offsets), item), offsets)
        )
        keys = _hash_ngrams(item_hashes, rules.min_run)
        entries_by_length[rules.min_run].append(
            (keys, np.full(len(keys), item), np.arange(len(keys)))
        )
    for length, entries in entries_by_length.items():
        keys, item_indices, offsets = map(np.concatenate, zip(*entries))
        order = np.argsort(keys, kind="stable")
        prefilter = np.zeros(_FILTER_MASK + 1, bool)
        prefilter[keys & _FILTER_MASK] = True
        indexes.append(
            _NgramIndex(
                length, keys[order], item_indices[order], offsets[order], prefilter
            )
        )
    return indexes


def _find_exact_candidates(
    words: Words, hashes: np.ndarray, items: _BenchmarkItems
) -> Iterator[tuple[int, int, int, int, None]]:
    """Yield ``items.quotes`` matches like ``_find_semantic_candidates``, but with no cosine."""
    last_alignment = {}
    for index in items.quotes:
        keys = _hash_ngrams(hashes, index.length)
        positions = np.flatnonzero(index.possible[keys & _FILTER_MASK])
        doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
        within_doc = positions + index.length <= words.offsets[doc_indices + 1]
        doc_indices, positions = doc_indices[within_doc], positions[within_doc]
        lower, upper = (
            np.searchsorted(index.keys, keys[positions], s) for s in ("left", "right")
        )
        for doc_hits, item_hits in iter_pair_batches(lower, upper):
            doc_offsets = positions[doc_hits] - words.offsets[doc_indices[doc_hits]]
            columns = (
                doc_indices[doc_hits],
                doc_offsets,
                index.items[item_hits],
                index.leads[item_hits],
            )
            for doc, doc_offset, item, item_offset in zip(
                *(column.tolist() for column in columns)
            ):
                # Deduplicate: all n-grams of one verbatim copy lead to the same verification.
                if last_alignment.get(item) != (doc, doc_offset - item_offset):
                    last_alignment[item] = (doc, doc_offset - item_offset)
                    yield doc, doc_offset, item, item_offset, None


def _max_cosine_similarity(
    passage: list[bytes], space: LatentSpace, items: _BenchmarkItems, item: int
) -> float:
    """Return the cosine similarity between ``passage`` and the item's closest passage."""
    words = Texts.of(pa.array([b" ".join(passage)])).words()
    vector = space.embed(np.unique(words_to_term_ids(words))[None])[0]
    start, end = np.searchsorted(items.passages.text, [item, item + 1])
    return float((items.vectors[start:end] @ vector).max())


def _find_semantic_candidates(
    words: Words,
    hashes: np.ndarray,
    space: LatentSpace,
    items: _BenchmarkItems,
    rules: LeakRules,
) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield ``(doc, doc_offset, item, item_offset, cosine)`` for each similar pair of passages."""
    length = rules.passage_words
    passages = split_into_passages(
        hashes_to_term_ids(hashes), words.offsets, length, length // 2
    )
    for batch_start in range(0, len(passages.text), _PASSAGES_AT_ONCE):
        vectors = space.embed(
            passages.terms[batch_start : batch_start + _PASSAGES_AT_ONCE]
        )
        for doc_hits, item_hits, cosines in items.index.search(
            vectors, rules.min_cosine
        ):
            columns = (
                passages.text[batch_start + doc_hits],
                passages.start[batch_start + doc_hits],
            )
            columns += (
                items.passages.text[item_hits],
                items.passages.start[item_hits],
                cosines,
            )
            yield from zip(*(column.tolist() for column in columns))


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    space: Broadcast,
    items: Broadcast,
    rules: LeakRules,
) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches, _BLOCK_BYTES):
        words = tokenize_words(texts)
        doc_ids = rows["doc_id"].to_pylist()
        leaks = []
        hashes = words.hashes()
        semantic_candidates = _find_semantic_candidates(
            words, hashes, space.value, items.value, rules
        )
        best_matches: dict[tuple[int, int], tuple[int, bool]] = {}
        for doc, doc_offset, item, item_offset, cosine in chain(
            semantic_candidates, _find_exact_candidates(words, hashes, items.value)
        ):
            item_words = items.value.words[item]
            answer = items.value.answers[item]
            margin = rules.passage_words + len(item_words) // 4
            window_start = words.offsets[doc] + doc_offset - item_offset
            window_end = min(
                window_start + len(item_words) + len(answer) + margin,
                words.offsets[doc + 1],
            )
            window_start = max(window_start - margin, words.offsets[doc])
            window = words.data[
                words.starts[window_start] : words.ends[window_end - 1]
            ].split()

            lcs = lcs_length(item_words, window)
            min_lcs = max(
                rules.min_reworded, rules.min_overlap_with_answer * len(item_words)
            )
            if lcs < min(min_lcs, rules.min_run, len(item_words)):
                continue
            answer_found = _contains_phrase(window, answer)
            by_cosine = cosine is not None
            is_paraphrase = lcs >= min_lcs and (
                answer_found or lcs >= rules.min_overlap * len(item_words)
            )
            is_verbatim = answer_found and _contains_phrase(window, item_words)
            if not (
                is_paraphrase
                or is_verbatim
                or _has_common_ngram(item_words, window, rules.min_run)
            ):
                continue
            previous_best = best_matches.get((doc, item), (0, False))
            best_matches[doc, item] = max(previous_best, (lcs, answer_found))
            if not by_cosine:
                if best_matches[doc, item] == previous_best:
                    continue
                passage = window[words.offsets[doc] + doc_offset - window_start :][
                    : rules.passage_words
                ]
                cosine = _max_cosine_similarity(passage, space.value, items.value, item)
            leak = (
                doc_ids[doc],
                items.value.ids[item],
                doc_offset,
                cosine,
                lcs / len(item_words),
            )
            leaks.append(dict(zip(_LEAKS.names, (*leak, answer_found, by_cosine))))
        yield pa.RecordBatch.from_pylist(leaks, _LEAKS)
