"""Language identification that labels the spans of mixed-language text.

A word's scripts determine its candidate languages, which are then scored by character n-grams.
The Viterbi algorithm finds the best labelling of a text's words, with a penalty for each switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.llm.arrays import (
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    run_start_mask,
    splitmix64,
    segment_sums,
)
from forecourt.llm.runtime import broadcast_with_code
from forecourt.llm.scripts import NO_LETTER, NUM_SCRIPTS, get_script_ids
from forecourt.llm.texts import SPACE, Texts, select_id_and_text, text_blocks

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
NUM_NGRAM_FEATURES = 1 << 17
# The model is broadcast, and takes half a megabyte per language.
MAX_LANGUAGES = 256
# Minimum fraction of a language's letters that a script needs to count as one of its scripts.
MIN_SCRIPT_SHARE = 0.02
_EXCLUDED_SCORE = -1e6
_SCORES_PER_BATCH = 16 << 20
_SPAN_TYPE = "struct<start: long, end: long, lang: string>"


class _WordCharacters(NamedTuple):
    """The flattened characters of a list of words. Word ``i`` starts at ``offsets[i]``."""

    offsets: np.ndarray
    code_points: np.ndarray
    scripts: np.ndarray


class LanguageModel(NamedTuple):
    """The name, n-gram log probabilities and foreign-script mask of each language."""

    names: list[str]
    gram_scores: np.ndarray
    foreign: np.ndarray

    def identify(self, docs: DataFrame, switch_penalty: float = 15.0) -> DataFrame:
        """Predict the language of each document and of the spans within it.

        Returns ``doc_id``, ``lang_pred``, ``score`` and ``spans``, where each span has ``start``
        and ``end`` byte offsets and a ``lang``. ``lang_pred`` is the language whose spans contain
        the most letters, with ties broken by name order. ``score`` is its fraction of the letters
        multiplied by its probability on those spans.

        A text that is null or has no letters gets ``und`` with score 0 and no spans, as does every
        text if no language was learned. Duplicate rows get the same result, rows with a null id
        are dropped, and other columns are ignored.
        """
        broadcast_model = broadcast_with_code(docs.sparkSession, self)
        block_bytes = _SCORES_PER_BATCH // max(len(self.names), 4)

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, texts in text_blocks(batches, block_bytes):
                predictions = _predict_languages(
                    broadcast_model.value, texts, switch_penalty
                )
                yield pa.record_batch({"doc_id": rows["doc_id"], **predictions})

        schema = (
            f"doc_id long, lang_pred string, score double, spans array<{_SPAN_TYPE}>"
        )
        return select_id_and_text(docs).mapInArrow(predict_partition, schema)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the full ``text`` of all ``docs`` with a non-null ``lang``.

    Languages whose texts contain no letters are skipped. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` distinct languages.
    """
    docs = select_id_and_text(docs, col("lang").cast("string").alias("lang")).filter(
        "lang IS NOT NULL"
    )
    names = sorted(
        row.lang for row in docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values.")
    lang_to_id = {name: lang_id for lang_id, name in enumerate(names)}

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(NUM_NGRAM_FEATURES + NUM_SCRIPTS))
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for code, name in enumerate(langs.dictionary.to_pylist()):
                lang_batch = batch.filter(langs.indices.to_numpy() == code)
                for _, texts in text_blocks([lang_batch], 4 << 20):
                    counts_by_lang[lang_to_id[name]] += _count_features(texts)
        for lang_id, counts in counts_by_lang.items():
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": feature_ids * len(names) + lang_id,
                    "count": counts[feature_ids],
                }
            )

    sparse_counts = (
        docs.mapInArrow(count_partition_features, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((NUM_NGRAM_FEATURES + NUM_SCRIPTS, len(names)))
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    has_features = counts.any(axis=0)
    if not has_features.any():
        zero_scores = np.zeros((NUM_NGRAM_FEATURES + 1, 1), np.float32)
        return LanguageModel([UNDETERMINED], zero_scores, zero_scores[:NUM_SCRIPTS])
    ngram_freqs, script_freqs = (
        part / part.sum(axis=0)
        for part in np.split(counts[:, has_features], [-NUM_SCRIPTS])
    )
    smoothed_log_probs = np.log(
        0.99 * ngram_freqs + 0.01 * ngram_freqs.mean(axis=1, keepdims=True) + 1e-9
    )
    return LanguageModel(
        [name for name, keep in zip(names, has_features) if keep],
        np.pad(smoothed_log_probs, ((0, 1), (0, 0))).astype(np.float32, order="C"),
        (script_freqs < MIN_SCRIPT_SHARE).astype(np.float32),
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the state path that maximises each segment's total score minus ``penalty`` per switch.

    Rows of ``scores`` are steps and columns are states. All segments are decoded together, one
    step at a time, ordered longest first.
    """
    lengths = np.diff(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_positions = step_offsets[steps] + length_ranks[get_segment_ids(offsets)]
    # Score of the best path to each state, relative to the best path to any state.
    relative_scores = np.empty((scores.shape[1], len(scores)), scores.dtype)
    relative_scores[:, packed_positions] = scores.T
    prev_start = 0
    for start, end in zip(step_offsets.tolist(), step_offsets[1:].tolist()):
        step_scores = relative_scores[:, start:end]
        if start:
            step_scores += np.maximum(
                relative_scores[:, prev_start : prev_start + end - start], -penalty
            )
        step_scores -= step_scores.max(axis=0)
        prev_start = start
    relative_scores = relative_scores.take(packed_positions, axis=1)

    # Backtrack: stay in a state until it trails the best by more than the switch penalty.
    switch_points = np.append(-1, np.flatnonzero(relative_scores < -penalty))
    path = np.empty(len(scores), np.int64)
    first_rows = offsets[:-1][lengths > 0]
    last_rows = offsets[1:][lengths > 0] - 1
    while len(last_rows):
        states = relative_scores[:, last_rows].argmax(axis=0)
        state_offsets = states * len(scores)
        run_starts = np.maximum(
            switch_points[np.searchsorted(switch_points, state_offsets + last_rows) - 1]
            - state_offsets
            + 1,
            first_rows,
        )
        path[concat_ranges(run_starts, last_rows - run_starts + 1)] = np.repeat(
            states, last_rows - run_starts + 1
        )
        first_rows, last_rows = (
            first_rows[run_starts > first_rows],
            run_starts[run_starts > first_rows] - 1,
        )
    return path


def _extract_characters(vocabulary: pa.Array) -> _WordCharacters:
    """Return the characters of each word, lowercased and followed by a space."""
    text = Texts.of(vocabulary).words().spaced().data.decode(errors="replace").lower()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    offsets = np.append(0, np.flatnonzero(code_points == SPACE) + 1)
    return _WordCharacters(offsets, code_points, get_script_ids(code_points))


def _iter_ngram_features(chars: _WordCharacters) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hashed feature id of the n-gram ending at each character.

    Non-letters are boundaries. An n-gram may start or end with a boundary, but one with an
    interior boundary or no letters maps to the padding feature ``NUM_NGRAM_FEATURES``.
    """
    is_letter = chars.scripts != NO_LETTER
    char_hashes = splitmix64(np.where(is_letter, chars.code_points, SPACE))
    ngram_hashes, is_valid = char_hashes, is_letter
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        yield np.where(
            is_valid,
            (ngram_hashes >> 32).view(np.int64) & NUM_NGRAM_FEATURES - 1,
            NUM_NGRAM_FEATURES,
        )
        ngram_hashes = (
            np.roll(ngram_hashes, 1) * np.uint64(0x9E3779B97F4A7C15) + char_hashes
        )
        if length == 1:
            is_valid = is_letter | np.roll(is_letter, 1)
        else:
            is_valid = is_valid & np.roll(is_letter, length - 1)


def _count_features(texts: Texts) -> np.ndarray:
    """Return the n-gram feature counts of ``texts``, followed by the letter count per script."""
    vocabulary, codes = texts.words().vocabulary()
    chars = _extract_characters(vocabulary)
    char_weights = np.repeat(np.bincount(codes), np.diff(chars.offsets)).astype(
        np.float64
    )
    ngram_counts = sum(
        np.bincount(features, char_weights, NUM_NGRAM_FEATURES + 1)
        for features in _iter_ngram_features(chars)
    )
    return np.append(
        ngram_counts[:-1],
        np.bincount(chars.scripts + 1, char_weights, NUM_SCRIPTS + 1)[1:],
    )


def _score_words(
    model: LanguageModel, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's score per language and its letter count.

    A word's candidates are the languages for which it has the fewest foreign-script letters.
    """
    chars = _extract_characters(vocabulary)
    char_scores = sum(
        model.gram_scores.take(features, axis=0)
        for features in _iter_ngram_features(chars)
    )
    scores = segment_sums(char_scores, chars.offsets) / MAX_NGRAM_LENGTH
    foreign_counts = np.pad(model.foreign, ((0, 1), (0, 0))).take(chars.scripts, axis=0)
    foreign_counts = segment_sums(foreign_counts, chars.offsets)
    scores[foreign_counts > foreign_counts.min(axis=1, keepdims=True)] = -np.inf
    scores = np.maximum(scores - scores.max(axis=1, keepdims=True), _EXCLUDED_SCORE)
    return scores, segment_sums(chars.scripts != NO_LETTER, chars.offsets)


def _predict_languages(
    model: LanguageModel, texts: Texts, penalty: float
) -> dict[str, pa.Array]:
    words = texts.words()
    vocabulary, codes = words.vocabulary()
    scores, letters_per_word = _score_words(model, vocabulary)
    scored_word_indices = np.flatnonzero(
        letters_per_word[codes] * (model.names != [UNDETERMINED])
    )
    codes = codes[scored_word_indices]
    offsets = np.searchsorted(scored_word_indices, words.offsets)
    scores = scores.take(codes, axis=0)
    text_ids = get_segment_ids(offsets)
    path = viterbi_decode(scores, offsets, penalty)

    span_offsets = np.append(np.flatnonzero(run_start_mask(text_ids, path)), len(path))
    span_text_ids = text_ids[span_offsets[:-1]]
    span_langs = path[span_offsets[:-1]]
    letter_counts, log_likelihoods = np.zeros((2, len(offsets) - 1, len(model.names)))
    np.add.at(
        letter_counts,
        (span_text_ids, span_langs),
        segment_sums(letters_per_word[codes], span_offsets),
    )
    predicted_langs = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    is_predicted_lang = span_langs == predicted_langs[span_text_ids]
    np.add.at(
        log_likelihoods,
        span_text_ids[is_predicted_lang],
        segment_sums(scores, span_offsets)[is_predicted_lang],
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    confidence = likelihoods[
        np.arange(len(predicted_langs)), predicted_langs
    ] / likelihoods.sum(axis=1)

    names = pa.array([*model.names, UNDETERMINED])
    byte_bounds = [
        words.starts[scored_word_indices[span_offsets[:-1]]],
        words.ends[scored_word_indices[span_offsets[1:] - 1]],
    ]
    fields = [
        *(bound - texts.offsets[span_text_ids] for bound in byte_bounds),
        names.take(span_langs),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return {
        "lang_pred": names.take(
            np.where(total_letters > 0, predicted_langs, len(model.names))
        ),
        "score": pa.array(
            confidence * letter_counts.max(axis=1) / np.maximum(total_letters, 1)
        ),
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(span_offsets, offsets), spans
        ),
    }
