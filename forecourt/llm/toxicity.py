"""A toxicity classifier that compares a toxic and a non-toxic Kneser-Ney language model.

The models use byte-level n-grams within each word, so they generalise to inflections and
misspellings missing from the labelled data. Even a toxic text is mostly non-toxic words, so its
toxic likelihood scores each word with whichever model fits better, with a fixed penalty for using
the toxic one. This stops small random differences between the models from accumulating over a long
text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from forecourt.llm.arrays import (
    distinct_in_segments,
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    segment_sums,
    sigmoid,
)
from forecourt.llm.kneser_ney import ORDER, KneserNey
from forecourt.llm.runtime import Workspace, broadcast_with_code
from forecourt.llm.sampling import sample_labelled_docs
from forecourt.llm.texts import (
    LOW_BYTE_MASKS,
    Texts,
    select_id_and_text,
    sliding_int_view,
    text_blocks,
)

NUM_FOLDS = 4
# Subtracted from a word's log-likelihood when it is scored with the toxic model.
TOXIC_WORD_PENALTY = 3.0
# Added to a text's word count so that one unusual word cannot flag a very short text as toxic.
PRIOR_WORDS = 30
_BLOCK_BYTES = 4 << 20
_FOLD_LABEL_COLUMNS = [
    f"fold{fold}_label{label}" for fold in range(NUM_FOLDS) for label in (0, 1)
]


class _TokenizedTexts(NamedTuple):
    """The distinct words and word counts of each text in a block, and the n-grams of each word."""

    n_words: np.ndarray
    text_offsets: np.ndarray
    text_words: np.ndarray
    repeats: np.ndarray
    word_offsets: np.ndarray
    word_grams: np.ndarray
    grams: np.ndarray


class ToxicityModel(NamedTuple):
    """Both language models and the logistic calibration from likelihood gap to probability."""

    language: KneserNey
    curve: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and both length-normalised log-likelihoods.

        Every occurrence of a word counts, so the score tracks the fraction of toxic words at any
        length. A null or empty text has no evidence and is scored as non-toxic. Duplicate rows get
        the same result, rows with a null id are dropped, and other columns are ignored.
        """
        model_bc = broadcast_with_code(docs.sparkSession, self)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, texts in text_blocks(batches, _BLOCK_BYTES):
                non_toxic, toxic = _log_likelihoods(model_bc.value.language, texts)
                score = sigmoid(
                    _calibration_features(toxic - non_toxic) @ model_bc.value.curve
                )
                likelihoods = {
                    "ordinary_likelihood": non_toxic,
                    "toxic_likelihood": toxic,
                }
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "score": score, **likelihoods}
                )

        schema = "doc_id long, score double, ordinary_likelihood double, toxic_likelihood double"
        return select_id_and_text(docs).mapInArrow(score_batches, schema)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    discount: float = 2.0,
    max_rows: int = 12_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train a classifier to predict which ``docs`` have ``label`` 1 in ``labels``.

    Spark counts n-grams over a sample from ``sample_labelled_docs`` of at most ``max_rows`` whole
    documents and ``max_bytes`` of text. The broadcast model holds all of these n-grams, at most one
    per byte. The calibration is fitted on out-of-fold likelihood gaps. If there are no labelled
    documents, every score is 0.5.
    """
    with Workspace(docs.sparkSession) as workspace:
        sample_df = sample_labelled_docs(
            select_id_and_text(docs), labels, max_rows, max_bytes, workspace
        )
        sample_df = sample_df.withColumn("fold", pmod(xxhash64("text"), lit(NUM_FOLDS)))
        ngrams, counts = _collect_ngram_counts(sample_df)
        total_counts = counts.sum(axis=1, dtype=np.int32)
        train_counts_by_fold = (
            total_counts - counts[:, fold] for fold in range(NUM_FOLDS)
        )
        fold_models = [
            KneserNey.from_counts(ngrams, train_counts, discount)
            for train_counts in train_counts_by_fold
        ]
        coefficients = _fit_logistic_calibration(
            *_likelihood_gaps_by_fold(sample_df, fold_models)
        )
    return ToxicityModel(
        KneserNey.from_counts(ngrams, total_counts, discount), coefficients
    )


def _tokenize(texts: Texts) -> _TokenizedTexts:
    """Split texts into words, and words into byte n-grams.

    N-grams never extend past the start of a word, and the last one ends on its trailing space.
    """
    words = texts.normalised().words()
    vocabulary, codes = words.vocabulary()
    text_words, word_counts, text_offsets = distinct_in_segments(codes, words.offsets)
    spaced_vocab = Texts.of(vocabulary).words().spaced()
    sizes = spaced_vocab.ends - spaced_vocab.starts + 1
    ngrams = sliding_int_view(bytes(ORDER - 1) + spaced_vocab.data, np.uint64)[
        : len(spaced_vocab.data)
    ].byteswap()
    ngrams &= LOW_BYTE_MASKS[
        np.minimum(concat_ranges(np.ones_like(sizes), sizes), ORDER)
    ]
    per_text = (np.diff(words.offsets), text_offsets, text_words, word_counts)
    return _TokenizedTexts(*per_text, lengths_to_offsets(sizes), *pd.factorize(ngrams))


def _count_ngrams_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches, _BLOCK_BYTES):
        tokenized = _tokenize(texts)
        sizes = np.diff(tokenized.word_offsets)
        cells = 2 * rows["fold"].to_numpy() + rows["label"].to_numpy()
        word_cells = cells[get_segment_ids(tokenized.text_offsets)]
        for cell in np.unique(word_cells):
            doc_freqs = np.bincount(
                tokenized.text_words[word_cells == cell], minlength=len(sizes)
            )
            counts = np.bincount(
                tokenized.word_grams, np.repeat(doc_freqs, sizes)
            ).astype(np.int64)
            ngrams = tokenized.grams[counts > 0].view(np.int64)
            cell_column = np.full(len(ngrams), cell, np.int32)
            yield pa.record_batch(
                {"gram": ngrams, "cell": cell_column, "count": counts[counts > 0]}
            )


def _collect_ngram_counts(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sample's sorted n-grams and their counts by fold and label."""
    sum_exprs = [
        F.sum(when(col("cell") == cell, col("count")).otherwise(0))
        .cast("int")
        .alias(name)
        for cell, name in enumerate(_FOLD_LABEL_COLUMNS)
    ]
    partial_counts_df = sample_df.mapInArrow(
        _count_ngrams_in_batches, "gram long, cell int, count long"
    )
    table = partial_counts_df.groupBy("gram").agg(*sum_exprs).toArrow()
    ngrams = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(ngrams)
    counts = np.stack(
        [table[name].to_numpy()[order] for name in _FOLD_LABEL_COLUMNS], axis=1
    )
    return ngrams[order], counts.reshape(-1, NUM_FOLDS, 2)


def _log_likelihoods(language_model: KneserNey, texts: Texts) -> np.ndarray:
    """Return the length-normalised non-toxic and toxic log-likelihoods of each text."""
    tokenized = _tokenize(texts)
    per_ngram = language_model.log_probabilities(tokenized.grams)
    per_word = segment_sums(
        per_ngram.take(tokenized.word_grams, axis=0), tokenized.word_offsets
    )
    per_word[:, 1] = np.maximum(per_word[:, 0], per_word[:, 1] - TOXIC_WORD_PENALTY)
    weighted = per_word.take(tokenized.text_words, axis=0) * tokenized.repeats[:, None]
    per_text = segment_sums(weighted, tokenized.text_offsets)
    return np.ascontiguousarray(per_text.T / (tokenized.n_words + PRIOR_WORDS))


def _likelihood_gaps_by_fold(
    sample_df: DataFrame, models: list[KneserNey]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the out-of-fold likelihood gap and the label of each sampled document."""
    models_bc = broadcast_with_code(sample_df.sparkSession, models)

    def compute_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, model in enumerate(models_bc.value):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                for rows, texts in text_blocks([held_out], _BLOCK_BYTES):
                    non_toxic, toxic = _log_likelihoods(model, texts)
                    yield pa.record_batch(
                        {"gap": toxic - non_toxic, "label": rows["label"]}
                    )

    gap_table = sample_df.mapInArrow(compute_gaps, "gap double, label int").toArrow()
    models_bc.destroy()
    gap_table = gap_table.sort_by([("gap", "ascending"), ("label", "ascending")])
    return gap_table["gap"].to_numpy(), gap_table["label"].to_numpy()


def _calibration_features(gaps: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(gaps)), np.log1p(100 * gaps)], axis=1)


def _fit_logistic_calibration(
    gaps: np.ndarray, labels: np.ndarray, ridge: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps.

    The ridge penalty keeps the coefficients finite on separable data.
    """
    features = _calibration_features(gaps)
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge * np.eye(2)
        coefficients += 0.5 * np.linalg.solve(
            hessian, features.T @ (labels - probs) - ridge * coefficients
        )
    return coefficients
