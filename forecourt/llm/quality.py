"""A document quality classifier: a factorisation machine over words, structure and metadata."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asinh,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from forecourt.llm.arrays import (
    distinct_in_segments,
    lengths_to_offsets,
    get_segment_ids,
    concat_ranges,
    segment_sums,
    sigmoid,
)
from forecourt.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from forecourt.llm.runtime import Workspace, broadcast_with_code
from forecourt.llm.sampling import sample_labelled_docs
from forecourt.llm.texts import Texts, Words, select_id_and_text, text_blocks

NUM_WORD_FEATURES = 1 << 16
NUM_METADATA_FEATURES = 1 << 12
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
    "\n",
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 8
_NUM_FEATURES = _NUM_STATISTICS + NUM_METADATA_FEATURES + NUM_WORD_FEATURES


class QualityModel(NamedTuple):
    """A fitted factorisation machine and the names of its metadata feature columns."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability that each row's ``text`` is high quality.

        Every row is scored, using only its own text and metadata. A null text is treated as empty,
        and null metadata is treated as a separate category.
        """
        model_bc = broadcast_with_code(spark, self.machine)

        def predict_proba(text: pa.Array, metadata: pa.Array) -> pa.Array:
            blocks = text_blocks(
                [pa.record_batch({"text": text, "metadata": metadata})]
            )
            logits = [
                model_bc.value.logits(_extract_features(*block)) for block in blocks
            ]
            return pa.array(sigmoid(np.concatenate([[], *logits])))

        text = coalesce(col("text").cast("string"), lit(""))
        return arrow_udf(predict_proba, "double")(
            text, _hash_metadata_features(self.metadata)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
) -> QualityModel:
    """Train a classifier to predict which ``docs`` have ``label`` 1 in ``labels``.

    Features are hashed words, structural text statistics and the ``metadata`` columns, with numeric
    metadata bucketed by order of magnitude. Pairwise feature interactions use latent vectors of
    size ``rank``. ``sample_labelled_docs`` draws a training set of at most ``max_rows`` whole
    documents and ``max_bytes`` of text. If no document is labelled, every score is 0.5.
    """

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            offsets, *flat_arrays = _extract_features(rows, texts)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, flat) for flat in flat_arrays
            ]
            yield pa.record_batch(
                [rows["doc_id"], rows["label"], *list_arrays],
                ["doc_id", "label", "features", "values"],
            )

    docs = select_id_and_text(docs, _hash_metadata_features(metadata).alias("metadata"))
    with Workspace(docs.sparkSession) as scratch:
        sample_df = sample_labelled_docs(docs, labels, max_rows, max_bytes, scratch)
        schema = "doc_id long, label int, features array<int>, values array<float>"
        examples = (
            sample_df.mapInArrow(featurize_partition, schema)
            .toArrow()
            .sort_by("doc_id")
        )
    features, values = (
        examples[name].combine_chunks() for name in ("features", "values")
    )
    offsets = lengths_to_offsets(features.value_lengths().to_numpy())
    rows = SparseRows(
        offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
    )
    model = fit_factorisation_machine(
        rows, examples["label"].to_numpy(), _NUM_FEATURES, rank
    )
    return QualityModel(model, tuple(metadata))


def _hash_metadata_features(column_names: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        value = col(name).cast("string")
        magnitude = F.round(asinh(value.try_cast("double"))).cast("string")
        hashed = xxhash64(lit(name), coalesce(magnitude, value))
        return _NUM_STATISTICS + pmod(hashed, lit(NUM_METADATA_FEATURES))

    return array(*map(hash_column, column_names)).cast("array<int>")


def _extract_features(rows: pa.RecordBatch, texts: Texts) -> SparseRows:
    """Build a sparse row per text: statistics, metadata and sqrt relative word frequencies."""
    words = texts.words()
    hashes = words.hashes()
    buckets, counts, bucket_offsets = distinct_in_segments(
        hashes % NUM_WORD_FEATURES, words.offsets
    )
    metadata = rows["metadata"].flatten().to_numpy().reshape(rows.num_rows, -1)
    n_fixed = _NUM_STATISTICS + metadata.shape[1]

    offsets = bucket_offsets + n_fixed * np.arange(len(bucket_offsets))
    features = np.empty(offsets[-1], np.int32)
    values = np.ones(offsets[-1], np.float32)
    fixed_idx = offsets[:-1, None] + np.arange(n_fixed)
    features[fixed_idx[:, :_NUM_STATISTICS]] = np.arange(_NUM_STATISTICS)
    values[fixed_idx[:, :_NUM_STATISTICS]] = _compute_text_statistics(
        texts, words, hashes, np.diff(bucket_offsets)
    )
    features[fixed_idx[:, _NUM_STATISTICS:]] = metadata
    word_idx = concat_ranges(offsets[:-1] + n_fixed, np.diff(bucket_offsets))
    features[word_idx] = _NUM_STATISTICS + NUM_METADATA_FEATURES + buckets
    values[word_idx] = np.sqrt(
        counts / np.diff(words.offsets)[get_segment_ids(bucket_offsets)]
    )
    return SparseRows(offsets, features, values)


def _compute_text_statistics(
    texts: Texts, words: Words, hashes: np.ndarray, n_distinct: np.ndarray
) -> np.ndarray:
    """Return a bias term and structural statistics for each text, scaled to similar ranges."""
    n_bytes, n_words = (
        np.maximum(np.diff(ragged.offsets), 1) for ragged in (texts, words)
    )

    def compute_byte_ratio(char_class: str) -> np.ndarray:
        byte_mask = texts.data.translate(
            bytes(chr(code) in char_class for code in range(256))
        )
        positions = np.flatnonzero(np.frombuffer(byte_mask, bool))
        return np.diff(np.searchsorted(positions, texts.offsets)) / n_bytes

    word_lengths = words.ends - words.starts
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.offsets] = False
    word_masks = (is_repeat[:-1], word_lengths == 1, word_lengths > 20)
    ratios = [
        *map(compute_byte_ratio, _CHARACTER_CLASSES),
        1 - np.maximum(n_distinct, 1) / n_words,
    ]
    ratios += [segment_sums(mask, words.offsets) / n_words for mask in word_masks]
    length_features = [
        np.log(n_words) / 5,
        np.log(n_bytes / n_words) / 2,
        n_distinct == 0,
    ]
    return np.stack(
        [np.ones(len(n_words)), *3 * np.sqrt(ratios), *length_features], axis=1
    )
