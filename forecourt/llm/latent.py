"""Latent semantic analysis (LSA) of short passages, using a randomised SVD of their TF-IDF matrix.

The matrix ``A`` has one row per passage and is never materialised. Tasks compute partial sums of
``A'A R`` for a random ``R``, which spans the leading right singular vectors, and then of the Gram
matrix of ``A`` in that subspace (Halko, Martinsson and Tropp, "Finding Structure with Randomness",
2011). Only these sums are collected to the driver; their size depends on the term count and rank.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.arrays import lengths_to_offsets, concat_ranges
from forecourt.llm.runtime import Workspace, broadcast_with_code
from forecourt.llm.sums import sum_partition_arrays
from forecourt.llm.texts import Texts, Words, select_id_and_text, text_blocks

# Number of hash buckets for words. The id NUM_TERMS itself is reserved for padding.
NUM_TERMS = 1 << 15
_OVERSAMPLING = 8
_EPSILON = 1e-12
_PASSAGES_PER_BATCH = 512
_RARE_TERM_THRESHOLD = 64
_ENCODED_BLOCK_BYTES = 1 << 19


class Passages(NamedTuple):
    """Sliding word windows, each with its text index, start position and distinct term ids."""

    text: np.ndarray
    start: np.ndarray
    terms: np.ndarray


class LatentSpace(NamedTuple):
    """Term embeddings, with directions from the singular vectors and norms equal to the IDF."""

    term_vectors: np.ndarray

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2-normalised embedding of each passage."""
        vectors = _sparse_matmul(terms, self.term_vectors)
        vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
            :, None
        ]
        return vectors


class TruncatedSVD(NamedTuple):
    """The IDF of each term, and the leading singular values with their right singular vectors."""

    idf: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    def space(self) -> LatentSpace:
        """Build the latent space by rescaling each term vector so that its norm is its IDF.

        Rare terms have little weight in the leading vectors, but they best identify a passage.
        """
        norms = np.maximum(np.linalg.norm(self.vectors, axis=1), 1e-20)
        return LatentSpace(
            (self.vectors * (self.idf / norms)[:, None]).astype(np.float32)
        )


def tokenize_words(texts: Texts) -> Words:
    """Split into words, ignoring case and punctuation. Unspaced scripts split into characters."""
    return texts.normalised().spaced_out().words()


def words_to_term_ids(words: Words) -> np.ndarray:
    """Return the term id of each word."""
    return hashes_to_term_ids(words.hashes())


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids."""
    return (hashes & NUM_TERMS - 1).astype(np.uint16)


def split_into_passages(
    terms: np.ndarray, offsets: np.ndarray, length: int, stride: int
) -> Passages:
    """Split each text into windows covering all its words. The last ends at its final word."""
    text_lengths = np.diff(offsets)
    last_starts = np.maximum(text_lengths - length, 0)
    counts = (-(-last_starts // stride) + 1) * (text_lengths > 0)
    text_idx = np.repeat(np.arange(len(text_lengths)), counts)
    starts = np.minimum(
        stride * concat_ranges(np.zeros_like(counts), counts), last_starts[text_idx]
    )
    padded = np.append(terms.astype(np.int32), np.zeros(length, np.int32))
    windows = np.lib.stride_tricks.sliding_window_view(padded, length)[
        offsets[text_idx] + starts
    ]
    windows[np.arange(length) >= text_lengths[text_idx, None]] = NUM_TERMS
    windows.sort(axis=1)
    windows[:, 1:][windows[:, 1:] == windows[:, :-1]] = NUM_TERMS
    return Passages(text_idx, starts, windows)


def compute_svd(docs: DataFrame, length: int, rank: int, seed: int = 0) -> TruncatedSVD:
    """Compute the truncated SVD of all ``length``-word passages, as L2-normalised IDF rows."""
    spark = docs.sparkSession
    sketch_size = rank + _OVERSAMPLING
    with Workspace(spark) as scratch:
        encoded_df = scratch.table(
            select_id_and_text(docs).mapInArrow(_encode_terms, "text binary")
        )

        def sum_over_corpus(
            func: Callable[[np.ndarray], np.ndarray], *shape: int
        ) -> np.ndarray:
            def iter_partial_sums(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[np.ndarray]:
                for _, block in text_blocks(batches, _ENCODED_BLOCK_BYTES):
                    terms = np.frombuffer(block.data, np.uint16)
                    yield func(
                        split_into_passages(
                            terms, block.offsets // 2, length, length
                        ).terms
                    )

            return sum_partition_arrays(
                encoded_df, iter_partial_sums, shape, np.float32
            )

        frequencies = sum_over_corpus(_count_passage_frequencies, NUM_TERMS + 1)
        idf = np.log((frequencies[NUM_TERMS] + 2) / (frequencies + 1)).astype(
            np.float32
        )
        idf[NUM_TERMS] = 0

        def project(
            terms: np.ndarray, matrix: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            """Multiply rows of ``A`` by an IDF-weighted matrix; also return their raw norms."""
            norms = np.sqrt(np.square(idf)[terms].sum(axis=1, keepdims=True))
            return _sparse_matmul(terms, matrix) / norms, norms

        def compute_sketch(terms: np.ndarray) -> np.ndarray:
            rows, norms = project(terms, random_matrix_bc.value)
            return _sparse_transpose_matmul(terms, rows / norms)

        def compute_gram(terms: np.ndarray) -> np.ndarray:
            rows, _ = project(terms, weighted_basis_bc.value)
            return (rows.T @ rows).astype(np.float64)

        sample_normal = np.random.default_rng(seed).standard_normal
        random_matrix_bc = broadcast_with_code(
            spark,
            sample_normal((NUM_TERMS + 1, sketch_size), np.float32) * idf[:, None],
        )
        basis = _orthonormalize(
            sum_over_corpus(compute_sketch, NUM_TERMS + 1, sketch_size) * idf[:, None]
        )
        weighted_basis_bc = broadcast_with_code(spark, basis * idf[:, None])
        eigvals, eigvecs = np.linalg.eigh(
            sum_over_corpus(compute_gram, sketch_size, sketch_size)
        )
    random_matrix_bc.destroy()
    weighted_basis_bc.destroy()
    top_idx = np.argsort(-eigvals)[:rank]
    return TruncatedSVD(
        idf, np.sqrt(eigvals[top_idx].clip(0)), basis @ eigvecs[:, top_idx]
    )


def _encode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each text as two-byte term ids, so later passes need not tokenise it again."""
    for _, texts in text_blocks(batches):
        words = tokenize_words(texts)
        encoded = Texts(words_to_term_ids(words).tobytes(), 2 * words.offsets)
        yield pa.record_batch({"text": encoded.arrow().cast(pa.binary())})


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for a tall matrix's columns, zero-filled beyond its rank."""
    chunks = (chunk.astype(np.float64) for chunk in np.array_split(matrix, 32))
    eigvals, eigvecs = np.linalg.eigh(sum(chunk.T @ chunk for chunk in chunks))
    is_nonzero = eigvals > _EPSILON * eigvals.max()
    return matrix @ (
        eigvecs * is_nonzero / np.sqrt(np.where(is_nonzero, eigvals, 1))
    ).astype(matrix.dtype)


def _count_passage_frequencies(terms: np.ndarray) -> np.ndarray:
    """Count the passages containing each term, and append the total number of passages."""
    return np.append(
        np.bincount(terms.ravel(), minlength=NUM_TERMS + 1)[:NUM_TERMS], len(terms)
    )


def _sparse_matmul(terms: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """For each passage, sum the rows of ``matrix`` indexed by its term ids."""
    sums = np.zeros((len(terms), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(terms), _PASSAGES_PER_BATCH):
        batch_sums = sums[start : start + _PASSAGES_PER_BATCH]
        for column in terms[start : start + _PASSAGES_PER_BATCH].T:
            batch_sums += matrix.take(column, axis=0)
    return sums


def _sparse_transpose_matmul(terms: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """For each term, sum the rows of ``matrix`` for the passages that contain it.

    Frequent terms are summed one at a time. Rare terms are vectorised in batches, with each step
    adding the next posting of every term in the batch.
    """
    postings = np.sort(
        terms.astype(np.int64) << 32 | np.arange(len(terms))[:, None], axis=None
    )
    passage_ids = postings & 0xFFFFFFFF
    counts = _count_passage_frequencies(terms)[:NUM_TERMS]
    offsets = lengths_to_offsets(counts)
    sums = np.zeros((NUM_TERMS + 1, matrix.shape[1]), np.float32)
    ones = np.ones(len(terms), np.float32)
    for term in np.flatnonzero(counts > _RARE_TERM_THRESHOLD):
        term_passages = passage_ids[offsets[term] : offsets[term + 1]]
        sums[term] = ones[: len(term_passages)] @ matrix.take(term_passages, axis=0)
    rare_terms = np.flatnonzero((counts > 0) & (counts <= _RARE_TERM_THRESHOLD))
    rare_terms = rare_terms[
        np.argsort(-counts[rare_terms].astype(np.int16), kind="stable")
    ]
    for start in range(0, len(rare_terms), _PASSAGES_PER_BATCH):
        batch_terms = rare_terms[start : start + _PASSAGES_PER_BATCH]
        batch_offsets = offsets[batch_terms]
        batch_counts = counts[batch_terms]
        batch_sums = matrix.take(passage_ids[batch_offsets], axis=0)
        for i in range(1, batch_counts[0]):
            n_active = np.count_nonzero(batch_counts > i)
            batch_sums[:n_active] += matrix.take(
                passage_ids[batch_offsets[:n_active] + i], axis=0
            )
        sums[batch_terms] = batch_sums
    return sums
