"""Exact BM25 top-k search over an index of bit-sliced Bloom signatures.

The index is a Parquet table with one row per segment of documents, built without a shuffle. At
search time, the weighted sum of a query's bitmaps gives an upper bound on each document's score.
Each task rescores documents exactly in descending order of bound, and prunes only those whose bound
is below its current k-th best score. The index is partitioned by document rather than by term, so
a term that occurs in every document does not become a hot key.

Scores are integers, so they are reproducible across machines. Given ``N`` documents with ``L``
terms in total, a term with document frequency ``df`` that occurs ``tf`` times in a document of
``n`` terms contributes::

    floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + k1 * (100 - b + b n N div L)))
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.arrays import distinct_in_segments, slices_by_weight
from forecourt.llm.ranking import top_k_per_group
from forecourt.llm.runtime import (
    Workspace,
    collect_distinct_blocks,
    broadcast_with_code,
)
from forecourt.llm.signatures import (
    SEGMENT_SCHEMA,
    Segment,
    build_segment,
    compute_bloom_probes,
    read_segment_terms,
)
from forecourt.llm.texts import Texts, select_id_and_text, index_in, text_blocks

# Queries are broadcast in blocks of about this many bytes. Each block triggers one index scan.
QUERY_BLOCK_BYTES = 2 << 20
SEGMENT_BYTES = 2 << 20
_SEGMENT_DOCUMENTS = 4096
_TERMS_AT_ONCE = 4096
# Segment rows are large, so Parquet must check its buffer sizes after every row, not every 100.
_LARGE_ROWS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_HITS = pa.schema(dict.fromkeys(["query", "item_id", "doc_id", "score"], pa.int64()))


class BM25Params(NamedTuple):
    """The corpus totals ``N`` and ``L``, and BM25's ``k1`` in tenths and ``b`` in percent."""

    documents: int
    terms: int
    k1: int
    b: int

    def weight(self, holders: int) -> int:
        """Return the IDF weight of a term with document frequency ``holders``."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return the length normalisation term of the BM25 denominator for each document.

        Uses Python integers because the intermediate product may exceed 64 bits.
        """
        relative_lengths = (
            lengths.astype(object) * self.b * self.documents // max(self.terms, 1)
        )
        return self.k1 * (100 - self.b + relative_lengths.astype(np.int64))


class _QueryBlock(NamedTuple):
    """A block of queries, each stored as distinct ``codes`` into ``terms`` and their weights."""

    item_ids: list[int | None]
    terms: pa.Array
    offsets: np.ndarray
    codes: np.ndarray
    weights: np.ndarray


class SignatureIndex(NamedTuple):
    """A Bloom signature index over a corpus, backed by a table of ``segments``."""

    segments: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "SignatureIndex":
        """Index the full text of ``docs`` and write the index to the new directory ``path``.

        Terms are runs of ASCII letters, digits and other scripts, with A to Z lowercased. A null or
        empty text has no terms and does not count as a document. Rows with a null id are dropped
        and other columns are ignored. Duplicate rows each count towards the corpus statistics.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch.slice(start, _SEGMENT_DOCUMENTS)
                for batch in batches
                for start in range(0, len(batch), _SEGMENT_DOCUMENTS)
            )
            for rows, texts in text_blocks(chunks, segment_bytes):
                yield build_segment(rows["doc_id"].to_numpy(), texts)

        segments_df = select_id_and_text(docs).mapInArrow(
            index_partition, from_arrow_schema(SEGMENT_SCHEMA)
        )
        segments_df.write.options(**_LARGE_ROWS).parquet(path)
        return cls.read(docs.sparkSession, path)

    @classmethod
    def read(cls, spark: SparkSession, *paths: str) -> "SignatureIndex":
        """Load the indexes at ``paths`` as one, so a corpus can be indexed incrementally."""
        return cls(spark.read.schema(from_arrow_schema(SEGMENT_SCHEMA)).parquet(*paths))

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        k1_tenths: int = 12,
        b_percent: int = 25,
        results: Workspace | None = None,
    ) -> DataFrame:
        """Return the top ``k`` documents per query: ``item_id``, ``rank``, ``doc_id``, ``score``.

        ``queries`` has ``item_id`` and ``text`` columns, and every occurrence of a query term
        counts. Only positive scores are returned, ties are broken by ascending ``doc_id``, and each
        ``doc_id`` appears once per ranking. A query without terms returns no rows. Identical
        queries are deduplicated; different texts with the same id, including null, are ranked
        separately. The output is materialised in ``results``.
        """
        spark = self.segments.sparkSession
        totals = (zeroifnull(F.sum(name)) for name in ("n_documents", "n_terms"))
        scoring = BM25Params(*self.segments.agg(*totals).first(), k1_tenths, b_percent)
        queries_df = queries.where(col("text").isNotNull()).select(
            col("item_id").cast("long"), col("text").cast("string")
        )
        results = results or Workspace(spark)
        rankings = []
        for block in collect_distinct_blocks(
            queries_df, octet_length("text") + 8, QUERY_BLOCK_BYTES
        ):
            queries_bc = broadcast_with_code(spark, self._weighted(block, scoring))
            search_fn = partial(
                _search_partition, queries=queries_bc, scoring=scoring, k=k
            )
            hits_df = self.segments.mapInArrow(search_fn, from_arrow_schema(_HITS))
            hits_df = hits_df.groupBy("query", "item_id", "doc_id").agg(
                F.max("score").alias("score")
            )
            top_k_df = top_k_per_group(hits_df, ["query"], "doc_id", k)
            rankings.append(
                results.table(top_k_df.select("item_id", "rank", "doc_id", "score"))
            )
            queries_bc.destroy()
        return reduce(DataFrame.union, rankings)

    def document_frequencies(self, terms: pa.Array) -> list[int]:
        """Return the document frequency of each term, reading only the segments' term lists."""
        terms_bc = broadcast_with_code(self.segments.sparkSession, terms)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(terms_bc.value), np.int64)
            for row in _iter_rows(batches):
                segment_terms, doc_freqs = read_segment_terms(row)
                indices = index_in(segment_terms, terms_bc.value)
                totals[indices[indices >= 0]] += doc_freqs[indices >= 0]
            yield pa.record_batch(
                {"term": np.flatnonzero(totals), "holders": totals[totals > 0]}
            )

        term_lists_df = self.segments.select("terms", "holders")
        frequencies = [0] * len(terms)
        partial_counts_df = term_lists_df.mapInArrow(
            count_partition, "term long, holders long"
        )
        for term, doc_freq in (
            partial_counts_df.groupBy("term").sum("holders").collect()
        ):
            frequencies[term] = doc_freq
        terms_bc.destroy()
        return frequencies

    def _weighted(self, block: pa.Table, scoring: BM25Params) -> _QueryBlock:
        words = Texts.of(block["text"].combine_chunks()).terms()
        terms, codes = words.vocabulary()
        codes, term_freqs, offsets = distinct_in_segments(codes, words.offsets)
        weights = np.array(
            list(map(scoring.weight, self.document_frequencies(terms))), np.int64
        )
        item_ids = block["item_id"].to_pylist()
        return _QueryBlock(item_ids, terms, offsets, codes, term_freqs * weights[codes])


def tf_saturation(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Return the BM25 term frequency factor, which is non-decreasing in ``counts``."""
    return 10**9 * counts // np.maximum(1000 * counts + damping, 1)


def score_upper_bounds(
    segment: Segment, bitmaps: np.ndarray, weights: np.ndarray, gains: np.ndarray
) -> np.ndarray:
    """Return each document's score upper bound, given a query's ``bitmaps`` and term ``weights``.

    ``gains`` holds, per level and document, the maximum saturation gained by reaching that level.
    """
    sums = np.zeros((len(bitmaps), 8 * bitmaps.shape[2]))
    for start in range(0, len(weights), 64):
        term_slice = slice(start, start + 64)
        sums += weights[term_slice] @ np.unpackbits(
            bitmaps[:, term_slice], axis=2
        ).astype(np.float64)
    return (sums[:, segment.columns].astype(np.int64) * gains).sum(axis=0)


class _TopKCollector:
    """Tracks a query's top ``k`` documents and the minimum competitive score, ``floor``."""

    def __init__(self, k: int):
        self.k, self.floor, self.scores = k, 1, {}

    def admit(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        is_competitive = scores >= self.floor
        for doc_id, score in zip(
            doc_ids[is_competitive].tolist(), scores[is_competitive].tolist()
        ):
            self.scores[doc_id] = max(score, self.scores.get(doc_id, 0))
        if is_competitive.any() and len(self.scores) >= self.k:
            top_hits = sorted(self.scores.items(), key=lambda hit: (-hit[1], hit[0]))[
                : self.k
            ]
            self.scores, self.floor = dict(top_hits), top_hits[-1][1]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from batch.slice(row_idx, 1).to_pylist()


def _iter_query_bounds(
    segment: Segment, queries: _QueryBlock, probes: np.ndarray, damping: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query's slice of the block's terms, and its ``score_upper_bounds``."""
    gains = np.diff(tf_saturation(segment.count_limits(), damping), axis=0, prepend=0)
    for query_slice in slices_by_weight(queries.offsets, _TERMS_AT_ONCE):
        offsets = queries.offsets[query_slice.start : query_slice.stop + 1]
        bitmaps = segment.bitmaps(probes[..., queries.codes[offsets[0] : offsets[-1]]])
        for start, end in zip(offsets, offsets[1:]):
            query_bitmaps = bitmaps[:, start - offsets[0] : end - offsets[0]]
            yield slice(start, end), score_upper_bounds(
                segment, query_bitmaps, queries.weights[start:end], gains
            )


def _search_partition(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, scoring: BM25Params, k: int
) -> Iterator[pa.RecordBatch]:
    block: _QueryBlock = queries.value
    probes = compute_bloom_probes(block.terms)
    collectors = [_TopKCollector(k) for _ in block.item_ids]
    for segment in map(Segment, _iter_rows(batches)):
        codes = index_in(block.terms, segment.terms)[block.codes]
        damping = scoring.damping(segment.lengths)
        for collector, (term_slice, bounds) in zip(
            collectors, _iter_query_bounds(segment, block, probes, damping)
        ):
            candidates = np.flatnonzero(bounds >= collector.floor)
            candidates = candidates[np.argsort(-bounds[candidates])]
            batch_size = 2 * k
            while len(candidates):
                doc_idx = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
                counts = segment.counts(doc_idx, codes[term_slice])
                scores = (
                    tf_saturation(counts, damping[doc_idx, None])
                    @ block.weights[term_slice]
                )
                collector.admit(segment.doc_ids[doc_idx], scores)
                candidates = candidates[bounds[candidates] >= collector.floor]
    hits = [
        dict(zip(_HITS.names, (query_idx, item_id, *hit)))
        for query_idx, (item_id, collector) in enumerate(
            zip(block.item_ids, collectors)
        )
        for hit in collector.scores.items()
    ]
    yield pa.RecordBatch.from_pylist(hits, _HITS)
