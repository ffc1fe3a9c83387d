"""Tests that BM25 rankings match brute force even though signatures prune most documents."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import lexical_search
from forecourt.llm.lexical_search import (
    BM25Params,
    SignatureIndex,
    tf_saturation,
    score_upper_bounds,
)
from forecourt.llm.queries import benchmark_search
from forecourt.llm.queries_sql import BENCHMARK_SEARCH_SQL
from forecourt.llm.signatures import (
    TERM_FREQUENCY_LEVELS,
    Segment,
    build_segment,
    compute_bloom_probes,
)
from forecourt.llm.texts import Texts
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    make_edge_case_rows,
    random_text,
    terms,
    normalize_rows,
)
from tests.support import assert_same_rows, read_records, values

COLUMNS = ("item_id", "rank", "doc_id", "score")


def make_queries_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id"
    )


def segment_of(texts):
    [row] = build_segment(np.arange(len(texts)), Texts.of(pa.array(texts))).to_pylist()
    return Segment(row)


class ReferenceScorer:
    def __init__(self, texts):
        self.counts = [Counter(terms(text)) for text in texts]
        self.lengths = [counts.total() for counts in self.counts]
        self.holders = Counter(term for counts in self.counts for term in counts)
        self.documents, self.terms = sum(map(bool, self.counts)), sum(self.lengths)

    def weight(self, term):
        return math.floor(
            1000 * math.log((2 * self.documents + 2) / (2 * self.holders[term] + 1))
        )

    def scores(self, query):
        weighted_terms = [(term, self.weight(term)) for term in terms(query)]
        scores = []
        for counts, length in zip(self.counts, self.lengths):
            length_norm = 75 + 25 * length * self.documents // self.terms
            matches = [
                (counts[term], weight)
                for term, weight in weighted_terms
                if term in counts
            ]
            scores.append(
                sum(
                    w * (10**9 * tf // (1000 * tf + 12 * length_norm))
                    for tf, w in matches
                )
            )
        return scores


def reference_ranking(rows, queries, k):
    ids, texts = zip(*normalize_rows(rows))
    scorer, ranking = ReferenceScorer(texts), []
    for item_id, query in set(queries):
        top_k = sorted(
            {(-score, id) for id, score in zip(ids, scorer.scores(query)) if score}
        )[:k]
        ranking += [
            (item_id, rank, id, -score) for rank, (score, id) in enumerate(top_k, 1)
        ]
    return [dict(zip(COLUMNS, row)) for row in ranking]


def test_sample_rankings_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, BENCHMARK_SEARCH_SQL)
    assert expected
    assert_same_rows(benchmark_search(spark, sample_dir), expected)


@pytest.mark.parametrize("k, segment_bytes", [(1, 2000), (7, 1 << 20)])
def test_ranking_matches_brute_force_for_ties_duplicates_and_edge_cases(
    spark, tmp_path, k, segment_bytes
):
    rows = [
        (n * 7919 % 301, random_text(n % 60, 1 + n % 60 * 9, 300)) for n in range(300)
    ]
    rows += [(-n, "the same words") for n in range(1, 150)] + make_edge_case_rows()
    queries = [(n, random_text(500 + n, 1 + n, 600)) for n in range(25)]
    queries += [
        (30, "same SAME, same"),
        (31, "Ä ha ha 😀"),
        (32, "nowhere"),
        (33, ""),
        (34, None),
    ]
    queries += [
        (None, "one"),
        (35, random_text(3, 90)),
        (35, random_text(3, 90)),
        (36, random_text(2, 9000)),
    ]
    index = SignatureIndex.build(
        documents(spark, rows), f"{tmp_path}/index", segment_bytes
    )
    assert_same_rows(
        index.search(make_queries_df(spark, queries), k),
        reference_ranking(rows, queries, k),
    )


def test_merges_results_across_incremental_indexes_and_query_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 200)
    rows = [(n, random_text(n, 50)) for n in range(80)]
    queries = [(n, random_text(200 + n, 8)) for n in range(9)]
    paths = [f"{tmp_path}/{name}" for name in ("first", "second")]
    for path, batch in zip(paths, (rows[:30], rows[30:])):
        SignatureIndex.build(documents(spark, batch), path)
    result_df = SignatureIndex.read(spark, *paths).search(
        make_queries_df(spark, queries), 5
    )
    assert_same_rows(result_df, reference_ranking(rows, queries, 5))


def test_signatures_have_no_false_negatives_and_few_false_positives():
    texts = [random_text(n, n * n // 8) for n in range(100)]
    segment = segment_of(texts)
    counts = [Counter(terms(text)) for text in texts]
    bloom_hits = np.unpackbits(
        segment.bitmaps(compute_bloom_probes(segment.terms)), axis=2
    )[..., segment.columns]
    term_freqs = np.array(
        [
            [doc_counts[term] for doc_counts in counts]
            for term in segment.terms.to_pylist()
        ]
    )
    expected_hits = term_freqs >= np.array(TERM_FREQUENCY_LEVELS)[:, None, None]
    assert bloom_hits[expected_hits].all()
    assert bloom_hits[0][~expected_hits[0]].mean() < 0.01


def test_upper_bounds_hold_and_prune_most_sample_documents(sample_dir):
    texts = [row["text"] for row in read_records(sample_dir, "documents")]
    segment = segment_of(texts)
    scorer = ReferenceScorer(texts)
    candidate_rates = []
    damping = BM25Params(scorer.documents, scorer.terms, 12, 25).damping(
        segment.lengths
    )
    gains = np.diff(tf_saturation(segment.count_limits(), damping), axis=0, prepend=0)
    for item in read_records(sample_dir, "benchmark"):
        query_terms = terms(item["text"])
        bitmaps = segment.bitmaps(compute_bloom_probes(pa.array(query_terms)))
        bounds = score_upper_bounds(
            segment, bitmaps, np.array(list(map(scorer.weight, query_terms))), gains
        )
        scores = scorer.scores(item["text"])
        assert (bounds >= scores).all()
        candidate_rates.append(np.mean(bounds >= sorted(scores)[-20]))
    assert np.mean(candidate_rates) < 0.05


def test_empty_tables(spark, tmp_path):
    for name, rows in {
        "none": [],
        "blank": [(1, None), (2, " ?")],
        "some": [(1, "a")],
    }.items():
        index = SignatureIndex.build(documents(spark, rows), f"{tmp_path}/{name}")
        queries = [] if name == "some" else [(1, "a")]
        assert values(index.search(make_queries_df(spark, queries)), *COLUMNS) == []
