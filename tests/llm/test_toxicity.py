"""Tests for Kneser-Ney probabilities and toxicity classification of held-out documents."""

import random
from collections import Counter

import numpy as np
import pytest

from forecourt.llm.kneser_ney import ORDER, KneserNey
from forecourt.llm.queries import read_corpus_table, toxicity_scores
from forecourt.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    documents,
    labels,
    make_edge_case_rows,
    random_text,
    normalize_rows,
)
from tests.support import values


def reference_probability(ngram, counts, seen, discount):
    """Return P(last byte | context); lower orders use continuation counts from ``seen``."""
    if not ngram:
        return 1 / 256
    continuation_counts = Counter(other[1:] for other in seen)
    lower_order_prob = reference_probability(
        ngram[1:], continuation_counts, set(continuation_counts), discount
    )
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    backoff_mass = sum(min(count, discount) for count in context_counts) + 1
    return (max(counts[ngram] - discount, 0) + backoff_mass * lower_order_prob) / (
        sum(context_counts) + 1
    )


@pytest.mark.parametrize("discount", [0.75, 2.0])
def test_probabilities_match_reference_and_sum_to_one(discount):
    rng = random.Random(1)
    class_counts = [
        Counter(bytes(rng.choices(b"abc", weights, k=ORDER)) for _ in range(400))
        for weights in ([9, 1, 1], [2, 9, 0])
    ]
    seen = sorted(class_counts[0] + class_counts[1])
    counts = np.array([[counter[ngram] for counter in class_counts] for ngram in seen])

    def pack_ngrams(ngrams):
        return np.array([int.from_bytes(ngram) for ngram in ngrams], np.uint64)

    model = KneserNey.from_counts(pack_ngrams(seen), counts, discount)
    test_ngrams = [*seen[::20], b"aaaaaaaz", b"zzzzzzza"]
    expected = [
        [
            reference_probability(ngram, counter, seen, discount)
            for counter in class_counts
        ]
        for ngram in test_ngrams
    ]
    np.testing.assert_allclose(
        np.exp(model.log_probabilities(pack_ngrams(test_ngrams))), expected, rtol=1e-5
    )
    all_continuations = pack_ngrams([b"aaaaaaa" + bytes([byte]) for byte in range(256)])
    np.testing.assert_allclose(
        np.exp(model.log_probabilities(all_continuations)).sum(axis=0), 1, 1e-5
    )


def test_held_out_accuracy(spark, sample_dir):
    scored_df = toxicity_scores(spark, sample_dir)
    labelled_df = scored_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id", "left"
    )
    rows = values(labelled_df, "held_out", "toxic", "predicted", "score")
    assert len(rows) == read_corpus_table(spark, sample_dir, "documents").count()
    assert all(predicted == (score >= 0.7) for *_, predicted, score in rows)
    for label, min_recall in ((0, 0.98), (1, 0.8)):
        assert (
            np.mean([row[2] == label for row in rows if row[:2] == (True, label)])
            >= min_recall
        )


def test_detects_unseen_spellings_and_scores_edge_case_rows(spark):
    # "Grobnak" is an insult made up for this test.
    rows = [
        (n, random_text(n, 80) + " grobnak grobnaks" * (n % 4 == 0)) for n in range(200)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (10_000, 0),
        (10_003, None),
        (None, 1),
    ]
    model = fit_toxicity(
        documents(spark, rows + make_edge_case_rows()), labels(spark, label_rows)
    )
    test_rows = [
        (1, random_text(900, 60) + " GROBNAKKY!"),
        (2, random_text(900, 60)),
        *make_edge_case_rows(),
    ]
    scored_rows = values(model.score(documents(spark, test_rows)), "doc_id", "score")
    assert [doc_id for doc_id, _ in scored_rows] == [
        doc_id for doc_id, _ in normalize_rows(test_rows)
    ]
    assert [doc_id for doc_id, score in scored_rows if not 0 <= score < 0.5] == [1]


def test_score_depends_on_insult_density_not_text_length(spark):
    # "Grobnak" is an insult made up for this test.
    def make_toxic_text(seed, length):
        words = random_text(seed, length).split()
        return " ".join(word if n % 60 else "grobnak" for n, word in enumerate(words))

    rows = [
        (n, random_text(n, 240) if n % 4 else make_toxic_text(n, 240))
        for n in range(200)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)]
    model = fit_toxicity(documents(spark, rows), labels(spark, label_rows))
    test_rows = [
        (1, make_toxic_text(900, 240)),
        (2, make_toxic_text(901, 20_000)),
        (3, random_text(901, 20_000)),
    ]
    scores = dict(values(model.score(documents(spark, test_rows)), "doc_id", "score"))
    assert scores[2] == pytest.approx(scores[1], abs=0.05)
    assert scores[2] >= 0.7 and scores[3] < 0.3


def test_scores_are_neutral_without_labels(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    assert values(model.score(documents(spark, [(1, "text"), (2, None)])), "score") == [
        0.5,
        0.5,
    ]
