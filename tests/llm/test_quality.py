"""Tests for the factorisation machine's arithmetic and its accuracy on held-out documents."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, when

from forecourt.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from forecourt.llm.quality import fit_quality_model
from forecourt.llm.queries import quality_scores, read_corpus_table
from forecourt.llm.runtime import Workspace
from forecourt.llm.sampling import sample_labelled_docs
from forecourt.llm.texts import select_id_and_text
from tests.llm.corpus import documents, labels, make_edge_case_rows, random_text
from tests.support import values


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(size=9), rng.normal(size=(9, 3)))
    feature_ids = np.array([0, 2, 3, 8])
    feature_values = rng.normal(size=4)
    pairs = combinations(zip(model.factors[feature_ids], feature_values), 2)
    expected = model.weights[feature_ids] @ feature_values + sum(
        u @ v * x * y for (u, x), (v, y) in pairs
    )
    rows = SparseRows(np.array([0, 0, 4]), feature_ids, feature_values)
    assert model.logits(rows) == pytest.approx([0, expected])


def test_learns_xor_interaction():
    rows = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    xor_labels = np.array([0, 1, 1, 0])
    assert list(
        fit_factorisation_machine(rows, xor_labels, 4).logits(rows) > 0
    ) == list(xor_labels)


def test_held_out_accuracy(spark, sample_dir):
    scored_df = quality_scores(spark, sample_dir)
    labelled_df = scored_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id", "left"
    )
    rows = values(labelled_df, "held_out", "quality", "predicted", "score")
    assert len(rows) == read_corpus_table(spark, sample_dir, "documents").count()
    assert all(predicted == (score >= 0.3) for *_, predicted, score in rows)
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        assert (
            np.mean([row[2] == label for row in rows if row[:2] == (True, label)])
            >= min_recall
        )


def test_uses_metadata_features_and_scores_edge_case_rows(spark):
    rows = [(n, random_text(n // 2, 30)) for n in range(200)] + make_edge_case_rows()
    site = when(col("doc_id") < 200, concat(lit("site"), col("doc_id") % 2))
    docs = documents(spark, rows).withColumn("site", site)
    label_rows = [(n, n % 2) for n in range(150)] + [
        (10_000, 1),
        (10_001, None),
        (None, 0),
        (1, 1),
    ]
    model = fit_quality_model(docs, labels(spark, label_rows), metadata=["site"])
    scored_rows = values(
        docs.select("doc_id", model.score(spark).alias("score")), "doc_id", "score"
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert all((scores[n] > 0.5) == n % 2 for n in range(150, 200))
    assert scores[10_000] == scores[10_001] and scores[10_010] == scores[10_011]


def test_scores_are_neutral_without_labels(spark):
    model = fit_quality_model(documents(spark, []), labels(spark, []))
    for rows, expected in (([], []), ([(1, "text")], [0.5])):
        scored_df = documents(spark, rows).select(model.score(spark).alias("score"))
        assert values(scored_df, "score") == expected


def test_sample_respects_limits_without_truncating_texts(spark):
    docs = select_id_and_text(documents(spark, [(n, "x" * 10) for n in range(50)]))
    labels_df = labels(spark, [(n, 1) for n in range(500)])
    with Workspace(spark) as scratch:
        assert sample_labelled_docs(docs, labels_df, 20, 1000, scratch).count() == 20
        assert (
            values(sample_labelled_docs(docs, labels_df, 20, 75, scratch), "text")
            == ["x" * 10] * 7
        )
