"""Tests for language identification: Viterbi decoding, accuracy, scripts and mixed texts."""

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, size

from forecourt.llm.arrays import lengths_to_offsets
from forecourt.llm.language import MAX_LANGUAGES, viterbi_decode, fit_language_model
from forecourt.llm.queries import document_languages, read_corpus_table
from tests.llm.corpus import documents, make_edge_case_rows, normalize_rows
from tests.support import to_records, values

SENTENCES = {
    "en": "the quick brown fox jumps over the lazy dog and then they went home together",
    "de": "über den hohen bergen scheint die sonne während wir zusammen nach hause gehen",
    "ru": "над высокими горами светит солнце пока мы вместе идём домой",
    "ja": "私たちは一緒に家へ帰ります 山の上に太陽が輝いています",
    "zh": "我们一起回家 山上的太阳很明亮",
}
SCORES = st.lists(st.tuples(*[st.integers(-6, 0)] * 3), max_size=5)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, text, lang) for lang, text in SENTENCES.items()]
    rows += [(2, None, "en"), (3, "123", "digits"), (4, "ignored", None)]
    return fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


@given(st.lists(SCORES, max_size=4), st.integers(0, 6))
def test_viterbi_decode_finds_highest_scoring_path(segments, penalty):
    def score_path(segment, path):
        switches = sum(a != b for a, b in pairwise(path))
        return sum(row[state] for row, state in zip(segment, path)) - penalty * switches

    offsets = lengths_to_offsets([len(segment) for segment in segments])
    scores = np.array(
        [row for segment in segments for row in segment], np.float32
    ).reshape(-1, 3)
    paths = np.split(viterbi_decode(scores, offsets, penalty), offsets[1:-1])
    for segment, path in zip(segments, paths):
        all_paths = product(range(3), repeat=len(segment))
        assert score_path(segment, path) == max(
            score_path(segment, other) for other in all_paths
        )


def test_held_out_accuracy(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    predictions_df = document_languages(spark, sample_dir).join(docs, "doc_id")
    rows = values(predictions_df, "held_out", "lang", "lang_pred")
    assert len(rows) == docs.count()
    assert (
        np.mean([lang == lang_pred for held_out, lang, lang_pred in rows if held_out])
        >= 0.98
    )


def test_splits_mixed_language_text_into_spans(spark, model):
    langs = ["en", "ru", "de", "en"]
    text = " 42 ".join(SENTENCES[lang] for lang in langs)
    docs = documents(spark, [(0, "a"), (1, text), (2, "b")], partitions=1)
    (result,) = to_records(model.identify(docs).filter("doc_id = 1"))
    spans = [
        (s["lang"], text.encode()[s["start"] : s["end"]].decode())
        for s in result["spans"]
    ]
    assert spans == [(lang, SENTENCES[lang]) for lang in langs]
    assert result["lang_pred"] == "en" and 0.4 < result["score"] < 0.6


def test_ignores_single_loanword_and_detects_language_by_script(spark, model):
    rows = [(1, "the lazy dog sonne went home"), (2, "ЖЮЩ"), (3, "我们ヌ"), (4, "我们")]
    result_df = model.identify(documents(spark, rows)).withColumn(
        "spans", size("spans")
    )
    expected = [(1, "en", 1), (2, "ru", 1), (3, "ja", 1), (4, "zh", 1)]
    assert values(result_df, "doc_id", "lang_pred", "spans") == expected


def test_handles_edge_case_rows(spark, model):
    rows = [(1, "12 34 !? 😀"), (2, "ܫܠܡܐ"), *make_edge_case_rows()]
    actual = values(
        model.identify(documents(spark, rows)), "doc_id", "lang_pred", "score"
    )
    assert [row[0] for row in actual] == [doc_id for doc_id, _ in normalize_rows(rows)]
    assert [row for row in actual if row[1] not in SENTENCES] == [
        (doc_id, "und", 0) for doc_id in (1, 10_000, 10_001, 10_002, 10_008)
    ]
    assert all(0 <= score <= 1 for *_, score in actual)
    assert values(model.identify(documents(spark, [(1, None)])), "lang_pred") == ["und"]


def test_breaks_ties_alphabetically(spark):
    duplicate_docs = documents(spark, [(1, "the same words"), (2, "the same words")])
    model = fit_language_model(
        duplicate_docs.withColumn("lang", expr("if(doc_id = 1, 'zz', 'aa')"))
    )
    assert (
        values(model.identify(duplicate_docs), "lang_pred", "score")
        == [("aa", 0.5)] * 2
    )


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = fit_language_model(documents(spark, []).withColumn("lang", lit("en")))
    assert empty_model.identify(documents(spark, [])).count() == 0
    result_df = empty_model.identify(documents(spark, [(1, "a")]))
    assert values(result_df, "lang_pred", "score") == [("und", 0)]


def test_rejects_too_many_languages(spark):
    docs = spark.range(MAX_LANGUAGES + 1).selectExpr("id doc_id", "'a' text", "id lang")
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(docs)
