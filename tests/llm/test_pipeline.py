"""Tests that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

import corpus_pipeline
from forecourt.llm.queries import MIN_QUALITY, train_quality_model
from forecourt.llm.runtime import Workspace
from forecourt.sources.scratch import get_shared_dir
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import read_records, to_records, values


def table(spark, rows):
    docs = documents(spark, rows).select(
        length("text").cast("long").alias("n_chars"), "*"
    )
    return docs.withColumns({"meta.url": lit("dotted"), "a`b": lit("quoted")})


def test_injected_defects_are_removed_at_expected_stage(spark, sample_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_records(sample_dir, "labels") if row["quality"]
    }
    benchmark_texts = [row["text"] for row in read_records(sample_dir, "benchmark")]
    source_words = [
        word
        for row in read_records(sample_dir, "documents")
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
        for word in row["text"].split()
    ]
    clean = [" ".join(source_words[n::50][:300]) for n in range(8)]
    passage = " ".join(clean[0].split()[:60])
    # The uppercase text is synthetic low-quality data created for this test.
    injected = [
        clean[4].upper().replace(" ", "!! "),
        clean[1],
        f"{clean[5]}\n{passage}",
    ]
    docs = table(
        spark,
        enumerate(
            [*clean[:4], *injected, f"{clean[6]} {benchmark_texts[0]} {clean[7]}"]
        ),
    )

    ids_per_stage = []
    with Workspace(spark) as workspace:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            stage_df = workspace.table(stage(spark, docs, sample_dir))
            assert stage_df.dtypes == docs.dtypes
            ids_per_stage.append(values(docs := stage_df, "doc_id"))
        remaining_rows = values(docs, "doc_id", "text", "n_chars", "score")
        packed_rows = to_records(corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir))
    assert [ids[4:] for ids in ids_per_stage] == [[5, 6, 7], [6, 7], [6, 7], [6]]
    expected_texts = zip([0, 1, 2, 3, 6], [*clean[:4], clean[5]])
    assert remaining_rows == [
        (doc_id, text, len(text), "clash") for doc_id, text in expected_texts
    ]
    assert values(packed_rows, "doc_id") == [0, 1, 2, 3, 6]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir, name, stage):
    input_counts = Counter(
        doc_id for doc_id, _ in make_edge_case_rows() if doc_id is not None
    )
    result_df = stage(spark, table(spark, make_edge_case_rows()), sample_dir)
    output_counts = Counter(values(result_df.select("doc_id"), "doc_id"))
    if name == "quality_classifier":
        score = train_quality_model(spark, sample_dir).score(spark).alias("score")
        scores = values(
            table(spark, make_edge_case_rows()).select("doc_id", score),
            "doc_id",
            "score",
        )
        assert (
            output_counts
            == Counter(id for id, score in scores if id and score >= MIN_QUALITY)
            != {}
        )
    elif name == "simhash_near_dedup":
        assert output_counts == Counter(
            input_counts.keys() - {10_001, 10_002, 10_011, 10_012}
        )
    elif name == "substring_dedup":
        assert input_counts - output_counts == {10_011: 2}
        assert values(result_df.filter("doc_id < 10002"), "text") == ["", None]
    else:
        assert output_counts.keys() == input_counts.keys()
    assert stage(spark, table(spark, []), sample_dir).count() == 0


def test_end_to_end_pipeline_packs_most_sample_documents(spark, sample_dir):
    entries_before = set(os.listdir(get_shared_dir(spark)))
    pieces_df = corpus_pipeline.run(spark, sample_dir)
    assert len(set(os.listdir(get_shared_dir(spark))) - entries_before) == 1
    n_retained = pieces_df.select("doc_id").distinct().count()
    assert 0.6 < n_retained / len(read_records(sample_dir, "documents")) < 0.9
    assert (
        max(
            values(
                pieces_df.groupBy("sequence_id").agg(F.sum("length").alias("n")), "n"
            )
        )
        == 2048
    )
