"""Check word- and byte-level substring deduplication against a brute-force reference."""

import os
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.queries import repeated_byte_removal, repeated_passage_removal
from forecourt.llm.substring_dedup import remove_repeated_passages
from forecourt.llm.suffix_dedup import remove_repeated_bytes
from forecourt.llm.suffix_runs import front_code, front_decode, merge_runs
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_overlapping_texts,
    random_text,
    normalize_rows,
)
from tests.support import read_records, to_records, values


def reference_remove_repeats(rows, tokenize, window_size):
    """Return (doc_id, token count, kept tokens, removed spans) for each row."""
    seen, results_by_id = set(), {}
    for doc_id, text in dict(normalize_rows(rows)).items():
        tokens = tokenize(text)
        removed_mask = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            if tokens[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = [True] * window_size
            seen.add(tokens[start : start + window_size])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_tokens = [
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results_by_id[doc_id] = (doc_id, len(tokens), kept_tokens, spans)
    return [results_by_id[doc_id] for doc_id, _ in normalize_rows(rows)]


def words_of(text):
    return tuple(text.encode().split())


def collect_sorted_by_id(df):
    return sorted(to_records(df), key=lambda row: row["doc_id"])


@pytest.fixture(scope="module")
def sample_rows(sample_dir):
    return [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]


def test_passage_removal_matches_reference_on_sample_data(
    spark, sample_dir, sample_rows
):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            sha256(b" ".join(kept_words)).hexdigest(),
        )
        for doc_id, n_words, kept_words, _ in reference_remove_repeats(
            sample_rows, words_of, 20
        )
    ]
    result_df = repeated_passage_removal(spark, sample_dir)
    assert (
        values(result_df, "doc_id", "n_words", "n_removed", "kept_sha256") == expected
    )


def test_byte_removal_matches_reference_on_sample_data(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(bytes(kept_bytes)).hexdigest(),
        )
        for doc_id, n_bytes, kept_bytes, spans in reference_remove_repeats(
            sample_rows, str.encode, 100
        )
    ]
    result_df = repeated_byte_removal(spark, sample_dir)
    assert (
        values(result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


@pytest.mark.parametrize(
    "rows, window, crowd",
    [
        (make_edge_case_rows() + make_overlapping_texts(1, 200), 20, 2000),
        (make_overlapping_texts(2, 300), 20, 20),
        (make_overlapping_texts(3, 200, vocabulary=2), 7, 100),
        ([(n, random_text(n, n % 40, vocabulary=3)) for n in range(400)], 10, 150),
        ([], 20, 2000),
    ],
    ids=["odd", "crowded", "two-words", "short-texts", "empty"],
)
def test_passage_removal_matches_reference(spark, rows, window, crowd):
    actual = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, rows), window, crowd)
    )
    assert all(
        row["n_removed"] == row["n_words"] - len(words_of(row["text"]))
        for row in actual
    )
    actual = [
        (r["doc_id"], r["n_words"], list(words_of(r["text"])), r["spans"])
        for r in actual
    ]
    assert actual == reference_remove_repeats(rows, words_of, window)


@pytest.mark.parametrize(
    "rows, length, crowd",
    [
        (make_edge_case_rows() + make_overlapping_texts(1, 200), 100, 2000),
        (make_overlapping_texts(2, 300), 100, 20),
        (make_overlapping_texts(3, 200, vocabulary=2), 31, 100),
        (
            [
                (n, random_text(n, n % 40, vocabulary=3).replace("1", "\0"))
                for n in range(400)
            ],
            30,
            150,
        ),
        ([], 100, 2000),
    ],
    ids=["odd", "crowded", "two-words", "zero-bytes", "empty"],
)
def test_byte_removal_matches_reference(spark, rows, length, crowd):
    actual = collect_sorted_by_id(
        remove_repeated_bytes(documents(spark, rows), length, crowd)
    )
    assert all(row["n_removed"] == row["n_bytes"] - len(row["kept"]) for row in actual)
    actual = [
        (row["doc_id"], row["n_bytes"], list(row["kept"]), row["spans"])
        for row in actual
    ]
    assert actual == reference_remove_repeats(rows, str.encode, length)


def test_results_are_independent_of_batch_and_memory_limits(spark, monkeypatch):
    # These are patched by name, so the keys must track the renames of MAX_CROWDED to
    # MAX_CROWDED and _REMEMBERED_EXCERPTS to _REMEMBERED_EXCERPTS.
    limits = {
        "anchors.ANCHORS_PER_BUCKET": 300,
        "anchors.MAX_CROWDED": 5,
        "substring_dedup._REMEMBERED_EXCERPTS": 50,
        "suffix_dedup.SUFFIXES_PER_RUN": 200,
        "suffix_dedup.MAX_RANGES": 3,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(f"forecourt.llm.{name}", limit)
    session = spark.newSession()
    rows = make_overlapping_texts(4, 150)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8k")
    docs_df = documents(session, rows)
    for deduplicate, tokenize, window_size in [
        (remove_repeated_passages, words_of, 20),
        (remove_repeated_bytes, str.encode, 100),
    ]:
        actual = [
            row["spans"]
            for row in collect_sorted_by_id(deduplicate(docs_df, window_size, crowd=20))
        ]
        assert actual == [
            spans for *_, spans in reference_remove_repeats(rows, tokenize, window_size)
        ]


def test_passage_removal_preserves_whitespace(spark):
    rows = [(1, " a b\nc  d "), (2, "x\ty a b c d z\n\nw")]
    result_df = remove_repeated_passages(documents(spark, rows), window=4)
    assert values(result_df, "doc_id", "text") == [
        (1, " a b\nc  d "),
        (2, "x\ty z\n\nw"),
    ]


def test_rejects_length_above_front_coding_limit(spark):
    with pytest.raises(ValueError, match="12 to 255"):
        remove_repeated_bytes(documents(spark, []), length=256)


STRINGS = st.text("ab\0", min_size=4, max_size=4).map(str.encode)


@given(st.lists(st.lists(STRINGS).map(sorted), max_size=9))
def test_merge_runs_returns_sorted_strings_with_common_prefix_lengths(runs):
    encoded_runs = [
        front_code(np.frombuffer(b"".join(run), np.uint8).reshape(-1, 4))
        for run in runs
    ]
    strings = sorted(string for run in runs for string in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]
    merged = merge_runs([front_decode(*run, width=4) for run in encoded_runs])
    assert [entry[:2] for entry in merged] == list(zip(strings, lcp_lengths))
