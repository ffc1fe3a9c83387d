"""Tests that verbatim and paraphrased benchmark leaks are detected without false positives."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import decontamination
from forecourt.llm.cells import CellIndex
from forecourt.llm.decontamination import LeakRules, lcs_length, find_leaks
from forecourt.llm.latent import split_into_passages, compute_svd, words_to_term_ids
from forecourt.llm.queries import benchmark_contamination
from forecourt.llm.texts import Texts
from tests.llm.corpus import documents, make_edge_case_rows, random_text, terms
from tests.support import read_records, values

SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string, answer string")


@given(SEQUENCES, SEQUENCES)
def test_lcs_length_matches_dynamic_programming(first, second):
    dp = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, j in np.ndindex(len(first), len(second)):
        diagonal = dp[i, j] + (first[i] == second[j])
        dp[i + 1, j + 1] = max(diagonal, dp[i, j + 1], dp[i + 1, j])
    assert lcs_length(first, second) == dp[-1, -1]


def test_distributed_svd_matches_dense_svd(spark):
    texts = [random_text(n % 10, 16) for n in range(10) for _ in range(n + 1)]
    svd = compute_svd(documents(spark, enumerate(texts)), length=16, rank=6)
    words = Texts.of(pa.array(texts)).words()
    matrix = np.zeros((len(texts), len(svd.idf)))
    for row, term_ids in zip(
        matrix,
        split_into_passages(words_to_term_ids(words), words.offsets, 16, 16).terms,
    ):
        row[term_ids] = svd.idf[term_ids]
        row /= np.linalg.norm(row)
    _, singular_values, right_vectors = np.linalg.svd(matrix, full_matrices=False)
    np.testing.assert_allclose(svd.values, singular_values[:6], rtol=1e-3)
    np.testing.assert_allclose(
        np.abs(right_vectors[:6] @ svd.vectors), np.eye(6), atol=1e-2
    )


def test_sample_leaks_match_substring_search(spark, sample_dir):
    item_texts = [row["text"] for row in read_records(sample_dir, "benchmark")]
    expected = [
        (row["doc_id"], any(item in row["text"] for item in item_texts))
        for row in read_records(sample_dir, "documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        values(benchmark_contamination(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )


def brute_force_leaks(rows, benchmark):
    """Return ``(doc_id, item_id)`` pairs with a long enough LCS in a window 1.5x the item size."""
    item_terms = {item["item_id"]: terms(item["text"]) for item in benchmark}
    leaks = set()
    for doc_id, words in ((doc_id, terms(text)) for doc_id, text in rows):
        for item_id, item in item_terms.items():
            min_lcs = max(LeakRules().min_overlap * len(item), LeakRules().min_reworded)
            windows = (
                words[start : start + len(item) * 3 // 2] for start in range(len(words))
            )
            if lcs_length(item, words) >= min_lcs:
                if any(lcs_length(item, window) >= min_lcs for window in windows):
                    leaks.add((doc_id, item_id))
    return leaks


def test_query_cost_scales_with_sqrt_of_index_size():
    def count_comparisons(size):
        vectors = np.random.default_rng(size).standard_normal((size, 96), np.float32)
        index = CellIndex.of(vectors, LeakRules().listings)
        matches = {
            pair for batch in index.search(vectors[:50], 60) for pair in zip(*batch[:2])
        }
        assert matches == {(n, n) for n in range(50) if vectors[n] @ vectors[n] >= 60}
        return len(index.centres) + np.mean(list(map(len, index.members)))

    assert count_comparisons(20_000) < 5.5 * count_comparisons(800) < 2000


def test_paraphrase_recall_against_brute_force(spark, sample_dir):
    rng = random.Random(3)
    benchmark = read_records(sample_dir, "benchmark")
    clean_docs = [
        row["text"].split()
        for row in read_records(sample_dir, "documents")
        if not any(item["text"] in row["text"] for item in benchmark)
    ]
    rows, expected = [], set()
    for doc_id, words in enumerate(clean_docs):
        item, position = rng.choice(benchmark), rng.randrange(len(words) + 1)
        original, paraphrase = item["text"].split(), []
        for word in original * (doc_id % 2):
            paraphrase += rng.choices(
                [[word], ["other"], [], [word, "also"]], [75, 15, 5, 5]
            )[0]
        rows.append(
            (doc_id, " ".join(words[:position] + paraphrase + words[position:]))
        )
        if lcs_length(original, paraphrase) >= LeakRules().min_overlap * len(original):
            expected.add((doc_id, item["item_id"]))
    items_df = items(
        spark, [(item["item_id"], item["text"], None) for item in benchmark]
    )
    leaks = find_leaks(documents(spark, rows), items_df)
    actual = set(values(leaks, "doc_id", "item_id"))
    assert len(actual & expected) >= 0.95 * len(expected) > 300
    assert all(doc_id % 2 for doc_id, _ in actual)
    cosine_matches = set(values(leaks.filter("by_cosine"), "doc_id", "item_id"))
    ground_truth = brute_force_leaks(rows, benchmark)
    assert len(cosine_matches & ground_truth) >= 0.9 * len(ground_truth) > 300


def test_detects_all_heavily_paraphrased_items_with_answers(spark, sample_dir):
    # Synthetic paraphrases: keep a fraction of the words and replace the rest with filler.
    rng, rows, item_rows = random.Random(4), [], []
    for item_id, keep_ratio in enumerate([0.45, 0.5, 0.6] * 100):
        words = random_text(item_id, rng.randint(18, 24)).split()
        answer = [None, f"reply{item_id}"][item_id % 2]
        keep_indices = set() if answer else set(range(len(words) - 4, len(words)))
        sample_size = math.ceil(keep_ratio * len(words)) - len(keep_indices)
        keep_indices |= set(
            rng.sample(range(len(words) - len(keep_indices)), sample_size)
        )
        paraphrase = " ".join(
            word if n in keep_indices else f"filler{n}" for n, word in enumerate(words)
        )
        prefix = random_text(1000 + item_id, 30 + item_id % 8)
        suffix = random_text(2000 + item_id, 30)
        rows.append((-1 - item_id, f"{prefix} {paraphrase} {answer or ''} {suffix}"))
        item_rows.append((item_id, " ".join(words), answer))
    clean_rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    leaks = find_leaks(documents(spark, rows + clean_rows), items(spark, item_rows))
    actual = set(values(leaks, "doc_id", "item_id"))
    assert len(actual & {(-1 - item_id, item_id) for item_id in range(300)}) == 300
    assert all(doc_id < 0 for doc_id, _ in actual)


def test_handles_answers_multiple_item_blocks_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", 200)
    question = [f"quest{n}" for n in range(30)]
    half_question = " ".join(question[:16])
    short_item = "one two three four five six seven eight"
    rows = [
        (
            1,
            f"{random_text(11, 50)} “{', '.join(question).upper()}” {random_text(12, 50)}",
        ),
        (
            2,
            f"{random_text(13, 50)} {half_question} so it is Forty-two. {random_text(14, 50)}",
        ),
        (3, f"{random_text(15, 50)} {half_question} {random_text(16, 50)}"),
        *[(4, f"{random_text(17, 40)} {short_item} {random_text(18, 40)}")] * 2,
        (None, short_item),
    ]
    item_rows = [(7, " ".join(question), "forty two"), *[(8, short_item, None)] * 2]
    item_rows += [
        (9, None, None),
        (10, "", ""),
        (11, "Two words", None),
        (None, random_text(19, 20), None),
    ]
    with pytest.warns(UserWarning, match="cannot be checked"):
        leaks = find_leaks(
            documents(spark, rows + make_edge_case_rows()), items(spark, item_rows)
        )
    expected = [(1, 7, 1.0, False), (2, 7, 16 / 30, True), (4, 8, 1.0, True)]
    assert values(leaks, "doc_id", "item_id", "overlap", "answer_found") == expected


def test_long_verbatim_span_is_a_leak_regardless_of_item_length(spark):
    short_item, long_item = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in (("s", 59), ("l", 300))
    )
    spans = [
        short_item[:37],
        long_item[100:200],
        long_item[3:23],
        long_item[3:22],
        long_item[50:65] + ["x"] + long_item[65:80],
    ]
    rows = [
        (n, f"{random_text(n, 45)} {' '.join(span)} {random_text(9, 45)}")
        for n, span in enumerate(spans)
    ]
    rows += [
        (5, " ".join(long_item[:10])),
        (6, " ".join(long_item[10:20])),
        (7, " ".join(long_item[270:290])),
    ]
    items_df = items(
        spark, [(1, " ".join(short_item), None), (2, " ".join(long_item), None)]
    )
    actual = values(
        find_leaks(documents(spark, rows, 1), items_df), "doc_id", "item_id", "overlap"
    )
    assert actual == [
        (0, 1, 37 / 59),
        (1, 2, 100 / 300),
        (2, 2, 20 / 300),
        (7, 2, 20 / 300),
    ]


def test_short_and_unsegmented_items_are_checked_or_listed_in_warning(spark):
    # The questions are synthetic.
    question = "Which river runs through Old Marwick?"
    chinese_question = "哪一条河流经过古老的马威克城？"
    item_rows = [
        (1, question, "the Tarn"),
        (2, chinese_question, None),
        (3, "Marwick?", "a town"),
    ]
    item_rows.append((4, "Yes", ""))
    rows = [
        (
            1,
            f"{random_text(1, 40)} {question.upper()} Answer: the Tarn. {random_text(2, 40)}",
        ),
        (2, f"{random_text(3, 40)} {question} {random_text(4, 40)} the Tarn"),
        (3, "which river runs right through Old Marwick? The Tarn, yes."),
        (4, f"今天的问题是：{chinese_question}请在下面写出答案。"),
        (5, "有一条河流经过这座古老的马威克城吗"),
        (6, "马威克是一个古老的地方，那里没有河。"),
        (7, "Marwick: a town"),
    ]
    with pytest.warns(UserWarning, match=r"\[4\]"):
        leaks = find_leaks(documents(spark, rows), items(spark, item_rows))
    assert values(leaks, "doc_id", "item_id") == [(1, 1), (4, 2), (5, 2), (7, 3)]


def test_report_breaks_ties_by_highest_item_id(spark, tmp_path):
    items_df = items(
        spark, [(item_id, random_text(item_id, 30), None) for item_id in (5, 9, 7)]
    )
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    text = " ".join(values(items_df, "text"))
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = benchmark_contamination(spark, str(tmp_path))
    assert values(report, "doc_id", "n_items", "item_id") == [(1, 3, 9), (2, 0, None)]


def test_empty_tables(spark):
    assert find_leaks(documents(spark, []), items(spark, [])).count() == 0
    assert (
        find_leaks(documents(spark, [(1, "text"), (2, None)]), items(spark, [])).count()
        == 0
    )
