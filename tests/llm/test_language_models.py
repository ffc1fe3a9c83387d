"""Tests that unigram scores are exact and the context-mixing model is normalized and adaptive."""

import math
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from forecourt.llm import context_counts, context_mixing, text_parts, unigram
from forecourt.llm.context_mixing import BYTES_PER_UPDATE, fit_context_mixer
from forecourt.llm.queries import language_model_scores
from forecourt.llm.queries_sql import UNIGRAM_SCORES_SQL
from forecourt.llm.runtime import SMALL_BATCH_BYTES
from forecourt.llm.unigram import unigram_scores
from forecourt.sources.scratch import Scratch
from tests.llm.corpus import documents, make_edge_case_rows, random_text, normalize_rows
from tests.support import assert_same_rows, to_records, values

TRAINING_ROWS = [(n, random_text(n, 200)) for n in range(100, 200)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_mixer(
        documents(spark, TRAINING_ROWS + make_edge_case_rows()[:3]), row_bits=14
    )


def tokens(text):
    return [*text.encode().lower().split(), None]


def encode_text(text):
    return b"".join(word + b" " for word in tokens(text)[:-1]) + b"\xff"


def get_byte_contexts(data):
    """Yield the preceding eight bytes, the four contexts and the bit string of each byte."""
    padded = b"\xff" * 7 + b" " + data
    for position, byte in enumerate(data):
        history = padded[position : position + 8]
        word = history[max(history.rfind(b" "), 0) :].rjust(8, b"\0")
        yield history, [history[-2:], history[-4:], history[-6:], word], f"{byte:08b}"


def reference_log_probability(text, counts, model, part_bytes):
    """Return the log10 probability of a text, given ``counts`` keyed by (context, bit prefix)."""
    weights = model.start.astype(float)
    grad_squares = np.full(13, 100.0)
    grad = np.zeros(13)
    nats = 0
    for position, (history, contexts, bits) in enumerate(
        get_byte_contexts(encode_text(text))
    ):
        if position % part_bytes == 0:
            match_table = {}
        if position % BYTES_PER_UPDATE == 0:
            grad_squares += grad**2
            weights = weights + model.rate * grad / np.sqrt(grad_squares)
            grad = np.zeros(13)
        match_bits, match_table[history[1:]] = match_table.get(history[1:]), bits
        for n in range(8):
            inputs = []
            for context in contexts:
                prefix_count = counts[context, bits[:n]]
                bit_count = counts[context, bits[: n + 1]]
                log_odds = math.log(
                    (bit_count + 0.1) / (prefix_count - bit_count + 0.1)
                )
                inputs.append(np.clip(round(16 * log_odds), -127, 127) / 16)
            inputs.append(
                2 * (-1) ** (match_bits[n] != bits[n])
                if match_bits and match_bits[:n] == bits[:n]
                else 0
            )
            weight_set = slice(5, 10) if abs(inputs[3]) >= 2 else slice(0, 5)
            clipped_logits = np.clip(
                weights[weight_set] @ inputs, [-1.5, -4, -15], [1.5, 4, 15]
            )
            bit_prob = 1 / (1 + math.exp(-weights[10:] @ clipped_logits))
            grad[weight_set] += (1 - bit_prob) * np.array(inputs)
            grad[10:] += (1 - bit_prob) * clipped_logits
            nats -= math.log(bit_prob)
    return -nats / math.log(10)


def test_scores_match_bitwise_reference_with_small_parts_blocks_and_buffers(
    spark, monkeypatch
):
    monkeypatch.setattr(text_parts, "PART_BYTES", 2 * BYTES_PER_UPDATE)
    monkeypatch.setattr(context_mixing, "BLOCK_BYTES", 100)
    monkeypatch.setattr(context_counts, "_PAIRS_HELD", 500)
    monkeypatch.setattr(context_counts, "_MERGED_AT_ONCE", 50)
    monkeypatch.setattr(context_counts, "BUCKET_BYTES", 1000)
    training = TRAINING_ROWS[:20] + make_edge_case_rows()[:7]
    counts = defaultdict(int)
    for _, text in normalize_rows(training):
        for _, contexts, bits in get_byte_contexts(encode_text(text)):
            for key in ((context, bits[:n]) for context in contexts for n in range(9)):
                counts[key] += 1
    model = fit_context_mixer(documents(spark, training), row_bits=10)
    eval_rows = [(n, random_text(n, 2 * n)) for n in range(25)] + [
        (30, random_text(1, 40) * 9),
        *training[18:],
    ]
    expected = {
        id: reference_log_probability(text, counts, model, 512)
        for id, text in normalize_rows(eval_rows)
    }
    actual = values(model.score(documents(spark, eval_rows)), "doc_id", "score")
    assert len(actual) == len(expected) and dict(actual) == pytest.approx(
        expected, rel=1e-3
    )


def test_sample_scores(spark, sample_dir):
    actual = to_records(language_model_scores(spark, sample_dir))
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.sql(UNIGRAM_SCORES_SQL).to_arrow_table().to_pylist()
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert all(row["score"] < 0 for row in actual)
    assert np.mean([row["bits_per_byte"] for row in actual if row["held_out"]]) < 2.6


@pytest.mark.parametrize(
    "training", [TRAINING_ROWS + make_edge_case_rows()[:9], []], ids=["odd", "none"]
)
def test_unigram_scores_of_edge_case_rows_with_small_frequent_word_limit(
    spark, training
):
    counts = Counter(
        token for _, text in normalize_rows(training) for token in tokens(text)
    )
    total = counts.total() + len(counts) + 1
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens(text)),
            "n_known": sum(token in counts for token in tokens(text)),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 1) / total) for token in tokens(text)
            ),
        }
        for doc_id, text in dict(normalize_rows(make_edge_case_rows())).items()
    ]
    result_df = unigram_scores(
        documents(spark, make_edge_case_rows()), documents(spark, training), frequent=20
    )
    assert_same_rows(result_df, expected)


def test_unigram_scores_are_independent_of_block_bucket_and_broadcast_size(
    spark, monkeypatch
):
    input_dfs = documents(
        spark, TRAINING_ROWS[:30] + make_edge_case_rows()[:13]
    ), documents(spark, TRAINING_ROWS)
    expected = to_records(unigram_scores(*input_dfs))
    monkeypatch.setattr(unigram, "_BLOCK_BYTES", 2000)
    monkeypatch.setattr(unigram, "_WORDS_HELD", 100)
    monkeypatch.setattr(unigram, "BUCKET_BYTES", 8000)
    assert_same_rows(unigram_scores(*input_dfs, frequent=0), expected)


@pytest.mark.parametrize(
    "length", [0, 5, 2 * BYTES_PER_UPDATE, 2 * BYTES_PER_UPDATE + 9]
)
def test_next_byte_probabilities_sum_to_one(model, length):
    text = (random_text(1, 20) * 20).encode()[:length]
    bits = model.bits([text, *(text + bytes([byte]) for byte in range(256))])
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_mixer_adapts_online_to_repeated_input(model):
    random_bytes = np.random.default_rng(0).bytes(300)
    once, twice, nine_times, ten_times = model.bits(
        [random_bytes * n for n in (1, 2, 9, 10)]
    )
    assert ten_times - nine_times < twice - once < once


def test_scores_depend_only_on_text_not_partitioning(spark, model):
    rows = [
        (1, random_text(5, 200)),
        (2, random_text(5, 200)[::-1]),
        *make_edge_case_rows(),
    ]
    single_partition, multi_partition = (
        values(model.score(documents(spark, rows, n_partitions)), "doc_id", "score")
        for n_partitions in (1, 7)
    )
    assert [doc_id for doc_id, _ in single_partition] == [
        doc_id for doc_id, _ in normalize_rows(rows)
    ]
    scores = dict(single_partition)
    assert scores == pytest.approx(dict(multi_partition), rel=1e-6)
    assert (
        scores[2] < scores[1] < scores[10_000] == scores[10_001] == scores[10_002] < 0
    )
    assert scores[10_010] == pytest.approx(scores[10_012])


def test_scores_are_independent_of_broadcast_size(spark):
    docs = documents(
        spark, [(1, random_text(5, 200)), (2, "Ünseen 😀"), *TRAINING_ROWS[:3]]
    )
    models = (
        fit_context_mixer(documents(spark, TRAINING_ROWS), row_bits=bits)
        for bits in (8, 18)
    )
    partial_broadcast, full_broadcast = (
        dict(values(model.score(docs), "doc_id", "score")) for model in models
    )
    assert partial_broadcast == pytest.approx(full_broadcast, rel=1e-5)


def test_unseen_contexts_get_uniform_probabilities(model):
    unseen = bytes(range(128, 250))
    prefix_bits, total_bits = model.bits([unseen[:8], unseen])
    assert total_bits - prefix_bits == pytest.approx(8 * len(unseen[8:]), abs=1e-2)


def test_fitted_initial_weights_improve_short_unseen_texts(spark, model):
    baseline_model = model._replace(start=fit_context_mixer(documents(spark, [])).start)
    short_texts = [random_text(n, 30).encode()[:BYTES_PER_UPDATE] for n in range(40)]
    assert model.bits(short_texts).sum() < 0.97 * baseline_model.bits(short_texts).sum()


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = fit_context_mixer(documents(spark, []), row_bits=8)
    assert empty_model.score(documents(spark, [])).count() == 0
    assert unigram_scores(documents(spark, []), documents(spark, [])).count() == 0
    assert empty_model.bits([b"abc"]) == pytest.approx([24], abs=1e-2)


def test_initial_weights_are_fitted_on_all_texts_regardless_of_warm_start(spark, model):
    training_df = documents(spark, TRAINING_ROWS + make_edge_case_rows()[:3])
    cold_start_model = fit_context_mixer(training_df, row_bits=14, max_rows=0)
    short_texts = [random_text(n, 30).encode()[:BYTES_PER_UPDATE] for n in range(40)]
    assert cold_start_model.bits(short_texts).sum() == pytest.approx(
        model.bits(short_texts).sum(), rel=5e-3
    )


def test_tasks_using_broadcast_predictions_get_small_arrow_batches(spark, monkeypatch):
    original_table, batch_sizes = Scratch.table, []

    def spy(scratch, df):
        if {"packed", "cell", "nats"} & set(df.columns):
            batch_sizes.append(
                spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
            )
        return original_table(scratch, df)

    monkeypatch.setattr(Scratch, "table", spy)
    docs = documents(spark, TRAINING_ROWS[:3])
    assert fit_context_mixer(docs, row_bits=8).score(docs).count() == 3
    assert len(batch_sizes) >= 3 and set(batch_sizes) == {SMALL_BATCH_BYTES}
