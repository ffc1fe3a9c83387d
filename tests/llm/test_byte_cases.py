"""Tests that the language model trains on every byte but processes duplicate cases only once."""

from collections import Counter

import numpy as np
import pytest

from forecourt.llm import byte_cases, context_mixing
from forecourt.llm.arrays import splitmix64
from forecourt.llm.bit_predictors import WORD_CONTEXT_INDEX, Stream
from forecourt.llm.byte_cases import Cases, build_case_rows
from forecourt.llm.context_mixing import fit_context_mixer
from forecourt.llm.frequent_pairs import ENTRY_DTYPE, FrequentPairs
from forecourt.llm.texts import select_id_and_text
from tests.llm.corpus import documents, make_edge_case_rows, random_text, normalize_rows
from tests.llm.test_language_models import encode_text, get_byte_contexts


def test_cases_count_every_byte_when_hash_tables_overflow(spark, monkeypatch):
    monkeypatch.setattr(byte_cases, "_TASK_SLOTS", 1 << 16)
    monkeypatch.setattr(byte_cases, "_BUCKET_SLOTS", 1 << 16)
    monkeypatch.setattr(byte_cases, "_PART_CASES", 1000)
    # Synthetic noise, so that nearly every byte is a distinct case.
    noise = np.random.default_rng(0).bytes(60_000).hex()
    rows = [
        (1, noise),
        (2, noise),
        (3, random_text(3, 500)),
        *make_edge_case_rows()[:7],
    ]
    expected, actual = Counter(), Counter()
    for _, text in normalize_rows(rows):
        for _, (*_, longest_context, word_context), bits in get_byte_contexts(
            encode_text(text)
        ):
            expected[word_context[:2] + longest_context, int(bits, 2)] += 1
    for row in build_case_rows(select_id_and_text(documents(spark, rows)), 1).collect():
        cases = Cases.from_row(row)
        for history, symbol, count in zip(
            cases.history, cases.stream().symbols, cases.counts
        ):
            actual[history.tobytes(), int(symbol)] += count
    assert actual == expected


def test_per_case_sums_match_per_bit_sums(spark, monkeypatch):
    sums = []

    def capture_initial_sums(compute_sums, state):
        sums.append(context_mixing._apply_ridge_penalty(compute_sums(state), state))
        return state

    monkeypatch.setattr(context_mixing, "_descend", capture_initial_sums)
    monkeypatch.setattr(context_mixing, "_BEND_STRIDE", 1)
    rows = [(n, random_text(n % 7, 60) * (1 + n % 3)) for n in range(30)] + [
        (30, "Ü 😀"),
        (31, None),
    ]
    fit_context_mixer(documents(spark, rows), row_bits=8)
    for per_bit, per_case in zip(*sums, strict=True):
        assert per_case == pytest.approx(per_bit, rel=1e-4, abs=1e-2)


def test_duplicate_documents_add_no_training_work(spark, monkeypatch):
    original_derivatives = context_mixing._derivatives
    bit_count = spark.sparkContext.accumulator(0)

    def spy_derivatives(predictions, *args):
        bit_count.add(predictions.shape[1])
        return original_derivatives(predictions, *args)

    monkeypatch.setattr(context_mixing, "_derivatives", spy_derivatives)
    monkeypatch.setattr(context_mixing, "_MAX_PASSES", 1)
    text = random_text(1, 100)
    fit_context_mixer(
        documents(spark, [(n, text) for n in range(50)]), row_bits=8, max_rows=0
    )
    assert 0 < bit_count.value <= 8 * len(encode_text(text))


def test_frequent_pair_collisions_rarely_need_fallback_lookup():
    stream = Stream.of([np.random.default_rng(0).bytes(1000).hex().encode()])
    pairs = np.unique(stream.pairs(WORD_CONTEXT_INDEX))
    entries = np.empty(len(pairs), ENTRY_DTYPE)
    entries["pair"], entries["prediction"], entries["level"] = (
        pairs,
        pairs,
        splitmix64(pairs) % 9,
    )
    frequent_pairs = FrequentPairs.of(np.array_split(entries, 3), 4 * len(entries))
    predictions = np.empty((WORD_CONTEXT_INDEX + 1, len(stream.symbols)), np.int64)
    frequent_pairs.predict(stream, lambda missing_pairs: missing_pairs, predictions)
    assert (predictions[WORD_CONTEXT_INDEX] == stream.pairs(WORD_CONTEXT_INDEX)).all()
    assert np.isin(pairs, frequent_pairs.lacking(stream)).mean() < 0.08
