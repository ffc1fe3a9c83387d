"""Tests that sequence packing preserves every document's token ids and needs little padding."""

import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.packing import pack_documents, build_packed_sequences, plan_packing
from forecourt.llm.queries import sequence_packing
from forecourt.llm.texts import Texts
from forecourt.llm.tokenizing import DEFAULT_TOKENIZER, CachingEncoder
from tests.llm.corpus import documents, make_edge_case_rows, normalize_rows
from tests.support import read_records, to_records, values

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def expected_pieces(tokenizer, rows, capacity):
    pieces, rows = [], normalize_rows(rows)
    encodings = tokenizer.encode_batch(
        [text for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append((doc_id, piece, start, end - start, crc32(ids[start:end])))
    return sorted(pieces)


def sequence_sizes(placements):
    """Return sequence sizes from (sequence, offset, length) tuples, asserting they are contiguous."""
    sizes = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sizes[sequence]
        sizes[sequence] += length
    return list(sizes.values())


def reference_sequence_sizes(lengths, capacity):
    """Return sequence sizes from pairing large pieces, then best-fit packing the rest one by one."""
    large_lengths = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    sizes = []
    while large_lengths:
        sizes.append(large_lengths.pop(0))
        if candidates := [n for n in large_lengths if sizes[-1] + n <= capacity]:
            sizes[-1] += large_lengths.pop(large_lengths.index(candidates[0]))
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidates := [size for size in sizes if size + length <= capacity]:
            sizes[sizes.index(max(candidates))] += length
        else:
            sizes.append(length)
    return sizes


def test_sample_documents_are_packed_tightly(spark, sample_dir, tokenizer):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    packed_rows = to_records(sequence_packing(spark, sample_dir))
    assert values(packed_rows, *PIECE_COLUMNS) == expected_pieces(tokenizer, rows, 2048)
    sizes = sequence_sizes(values(packed_rows, "sequence_id", "offset", "length"))
    assert max(sizes) <= 2048
    assert len(sizes) <= 1.01 * sum(sizes) / 2048


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer):
    packed_df = pack_documents(documents(spark, make_edge_case_rows()), capacity=64)
    expected = expected_pieces(tokenizer, make_edge_case_rows(), 64)
    assert values(packed_df, *PIECE_COLUMNS) == expected
    assert (
        max(sequence_sizes(values(packed_df, "sequence_id", "offset", "length"))) == 64
    )
    unpacked = [
        (doc_id, crc32(ids))
        for row in to_records(build_packed_sequences(packed_df))
        for doc_id, ids in zip(
            row["doc_ids"],
            np.split(np.array(row["ids"], "<u4"), np.cumsum(row["lengths"])),
        )
    ]
    assert sorted(unpacked) == sorted((piece[0], piece[4]) for piece in expected)


def test_other_tokenizer_types_fall_back_to_whole_text_encoding(spark):
    path = tokenizer_path("word_bpe_49k.json")
    rows = [(1, "Don't  STOP, now.\n"), (2, None)]
    packed_df = pack_documents(documents(spark, rows), 4, path)
    assert values(packed_df, *PIECE_COLUMNS) == expected_pieces(
        Tokenizer.from_file(path), rows, 4
    )


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).count() == 0


FRAGMENTS = [*"ab1é.,!' \n\t\x1c\x85\xa0 　한", "  ", "'s", "'ll", "<|endoftext|>"]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=5)
)
def test_caching_encoder_matches_tokenizer(tokenizer, texts):
    ids, offsets = CachingEncoder(tokenizer).encode(
        Texts.of(pa.array(texts, pa.string()))
    )
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    placements = [
        (sequence + n // per_sequence, offset + n % per_sequence * length, length)
        for length, count, sequence, per_sequence, offset in plan_packing(
            Counter(lengths), 30
        )
        for n in range(count)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert sorted(sequence_sizes(placements)) == sorted(
        reference_sequence_sizes(lengths, 30)
    )


def test_plan_size_is_bounded_for_large_piece_counts():
    histogram = {length: 10**12 // length + length for length in range(1, 2049)}
    assert len(plan_packing(histogram, 2048)) < 10 * 2048
