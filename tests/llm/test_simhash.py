"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from forecourt.llm.queries import simhash_near_duplicates
from forecourt.llm.simhash import cluster_by_simhash
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    find_connected_components,
    normalize_rows,
)
from tests.support import read_records, values


def reference_simhash(text, shingle_size=3):
    words = text.encode().lower().split()
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_dedup(rows, shingle_size=3, max_distance=3):
    simhashes = {
        doc_id: reference_simhash(text, shingle_size)
        for doc_id, text in normalize_rows(rows)
    }
    components = find_connected_components(
        simhashes,
        lambda a, b: (simhashes[a] ^ simhashes[b]).bit_count() <= max_distance,
    )
    return [
        (doc_id, simhashes[doc_id], components[doc_id])
        for doc_id, _ in normalize_rows(rows)
    ]


def collect_unsigned_fingerprints(result):
    rows = values(result, "doc_id", "fingerprint", "component_id", "kept")
    assert all(
        is_kept == (doc_id == component) for doc_id, _, component, is_kept in rows
    )
    return [
        (doc_id, simhash % 2**64, component) for doc_id, simhash, component, _ in rows
    ]


def make_near_duplicates(count):
    rng, rows = random.Random(5), []
    for doc_id in range(count):
        words = random_text(doc_id % 2, 300).split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(300)] = f"edit{rng.random()}"
        rows.append((doc_id, " ".join(words)))
    return rows


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{simhash:016x}", component)
        for doc_id, simhash, component in brute_force_dedup(rows)
    ]
    result_df = simhash_near_duplicates(spark, sample_dir)
    assert values(result_df, "doc_id", "fingerprint", "component_id") == expected


def test_edge_case_rows_match_brute_force(spark):
    actual = collect_unsigned_fingerprints(
        cluster_by_simhash(documents(spark, make_edge_case_rows()))
    )
    assert actual == brute_force_dedup(make_edge_case_rows())
    assert actual[:3] == [(10_000, 0, 10_000), (10_001, 0, 10_000), (10_002, 0, 10_000)]


@pytest.mark.parametrize("size, distance, shared_blocks", [(3, 3, 3), (2, 2, 1)])
def test_splitting_oversized_buckets_preserves_clusters(
    spark, size, distance, shared_blocks
):
    rows = make_near_duplicates(500)
    result_df = cluster_by_simhash(
        documents(spark, rows), size, distance, shared_blocks, max_bucket=40
    )
    expected = brute_force_dedup(rows, size, distance)
    assert collect_unsigned_fingerprints(result_df) == expected
    assert len({component for *_, component in expected}) < len(
        {simhash for _, simhash, _ in expected}
    )


def test_empty_input(spark):
    assert cluster_by_simhash(documents(spark, [])).count() == 0
