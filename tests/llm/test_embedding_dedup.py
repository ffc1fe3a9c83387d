"""Tests that embedding clusters match a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from forecourt.llm.embedding_dedup import cluster_embeddings, choose_lsh_parameters
from forecourt.llm.queries import embedding_near_duplicates
from tests.llm.corpus import find_connected_components
from tests.support import read_records, values

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<double>, node string, copies string, bucket string"
    return spark.createDataFrame([(*row, "a", "b", "c") for row in rows], schema)


def brute_force_dedup(matrix):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_similar = normalized @ normalized.T >= 0.95
    components = find_connected_components(
        range(len(matrix)), lambda a, b: is_similar[a, b]
    )
    return [
        (n, is_similar[n].sum() - 1, components[n], components[n] == n)
        for n in range(len(matrix))
    ]


def test_sample_vectors_match_brute_force(spark, sample_dir):
    matrix = np.array(
        [row["embedding"] for row in read_records(sample_dir, "embeddings")]
    )
    assert values(
        embedding_near_duplicates(spark, sample_dir), *COLUMNS
    ) == brute_force_dedup(matrix)


def test_dense_cluster_duplicates_and_chain_match_brute_force(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=32) + 0.1 * rng.normal(size=(200, 32))
    chain = np.zeros((12, 32))
    chain[:, 0], chain[:, 1] = np.cos(0.2 * np.arange(12)), np.sin(0.2 * np.arange(12))
    parts = [
        rng.normal(size=(300, 32)),
        cluster,
        np.tile(cluster[:2], (40, 1)),
        chain,
        3 * chain,
    ]
    matrix = rng.permutation(np.concatenate(parts))
    result_df = cluster_embeddings(
        make_embeddings_df(spark, enumerate(matrix.tolist())), tile_rows=30
    )
    assert values(result_df, *COLUMNS) == brute_force_dedup(matrix)


def test_large_near_duplicate_cluster_is_linked_without_pairwise_comparison(spark):
    size = 20_000
    embedding_expr = (
        "transform(sequence(1, 16), n -> n + (hash(id, n) % 1000) / 10000) AS embedding"
    )
    result_df = cluster_embeddings(
        spark.range(size).selectExpr("id AS vec_id", embedding_expr)
    )
    assert set(values(result_df, "n_links", "component_id")) == {(size - 1, 0)}


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng, rows = np.random.default_rng(2), []
    for cosine in [0.9501] * 500 + [0.9499] * 500:
        a, b = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        rows += [a.tolist(), (cosine * a + math.sqrt(1 - cosine**2) * b).tolist()]
    link_counts = dict(
        values(
            cluster_embeddings(make_embeddings_df(spark, enumerate(rows))), *COLUMNS[:2]
        )
    )
    assert sum(link_counts[n] for n in range(1000)) >= 980
    assert not any(link_counts[n] for n in range(1000, 2000))


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    rows += [(23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0]), (25, [5.0]), (25, [5.0])]
    expected = [(n, 0, n, True) for n in range(12)]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    expected += [
        (23, 0, 23, True),
        (24, 0, 24, True),
        (25, 1, 25, True),
        (25, 1, 25, True),
    ]
    assert (
        values(cluster_embeddings(make_embeddings_df(spark, rows)), *COLUMNS)
        == expected
    )


def test_empty_input(spark):
    assert cluster_embeddings(make_embeddings_df(spark, [])).count() == 0


@pytest.mark.parametrize("vectors", [0, 10**4, 10**10])
def test_lsh_parameters_meet_target_recall_at_any_size(vectors):
    num_bits, num_tables = choose_lsh_parameters(vectors, 0.95, 0.99)
    assert 2**num_bits > vectors
    assert 1 - (1 - (1 - math.acos(0.95) / math.pi) ** num_bits) ** num_tables >= 0.99
