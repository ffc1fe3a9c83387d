"""Tests that mined triples match brute-force inner product search despite zone map pruning."""

import itertools
import math
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm import vector_blocks, window_search
from forecourt.llm.hard_negatives import mine_hard_negatives
from forecourt.llm.hilbert import hilbert_keys
from forecourt.llm.queries import hard_negative_triples
from forecourt.llm.queries_sql import HARD_NEGATIVE_TRIPLES_SQL
from forecourt.llm.runtime import Workspace
from forecourt.llm.vector_blocks import Zones, store_blocks
from forecourt.llm.window_search import Shard, top_k_in_windows
from tests.llm.corpus import run_corpus_sql
from tests.support import assert_same_rows, values

COLUMNS = (
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
)


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    conflicting_columns = (
        "vector",
        "score",
        "shard",
        "curve",
        "is_anchor",
        "anchor_id",
        "low",
        "a.b",
    )
    return df.withColumns(dict.fromkeys(conflicting_columns, lit("clash"))).repartition(
        3
    )


def mine_triples(spark, rows, **options):
    triples = mine_hard_negatives(
        make_embeddings_df(spark, rows), col("vec_id") % 10 == 0, **options
    )
    return values(triples, *COLUMNS)


def brute_force_triples(rows):
    valid = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triples = []
    for anchor in (vec_id for vec_id in valid if vec_id % 10 == 0):
        anchor_label, vector = valid[anchor]
        scores = {
            id: sum(a * b for a, b in zip(vector, other))
            for id, (_, other) in valid.items()
        }
        ranked = sorted(valid.keys() - {anchor}, key=lambda id: (-scores[id], id))
        for positive in [id for id in ranked if valid[id][0] == anchor_label][:5]:
            positive_score = scores[positive]
            in_window = [
                id
                for id in ranked
                if 30 * positive_score <= 100 * scores[id] <= 90 * positive_score
            ]
            negatives = enumerate(
                [id for id in in_window if valid[id][0] != anchor_label][:10], 1
            )
            triples += [
                (anchor, positive, rank, id, positive_score, scores[id])
                for rank, id in negatives
            ]
    return sorted(triples)


def make_clustered_vectors(count, dimensions, stddev):
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(12, dimensions))
    vectors = centroids[rng.integers(12, size=count)] + rng.normal(
        0, stddev, (count, dimensions)
    )
    return [
        (n - 50, int(rng.integers(4)), vector.tolist())
        for n, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize("dimensions, bits", [(1, 8), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_zone_score_ranges_match_bounding_box_corners():
    rng = np.random.default_rng(0)
    lows, highs = np.sort(rng.integers(-9, 9, (2, 5, 4)), axis=0)
    vectors = rng.integers(-9, 9, (7, 4))
    corners = np.array(
        [list(itertools.product(*zip(*box))) for box in zip(lows, highs)]
    )
    min_scores, max_scores = Zones(lows, highs).score_ranges(vectors)
    assert (min_scores == (corners @ vectors.T).min(axis=1)).all()
    assert (max_scores == (corners @ vectors.T).max(axis=1)).all()


def test_sample_triples_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, HARD_NEGATIVE_TRIPLES_SQL)
    assert expected
    assert_same_rows(hard_negative_triples(spark, sample_dir), expected)


def test_matches_brute_force_with_many_rounds_tasks_duplicates_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(window_search, "ROUND_GROWTH", 3)
    monkeypatch.setattr(window_search, "WINDOWS_PER_TASK", 300)
    rows = make_clustered_vectors(600, 5, 0.3)
    rows += [(1000 + n, n % 4, rows[0][2]) for n in range(300)] + rows[:20]
    edge_cases = [
        None,
        [],
        [0.0] * 5,
        [1.0],
        [None] * 5,
        [math.nan] * 5,
        [-math.inf] * 5,
        [1.0] * 6,
    ]
    rows += [(2000 + 10 * n, 1, vector) for n, vector in enumerate(edge_cases)]
    rows += [(3000, None, rows[1][2]), (None, 1, rows[1][2]), (3010, 77, rows[1][2])]
    rows += [(3020, 88, [1.0] * 5), (3021, 88, [-1.0] * 5)]
    expected = brute_force_triples(rows)
    assert len(expected) > 4000
    assert mine_triples(spark, rows, block_rows=8) == expected


@pytest.mark.parametrize("size", [300, 150_000])
def test_large_scores_are_not_rounded(spark, size):
    rows = [
        (id, label, [size * x for x in vector])
        for id, label, vector in make_clustered_vectors(90, 3, 0.3)
    ]
    assert mine_triples(spark, rows) == brute_force_triples(rows) != []


def test_prunes_shards_and_blocks_outside_score_window(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "SHARD_BYTES", 5000)
    grid = spark.range(64 * 64).selectExpr(
        "id AS vec_id", "id AS label", "array(id div 64, id % 64) AS vector"
    )
    with Workspace(spark) as scratch:
        index = store_blocks(grid, scratch, block_rows=16)
        windows = index.rows.filter("vec_id = 65").selectExpr(
            "vec_id AS anchor_id",
            "0L AS window_id",
            "label",
            "vector",
            "5L AS low",
            "9L AS high",
        )
        shard = Shard(index.blocks.toArrow(), index.space)
        [batch] = windows.toArrow().combine_chunks().to_batches()
        in_memory_result = pa.Table.from_batches([shard.search(batch, 3, False)])
        assert shard.reads < 0.05 * index.blocks.count()

        prunable_shards = values(index.zones.filter("lows[0] + lows[1] > 9"), "shard")
        assert len(prunable_shards) > index.shards / 2
        for file in (Path(urlparse(uri).path) for uri in index.blocks.inputFiles()):
            if int(file.parent.name.removeprefix("shard=")) in prunable_shards:
                file.write_text("Corrupted for this test, so that reading it fails.")
        result_df = top_k_in_windows(index, windows, 3, False, scratch)
        expected = [(9, 9), (72, 9), (135, 9)]
        assert values(result_df, "vec_id", "score") == expected
        assert values(in_memory_result.to_pylist(), "vec_id", "score") == expected


def test_empty_input_and_invalid_arguments(spark):
    assert mine_triples(spark, []) == mine_triples(spark, [(0, 1, [])]) == []
    with pytest.raises(ValueError, match="64 bits"):
        mine_triples(spark, [(0, 1, [1e30])])
    with pytest.raises(ValueError, match="percentages"):
        mine_triples(spark, [], min_percent=95)
