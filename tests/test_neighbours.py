"""Tests for relisting chains and comparable sales in dense groups, where pair pruning matters."""

import random
from datetime import timedelta

import pytest

from forecourt.operators.chains import build_spanning_edges
from forecourt.operators.components import connected_components
from forecourt.plans import market
from forecourt.plans.market_sql import COMPARABLE_SALES_SQL, SAME_CAR_CHAINS_SQL
from forecourt.sources.scratch import Scratch
from tests.support import (
    assert_same_rows,
    make_car,
    days_ago,
    run_sql,
    values,
    write_state,
)


def make_similar_cars(seed, count, km_step):
    rng, cars = random.Random(seed), []
    for id in rng.sample(range(10 * count), count):
        listed_at = days_ago(rng.randrange(150))
        sold_at = (
            listed_at + timedelta(days=rng.randrange(30))
            if rng.random() < 0.7
            else None
        )
        cars.append(
            make_car(
                id, sold_at, crawled_at=listed_at, km=rng.randrange(0, 40_000, km_step)
            )
        )
    return cars + [car | {"id": -1 - car["id"]} for car in cars[:40]]


@pytest.mark.parametrize("km_step", [1, 250, 10_000])
def test_dense_group_matches_brute_force(spark, tmp_path, km_step):
    data_dir = write_state(tmp_path, make_similar_cars(km_step, 600, km_step))
    assert_same_rows(
        market.same_car_chains(spark, data_dir), run_sql(data_dir, SAME_CAR_CHAINS_SQL)
    )
    assert_same_rows(
        market.comparable_sales(spark, data_dir),
        run_sql(data_dir, COMPARABLE_SALES_SQL),
    )


def test_edge_count_is_linear_in_number_of_cars(spark):
    profiles = spark.range(500).selectExpr(
        "id AS node",
        "'a' AS name",
        "'2020-01' AS model_year",
        "'b' AS fuel",
        "id AS km",
        "DATE '2025-01-01' AS crawled_at",
        "DATE '2025-01-01' AS left_on",
    )
    assert build_spanning_edges(profiles, 14, 500).count() <= 2 * 500


def test_finds_connected_components_spanning_multiple_partitions(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-5000, 5000), 3000)
    path = nodes[:2000]
    star = nodes[2000:2900]
    ring = nodes[2900:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], n) for n in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    rng.shuffle(edges)
    with Scratch(spark) as scratch:
        edges_df = spark.createDataFrame(edges, "a bigint, b bigint").repartition(8)
        labels = values(
            connected_components(edges_df, scratch, edges_per_task=300),
            "node",
            "component",
        )
    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, (path, star, ring))
    )
