"""Tests that sketches and samples stay within their error bounds of the exact results."""

import math

import pandas as pd
import pytest

from forecourt.plans import history, market
from forecourt.plans.common_sql import BRAND, CARS, MODEL
from tests.support import assert_same_rows, to_records, run_sql, values


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rolling_counts_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """
        SELECT area, crawled_at, count(*) AS sightings, count(DISTINCT id) AS cars_day,
            (SELECT count(DISTINCT id) FROM listings w
             WHERE w.area = d.area AND d.crawled_at - w.crawled_at BETWEEN 0 AND 6) AS cars_7d
        FROM listings d
        WHERE id IS NOT NULL AND area IS NOT NULL AND crawled_at IS NOT NULL
        GROUP BY area, crawled_at
        """,
    )
    approx_df = history.approx_rolling_vehicle_counts(spark, data_dir)
    columns = approx_df.columns
    for actual, expected in zip(
        values(approx_df, *columns), values(exact_rows, *columns), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_price_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = run_sql(
        data_dir,
        f"""
        SELECT {BRAND} AS brand, crawled_at, list(price) AS prices FROM listings
        WHERE brand IS NOT NULL AND price IS NOT NULL AND crawled_at IS NOT NULL
        GROUP BY ALL
        """,
    )
    prices_by_group = {
        (group["brand"], group["crawled_at"]): group["prices"] for group in groups
    }
    for row in to_records(history.approx_price_quantiles(spark, data_dir)):
        prices = prices_by_group.pop((row["brand"], row["crawled_at"]))
        assert row["n"] == len(prices)
        for quantile, estimate in (
            (0.1, row["p10"]),
            (0.5, row["p50"]),
            (0.9, row["p90"]),
        ):
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices)
                <= (quantile + 0.01) * len(prices) + 1
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (quantile - 0.01) * len(prices) - 1
            )
    assert not prices_by_group


def test_frequent_models_match_exact_counts(spark, data_dir):
    exact_sql = f"""
        SELECT {BRAND} AS brand, {MODEL} AS model, count(*) AS sightings,
            (sum(count(*)) OVER ())::BIGINT AS total
        FROM listings WHERE brand IS NOT NULL GROUP BY brand, model QUALIFY 100 * sightings >= total
    """
    assert_same_rows(
        history.approx_frequent_models(spark, data_dir), run_sql(data_dir, exact_sql)
    )


CHARTED_CARS_SQL = f"""
    WITH {CARS}
    SELECT id, brand, model, is_sold, price, km,
        count(*) OVER (PARTITION BY brand, model, is_sold) AS group_size
    FROM cars WHERE brand IS NOT NULL
"""


def test_stratified_sample_is_deterministic_subset_of_requested_size(spark, data_dir):
    cars_by_id = {row["id"]: row for row in run_sql(data_dir, CHARTED_CARS_SQL)}
    sampled_rows = to_records(market.scatter_sample(spark, data_dir, size=5))
    assert all(row == cars_by_id[row["id"]] for row in sampled_rows)
    assert len({row["id"] for row in sampled_rows}) == len(sampled_rows)
    group_columns = ["brand", "model", "is_sold", "group_size"]
    group_keys = sorted(set(values(list(cars_by_id.values()), *group_columns)))
    assert values(sampled_rows, *group_columns) == [
        key for key in group_keys for _ in range(min(5, key[-1]))
    ]
    assert_same_rows(market.scatter_sample(spark, data_dir, size=5), sampled_rows)


def test_stratified_sample_is_unbiased_within_groups(spark, sample_dir):
    large_groups_pdf = pd.DataFrame(run_sql(sample_dir, CHARTED_CARS_SQL)).query(
        "group_size > 50"
    )
    is_sampled = large_groups_pdf["id"].isin(
        values(market.scatter_sample(spark, sample_dir), "id")
    )
    for column in ("id", "price", "km"):
        ranks = large_groups_pdf.groupby(["brand", "model", "is_sold"])[column].rank()
        percentile_ranks = (ranks - 0.5) / large_groups_pdf.group_size
        assert percentile_ranks[is_sampled].mean() == pytest.approx(
            0.5, abs=1.5 / math.sqrt(is_sampled.sum())
        )
