"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import expr

from forecourt.cli import discover_jobs
from forecourt.operators.skew import join_back


def get_explain_output(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "listings_with_group_counts",
        "price_mileage_points",
        "snapshot_change_feed",
        "daily_closing_stock",
        "approx_frequent_models",
        "price_outliers",
        "comparable_sales",
        "best_value_frontier",
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, odd_dir, name):
    plan = get_explain_output(discover_jobs()[name](spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir):
    plan = get_explain_output(discover_jobs()["branch_stock"](spark, odd_dir))
    assert "ReadSchema: struct<id:bigint,area:string>" in plan
    assert re.search(r"PushedFilters: .*EqualTo\(is_sold", plan)


@pytest.mark.parametrize(
    "name, table",
    [
        ("snapshot_change_feed", "listings"),
        ("listing_spells", "listings"),
        ("offer_changes", "listings"),
        ("top_models_per_brand", "vehicles"),
    ],
)
def test_large_table_is_scanned_only_once(spark, odd_dir, name, table):
    result = discover_jobs()[name](spark, odd_dir)
    result.collect()
    plan = get_explain_output(result)
    scan_ids = re.findall(
        r"Scan parquet +\((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    paths = [
        re.search(rf"(?s)\n\({scan_id}\) Scan.*?Location: ([^\n]*)", plan)[1]
        for scan_id in scan_ids
    ]
    assert sum(f"{table}.parquet" in path for path in paths) == 1


def test_page_status_parses_pages_once_and_does_not_shuffle_page_content(
    spark, sample_dir
):
    plan = get_explain_output(discover_jobs()["page_status"](spark, sample_dir))
    assert len(re.findall(r"\(\d+\) MapInArrow", plan)) == 1
    assert not re.search(r"first\((cards|photos|pairs)#", plan)


def test_sample_limit_is_applied_before_shuffle(spark, odd_dir):
    assert "row_number(), 50, Partial" in get_explain_output(
        discover_jobs()["scatter_sample"](spark, odd_dir)
    )


def test_skewed_partition_is_split_when_aggregate_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000).withColumn(
        "key", expr("IF(id % 3 > 0, 0, id % 100)")
    )
    joined_df = join_back(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_explain_output(joined_df)
