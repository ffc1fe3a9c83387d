"""Tests for the scheduled pipelines: dashboard refresh, run retraction and stock review."""

from datetime import date

import pytest

from forecourt.operators.view import join_state_tables
from forecourt.plans import cycles, loading
from forecourt.plans.dashboard_sql import BRAND_PAGES_SQL
from forecourt.plans.loading_sql import LOAD_SNAPSHOTS_SQL
from forecourt.plans.quality_sql import RUN_VOLUME_ANOMALIES_SQL
from forecourt.schemas import State
from forecourt.sources.changes import ChangeLog
from forecourt.sources.state import StateStore
from forecourt.sources.versioned import VersionedTables
from tests.page_samples import card, make_page, page_html, photo_html
from tests.support import (
    add_file,
    assert_same_rows,
    make_car,
    days_ago,
    make_listing,
    make_manifest,
    read_records,
    to_records,
    run_sql,
    values,
    write_state,
    write_tables,
)


def test_refresh_rejects_mispaired_ids_and_publishes_loaded_state(spark, tmp_path):
    valid_html = page_html(photo_html(1) + card(name="가람 한별 2.0 고급"))
    mispaired_html = page_html(card() + photo_html(2) + card())
    run_date = date(2025, 4, 11)
    data_dir = write_state(
        tmp_path / "in",
        [make_car(9)],
        result_pages=[make_page(valid_html, 1), make_page(mispaired_html, 2)],
        crawl_runs=[make_manifest(1, run_date, 6), make_manifest(2, run_date, 12)],
    )
    for _ in range(2):
        metrics_df = cycles.refresh_dashboard(
            spark,
            data_dir,
            run_date,
            f"{tmp_path}/state",
            output_dir=f"{tmp_path}/site",
        )
    metrics = {
        row[:3]: row[3] for row in values(metrics_df, "page", "item", "figure", "value")
    }
    assert metrics["car", "https://lot.example/car/1", "price"] == 2150
    assert metrics["main", "", "available"] == metrics["main", "", "sold_today"] == 1
    assert metrics["brand", "가람", "mean_unsold_km"] == 45_210
    assert metrics["model", "한별 2.0 고급", "mean_sold_price"] == 1000
    assert len(metrics) == 7 + 4 + 4 + 1

    audit_df = ChangeLog(spark, f"{tmp_path}/site/reports/runs", ["run_seq"]).read()
    assert values(audit_df, "run_seq", "verdict") == [(1, "accepted"), (2, "mispaired")]
    assert values(
        spark.read.parquet(f"{tmp_path}/site/reports/mispaired_cards"), "pos"
    ) == [1, 2]
    state = StateStore(spark, f"{tmp_path}/state").current()._asdict()
    loaded_dir = write_tables(
        tmp_path / "loaded", **{name: to_records(state[name]) for name in state}
    )
    brands_df = VersionedTables(spark, f"{tmp_path}/site/brand").read("figures")
    assert_same_rows(brands_df, run_sql(loaded_dir, BRAND_PAGES_SQL))


def test_retraction_matches_load_without_suspect_runs(spark, sample_dir, tmp_path):
    run_volumes = run_sql(sample_dir, RUN_VOLUME_ANOMALIES_SQL)
    suspect_run_seqs = {run["run_seq"] for run in run_volumes if run["suspect"]}
    runs = read_records(sample_dir, "crawl_runs")
    filtered_dir = write_tables(
        tmp_path / "in",
        crawl_runs=[run for run in runs if run["run_seq"] not in suspect_run_seqs],
        **{
            name: read_records(sample_dir, name)
            for name in (*State._fields, "listings")
        },
    )
    corrections_df = cycles.retract_suspect_runs(
        spark, sample_dir, state_dir=f"{tmp_path}/state"
    )
    old_rows, new_rows = (
        run_sql(data_dir, LOAD_SNAPSHOTS_SQL) for data_dir in (sample_dir, filtered_dir)
    )
    assert_same_rows(
        join_state_tables(StateStore(spark, f"{tmp_path}/state").current()), new_rows
    )
    changed_rows = {tuple(row.values()) for row in old_rows} ^ {
        tuple(row.values()) for row in new_rows
    }
    assert (
        values(corrections_df, "id") == sorted({row[0] for row in changed_rows}) != []
    )


def test_subsequent_loads_skip_retracted_runs(spark, tmp_path):
    runs = [make_manifest(n, days_ago(5 - n)) for n in (1, 2, 3)]
    listings = [make_listing(1, 1), make_listing(2, 2), make_listing(1, 3)]
    data_dir = write_tables(tmp_path, listings=listings)
    state_dir = f"{tmp_path}/state"
    add_file(data_dir, "crawl_runs", runs[:2])
    corrections_df = cycles.retract_suspect_runs(spark, data_dir, [2, 7], state_dir)
    assert values(corrections_df, "id", "new_is_sold") == [(1, False), (2, None)]
    add_file(data_dir, "crawl_runs", runs[2:])
    assert values(loading.load_snapshots(spark, data_dir, state_dir), "id") == [1]


def test_stock_review_uses_loaded_state(spark, tmp_path):
    sold_cars = [make_car(id, days_ago(id % 9), km=1000 * id) for id in range(10, 50)]
    data_dir = write_state(
        tmp_path,
        [
            *sold_cars,
            make_car(1, name="나래 새별", price=700),
            make_car(2, name="나래 새별"),
            make_car(3),
        ],
        listings=[
            make_listing(2, name="나래 새별", price=650),
            make_listing(3, price=3000),
            make_listing(4),
        ],
        crawl_runs=[make_manifest(1)],
    )
    review_df = cycles.stock_review_sheet(spark, data_dir, days_ago(0))
    assert values(review_df, "id", "price", "comparables", "comparable_price") == [
        (2, 650, 1, 700),
        (3, 3000, 5, 1000),
        (4, 1000, 5, 1000),
    ]
    assert values(review_df.filter("id > 2"), "fair_price") == pytest.approx(
        [1000, 1000], rel=0.05
    )


@pytest.mark.parametrize(
    "job, rows",
    [
        (cycles.refresh_dashboard, 7),
        (cycles.stock_review_sheet, 0),
        (cycles.retract_suspect_runs, 0),
        (cycles.merge_late_runs, 0),
    ],
)
def test_job_handles_empty_input(spark, empty_dir, job, rows):
    assert len(to_records(job(spark, empty_dir))) == rows
