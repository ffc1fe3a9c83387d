"""Tests that incrementally maintained counts match a full recount of the state."""

from datetime import date

from forecourt.operators import tallies
from forecourt.plans import dashboard, merging
from forecourt.sources.state import StateStore
from forecourt.streaming.runs import stream_dashboard_counts
from tests.support import (
    add_file,
    assert_same_rows,
    make_car,
    make_listing,
    make_manifest,
    values,
    write_state,
)


def test_reverses_sales_and_recounts_state_only_when_required(
    spark, tmp_path, monkeypatch
):
    # Cars 1 and 2 deduplicate to one listing. Car 3 has two prices, so it counts as two listings.
    same_url = {"url": "shared"}
    sold_on = date(2025, 3, 20)
    two_prices = [
        make_listing(3, 1, name="나래 새별"),
        make_listing(3, 1, name="나래 새별", price=5),
    ]
    two_prices[1]["pc_type"] = "렌트 월 30만원"
    listings = [
        *two_prices,
        make_listing(1, 2, **same_url),
        make_listing(2, 3, **same_url),
        make_listing(1, 3, **same_url),
    ]
    listings += [make_listing(3, 3, name="다온 새별"), make_listing(4, 4)]
    data_dir = write_state(
        tmp_path,
        [make_car(1, sold_on, **same_url), make_car(2, **same_url)],
        listings=listings,
    )
    store = StateStore(spark, f"{tmp_path}/out/state")
    count_state = tallies.count_state
    recount_calls = []
    monkeypatch.setattr(
        tallies,
        "count_state",
        lambda rows: recount_calls.append(1) or count_state(rows),
    )

    def ingest_runs(*runs):
        add_file(
            data_dir, "crawl_runs", [make_manifest(n, date(2025, 4, n)) for n in runs]
        )
        metrics = stream_dashboard_counts(spark, data_dir, f"{tmp_path}/out")
        expected_brands = dashboard.top_brands(spark, data_dir, state_dir=store.path)
        assert_same_rows(store.read("current_top_brands"), expected_brands)
        sales = metrics.filter("section = 'brand' OR item = 'sold_total'")
        return values(
            sales.filter(sales.run_seq >= runs[0]), "run_seq", "item", "cnt", "change"
        )

    assert ingest_runs(1) == [(1, "sold_total", 2, 1), (1, "가람", 1, 0)]
    assert ingest_runs(2, 3) == [
        *[(2, "sold_total", 2, 0), (2, "가람", 1, 0), (2, "나래", 2, 2)],
        *[(3, "sold_total", 0, -2), (3, "가람", 0, -1), (3, "나래", 0, -2)],
    ]
    assert len(recount_calls) == 1

    add_file(data_dir, "staged_plans", [make_car(4)])
    merging.merge_staged_snapshot(spark, data_dir, state_dir=store.path)
    assert ingest_runs(4) == [
        (4, "sold_total", 3, 0),
        (4, "가람", 1, 0),
        (4, "다온", 1, 0),
    ]
    assert len(recount_calls) == 2
    assert set(values(store.read("run_figures"), "run_seq")) == {1, 2, 3, 4}
