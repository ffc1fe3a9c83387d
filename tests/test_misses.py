"""Tests for distinguishing listings that a crawl missed from real sales."""

import random

import pytest

from forecourt.plans import loading
from forecourt.plans.loader import Loader
from tests.support import (
    add_file,
    days_ago,
    make_listing,
    make_manifest,
    values,
    write_tables,
)


def test_outage_runs_are_deferred_then_rejected_but_sales_spike_is_merged(
    spark, tmp_path
):
    # Runs 4 and 5 miss the same 40 cars. Another 20 are actually sold before run 7.
    ids_by_run = {run: range(100) for run in (1, 2, 3, 6)} | {
        run: range(60) for run in (4, 5)
    }
    ids_by_run |= {run: range(20, 100) for run in (7, 8, 9, 10)}
    data_dir = write_tables(tmp_path / "in")
    output_dirs = [f"{tmp_path}/{name}" for name in ("state", "archive", "reports")]
    loader = Loader.at(spark, data_dir, *output_dirs)

    def load_runs(runs):
        add_file(
            data_dir,
            "listings",
            [make_listing(id, run) for run in runs for id in ids_by_run[run]],
        )
        add_file(
            data_dir, "crawl_runs", [make_manifest(run, days_ago(-run)) for run in runs]
        )
        state = loading.load_witnessed_snapshots(spark, data_dir, *output_dirs)
        return (
            values(state.filter("is_sold"), "id", "sold_at"),
            loader.store.latest().progress,
        )

    def get_flagged_runs():
        reports = loader.witness_reports.read().filter("finding != 'ordinary'")
        return dict(values(reports, "run_seq", "finding"))

    assert load_runs(range(1, 6)) == ([], 3)
    assert get_flagged_runs() == {4: "waiting", 5: "waiting"}
    assert load_runs(range(6, 11)) == ([(id, days_ago(-7)) for id in range(20)], 10)
    assert get_flagged_runs() == {
        4: "short",
        5: "short",
        7: "confirmed",
        8: "confirmed",
    }
    assert values(loader.run_reports.read().filter("verdict = 'short'"), "run_seq") == [
        4,
        5,
    ]
    assert set(values(loader.store.current().sale_status, "crawled_at")) == {
        days_ago(0)
    }
