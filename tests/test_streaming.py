"""Tests that streaming results are unaffected by batching, restarts, replays and duplicates."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.cli import discover_jobs
from forecourt.operators import tracking
from forecourt.sources.changes import ChangeLog
from forecourt.sources.versioned import VersionedTables
from forecourt.streaming import listings, listings_sql, runs_sql
from forecourt.streaming.sinks import BatchLog
from tests.odd_market import make_edge_case_tables
from tests.page_samples import expected_results, make_corrupted_pages
from tests.support import (
    add_file,
    assert_same_rows,
    make_df,
    make_listing,
    run_sql,
    values,
    write_tables,
)


def fail_after(monkeypatch, target, method_name):
    """Patch a write method to raise after it completes, forcing the stream to replay the batch."""
    original = getattr(target, method_name)

    def call_then_raise(*args):
        original(*args)
        raise OSError("power cut")

    monkeypatch.setattr(target, method_name, call_then_raise)


def run_incrementally(spark, tmp_path, job_name, tables, source, failure):
    """Stream ``source`` as three overlapping files, with a restart and an optional failure."""
    rows = tables[source]
    chunk_size = len(tables[source]) // 3
    data_dir = write_tables(tmp_path / "in", **tables | {source: rows[:chunk_size]})

    def run_job():
        return discover_jobs()[job_name](
            spark, data_dir, f"{tmp_path}/out", files_per_batch=1
        )

    run_job()
    add_file(data_dir, source, rows[chunk_size // 2 : 2 * chunk_size] * 2)
    add_file(data_dir, source, rows[:2] + rows[2 * chunk_size :])
    if failure:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            fail_after(patch, *failure)
            run_job()
    return run_job()


@pytest.mark.parametrize(
    "name, source, failure",
    [
        ("stream_clean_listings", "listings", (BatchLog, "append")),
        ("stream_latest_listing", "listings", (ChangeLog, "append")),
        ("stream_price_drop_alerts", "listings", (ChangeLog, "append")),
        ("stream_daily_region_supply", "listings", (BatchLog, "append")),
        ("stream_ingest_runs", "crawl_runs", (VersionedTables, "publish")),
        ("stream_dashboard_counts", "crawl_runs", (VersionedTables, "draft")),
        ("stream_sale_events", "crawl_runs", (BatchLog, "append")),
    ],
)
def test_listing_and_run_streams_recover_from_failure(
    spark, odd_dir, tmp_path, name, source, failure
):
    result = run_incrementally(
        spark, tmp_path, name, make_edge_case_tables(), source, failure
    )
    sql_module = listings_sql if source == "listings" else runs_sql
    assert_same_rows(
        result, run_sql(odd_dir, getattr(sql_module, f"{name.upper()}_SQL"))
    )


@pytest.mark.parametrize(
    "name, failure",
    [
        ("stream_extract_listings", None),
        ("stream_crawl_progress", (ChangeLog, "append")),
    ],
)
def test_page_streams_recover_after_restart(spark, tmp_path, name, failure):
    pages = make_corrupted_pages()
    random.Random(1).shuffle(pages)
    tables = {"result_pages": pages}
    result = run_incrementally(spark, tmp_path, name, tables, "result_pages", failure)
    expected = expected_results(pages)
    assert_same_rows(result, expected[name])
    if name == "stream_extract_listings":
        quarantined = spark.read.parquet(f"{tmp_path}/out/table").filter(
            "outcome = 'quarantined'"
        )
        rejects = quarantined.select("*", "raw_card.*").select(
            *expected["card_rejects"][0]
        )
        assert_same_rows(rejects, expected["card_rejects"])


def test_late_row_retracts_alert(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        listings=[make_listing(1, 1, price=1000), make_listing(1, 3, price=980)],
    )

    def get_alerts():
        result = listings.stream_price_drop_alerts(
            spark, data_dir, f"{tmp_path}/out", compact=True
        )
        return values(result, "run_seq", "old_price", "new_price")

    assert get_alerts() == [(3, 1000, 980)]
    add_file(data_dir, "listings", [make_listing(1, 2, price=990)])
    assert get_alerts() == []


def test_row_with_null_is_quarantined_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, listings=[make_listing(1), make_listing(2, fuel=None)]
    )
    add_file(data_dir, "listings", [make_listing(2, fuel=None), make_listing(None)])
    clean_df = listings.stream_clean_listings(
        spark, data_dir, f"{tmp_path}/out", files_per_batch=1
    )
    assert values(clean_df, "id") == [1]
    assert values(spark.read.parquet(f"{tmp_path}/out/quarantine"), "id") == [2, None]


@pytest.mark.parametrize("name", ["stream_latest_listing", "stream_price_drop_alerts"])
def test_single_row_batch_has_low_write_amplification(spark, tmp_path, name):
    initial_rows = [
        make_listing(id, run, price=1000 // run) for id in range(2000) for run in (1, 2)
    ]
    data_dir = write_tables(tmp_path / "in", listings=initial_rows)
    discover_jobs()[name](spark, data_dir, f"{tmp_path}/out")
    existing_files = set(tmp_path.glob("out/**/part-*.parquet"))
    add_file(data_dir, "listings", [make_listing(7, 2, price=400)])
    assert discover_jobs()[name](spark, data_dir, f"{tmp_path}/out").count() == 2000
    new_files = set(tmp_path.glob("out/**/part-*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) < 10


def test_late_row_reads_only_its_run_partition(spark, tmp_path):
    history = make_df(
        spark, "listings", [make_listing(1, run_seq) for run_seq in range(1, 6)]
    )
    log = BatchLog(spark, str(tmp_path), history.schema)
    log.append(history, 0)
    for file in tmp_path.glob("batch_id=0/run_seq=[234]/*.parquet"):
        file.write_text("Corrupted for this test, so that reading it fails.")
    batch = make_df(spark, "listings", [make_listing(2, 1), make_listing(2, 5)])
    assert values(log.read_periods_of(batch), "run_seq") == [1, 5]


def test_ranks_only_rows_from_latest_run_per_id(spark, tmp_path, monkeypatch):
    rows = [make_listing(id, run) for id in (1, 2) for run in range(id, 10 * id)]
    data_dir = write_tables(tmp_path, listings=[*rows, make_listing(1, 9, price=5)])
    latest_listing = tracking.latest_listing
    ranked_rows = []

    def spy(candidates):
        if not ranked_rows:
            ranked_rows.extend(values(candidates, "id", "run_seq"))
        return latest_listing(candidates)

    monkeypatch.setattr(tracking, "latest_listing", spy)
    actual = listings.stream_latest_listing(spark, data_dir)
    assert values(actual, "id", "price", "run_seq", "first_run") == [
        (1, 5, 9, 1),
        (2, 1000, 19, 2),
    ]
    assert ranked_rows == [(1, 9), (1, 9), (2, 19)]
