"""Tests that backfills and retractions produce the same state as merging valid runs in order."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from forecourt.operators import replay
from forecourt.operators.extraction import SiteConfig
from forecourt.operators.view import join_state_tables
from forecourt.plans import cycles, loading, merging, revision
from forecourt.plans.loader import Loader, read_snapshots
from forecourt.plans.loading_sql import LOAD_LEDGER_SQL
from forecourt.settings import DEFAULT_MERGE_DATE
from forecourt.sources.archive import read_archive
from forecourt.sources.state import StateStore, read_initial_state
from tests.page_samples import card, make_page, page_html, photo_html
from tests.plain_state import (
    ReferenceState,
    accepted_page_snapshots,
    accepted_snapshots,
)
from tests.support import (
    assert_same_rows,
    make_car,
    make_listing,
    make_manifest,
    read_records,
    run_sql,
    values,
    write_state,
    write_tables,
)


def day(run_seq):
    return date(2025, 4, run_seq)


def make_loader(spark, data_dir, base_dir, **options):
    paths = (f"{base_dir}/{name}" for name in ("state", "archive", "reports"))
    return Loader.at(spark, data_dir, *paths, **options)


def load(loader, data_dir, condition):
    loader.load(
        *(df.filter(condition) for df in read_snapshots(loader.store.spark, data_dir))
    )


def fit_in(loader, data_dir, runs):
    revision.backfill_runs(loader, data_dir, col("run_seq").isin(runs), SiteConfig())


def test_late_runs_from_all_sources_match_in_order_merge(spark, sample_dir, tmp_path):
    runs = accepted_snapshots(sample_dir) | accepted_page_snapshots(
        sample_dir, tmp_path / "pages"
    )
    late_runs = {
        run["run_seq"]
        for run in read_records(sample_dir, "crawl_runs")
        if run["attempt"] > 1
    }
    staged = (read_records(sample_dir, "staged_plans"), DEFAULT_MERGE_DATE)
    before = ReferenceState(
        sample_dir, [staged, *(runs[n] for n in runs if n not in late_runs)]
    )
    after = ReferenceState(sample_dir, [staged, *runs.values()])
    expected = [
        row | {"corrected": before.of(row["id"]) != after.of(row["id"])}
        for row in after.rows()
    ]

    actual = cycles.merge_late_runs(spark, sample_dir, state_dir=f"{tmp_path}/state")
    assert_same_rows(actual, expected)
    assert any(row["corrected"] for row in expected)
    store = StateStore(spark, f"{tmp_path}/state")
    assert_same_rows(
        join_state_tables(store.state_at(store.numbered(1))), before.rows()
    )
    journal = values(store.read("merged_runs"), "step", "run_seq", "source")
    assert [run_seq for _, run_seq, _ in journal] == [None, None, *runs]
    assert {source for *_, source in journal[1:]} == {
        "staged_plans",
        "listings",
        "result_pages",
    }


def test_backfills_and_retractions_match_reference_merge(spark, odd_dir, tmp_path):
    runs = accepted_snapshots(odd_dir)
    loader = make_loader(spark, odd_dir, tmp_path)
    run_seqs = list(runs)
    late_batches = [[*run_seqs[40:42], run_seqs[-1]], [run_seqs[0], run_seqs[30]]]
    missing_runs = {run for batch in late_batches for run in batch}
    for last_run in (run_seqs[39], run_seqs[-1]):
        load(
            loader,
            odd_dir,
            ~col("run_seq").isin(missing_runs) & (col("run_seq") <= last_run),
        )

    def assert_matches_reference():
        reference = ReferenceState(
            odd_dir, [runs[n] for n in runs if n not in missing_runs]
        )
        state = loader.store.current()
        assert_same_rows(join_state_tables(state), reference.rows())
        statuses = values(state.sale_status, *state.sale_status.columns)
        assert statuses == [
            (id, *status) for id, status in sorted(reference.status.items())
        ]

    for batch in late_batches:
        fit_in(loader, odd_dir, batch)
        missing_runs -= set(batch)
        assert_matches_reference()
    missing_runs = {run_seqs[0], *run_seqs[-3:]}
    revision.retract_runs(loader, missing_runs)
    assert_matches_reference()
    version = loader.store.latest()
    fit_in(loader, odd_dir, list(range(-5, 200)))
    assert loader.store.latest() == version


def test_replays_only_affected_ids_from_last_common_version(
    spark, tmp_path, monkeypatch
):
    listings = [
        make_listing(id, run)
        for id in range(50)
        for run in (1, 2, 3, 4)
        if (id, run) != (7, 3)
    ]
    manifests = [
        make_manifest(1, day(1)),
        make_manifest(2, day(2)),
        make_manifest(3, day(4)),
        make_manifest(4, day(4)),
    ]
    data_dir = write_tables(
        tmp_path, listings=[*listings, make_listing(99, 3)], crawl_runs=manifests
    )
    loader = make_loader(spark, data_dir, tmp_path)
    apply_runs = replay.apply_runs
    replayed_ids = []
    load(loader, data_dir, "run_seq = 1")
    load(loader, data_dir, "run_seq != 3")

    def spy(state, staged, *args):
        replayed_ids.extend(values(staged, "id"))
        return apply_runs(state, staged, *args)

    monkeypatch.setattr(replay, "apply_runs", spy)
    fit_in(loader, data_dir, [3])
    assert replayed_ids == [7, 7, 99]
    status = loader.store.current().sale_status.filter("id IN (7, 99)")
    assert values(status, "crawled_at", "sold_at") == [
        (date(2025, 3, 25), day(4)),
        (day(4), None),
    ]
    assert 99 not in values(read_archive(spark, loader.archive_dir), "id")


def test_retraction_preserves_staged_merges_and_page_runs(spark, tmp_path):
    data_dir = write_state(
        tmp_path / "in",
        [make_car(9)],
        staged_plans=[make_car(8)],
        listings=[make_listing(1, 1), make_listing(2, 2)],
        result_pages=[make_page(page_html(photo_html(3) + card()), 3)],
        crawl_runs=[make_manifest(n, day(n), complete=n < 3) for n in (1, 2, 3)],
    )
    store = StateStore(spark, f"{tmp_path}/state")
    merging.merge_staged_snapshot(spark, data_dir, state_dir=store.path)
    loading.load_snapshots(spark, data_dir, store.path)
    loading.ingest_pages_to_state(spark, data_dir, store.path)
    loaded_version = store.latest()
    assert (
        cycles.retract_suspect_runs(spark, data_dir, [999_999], store.path).count() == 0
    )
    assert store.latest() == loaded_version

    assert values(
        cycles.retract_suspect_runs(spark, data_dir, [2], store.path), "id"
    ) == [1, 2]
    expected_sales = [(1, day(3)), (3, None), (8, day(1)), (9, DEFAULT_MERGE_DATE)]
    assert values(store.current().sale_status, "id", "sold_at") == expected_sales
    assert store.latest().progress == 3


def test_rewrites_ledger_from_first_changed_run(spark, tmp_path):
    listings = [
        make_listing(id, run) for run in (1, 2, 3) for id in range(run, 2 * run + 1)
    ]
    manifests = [make_manifest(run, day(run)) for run in (1, 2, 3)]
    data_dir = write_state(
        tmp_path, [make_car(9)], listings=listings, crawl_runs=manifests
    )
    loader = make_loader(spark, data_dir, tmp_path, keep_ledger=True)
    load(loader, data_dir, "run_seq != 2")
    fit_in(loader, data_dir, [2])
    assert_same_rows(loader.ledger(), run_sql(data_dir, LOAD_LEDGER_SQL))
    revision.retract_runs(loader, {1, 2, 3})
    assert loader.ledger().count() == 0
    assert values(loader.store.current().sale_status, "id", "is_sold") == [(9, False)]


def test_backfill_with_missing_history_fails_without_changing_state(spark, tmp_path):
    listings, manifests = zip(
        *((make_listing(n, n), make_manifest(n, day(n))) for n in (1, 2, 3))
    )
    data_dir = write_tables(tmp_path, listings=listings, crawl_runs=manifests)
    loader = make_loader(spark, data_dir, tmp_path)
    load(loader, data_dir, "run_seq != 2")
    # Simulate data loss by truncating the history files. Delete the checksums to avoid CRC errors.
    for checksum in tmp_path.glob("state/history/*/.*.crc"):
        checksum.unlink()
    for file in tmp_path.glob("state/history/*/*.parquet"):
        pq.write_table(pq.read_table(file).slice(0, 0), file)
    version = loader.store.latest()
    with pytest.raises(FileNotFoundError, match="are gone"):
        fit_in(loader, data_dir, [2])
    assert loader.store.latest() == version
    assert values(loader.run_reports.read(), "run_seq") == [1, 3]


def test_replay_before_last_run_fails_without_journal(spark, empty_dir, tmp_path):
    store = StateStore(spark, str(tmp_path))
    store.publish(
        store.draft(read_initial_state(spark, empty_dir)._asdict(), None, progress=5)
    )
    with pytest.raises(FileNotFoundError, match="up to 5"):
        cycles.merge_late_runs(spark, empty_dir, [4], state_dir=store.path)
    with pytest.raises(FileNotFoundError, match="up to 2025-04-01"):
        loading.state_on_day(spark, empty_dir, day(1), state_dir=store.path)


def test_point_in_time_query_replays_requested_ids_from_preceding_version(
    spark, tmp_path, monkeypatch
):
    listings = [
        make_listing(id, run, price=run)
        for run in (1, 2, 3)
        for id in range(run, run + 3)
    ]
    manifests = [make_manifest(run, day(2 * run)) for run in (1, 2, 3)]
    data_dir = write_state(
        tmp_path, [make_car(9)], listings=listings, crawl_runs=manifests
    )
    loader = make_loader(spark, data_dir, tmp_path)
    runs = list(accepted_snapshots(data_dir).values())
    load(loader, data_dir, "run_seq = 1")
    load(loader, data_dir, "run_seq > 1")
    apply_runs = replay.apply_runs
    replayed_rows = []
    version = loader.store.latest()

    def spy(state, staged, *args):
        replayed_rows.extend(values(staged, "id", "price"))
        return apply_runs(state, staged, *args)

    monkeypatch.setattr(replay, "apply_runs", spy)
    for as_of, num_merged in ((day(1), 0), (day(2), 1), (day(5), 2)):
        actual = loading.state_on_day(
            spark, data_dir, as_of, [1, 4, 9], loader.store.path
        )
        expected = ReferenceState(data_dir, runs[:num_merged]).rows()
        assert_same_rows(actual, [row for row in expected if row["id"] in (1, 4, 9)])
    assert replayed_rows == [(4, 2)]
    assert loader.store.latest() == version
