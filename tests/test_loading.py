"""Tests for snapshot loading: status inference, run validation, outputs and crash recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from forecourt.operators import cleaning, folding, merge, replay
from forecourt.operators.view import join_state_tables
from forecourt.plans import dashboard, intake, loading, merging, transfer
from forecourt.plans.loader import Loader, read_snapshots
from forecourt.plans.loading_sql import LOAD_LEDGER_SQL, LOAD_SNAPSHOTS_SQL
from forecourt.plans.quality_sql import (
    KEY_CONFLICTS_SQL,
    PLAN_REJECTS_SQL,
    RUN_LOAD_GATE_SQL,
    STAGE_PAYMENT_PLANS_SQL,
)
from forecourt.plans.transfer_sql import ARCHIVE_SNAPSHOTS_SQL
from forecourt.schemas import State
from forecourt.sources import files
from forecourt.sources.archive import read_archive
from forecourt.sources.scratch import get_shared_dir
from forecourt.sources.state import StateStore, read_initial_state
from forecourt.sources.versioned import VersionedTables
from tests.page_samples import card, expected_results, make_page, page_html, photo_html
from tests.support import (
    add_file,
    assert_same_rows,
    make_car,
    make_df,
    make_listing,
    make_manifest,
    read_records,
    to_records,
    run_sql,
    values,
    write_state,
    write_tables,
)

DAYS = [date(2025, 3, day) for day in (22, 23, 24, 25)]
SNAPSHOTS = [
    [
        make_listing(1, pc_type="할부 월 20만원 | 렌트 월 30만원"),
        make_listing(2),
        make_listing(3),
    ],
    [make_listing(1, price=900), make_listing(4)],
    [make_listing(1, price=900), make_listing(2, name="나래 새별")],
    [make_listing(2, name="나래 새별"), make_listing(5)],
]
LIFECYCLE_ROWS = [
    row | {"run_seq": run_seq, "crawled_at": DAYS[run_seq]}
    for run_seq, snapshot in enumerate(SNAPSHOTS)
    for row in snapshot
]


class SimulatedCrash(Exception):
    pass


class FailingOffersStore(StateStore):
    def write_table(self, version, name, df):
        if name == "offers":
            raise SimulatedCrash
        super().write_table(version, name, df)


@pytest.fixture(scope="module")
def lifecycle_dir(spark, tmp_path_factory):
    """Return a data directory with four runs, covering every transition, loaded into ``state``."""
    runs = [make_manifest(run_seq, day) for run_seq, day in enumerate(DAYS)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("life"), listings=LIFECYCLE_ROWS, crawl_runs=runs
    )
    loading.load_snapshots(spark, data_dir, state_dir=f"{data_dir}/state")
    return data_dir


def test_sales_and_relistings_are_inferred(spark, lifecycle_dir):
    state = StateStore(spark, f"{lifecycle_dir}/state").current()
    assert values(state.sale_status, "id", "crawled_at", "is_sold", "sold_at") == [
        (1, DAYS[0], True, DAYS[3]),
        (2, DAYS[2], False, None),
        (3, DAYS[0], True, DAYS[1]),
        (4, DAYS[1], True, DAYS[2]),
        (5, DAYS[3], False, None),
    ]
    assert values(state.offers.filter("id = 1"), "pc_type", "price") == [("할부", 900)]
    assert values(state.vehicles.filter("id = 2"), "name") == ["나래 새별"]


def test_reports_read_the_loaded_state(spark, lifecycle_dir):
    [metrics] = to_records(dashboard.market_overview(spark, lifecycle_dir, DAYS[3]))
    assert list(metrics.values()) == [
        2,
        1,
        3,
        1,
        1,
        DAYS[2],
        "12",
        2,
        1,
        50.0,
        33.3,
        0.0,
        100.0,
    ]


def test_batch_merge_matches_incremental_merge_with_repeated_runs(spark, lifecycle_dir):
    state = read_initial_state(spark, lifecycle_dir)
    plans = cleaning.parse_plans(make_df(spark, "listings", LIFECYCLE_ROWS))
    for run_seq in (0, 1, 1, 2, 2, 3):
        snapshot = plans.filter(col("run_seq") == run_seq)
        merged = merge.apply_snapshot(state, snapshot, DAYS[run_seq])._asdict()
        state = State(
            *(make_df(spark, name, to_records(df)) for name, df in merged.items())
        )
    for incremental_df, batch_df in zip(
        state, StateStore(spark, f"{lifecycle_dir}/state").current()
    ):
        assert_same_rows(incremental_df, batch_df)


def test_rerun_skips_merged_runs_and_cleans_up_staging(spark, lifecycle_dir):
    store = StateStore(spark, f"{lifecycle_dir}/state")
    shared_dir = Path(get_shared_dir(spark))
    version = store.latest()
    scratch_dirs = set(shared_dir.glob("scratch-*"))
    loading.load_snapshots(spark, lifecycle_dir, state_dir=store.path)
    assert store.latest() == version
    assert set(shared_dir.glob("scratch-*")) == scratch_dirs


def test_interrupted_load_is_not_committed_and_completes_on_restart(
    spark, odd_dir, tmp_path
):
    def make_loader(store_cls):
        store = store_cls(spark, f"{tmp_path}/state", odd_dir)
        return Loader(
            store, f"{tmp_path}/reports", f"{tmp_path}/archive", keep_ledger=True
        )

    loader, (listings, runs) = make_loader(StateStore), read_snapshots(spark, odd_dir)
    loader.load(listings.filter("run_seq < 20"), runs.filter("run_seq < 20"))
    rows_before_crash = to_records(join_state_tables(loader.store.current()))
    with pytest.raises(SimulatedCrash):
        make_loader(FailingOffersStore).load(listings, runs)
    assert len(list(tmp_path.glob("state/versions/*/vehicles.parquet"))) == 2
    assert_same_rows(join_state_tables(loader.store.current()), rows_before_crash)

    loader.load(listings, runs)
    outputs = {
        LOAD_SNAPSHOTS_SQL: join_state_tables(loader.store.current()),
        LOAD_LEDGER_SQL: loader.ledger(),
        RUN_LOAD_GATE_SQL: loader.run_reports.read(),
        ARCHIVE_SNAPSHOTS_SQL: read_archive(spark, loader.archive_dir),
        PLAN_REJECTS_SQL: spark.read.parquet(f"{loader.report_dir}/bad_plans"),
        KEY_CONFLICTS_SQL: spark.read.parquet(f"{loader.report_dir}/conflicts"),
    }
    for sql, output in outputs.items():
        expected = run_sql(odd_dir, sql)
        assert_same_rows(output.select(*expected[0]), expected)


def test_plan_rows_of_accepted_runs_are_staged_then_cleaned_up(
    spark, odd_dir, monkeypatch
):
    original_apply_runs = replay.apply_runs
    captured = {}

    def spy(state, staged_df, *args):
        captured.update(rows=to_records(staged_df), files=staged_df.inputFiles())
        return original_apply_runs(state, staged_df, *args)

    monkeypatch.setattr(replay, "apply_runs", spy)
    loading.load_snapshots(spark, odd_dir)
    accepted_sql = (
        f"SELECT run_seq FROM ({RUN_LOAD_GATE_SQL}) WHERE verdict = 'accepted'"
    )
    expected = run_sql(
        odd_dir, f"FROM ({STAGE_PAYMENT_PLANS_SQL}) WHERE run_seq IN ({accepted_sql})"
    )
    assert_same_rows(captured["rows"], expected)
    assert all(
        "/run_seq=" in file and not files.exists(spark, file)
        for file in captured["files"]
    )


def test_merging_staged_snapshot_preserves_ledger(spark, tmp_path):
    runs = [make_manifest(run_seq, day) for run_seq, day in enumerate(DAYS)]
    data_dir = write_tables(
        tmp_path, listings=LIFECYCLE_ROWS, crawl_runs=runs, staged_plans=[make_car(9)]
    )
    loading.load_snapshots(spark, data_dir, f"{tmp_path}/state", keep_ledger=True)
    merging.merge_staged_snapshot(spark, data_dir, state_dir=f"{tmp_path}/state")
    ledger = StateStore(spark, f"{tmp_path}/state").read("ledger")
    assert values(ledger, *ledger.columns) == [
        (0, DAYS[0], 3, 0, 0, 3, 4, 3),
        (1, DAYS[1], 1, 2, 0, 4, 4, 4),
        (2, DAYS[2], 0, 1, 1, 4, 4, 4),
        (3, DAYS[3], 1, 1, 0, 5, 5, 5),
    ]


def test_rebuild_starts_from_empty_state_and_reports_superseded_runs(spark, tmp_path):
    runs = [
        make_manifest(1, DAYS[0]),
        make_manifest(2, DAYS[1]),
        make_manifest(3, DAYS[1], 12.5),
    ]
    data_dir = write_tables(
        tmp_path, listings=[make_listing(2, 2), make_listing(3, 3)], crawl_runs=runs
    )
    output_dirs = [f"{tmp_path}/{name}" for name in ("state", "archive", "reports")]
    loading.rebuild_state_from_archive(spark, data_dir, output_dirs[0])
    add_file(data_dir, "listings", [make_listing(1, 1)])
    transfer.archive_snapshots(spark, data_dir, output_dirs[1])
    rebuilt = loading.rebuild_state_from_archive(spark, data_dir, *output_dirs)
    assert values(rebuilt, "id", "sold_at") == [(1, DAYS[1]), (3, None)]
    reports = Loader(
        StateStore(spark, output_dirs[0]), output_dirs[2]
    ).run_reports.read()
    rejected = reports.filter("verdict != 'accepted'")
    assert values(rejected, "run_seq", "verdict") == [(2, "superseded")]


def test_edge_case_dataset_covers_all_verdicts_and_multiple_run_blocks(odd_dir):
    verdicts = values(run_sql(odd_dir, RUN_LOAD_GATE_SQL), "verdict")
    assert set(verdicts) == {
        "accepted",
        "unlogged",
        "incomplete",
        "empty",
        "bad_plan",
        "conflict",
    }
    assert verdicts.count("accepted") > 64


def test_only_valid_page_runs_are_ingested(spark, tmp_path):
    crawls = [
        (
            "accepted",
            page_html(photo_html(1) + card() + photo_html(2) + card(), total="99"),
        ),
        ("incomplete", page_html(photo_html(3) + card(), last=False)),
        (
            "bad_card",
            page_html(photo_html(3) + card() + photo_html(4) + card(price="상담")),
        ),
        ("empty", page_html("")),
        ("bad_plan", page_html(photo_html(3) + card(plans=()))),
        (
            "conflict",
            page_html(photo_html(3) + card() + photo_html(3) + card(name="나래")),
        ),
        ("accepted", page_html((photo_html(2) + card(price="2,000만원")) * 2)),
        ("unlogged", page_html(photo_html(3) + card())),
    ]
    pages = [make_page(html, run_seq) for run_seq, (_, html) in enumerate(crawls, 1)]
    runs = [
        make_manifest(run_seq, date(2025, 4, run_seq), complete=False)
        for run_seq in range(1, 8)
    ]
    data_dir = write_state(
        tmp_path / "in", [make_car(9)], result_pages=pages * 2, crawl_runs=runs
    )
    output_dirs = [f"{tmp_path}/{name}" for name in ("state", "archive", "reports")]
    for _ in range(2):
        state = loading.ingest_pages_to_state(spark, data_dir, *output_dirs)

    assert values(state, "id", "price", "crawled_at", "sold_at") == [
        (1, 2150, date(2025, 3, 24), date(2025, 4, 7)),
        (2, 2000, date(2025, 3, 24), None),
        (9, 1000, date(2025, 3, 25), date(2025, 4, 1)),
    ]
    loader = Loader(StateStore(spark, output_dirs[0]), output_dirs[2])
    assert loader.store.latest().number == 1
    audit = loader.run_reports.read()
    assert values(audit, "run_seq", "verdict") == [
        (n, v) for n, (v, _) in enumerate(crawls, 1)
    ]
    assert values(audit.filter("run_seq = 1"), "advertised", "total_matches") == [
        (99, False)
    ]
    assert values(
        spark.read.parquet(f"{output_dirs[2]}/bad_cards"), "run_seq", "id_text"
    ) == [(3, "4")]
    hours = set(values(read_archive(spark, output_dirs[1]), "run_hour"))
    assert hours == {f"2025040{day}12" for day in (1, 5, 6, 7)}


def test_page_ingestion_matches_loading_reference_parser_output(
    spark, sample_dir, tmp_path
):
    reference = expected_results(read_records(sample_dir, "result_pages"))
    audit = reference["audit_page_runs"]
    valid_runs = {
        run["run_seq"] for run in audit if run["complete"] and not run["rejected"]
    }
    manifests = read_records(sample_dir, "crawl_runs")
    snapshots_dir = write_tables(
        tmp_path,
        listings=reference["extract_listings"],
        crawl_runs=[
            run | {"complete": run["run_seq"] in valid_runs} for run in manifests
        ],
        **{name: read_records(sample_dir, name) for name in State._fields},
    )
    assert valid_runs
    state = loading.ingest_pages_to_state(spark, sample_dir)
    assert_same_rows(state, run_sql(snapshots_dir, LOAD_SNAPSHOTS_SQL))


@pytest.mark.parametrize(
    "staged, verdict",
    [
        ([], "empty"),
        ([make_car(3), make_car(3, km=1)], "conflict"),
        ([make_car(3), make_car(3, monthly_cost=1)], "conflict"),
    ],
)
def test_invalid_staged_snapshot_leaves_state_unchanged(
    spark, tmp_path, staged, verdict
):
    data_dir = write_state(
        tmp_path / "in", [make_car(1), make_car(2, DAYS[0])], staged_plans=staged
    )
    state = merging.merge_staged_snapshot(
        spark, data_dir, report_dir=f"{tmp_path}/report"
    )
    assert_same_rows(state, join_state_tables(read_initial_state(spark, data_dir)))
    report = VersionedTables(spark, f"{tmp_path}/report")
    assert values(report.read("verdict"), "verdict") == [verdict]
    if staged:
        assert values(report.read("conflicts"), "id") == [3]


def test_key_conflicts_block_only_the_affected_table(spark, tmp_path):
    km_conflict_dir = write_state(
        tmp_path / "a", [make_car(1)], staged_plans=[make_car(3), make_car(3, km=1)]
    )
    price_conflict_dir = write_state(
        tmp_path / "b", [make_car(1)], staged_plans=[make_car(3), make_car(3, price=1)]
    )
    assert values(merging.upsert_vehicles(spark, km_conflict_dir), "action") == [
        "unchanged"
    ]
    assert values(merging.merge_offers(spark, km_conflict_dir), "action") == [
        "inserted",
        "unchanged",
    ]
    assert values(merging.upsert_vehicles(spark, price_conflict_dir), "action") == [
        "inserted",
        "unchanged",
    ]
    assert values(merging.merge_offers(spark, price_conflict_dir), "action") == [
        "unchanged"
    ]


def test_state_can_be_rebuilt_from_csv_archive(spark, lifecycle_dir, tmp_path):
    transfer.archive_snapshots(spark, lifecycle_dir, f"{tmp_path}/archive")
    manifests_only_dir = write_tables(
        tmp_path / "in", crawl_runs=read_records(lifecycle_dir, "crawl_runs")
    )
    rebuilt = loading.rebuild_state_from_archive(
        spark, manifests_only_dir, None, f"{tmp_path}/archive"
    )
    assert_same_rows(
        rebuilt,
        join_state_tables(StateStore(spark, f"{lifecycle_dir}/state").current()),
    )


def test_load_shuffles_only_preaggregated_rows_and_compresses_archive(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_listing(id, run, name='가람 "한별"\n2.0')
        for id in range(5)
        for run in (62, 63, 64)
    ]
    runs = [make_manifest(run, hour=run - 60) for run in (62, 63, 64)]
    data_dir = write_tables(tmp_path, listings=rows, crawl_runs=runs)
    original_gather_runs = intake.gather_runs
    shuffled_counts = []

    def spy(preaggregated_df):
        shuffled_counts.append(preaggregated_df.count())
        return original_gather_runs(preaggregated_df)

    monkeypatch.setattr(intake, "gather_runs", spy)
    monkeypatch.setattr(folding, "_MOST_ROWS", 4)
    loading.load_snapshots(spark, data_dir, archive_dir=f"{tmp_path}/archive")
    assert shuffled_counts == [10, 10]
    assert {file.name[-7:] for file in tmp_path.glob("archive/*/part-*")} == {".csv.gz"}
    archived = read_archive(spark, f"{tmp_path}/archive")
    assert values(archived, "id", "name") == values(rows, "id", "name")
