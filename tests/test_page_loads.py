"""Tests for page ingestion: repaired ids are loaded and unchanged rejected runs are not reparsed."""

from forecourt.plans import loading, recovery
from forecourt.plans.intake import Intake
from forecourt.sources.changes import list_batch_ids
from tests.page_samples import card, expected_results, make_page, page_html, photo_html
from tests.plain_state import (
    ReferenceState,
    accepted_page_snapshots,
    accepted_snapshots,
)
from tests.support import (
    add_file,
    assert_same_rows,
    days_ago,
    make_manifest,
    read_records,
    to_records,
    values,
    write_tables,
)

A, B, C, D = (card(name=f"가람 {name}") for name in "abcd")
CHEAPER_A = card(name="가람 a", price="1,900만원")
MANIFESTS = [make_manifest(run_seq, days_ago(9 - run_seq)) for run_seq in range(1, 9)]
INTACT_PAGES = {
    1: photo_html("01") + A + photo_html(2) + B + photo_html(3) + C,
    2: photo_html("01") + CHEAPER_A + photo_html(2) + B + photo_html(3) + C,
    3: photo_html("01") + CHEAPER_A + photo_html(2) + B,
}
CORRUPTED_PAGES = {
    1: INTACT_PAGES[1],
    2: CHEAPER_A + photo_html(2) + B + photo_html(3) + C,
    3: CHEAPER_A + photo_html(2) + photo_html(2) + B + B,
    4: photo_html(2) + B + D,
    5: photo_html(2) + D + B,
    6: A + photo_html(2) + card(price="상담"),
    7: "",
}


def make_crawled_pages(html_by_run, *runs):
    return [
        make_page(page_html(html_by_run[run_seq]), run_seq)
        for run_seq in runs or html_by_run
    ]


def expected_intact_state(base_dir):
    data_dir = write_tables(
        base_dir / "intact",
        result_pages=make_crawled_pages(INTACT_PAGES),
        crawl_runs=MANIFESTS,
    )
    return ReferenceState(
        data_dir, accepted_page_snapshots(data_dir, base_dir / "plain").values()
    ).rows()


def read_verdicts(spark, report_dir, *extra_columns):
    return values(
        Intake(spark, report_dir).run_reports.read(),
        "run_seq",
        "verdict",
        *extra_columns,
    )


def test_repaired_pages_load_like_intact_pages_and_invalid_runs_are_rejected(
    spark, tmp_path
):
    pages = [
        *make_crawled_pages(CORRUPTED_PAGES),
        make_page(page_html(A, last=False), 8),
    ] * 2
    data_dir = write_tables(tmp_path / "in", result_pages=pages, crawl_runs=MANIFESTS)
    state = recovery.ingest_repaired_pages(
        spark, data_dir, report_dir=f"{tmp_path}/reports"
    )
    assert_same_rows(state, expected_intact_state(tmp_path))
    assert values(state, "id", "is_sold") == [(1, False), (2, False), (3, True)]
    assert read_verdicts(spark, f"{tmp_path}/reports", "extracted", "from_history") == [
        (1, "accepted", 3, 0),
        (2, "accepted", 3, 1),
        (3, "accepted", 3, 2),
        (4, "card_without_id", 1, 0),
        (5, "conflict", 2, 1),
        (6, "bad_card", 1, 1),
        (7, "empty", 0, 0),
        (8, "incomplete", 1, 1),
    ]
    repairs = spark.read.parquet(f"{tmp_path}/reports/repairs").filter("run_seq = 2")
    assert values(repairs, "pos", "paired_id", "id") == [
        (1, 2, 1),
        (2, 3, 2),
        (3, None, 3),
    ]


def test_ids_are_recovered_from_history_after_earlier_pages_expire(spark, tmp_path):
    output_dirs = {
        "state_dir": f"{tmp_path}/state",
        "report_dir": f"{tmp_path}/reports",
    }
    for name, runs in (("first", [1]), ("then", [2, 3])):
        pages = make_crawled_pages(CORRUPTED_PAGES, *runs)
        data_dir = write_tables(
            tmp_path / name, result_pages=pages, crawl_runs=MANIFESTS
        )
        state = recovery.ingest_repaired_pages(spark, data_dir, **output_dirs)
    assert_same_rows(state, expected_intact_state(tmp_path))


def test_sample_ingestion_matches_loading_repaired_listings(
    spark, sample_dir, tmp_path
):
    recovery.repair_shifted_ids(spark, sample_dir, f"{tmp_path}/out")
    listings = to_records(spark.read.parquet(f"{tmp_path}/out/listings"))
    audit = expected_results(read_records(sample_dir, "result_pages"))[
        "audit_page_runs"
    ]
    valid_runs = {run["run_seq"] for run in audit if run["complete"]}
    valid_runs -= set(
        values(spark.read.parquet(f"{tmp_path}/out/bad_cards"), "run_seq")
    )
    runs = [
        r | {"complete": r["run_seq"] in valid_runs}
        for r in read_records(sample_dir, "crawl_runs")
    ]
    listings_dir = write_tables(tmp_path / "in", listings=listings, crawl_runs=runs)
    snapshots = accepted_snapshots(listings_dir)
    assert snapshots
    expected = ReferenceState(sample_dir, snapshots.values()).rows()
    assert_same_rows(recovery.ingest_repaired_pages(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert recovery.ingest_repaired_pages(spark, empty_dir).count() == 0


def test_rejected_run_is_revalidated_only_when_its_inputs_change(spark, tmp_path):
    report_dir = f"{tmp_path}/reports"
    incomplete_pages = [
        make_page(page_html(photo_html(1) + A, last=False), run_seq)
        for run_seq in (1, 3)
    ]
    pages = [*incomplete_pages, *make_crawled_pages(INTACT_PAGES, 2)]
    data_dir = write_tables(
        tmp_path / "in", result_pages=pages, crawl_runs=MANIFESTS[:3:2]
    )

    def load_and_get_checked_runs(**kwargs):
        next_batch_id = len(list_batch_ids(spark, f"{report_dir}/runs"))
        loading.ingest_pages_to_state(
            spark, data_dir, f"{tmp_path}/s", None, report_dir, **kwargs
        )
        return values(
            spark.read.parquet(f"{report_dir}/runs").filter(
                f"batch_id >= {next_batch_id}"
            ),
            "run_seq",
        )

    assert load_and_get_checked_runs(selectors='{"card": null}') == [1, 2, 3]
    assert load_and_get_checked_runs() == [1, 2, 3]
    add_file(
        data_dir,
        "result_pages",
        [*pages, make_page(page_html(photo_html(2) + B), 1, page_no=2)],
    )
    add_file(data_dir, "crawl_runs", [MANIFESTS[1]])
    assert load_and_get_checked_runs() == [1, 2]
    assert load_and_get_checked_runs() == []
    assert read_verdicts(spark, report_dir) == [
        (1, "accepted"),
        (2, "accepted"),
        (3, "incomplete"),
    ]
