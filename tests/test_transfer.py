"""Tests that file and database round trips preserve every value."""

import hashlib
import json
import os
from dataclasses import dataclass, field
from datetime import date

import pandas as pd
from pyspark.sql.functions import spark_partition_id

from forecourt.plans import history, transfer
from forecourt.plans.dashboard_sql import LISTING_VIEW_SQL
from forecourt.schemas import LISTING_COLUMNS, TABLE_SCHEMAS, State
from forecourt.sources.database import Database, connect
from forecourt.sources.listing_files import read_quarantine
from forecourt.sources.tables import read_table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_car,
    make_df,
    make_listing,
    make_manifest,
    run_sql,
    values,
    write_tables,
)

# Synthetic strings that expose quoting, escaping and encoding bugs in readers and writers.
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " 앞뒤 ",
        '"',
        '""',
        'a"b',
        "a,b",
        "\\",
        '\\"',
        "\\N",
        "null",
        "#",
        "'",
        "\t",
    ),
    *(
        "\n",
        "a\r\nb",
        "a\rb",
        "\n\n끝\n",
        "\N{LINE SEPARATOR}",
        "\N{AUTOMOBILE}",
        "긴" * 40_000,
    ),
    *("\N{ZERO WIDTH NO-BREAK SPACE}머리", "a\0b", '\0"'),
]
EDGE_CASE_ROWS = [
    make_listing(2**62 + n, name=text, url=text)
    for n, text in enumerate(EDGE_CASE_TEXTS)
]


def test_archive_preserves_edge_case_strings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, listings=EDGE_CASE_ROWS, crawl_runs=[make_manifest(1, hour=0)]
    )
    archived = transfer.archive_snapshots(spark, data_dir)
    assert set(values(archived, "run_hour")) == {"2025032500"}
    assert values(archived, "id", "name", "url") == values(
        EDGE_CASE_ROWS, "id", "name", "url"
    )


def test_later_run_overwrites_only_its_hour_partition(spark, tmp_path):
    def archive(hour_by_run):
        data_dir = write_tables(
            tmp_path / f"runs{min(hour_by_run)}",
            listings=[make_listing(run_seq, run_seq) for run_seq in hour_by_run],
            crawl_runs=[
                make_manifest(run_seq, hour=hour)
                for run_seq, hour in hour_by_run.items()
            ],
        )
        return values(
            transfer.archive_snapshots(spark, data_dir, f"{tmp_path}/archive"), "id"
        )

    assert archive({1: 6, 2: 6.5, 3: 12}) == [2, 3]
    assert archive({4: 12.5}) == [2, 4]
    [file] = tmp_path.glob("archive/run_hour=2025032512/*.csv")
    assert file.read_text().startswith('"id","name","price"')


def test_page_import_preserves_full_file_content(spark, tmp_path):
    pages = dict(enumerate(filter(None, EDGE_CASE_TEXTS), 1))
    (tmp_path / "run_-7").mkdir()
    (tmp_path / "index.html").write_text("not a result page")
    for page_no, html in pages.items():
        (tmp_path / "run_-7" / f"search_{2**40}_page_{page_no}.html").write_bytes(
            html.encode()
        )
    imported = transfer.import_page_files(spark, str(tmp_path))
    assert values(imported, *imported.columns) == [
        (-7, 2**40, page_no, len(html), hashlib.sha256(html.encode()).hexdigest())
        for page_no, html in pages.items()
    ]


def test_listing_import_applies_schema_and_quarantines_malformed_lines(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *[make_listing(1, 2)] * 2,
        make_listing(None, 3, name=None, crawled_at=None),
    ]
    rows = make_arrow_table("listings", rows).to_pylist()
    valid_lines = [
        json.dumps(row, default=date.isoformat, ensure_ascii=False) for row in rows
    ]
    malformed_lines = [
        '{"run_seq": 2, "id": 5, "name": "cut',
        '{"run_seq": 2, "price": "many"}',
        "[",
        "{}",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "delivery.json").write_text(
        "\n".join(malformed_lines[:1] + valid_lines + malformed_lines[1:])
    )
    for _ in range(2):
        imported = transfer.import_listing_files(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    assert_same_rows(imported, rows)
    quarantine = read_quarantine(spark, f"{tmp_path}/out/broken_lines")
    assert values(quarantine, "broken_line") == sorted(malformed_lines)
    assert set(values(quarantine, "file_name")) == {"delivery.json"}


def test_csv_import_builds_listing_history(spark, tmp_path):
    exports = {2025032423: EDGE_CASE_ROWS, 2025032500: [make_listing(1, price=1200.0)]}
    for hour, rows in exports.items():
        pd.DataFrame(rows)[LISTING_COLUMNS].to_csv(tmp_path / f"cars_{hour}.csv")
    (tmp_path / "notes.csv").write_text("not a snapshot")
    imported = transfer.import_csv_snapshots(spark, str(tmp_path), f"{tmp_path}/data")
    expected = [
        row | {"run_seq": hour} for hour, rows in exports.items() for row in rows
    ]
    assert values(imported, *imported.columns) == values(expected, *imported.columns)
    listing_periods = history.listing_spells(spark, f"{tmp_path}/data")
    first_day = date(2025, 3, 24)
    second_day = date(2025, 3, 25)
    assert set(values(listing_periods, "listed_on", "sold_on")) == {
        (first_day, second_day),
        (second_day, None),
    }


def test_csv_import_keeps_all_parts_of_latest_export_per_hour(spark, tmp_path):
    for id, name in enumerate(["retry.part1", "first", "retry.part2"]):
        path = tmp_path / f"{name}_2025032512.csv"
        pd.DataFrame([make_listing(id)])[LISTING_COLUMNS].to_csv(path)
        os.utime(path, (1_700_000_000 + id,) * 2)
    assert values(transfer.import_csv_snapshots(spark, str(tmp_path)), "id") == [0, 2]


def test_late_row_is_imported_once_and_corrected_file_clears_quarantine(
    spark, tmp_path
):
    def import_lines(subdir, lines):
        (tmp_path / subdir).mkdir(exist_ok=True)
        (tmp_path / subdir / "cars.json").write_text("\n".join(lines))
        imported = transfer.import_listing_files(
            spark, f"{tmp_path}/{subdir}", f"{tmp_path}/out"
        )
        return values(imported, "id")

    lines = [json.dumps({"run_seq": 1, "id": id}) for id in range(101)]
    import_lines("first", lines[:100])
    assert import_lines("late", [lines[100], '{"run_seq": 2, "id": 500}', "{"]) == [
        *range(101),
        500,
    ]
    assert import_lines("late", lines[100:]) == list(range(101))
    assert read_quarantine(spark, f"{tmp_path}/out/broken_lines").count() == 0


def test_late_page_import_is_idempotent(spark, tmp_path):
    for page_no in range(1, 12):
        run_dir = tmp_path / ("first" if page_no <= 10 else "late") / "run_1"
        run_dir.mkdir(parents=True, exist_ok=True)
        (run_dir / f"search_1_page_{page_no}.html").write_text("<p>")

    def import_pages(subdir, **options):
        paths = (f"{tmp_path}/{subdir}", f"{tmp_path}/out")
        pages = transfer.import_page_files(spark, *paths, **options)
        return values(pages, "page_no"), sorted(tmp_path.glob("out/*/*.parquet"))

    assert import_pages("first") == import_pages("late", from_run=2)
    result = import_pages("late")
    assert result[0] == list(range(1, 12))
    assert import_pages("late") == result


def test_import_spark_job_count_does_not_scale_with_runs(spark, tmp_path):
    def count_import_jobs(num_runs):
        for run_seq in range(num_runs):
            run_dir = tmp_path / f"in{num_runs}" / f"run_{run_seq}"
            run_dir.mkdir(parents=True)
            (run_dir / "search_1_page_1.html").write_text("<p>")
        scheduler = spark.sparkContext._jsc.sc().dagScheduler()
        jobs_before = scheduler.numTotalJobs()
        assert (
            transfer.import_page_files(spark, f"{tmp_path}/in{num_runs}").count()
            == num_runs
        )
        return scheduler.numTotalJobs() - jobs_before

    assert count_import_jobs(30) <= count_import_jobs(2) + 2


def test_rescan_replaces_modified_page_without_duplicates(spark, tmp_path):
    (tmp_path / "run_1").mkdir()
    files = [tmp_path / "run_1" / f"search_1_page_{page_no}.html" for page_no in (1, 2)]
    for file in files:
        file.write_text("<p>")
    transfer.import_page_files(
        spark, str(tmp_path), f"{tmp_path}/out", files_per_batch=1
    )
    files[0].write_text("<p>anew")
    pages = transfer.import_page_files(
        spark, str(tmp_path), f"{tmp_path}/out", rescan=True
    )
    assert values(pages, "page_no", "chars") == [(1, 7), (2, 3)]


def test_jdbc_read_partitions_skewed_ids_evenly_and_uses_given_credentials(spark):
    ids = [-(2**63), *range(0, 1600, 4), 2**63 - 1]
    # The user and password are dummy test credentials.
    with connect(spark) as embedded, connect(
        spark, embedded.url, "clerk", "pw", 4
    ) as database:
        for name in State._fields:
            database.append(make_df(spark, name, [make_car(id) for id in ids]), name)
        df = database.read("clerk.offers", TABLE_SCHEMAS["offers"])
        partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
        assert (
            len(partition_sizes) == 4
            and sum(partition_sizes) == len(ids)
            and max(partition_sizes) < 0.3 * len(ids)
        )
        listings = transfer.database_read_listings(
            spark, embedded.url, user="clerk", connections=2
        )
        assert listings.count() == len(ids)


def test_jdbc_appends_accumulate_and_preserve_values(spark):
    df = make_df(
        spark,
        "staged_plans",
        EDGE_CASE_ROWS + [make_listing(-5), make_listing(None, name=None)],
    )
    with connect(spark) as database:
        database.append(df, "plans")
        database.append(df, "plans", batch_rows=2)
        assert_same_rows(
            database.read("plans", TABLE_SCHEMAS["staged_plans"]), df.union(df)
        )
        query = '(SELECT * FROM plans WHERE "id" < 0) negative'
        assert values(database.read(query, TABLE_SCHEMAS["offers"]), "id") == [-5, -5]


@dataclass(frozen=True)
class DuplicateUploadDatabase(Database):
    uploads: list = field(default_factory=list)

    def upload(self, df, table, batch_rows):
        super().upload(df if self.uploads else df.union(df.limit(1)), table, batch_rows)
        self.uploads.append(table)


def test_duplicate_task_commit_does_not_duplicate_rows(spark):
    with connect(spark) as embedded:
        database = DuplicateUploadDatabase(spark, embedded.url)
        database.append(
            make_df(spark, "offers", [make_listing(1), make_listing(2)]), "offers"
        )
        assert len(database.uploads) == 2
        assert values(database.read("offers", TABLE_SCHEMAS["offers"]), "id") == [1, 2]


def test_database_listings_match_listing_view(spark, odd_dir):
    with connect(spark) as database:
        for name in State._fields:
            database.append(read_table(spark, odd_dir, name), name)
        listings = transfer.database_read_listings(spark, database.url)
        expected = run_sql(
            odd_dir, f"SELECT * EXCLUDE (brand, model) FROM ({LISTING_VIEW_SQL})"
        )
        assert_same_rows(listings, expected)
