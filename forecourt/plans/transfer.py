"""Import and export jobs for listings and pages: files, the CSV archive and relational databases."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from forecourt.operators import cleaning, regions
from forecourt.operators.extraction import SiteConfig
from forecourt.operators.view import display_rows, join_state_tables, tracked_vehicles
from forecourt.plans.intake import Intake
from forecourt.plans.loader import Loader, read_snapshots
from forecourt.plans.publishing import Pages, main_page_items
from forecourt.schemas import PAGE_KEY, TABLE_SCHEMAS, State
from forecourt.session import run_concurrently, step_settings
from forecourt.settings import DEFAULT_REPORT_DATE, DETAIL_URL, TIME_ZONE
from forecourt.sources import listing_files
from forecourt.sources.archive import read_archive, write_archive
from forecourt.sources.csv_snapshots import build_hourly_manifests, read_csv_snapshots
from forecourt.sources.database import DEFAULT_CONNECTIONS, connect
from forecourt.sources.database_state import DatabaseState
from forecourt.sources.journal import PAGES
from forecourt.sources.mirror import sync_tables
from forecourt.sources.page_files import store_pages, stream_page_files
from forecourt.sources.scratch import Scratch, new_scratch_path, materialize
from forecourt.sources.state import read_initial_state
from forecourt.sources.tables import (
    has_table,
    read_by_run,
    read_table,
    upsert_by_run,
    write_by_run,
)
from forecourt.streaming.runner import run_stream

_READ_ATTEMPTS = 3
# Keep files small enough for a task to sort one by run in memory, which avoids a shuffle.
_SHORT_FILES = {"spark.sql.files.maxRecordsPerFile": "500000"}
_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "1g"}


def import_page_files(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    from_run: int | None = None,
    rescan: bool = False,
    files_per_batch: int = 1_000_000,
    max_delay: str = "36500d",
    every: str | None = None,
) -> DataFrame:
    """Import the captured HTML files under ``folder`` into a page table partitioned by run.

    A single checkpointed stream reads each file once, for runs from ``from_run`` onward, so a late
    page is added to its run without affecting other pages. The stream tracks file names for
    ``max_delay`` and ignores older files. Pages recaptured under the same name need a ``rescan``.
    Returns each stored page's length and SHA-256, for reconciliation with the crawler's output.
    """
    output_dir = output_dir or new_scratch_path(spark, "pages")
    page_stream = stream_page_files(spark, folder, files_per_batch, max_delay)
    if from_run is not None:
        page_stream = page_stream.filter(col("run_seq") >= from_run)
    stream_id = (
        uuid.uuid4()
        if rescan
        else uuid.uuid5(uuid.NAMESPACE_URL, f"{folder}#{from_run}")
    )
    writer = page_stream.writeStream.foreachBatch(
        lambda batch, _: store_pages(batch, output_dir)
    )
    run_stream(spark, writer, f"{output_dir}/_imports/{stream_id}", every)
    pages = read_by_run(spark, output_dir, TABLE_SCHEMAS["result_pages"])
    char_count = length("html").cast("bigint").alias("chars")
    return pages.select(*PAGE_KEY, char_count, sha2("html", 256).alias("sha256"))


def import_listing_files(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Import the JSON Lines files under ``folder`` into typed ``listings``, partitioned by run.

    Reimporting a file replaces only that file's rows. Malformed lines are written to
    ``broken_lines`` with their file name. No cleaning is applied.
    """
    output_dir = output_dir or new_scratch_path(spark, "import")
    with Scratch(spark) as scratch:
        with step_settings(spark, _SHORT_FILES):
            lines = scratch.table(listing_files.read_listing_lines(spark, folder))
        valid_df = listing_files.get_valid_listings(lines)
        file_paths = lines.select("file_path").distinct()
        with step_settings(spark, _FILE_PER_TASK):
            listings, _ = run_concurrently(
                spark,
                partial(
                    upsert_by_run,
                    valid_df,
                    f"{output_dir}/listings",
                    file_paths,
                    gathered=True,
                ),
                partial(listing_files.quarantine, lines, f"{output_dir}/broken_lines"),
            )
    return listings.drop("file_path")


def import_csv_snapshots(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a crawler's hourly CSV exports into ``listings`` and ``crawl_runs`` tables.

    This migrates history collected without this library so that the load jobs and history reports
    can run on it. Each run is numbered by its hour. Returns the listings.
    """
    output_dir = output_dir or new_scratch_path(spark, "import")
    # Each file holds a single run, so the task that reads it can write its rows without a shuffle.
    snapshots = read_csv_snapshots(spark, folder)
    listings = write_by_run(snapshots, f"{output_dir}/listings.parquet", gathered=True)
    write_by_run(build_hourly_manifests(listings), f"{output_dir}/crawl_runs.parquet")
    return listings


def archive_snapshots(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive each complete run's cleaned rows as CSV by run hour, and return the archive."""
    archive_dir = archive_dir or new_scratch_path(spark, "archive")
    listings = cleaning.drop_nulls(read_table(spark, data_dir, "listings"))
    complete_runs = read_table(spark, data_dir, "crawl_runs").filter("complete")
    non_empty_runs = complete_runs.join(
        listings.select("run_seq").distinct(), "run_seq", "left_semi"
    )
    write_archive(cleaning.drop_duplicates(listings), non_empty_runs, archive_dir)
    return read_archive(spark, archive_dir)


def database_bulk_append(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "staged_plans",
    user: str | None = None,
    password: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Bulk append the staged snapshot to a database table and return the table's contents."""
    with connect(spark, url, user, password, connections) as database:
        database.append(read_table(spark, data_dir, "staged_plans"), table)
        return materialize(database.read(table, TABLE_SCHEMAS["staged_plans"]))


def database_read_listings(
    spark: SparkSession,
    url: str,
    vehicles: str = "vehicles",
    offers: str = "offers",
    sale_status: str = "sale_status",
    user: str | None = None,
    password: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Read the dashboard's sold and unsold listings from state tables in a database.

    The join and deduplication run in Spark, so strings are compared exactly regardless of the
    database's collation.
    """
    with connect(spark, url, user, password, connections) as database:
        return display_rows(
            DatabaseState(database, vehicles, offers, sale_status).read()
        )


def publish_overview_from_database(
    spark: SparkSession,
    url: str,
    data_dir: str,
    as_of: date = DEFAULT_REPORT_DATE,
    output_dir: str | None = None,
    vehicles: str = "vehicles",
    offers: str = "offers",
    sale_status: str = "sale_status",
    user: str | None = None,
    password: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Publish the main page, as ``market_overview`` does, from state tables in a database.

    ``data_dir`` only supplies the branches and the map. Status counts are pushed down to the
    database, which is not modified. The read is retried if a concurrent load changes those counts.
    Returns the page's counts, rates, regions and top brands, and the stock of each branch.
    """
    with connect(spark, url, user, password, connections) as database, Scratch(
        spark
    ) as scratch:
        db_state = DatabaseState(database, vehicles, offers, sale_status)
        for _ in range(_READ_ATTEMPTS):
            counts_before = scratch.table(db_state.status_counts())
            counts, *state_tables = scratch.tables(
                db_state.described_counts(), *db_state.read()
            )
            counts_after = scratch.table(db_state.status_counts())
            if (
                counts_before.exceptAll(counts_after)
                .union(counts_after.exceptAll(counts_before))
                .isEmpty()
            ):
                break
        else:
            raise RuntimeError(
                "The database's state changed during every attempt to read it"
            )
        state = State(*state_tables)
        page, branch_stock = run_concurrently(
            spark,
            partial(Pages(state, scratch).main, output_dir, data_dir, as_of, counts),
            partial(materialize, regions.branch_stock(tracked_vehicles(state))),
        )
    return main_page_items(page, branch_stock)


def ingest_pages_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    vehicles: str = "vehicles",
    offers: str = "offers",
    sale_status: str = "sale_status",
    merged_runs: str = "merged_runs",
    user: str | None = None,
    password: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
    archive_dir: str | None = None,
    report_dir: str | None = None,
    detail_url: str = DETAIL_URL,
    time_zone: str = TIME_ZONE,
    selectors: str | None = None,
) -> DataFrame:
    """Ingest pages as ``ingest_pages_to_state`` does, using a database as the only state store.

    An empty database is first seeded with the initial state. Each valid run newer than those in
    ``merged_runs`` is then bulk loaded into staging and merged in a single transaction, so a
    failure leaves the tables as they were after the previous run. Returns the state read back from
    the database, with one row per id and plan.
    """
    report_dir = report_dir or new_scratch_path(spark, "reports")
    intake = Intake(
        spark, report_dir, archive_dir or new_scratch_path(spark, "archive"), time_zone
    )
    pages, runs = (
        read_table(spark, data_dir, name) for name in ("result_pages", "crawl_runs")
    )
    with connect(spark, url, user, password, connections) as database, Scratch(
        spark
    ) as scratch:
        db_state = DatabaseState(database, vehicles, offers, sale_status, merged_runs)
        if (last_run := db_state.last_run()) is not None:
            pages = pages.filter(col("run_seq") > last_run)
        elif db_state.is_blank():
            db_state.fill(read_initial_state(spark, data_dir), scratch)
        extracted = intake.read_pages(
            pages, runs, SiteConfig(detail_url, time_zone, selectors), scratch
        )
        if validated := intake.judge(PAGES, *extracted, scratch):
            staged, _ = run_concurrently(
                spark,
                partial(validated.stage, scratch),
                partial(intake.record, validated),
            )
            for run in validated.accepted.runs:
                db_state.merge(staged.filter(col("run_seq") == run.run_seq), run)
        return materialize(join_state_tables(db_state.read()))


def sync_state_to_database(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    url: str | None = None,
    vehicles: str = "vehicles",
    offers: str = "offers",
    sale_status: str = "sale_status",
    user: str | None = None,
    password: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
    archive_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Load any pending snapshots, then atomically sync the three state tables to a database.

    Missing tables are first seeded from the initial state. After that only inserts, updates and
    deletes are sent, so the sync is idempotent. Returns the state read back from the database, with
    one row per id and plan. ``vehicle_change``, ``offer_change`` and ``status_change`` indicate
    whether each table's row was ``inserted``, ``updated`` or ``kept``.
    """
    with connect(spark, url, user, password, connections) as database, Scratch(
        spark
    ) as scratch:
        db_state = DatabaseState(database, vehicles, offers, sale_status)
        mirrors = dict(
            zip(("vehicle_change", "offer_change", "status_change"), db_state.mirrors())
        )
        initial_tables = zip(mirrors.values(), read_initial_state(spark, data_dir))
        missing_tables = [
            (mirror, df)
            for mirror, df in initial_tables
            if not database.has(mirror.table)
        ]
        sync_tables(database, missing_tables, scratch)

        loader = Loader.at(spark, data_dir, state_dir, archive_dir, report_dir)
        if has_table(spark, data_dir, "listings"):
            loader.load(*read_snapshots(spark, data_dir))
        applied_changes = sync_tables(
            database, list(zip(mirrors.values(), loader.store.current())), scratch
        )

        result = join_state_tables(db_state.read())
        for (column, mirror), changes in zip(mirrors.items(), applied_changes):
            change_types = changes.select(*mirror.key, col("change").alias(column))
            result = result.join(change_types, mirror.key, "left")
        return materialize(result.fillna("kept", list(mirrors)))
