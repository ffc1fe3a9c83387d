"""Jobs that load crawl runs into the state, and queries that replay those runs.

The state tables in ``data_dir`` hold the initial state and are never modified. Unspecified
locations default to new directories under the shared scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.operators import catalog, extraction, replay
from forecourt.operators.folding import unfold_runs
from forecourt.operators.view import (
    DISPLAY_COLUMNS,
    join_state_tables,
    with_brand_model,
)
from forecourt.plans import revision
from forecourt.plans.loader import Loader, accepted_history, read_snapshots
from forecourt.settings import DEFAULT_PAST_DATE, DETAIL_URL, TIME_ZONE
from forecourt.sources.scratch import Scratch, new_scratch_path, materialize
from forecourt.sources.state import StateStore, read_initial_state
from forecourt.sources.tables import read_table


def ingest_pages_to_state(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    archive_dir: str | None = None,
    report_dir: str | None = None,
    detail_url: str = DETAIL_URL,
    time_zone: str = TIME_ZONE,
    selectors: str | None = None,
) -> DataFrame:
    """Parse each new run's captured pages into listings and merge the accepted runs into the state.

    In addition to the standard checks, a run is rejected if a search was interrupted or a card
    cannot be parsed. A mismatch with the advertised count is only reported. Unparseable cards are
    written to ``bad_cards`` in ``report_dir``. Returns the final state, one row per id and plan.
    """
    loader = Loader.at(
        spark, data_dir, state_dir, archive_dir, report_dir, time_zone=time_zone
    )
    pages, runs = (
        read_table(spark, data_dir, name) for name in ("result_pages", "crawl_runs")
    )
    loader.load_pages(
        pages, runs, extraction.SiteConfig(detail_url, time_zone, selectors)
    )
    return join_state_tables(loader.store.current())


def load_snapshots(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    archive_dir: str | None = None,
    report_dir: str | None = None,
    keep_ledger: bool = False,
) -> DataFrame:
    """Clean, archive, stage and merge all pending snapshots, inferring sales and relistings.

    Runs that the state already includes are skipped. Returns the final state, one row per id and
    plan.
    """
    loader = Loader.at(
        spark, data_dir, state_dir, archive_dir, report_dir, keep_ledger=keep_ledger
    )
    loader.load(*read_snapshots(spark, data_dir))
    return join_state_tables(loader.store.current())


def load_witnessed_snapshots(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    archive_dir: str | None = None,
    report_dir: str | None = None,
    max_miss_rate: float = 0.05,
    reach: int = 2,
) -> DataFrame:
    """Like ``load_snapshots``, but accept a spike in sales only after later runs confirm it.

    A run missing more than ``max_miss_rate`` of the recently listed vehicles is deferred for
    ``reach`` more runs. If that share has reappeared by then, the crawl missed them and the run is
    rejected as ``short``. Earlier runs are merged immediately. Verification results are written to
    ``witnesses`` in ``report_dir``. Returns the final state, one row per id and plan.
    """
    loader = Loader.at(spark, data_dir, state_dir, archive_dir, report_dir)
    loader.load_witnessed(*read_snapshots(spark, data_dir), max_miss_rate, reach)
    return join_state_tables(loader.store.current())


def state_on_day(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_PAST_DATE,
    ids: list[int] | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Return the state after the last snapshot on or before ``as_of``, one row per id and plan.

    Pass ``ids`` to filter the result. The current journal in ``state_dir`` is replayed, so
    late-arriving runs are included, retracted runs are excluded, and no version needs to have been
    published on that date. ``state_dir`` is not modified. If it is omitted, the snapshots in
    ``data_dir`` are first loaded into a new state store.
    """
    if state_dir:
        store = StateStore(spark, state_dir, data_dir)
    else:
        store = StateStore(spark, new_scratch_path(spark, "state"), data_dir)
        Loader(store, new_scratch_path(spark, "reports")).load(
            *read_snapshots(spark, data_dir)
        )
    id_filter = lit(True) if ids is None else col("id").isin(ids)
    with Scratch(spark) as scratch:
        return materialize(
            join_state_tables(
                revision.get_state_as_of(store, as_of, id_filter, scratch)
            )
        )


def rebuild_state_from_archive(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    archive_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Rebuild the state from the snapshot history alone, as the next version in ``state_dir``.

    Reads the listings table, or the CSV archive if ``archive_dir`` is set. The archive holds one
    run per hour, so the other runs are reported as superseded and data unique to them is lost.
    The result is equivalent to loading the history run by run into empty tables.
    """
    listings, runs = read_snapshots(spark, data_dir, archive_dir)
    store = StateStore(spark, state_dir or new_scratch_path(spark, "state"))
    Loader(store, report_dir or new_scratch_path(spark, "reports")).rebuild(
        listings, runs
    )
    return join_state_tables(store.current())


def top_brands_from_history(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compute the ``k`` best-selling brands from the raw snapshots without persisting any state."""
    with Scratch(spark) as scratch:
        listings, runs = read_snapshots(spark, data_dir)
        folded, calendar = accepted_history(listings, runs, scratch, dated=False)
        sold = (
            replay.last_listings_of_sold(folded, calendar)
            .select(*DISPLAY_COLUMNS)
            .distinct()
        )
        view = with_brand_model(sold).withColumn("is_sold", lit(True))
        return materialize(catalog.top_brands(view, k))


def overview_after_each_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview counts after each accepted run, starting from the initial state."""
    with Scratch(spark) as scratch:
        folded, calendar = accepted_history(*read_snapshots(spark, data_dir), scratch)
        sightings = replay.sightings_by_id(unfold_runs(folded), calendar)
        initial_state = read_initial_state(spark, data_dir)
        return materialize(
            replay.counts_after_each_run(initial_state, sightings, calendar)
        )
