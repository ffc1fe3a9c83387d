"""Scheduled jobs that update the state and then process that single version of it.

Any location not specified defaults to a new directory under the shared scratch directory.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from forecourt.models.fair_price import fair_prices
from forecourt.operators import gate
from forecourt.operators.corrections import state_corrections
from forecourt.operators.extraction import SiteConfig
from forecourt.operators.kpis import count_conditions
from forecourt.operators.review import review_sheet
from forecourt.operators.run_calendar import fetch_runs
from forecourt.operators.view import priced_cars, join_state_tables, tracked_vehicles
from forecourt.plans import revision
from forecourt.plans.loader import Loader, read_snapshots
from forecourt.plans.publishing import Pages
from forecourt.settings import (
    DASHBOARD_DETAIL_URL,
    DEFAULT_MERGE_DATE,
    DEFAULT_REFRESH_DATE,
    DEFAULT_REVIEW_DATE,
    DETAIL_URL,
    TIME_ZONE,
)
from forecourt.sources.geography import read_branches
from forecourt.sources.scratch import Scratch, new_scratch_path
from forecourt.sources.tables import has_table, read_table
from forecourt.sources.versioned import VersionedTables


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_REFRESH_DATE,
    state_dir: str | None = None,
    archive_dir: str | None = None,
    output_dir: str | None = None,
    detail_url: str = DASHBOARD_DETAIL_URL,
    time_zone: str = TIME_ZONE,
    selectors: str | None = None,
) -> DataFrame:
    """Load the new runs' crawled pages, then publish the ``main``, ``brand`` and ``model`` pages.

    In addition to the standard validation, a run is rejected if a listing card was paired with
    another car's id. Verdicts and quarantined rows are written to ``reports``. Returns every
    published metric by page and item.
    """
    output_dir = output_dir or new_scratch_path(spark, "dashboard")
    locations = (state_dir, archive_dir, f"{output_dir}/reports")
    loader = Loader.at(spark, data_dir, *locations, time_zone=time_zone)
    result_pages, runs = (
        read_table(spark, data_dir, name) for name in ("result_pages", "crawl_runs")
    )
    loader.load_pages(
        result_pages,
        runs,
        SiteConfig(detail_url, time_zone, selectors),
        refuse_mispaired=True,
    )
    with Scratch(spark) as scratch:
        pages = Pages(loader.store.current(), scratch)
        main = pages.main(f"{output_dir}/main", data_dir, as_of)
        brands = pages.brands(f"{output_dir}/brand")["figures"]
        models = pages.models(f"{output_dir}/model")["figures"].dropDuplicates(
            ["model"]
        )
    prices = main["available"].groupBy("url").agg(F.min("price").alias("price"))
    count_columns = ["sold", "available"]
    parts = [
        _unpivot_metrics(
            "main", main["figures"], lit(""), list(count_conditions(lit(as_of)))
        ),
        _unpivot_metrics("region", main["regions"], col("region"), ["cnt"]),
        _unpivot_metrics(
            "brand",
            brands,
            col("brand"),
            [*count_columns, "mean_unsold_price", "mean_unsold_km"],
        ),
        _unpivot_metrics(
            "model",
            models,
            col("model"),
            [*count_columns, "mean_sold_price", "mean_sold_km"],
        ),
        _unpivot_metrics("car", prices, col("url"), ["price"]),
    ]
    return reduce(DataFrame.union, parts)


def stock_review_sheet(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_REVIEW_DATE,
    state_dir: str | None = None,
    archive_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the pending snapshots, then publish a ``sheet`` with one row per car for sale."""
    output = VersionedTables(spark, output_dir or new_scratch_path(spark, "review"))
    loader = Loader.at(
        spark, data_dir, state_dir, archive_dir, f"{output.path}/reports"
    )
    loader.load(*read_snapshots(spark, data_dir))
    state = loader.store.current()
    branches = read_branches(spark, data_dir)
    with Scratch(spark) as scratch:
        cars = scratch.table(priced_cars(state))
        price_estimates = fair_prices(cars, as_of)
        sheet = review_sheet(
            cars, tracked_vehicles(state), price_estimates, branches, as_of
        )
        return output.read("sheet", output.replace(sheet=sheet))


def retract_suspect_runs(
    spark: SparkSession,
    data_dir: str,
    runs: list[int] | None = None,
    state_dir: str | None = None,
    archive_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the pending snapshots, then retract ``runs`` (by default, those missing many cars).

    The next state version is the same as if those runs had been rejected. All other runs are
    retained regardless of source, and later loads skip the retracted ones. Publishes and returns
    ``corrections``, with one row per changed id.
    """
    output = VersionedTables(spark, output_dir or new_scratch_path(spark, "retraction"))
    loader = Loader.at(
        spark, data_dir, state_dir, archive_dir, f"{output.path}/reports"
    )
    if has_table(spark, data_dir, "listings"):
        loader.load(*read_snapshots(spark, data_dir))
    if runs is None:
        history = (
            read_table(spark, data_dir, name) for name in ("listings", "crawl_runs")
        )
        runs = [
            run.run_seq
            for run in fetch_runs(gate.volume_anomalies(*history).filter("suspect"))
        ]
    revision.require_journal_coverage(loader.store, runs)
    old_state = loader.store.current()
    revision.retract_runs(loader, set(runs))
    corrections = state_corrections(old_state, loader.store.current())
    return output.read("corrections", output.replace(corrections=corrections))


def merge_late_runs(
    spark: SparkSession,
    data_dir: str,
    runs: list[int] | None = None,
    as_of: date = DEFAULT_MERGE_DATE,
    state_dir: str | None = None,
    archive_dir: str | None = None,
    output_dir: str | None = None,
    detail_url: str = DETAIL_URL,
    time_zone: str = TIME_ZONE,
    selectors: str | None = None,
) -> DataFrame:
    """Load all sources into one state, then backfill late ``runs`` (by default, the retried ones).

    The sources, all optional, are the staged snapshot taken on ``as_of``, the listings and the
    pages. Other pending runs are published first. The next version is then the same as if the late
    runs had been loaded on time, and the ids it changes are written to ``corrections``. Returns
    that state, one row per id and plan, with a ``corrected`` flag.
    """
    output = VersionedTables(spark, output_dir or new_scratch_path(spark, "late-runs"))
    locations = (state_dir, archive_dir, f"{output.path}/reports")
    loader = Loader.at(spark, data_dir, *locations, time_zone=time_zone)
    if runs is None:
        retried = read_table(spark, data_dir, "crawl_runs").filter(col("attempt") > 1)
        runs = [run.run_seq for run in fetch_runs(retried)]
    revision.require_journal_coverage(loader.store, runs)
    site_config = SiteConfig(detail_url, time_zone, selectors)
    is_late = col("run_seq").isin(runs)
    revision.backfill_runs(loader, data_dir, ~is_late, site_config, staged_on=as_of)
    old_state = loader.store.current()
    revision.backfill_runs(loader, data_dir, is_late, site_config)
    new_state = loader.store.current()
    version = output.replace(corrections=state_corrections(old_state, new_state))
    corrected = output.read("corrections", version).select(
        "id", lit(True).alias("corrected")
    )
    return (
        join_state_tables(new_state)
        .join(corrected, "id", "left")
        .fillna({"corrected": False})
    )


def _unpivot_metrics(
    page: str, rows: DataFrame, item: Column, metric_names: list[str]
) -> DataFrame:
    metrics = [col(name).cast("bigint") for name in metric_names]
    wide = rows.select(lit(page).alias("page"), item.alias("item"), *metrics)
    return wide.unpivot(["page", "item"], metric_names, "figure", "value")
