"""Reports on the snapshot history.

Reports that track vehicles across runs use only rows without nulls from complete runs. Other runs
are skipped and never count as an absence.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import closing, confirmation, estimates, history
from forecourt.operators.cleaning import drop_nulls
from forecourt.operators.run_calendar import RunCalendar
from forecourt.operators.view import tracked_vehicles
from forecourt.sources.geography import read_branches, read_map_regions
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.state import read_initial_state
from forecourt.sources.tables import read_table
from forecourt.sources.versioned import VersionedTables


def _load_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, RunCalendar]:
    listings = drop_nulls(read_table(spark, data_dir, "listings"))
    manifests = read_table(spark, data_dir, "crawl_runs")
    return listings, RunCalendar.of_complete_runs(listings, manifests)


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles added, removed or changed between consecutive runs."""
    return history.change_feed(*_load_history(spark, data_dir))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous listing period, including sales a relisting erases from the state."""
    return history.listing_spells(*_load_history(spark, data_dir))


def confirmed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per day and brand, net of missed crawls and relistings under any id.

    Covers the initial state and all subsequent snapshots.
    """
    vehicles = tracked_vehicles(read_initial_state(spark, data_dir))
    return confirmation.confirmed_sales(vehicles, *_load_history(spark, data_dir))


def vehicle_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each id's attribute history as the SCD Type 2 table ``vehicle_versions``."""
    output = VersionedTables(spark, output_dir or new_scratch_path(spark, "versions"))
    versions = history.vehicle_versions(*_load_history(spark, data_dir))
    return output.read("vehicle_versions", output.replace(vehicle_versions=versions))


def offer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment plans that were added, dropped or repriced."""
    calendar = RunCalendar.of(
        read_table(spark, data_dir, "crawl_runs").filter("complete")
    )
    return history.offer_changes(
        drop_nulls(read_table(spark, data_dir, "listings")), calendar
    )


def reappearing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reappearance of a sold id as id reuse, a single missed crawl or a relisting."""
    return history.reappearing_ids(*_load_history(spark, data_dir))


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's inferred sales that were later reversed because the id reappeared."""
    return history.sales_restatements(*_load_history(spark, data_dir))


def branch_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers of listed vehicles between branches and regions."""
    return history.branch_transfers(
        *_load_history(spark, data_dir), read_branches(spark, data_dir)
    )


def markdowns_before_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of price cuts before a sale, per brand."""
    return history.markdowns_before_sale(*_load_history(spark, data_dir))


def daily_closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day stock count and total asking price per region."""
    geography = read_branches(spark, data_dir), read_map_regions(spark, data_dir)
    return closing.daily_closing_stock(*_load_history(spark, data_dir), *geography)


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily asking-price index per brand from vehicles matched across days."""
    return closing.matched_price_index(*_load_history(spark, data_dir))


def approx_rolling_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per branch, daily and over a rolling seven-day window."""
    return estimates.rolling_vehicle_counts(read_table(spark, data_dir, "listings"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the low, median and high asking-price quantiles per brand and day."""
    return estimates.price_quantiles(read_table(spark, data_dir, "listings"))


def approx_frequent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models that account for at least 1% of all listing rows."""
    return estimates.frequent_models(read_table(spark, data_dir, "listings"))
