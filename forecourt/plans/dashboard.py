"""Jobs that build the dashboard's three pages, plus a standalone job for each of their datasets.

A page job reads one version of the state and publishes all its tables together to ``output_dir``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import catalog, regions, view
from forecourt.plans.publishing import Pages, region_map, selected_page_items, stacked
from forecourt.settings import DEFAULT_BRAND, DEFAULT_MODEL, DEFAULT_REPORT_DATE
from forecourt.sources.scratch import Scratch, new_scratch_path
from forecourt.sources.state import read_state


def market_overview(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_REPORT_DATE,
    state_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the main page: ``figures``, ``top_brands``, ``regions`` and ``available`` cars.

    Returns the ``figures`` table: stock, total, daily and weekly sales, and their four rates.
    """
    with Scratch(spark) as scratch:
        pages = Pages(read_state(spark, data_dir, state_dir), scratch)
        return pages.main(output_dir, data_dir, as_of)["figures"]


def brand_pages(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish every brand's page: ``figures``, ``top_models`` and ``available`` cars by brand.

    Returns the ``figures`` table: sales, stock, and the mean price and mileage of unsold cars.
    """
    with Scratch(spark) as scratch:
        return Pages(read_state(spark, data_dir, state_dir), scratch).brands(
            output_dir
        )["figures"]


def model_pages(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish every model's page: ``figures``, chart ``points`` and ``available`` cars by model.

    Returns the ``figures`` table: sales, stock, and the mean price and mileage of sold cars.
    """
    with Scratch(spark) as scratch:
        return Pages(read_state(spark, data_dir, state_dir), scratch).models(
            output_dir
        )["figures"]


def publish_selected_page(
    spark: SparkSession,
    data_dir: str,
    brand: str | None = None,
    model: str | None = None,
    state_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the page for one brand or model to the ``brand`` or ``model`` subdirectory.

    If no brand is given, both pages are published for the dashboard's default selection. A brand or
    model with no sales is not selectable: its page is empty, and its ``selection`` table records
    this. Returns each page's metrics, chart data and available cars.
    """
    if brand is not None:
        selections = {"brand" if model is None else "model": (brand, model)}
    elif model is None:
        selections = {
            "brand": (DEFAULT_BRAND, None),
            "model": (DEFAULT_BRAND, DEFAULT_MODEL),
        }
    else:
        raise ValueError("A model is chosen under its brand")
    output_dir = output_dir or new_scratch_path(spark, "dashboard")
    with Scratch(spark) as scratch:
        pages = Pages(read_state(spark, data_dir, state_dir), scratch)
        items_by_page = {
            page: selected_page_items(
                pages.selected(f"{output_dir}/{page}", *selection)
            )
            for page, selection in selections.items()
        }
    return stacked("page", items_by_page)


def listing_view(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the sold and unsold listings shown on the dashboard, with brand and model."""
    return view.listing_view(read_state(spark, data_dir, state_dir))


def available_listings(
    spark: SparkSession,
    data_dir: str,
    brand: str = DEFAULT_BRAND,
    model: str = DEFAULT_MODEL,
    state_dir: str | None = None,
) -> DataFrame:
    """Return the cars for sale in three scopes: all cars, ``brand`` and ``model``."""
    return catalog.available_by_scope(
        listing_view(spark, data_dir, state_dir), brand, model
    )


def brand_options(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the brand selector options: every brand with at least one sale."""
    return catalog.brand_options(listing_view(spark, data_dir, state_dir))


def model_options(
    spark: SparkSession,
    data_dir: str,
    brand: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Return the model selector options: models with sales, for every brand or only ``brand``."""
    return catalog.model_options(listing_view(spark, data_dir, state_dir), brand)


def branch_stock(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count the cars for sale at each branch."""
    return regions.branch_stock(
        view.tracked_vehicles(read_state(spark, data_dir, state_dir))
    )


def region_stock_map(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the number of cars for sale in each map region, with the region's coordinates."""
    return region_map(
        view.tracked_vehicles(read_state(spark, data_dir, state_dir)), data_dir
    )


def top_brands(
    spark: SparkSession, data_dir: str, k: int = 10, state_dir: str | None = None
) -> DataFrame:
    """Return the top ``k`` brands by number of sales."""
    return catalog.top_brands(listing_view(spark, data_dir, state_dir), k)


def top_models_per_brand(
    spark: SparkSession,
    data_dir: str,
    brand: str | None = None,
    k: int = 10,
    state_dir: str | None = None,
) -> DataFrame:
    """Return each brand's best-selling models and their shares of its pie chart."""
    return catalog.top_models(listing_view(spark, data_dir, state_dir), brand, k)


def listings_with_group_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return every listing with its brand and model counts, computed separately by sale status."""
    return catalog.with_group_counts(listing_view(spark, data_dir, state_dir))


def price_mileage_points(
    spark: SparkSession,
    data_dir: str,
    brand: str | None = None,
    model: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Return the price vs. mileage chart points for every selectable model."""
    return catalog.price_mileage_points(
        listing_view(spark, data_dir, state_dir), brand, model
    )
