"""Sales, inventory and pricing reports built from the current state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import chains, comparables, names, pricing, sales
from forecourt.operators.view import priced_cars, tracked_vehicles
from forecourt.settings import DEFAULT_REPORT_DATE
from forecourt.sources.geography import read_branches
from forecourt.sources.state import read_state
from forecourt.sources.tables import has_table, read_table


def _read_tracked_vehicles(
    spark: SparkSession, data_dir: str, state_dir: str | None
) -> DataFrame:
    return tracked_vehicles(read_state(spark, data_dir, state_dir))


def _read_priced_cars(
    spark: SparkSession, data_dir: str, state_dir: str | None
) -> DataFrame:
    return priced_cars(read_state(spark, data_dir, state_dir))


def daily_sales_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_REPORT_DATE,
    state_dir: str | None = None,
) -> DataFrame:
    """Return daily new listings and sales, with day-over-day change and a 7-day moving average."""
    return sales.daily_trend(read_state(spark, data_dir, state_dir).sale_status, as_of)


def weekly_brand_sales(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return weekly sales per brand, with market share, rank and week-over-week change."""
    return sales.weekly_brand_sales(_read_tracked_vehicles(spark, data_dir, state_dir))


def days_to_sell(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the mean, median and 90th percentile of days to sell for each model."""
    return sales.days_to_sell(_read_tracked_vehicles(spark, data_dir, state_dir))


def time_on_market_survival(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_REPORT_DATE,
    state_dir: str | None = None,
) -> DataFrame:
    """Return each brand's survival curve: the share of cars still unsold by days on market."""
    return sales.survival_curves(
        _read_tracked_vehicles(spark, data_dir, state_dir), as_of
    )


def stock_ageing(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_REPORT_DATE,
    state_dir: str | None = None,
) -> DataFrame:
    """Summarize each region's unsold stock by days-on-market band."""
    cars = _read_priced_cars(spark, data_dir, state_dir)
    return sales.stock_ageing(cars, read_branches(spark, data_dir), as_of)


def sell_through_cube(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_REPORT_DATE,
    state_dir: str | None = None,
) -> DataFrame:
    """Return stock, four-week sales and days of supply as a cube over region, brand and fuel."""
    vehicles = _read_tracked_vehicles(spark, data_dir, state_dir)
    return sales.sell_through_cube(vehicles, read_branches(spark, data_dir), as_of)


def depreciation_curves(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return each model's depreciation by model year, using the last asking price of sold cars."""
    return pricing.depreciation_curves(_read_priced_cars(spark, data_dir, state_dir))


def payment_plan_mix(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Summarize payment plans per brand: share of cars, mean cost and how often each is cheapest."""
    state = read_state(spark, data_dir, state_dir)
    return pricing.payment_plan_mix(tracked_vehicles(state), state.offers)


def price_outliers(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Rate each unsold car's price against its peers to flag bargains and data entry errors."""
    return pricing.price_outliers(_read_priced_cars(spark, data_dir, state_dir))


def comparable_sales(
    spark: SparkSession, data_dir: str, k: int = 5, state_dir: str | None = None
) -> DataFrame:
    """For each unsold car, find the ``k`` sold cars of its model and year nearest in mileage."""
    return comparables.comparable_sales(
        _read_priced_cars(spark, data_dir, state_dir), k
    )


def best_value_frontier(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the unsold cars on each model's Pareto frontier of price and mileage."""
    return pricing.best_value_frontier(_read_priced_cars(spark, data_dir, state_dir))


def price_mileage_fit(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Fit a linear regression of price on mileage per model, separately for sold and unsold cars."""
    return pricing.price_mileage_fit(_read_priced_cars(spark, data_dir, state_dir))


def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 50, state_dir: str | None = None
) -> DataFrame:
    """Uniformly sample sold and unsold cars separately for each price-mileage scatter plot."""
    return pricing.scatter_sample(_read_priced_cars(spark, data_dir, state_dir), size)


def same_car_chains(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Group ids that are probably relistings of one car, and so counted as multiple sales."""
    return chains.build_relisting_chains(
        _read_tracked_vehicles(spark, data_dir, state_dir)
    )


def unify_model_names(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Map each free-text name to a canonical brand and model across trims, prefixes and spellings.

    If ``data_dir`` has a ``model_catalog``, models that it lists separately are not merged.
    """
    return _unify_vehicle_names(
        read_state(spark, data_dir, state_dir).vehicles, data_dir
    )


def top_unified_models(
    spark: SparkSession, data_dir: str, k: int = 10, state_dir: str | None = None
) -> DataFrame:
    """Return each brand's top ``k`` models by sales, aggregated across trims and spellings."""
    state = read_state(spark, data_dir, state_dir)
    return names.top_canonical_models(
        tracked_vehicles(state), _unify_vehicle_names(state.vehicles, data_dir), k
    )


def _unify_vehicle_names(vehicles: DataFrame, data_dir: str) -> DataFrame:
    spark = vehicles.sparkSession
    canonical_names = names.canonicalize_names(vehicles)
    if not has_table(spark, data_dir, "model_catalog"):
        return canonical_names
    return names.apply_catalog_models(
        canonical_names, read_table(spark, data_dir, "model_catalog")
    )
