"""Joined views of the state tables, used as the base for reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from forecourt.functions.dates import extract_year
from forecourt.functions.text import brand_of, first_word, has_word, model_of
from forecourt.schemas import (
    OFFER_KEY,
    OFFER_PRICES,
    STATUS_COLUMNS,
    VEHICLE_ATTRIBUTES,
    State,
)

DISPLAY_COLUMNS = ["name", "price", "model_year", "km", "fuel", "area", "url"]
MODEL_KEY = ["brand", "model"]
PEER_KEY = [*MODEL_KEY, "year"]


def with_brand_model(df: DataFrame) -> DataFrame:
    """Add ``brand`` and ``model``, parsed from ``name``. A blank name has no brand."""
    return df.withColumns(
        {"brand": brand_of(col("name")), "model": model_of(col("name"))}
    )


def filter_named(df: DataFrame) -> DataFrame:
    """Keep the rows with a non-blank name, and add ``brand`` and ``model``."""
    name = col("name")
    return df.filter(has_word(name)).withColumns(
        {"brand": first_word(name), "model": model_of(name)}
    )


def with_peer_key(df: DataFrame) -> DataFrame:
    """Add ``brand``, ``model`` and ``year``, dropping rows without a brand or a parsable year."""
    with_year = filter_named(df).withColumn("year", extract_year(col("model_year")))
    return with_year.filter(col("year").isNotNull())


def join_state_tables(state: State) -> DataFrame:
    """Inner-join the three state tables on id, returning one row per id and plan."""
    joined = state.vehicles.join(state.offers, "id").join(state.sale_status, "id")
    return joined.select(
        *OFFER_KEY, *VEHICLE_ATTRIBUTES, *OFFER_PRICES, *STATUS_COLUMNS[1:]
    )


def display_rows(state: State) -> DataFrame:
    """Return the distinct dashboard listings. Plans with the same price are deduplicated."""
    prices = state.offers.select("id", "price").distinct()
    return (
        tracked_vehicles(state)
        .join(prices, "id")
        .select(*DISPLAY_COLUMNS, "is_sold")
        .distinct()
    )


def listing_view(state: State) -> DataFrame:
    """Return ``display_rows`` with ``brand`` and ``model`` added."""
    return with_brand_model(display_rows(state))


def status_with_attributes(state: State) -> DataFrame:
    """Left-join vehicle attributes onto the status rows, flagging matches with ``has_vehicle``."""
    vehicles = state.vehicles.withColumn("has_vehicle", lit(True))
    return state.sale_status.join(vehicles, "id", "left")


def tracked_vehicles(state: State) -> DataFrame:
    """Return one row per id that has both attributes and a status."""
    return state.vehicles.join(state.sale_status, "id")


def priced_cars(state: State) -> DataFrame:
    """Return one row per id present in all three tables, with its lowest asking ``price``."""
    prices = state.offers.groupBy("id").agg(F.min("price").alias("price"))
    return tracked_vehicles(state).join(prices, "id")


def integrity_problems(state: State) -> DataFrame:
    """Return one row per id and failed integrity check.

    The checks find ids that the dashboard would drop, duplicate or report under the wrong date.
    """
    names = state.vehicles.select("id", has_word(col("name")).alias("has_name"))
    prices_differ = (F.min("price") < F.max("price")).alias("prices_differ")
    prices = state.offers.groupBy("id").agg(prices_differ)
    checks = {
        "no_vehicle": col("has_name").isNull(),
        "no_offer": col("prices_differ").isNull(),
        "no_status": col("is_sold").isNull(),
        "several_prices": col("prices_differ"),
        "blank_name": ~col("has_name"),
        "sold_at_mismatch": col("is_sold") == col("sold_at").isNull(),
        "sold_before_listed": col("sold_at") < col("crawled_at"),
    }
    failed_checks = array_compact(
        array(*(when(fails, name) for name, fails in checks.items()))
    )
    combined = names.unionByName(prices, True).unionByName(state.sale_status, True)
    per_id = combined.groupBy("id").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    return per_id.select("id", explode(failed_checks).alias("problem"))
