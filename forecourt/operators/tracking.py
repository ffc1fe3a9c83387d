"""Listing aggregations whose results do not depend on the order in which rows arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bitwise_not,
    collect_set,
    count_distinct,
    get,
    sort_array,
    struct,
    transform,
    unix_date,
)

from forecourt.operators.sieve import sifted
from forecourt.operators.skew import join_back
from forecourt.schemas import LISTING_COLUMNS

# An id can be reassigned to another car, so price history is keyed by both id and name.
CAR = ["id", "name"]

_TIE_BREAKERS = ["price", "km", "name", "pc_type", "model_year", "fuel", "area", "url"]


def latest_listing(listings: DataFrame) -> DataFrame:
    """Return the latest row for each id, by run and then crawl date, with its ``first_run``.

    Partial results can be merged: applying this to their union gives the result for all their rows.
    """
    first_run = "first_run" if "first_run" in listings.columns else "run_seq"
    # Bitwise NOT makes run and date sort descending, while the tie-breakers sort ascending.
    recency_keys = [bitwise_not("run_seq"), bitwise_not(unix_date("crawled_at"))]
    sort_key = struct(*recency_keys, *_TIE_BREAKERS, "crawled_at", "run_seq")
    return (
        listings.groupBy("id")
        .agg(F.min(sort_key).alias("latest"), F.min(first_run).alias("first_run"))
        .select("id", "latest.*", "first_run")
        .select(*LISTING_COLUMNS, "run_seq", "first_run")
    )


def get_latest_run_rows(listings: DataFrame) -> DataFrame:
    """Return each id's rows from its latest run, with its ``first_run``.

    These are the only rows ``latest_listing`` needs. Comparing whole rows requires a sort, whereas
    aggregating the minimum and maximum run per id does not.
    """
    bound_aggs = F.max("run_seq").alias("run_seq"), F.min("run_seq").alias("first_run")
    run_bounds = listings.groupBy("id").agg(*bound_aggs)
    join_keys = ["id", "run_seq"]
    return join_back(
        sifted(listings, run_bounds.select(join_keys)), run_bounds, join_keys, "inner"
    )


def price_histories(listings: DataFrame) -> DataFrame:
    """Collect each car's distinct (run, price) pairs into sorted ``prices``. Supports streaming."""
    prices = sort_array(collect_set(struct("run_seq", "price"))).alias("prices")
    return listings.dropna(subset=[*CAR, "price"]).groupBy(*CAR).agg(prices)


def price_drops(histories: DataFrame, min_percent: int) -> DataFrame:
    """Return each car's ``drops``: runs in which its lowest price fell by at least ``min_percent``.

    Every car with any two prices that far apart gets a row, so its earlier row is still overwritten
    when a late-arriving price leaves it with no drops.
    """

    def is_drop(old: Column, new: Column) -> Column:
        return (old > 0) & (
            new.cast("bigint") * 100 <= old.cast("bigint") * (100 - min_percent)
        )

    def is_first_in_run(entry: Column, index: Column) -> Column:
        return ~entry["run_seq"].eqNullSafe(get("prices", index - 1)["run_seq"])

    def with_previous(entry: Column, index: Column) -> Column:
        previous = get("lowest", index - 1)
        return struct(
            entry["run_seq"].alias("run_seq"),
            previous["run_seq"].alias("prev_run_seq"),
            previous["price"].alias("old_price"),
            entry["price"].alias("new_price"),
        )

    price_changes = transform("lowest", with_previous)
    drops = F.filter(
        price_changes, lambda change: is_drop(change["old_price"], change["new_price"])
    )
    return (
        histories.filter(is_drop(array_max("prices.price"), array_min("prices.price")))
        .withColumn("lowest", F.filter("prices", is_first_in_run))
        .select(*CAR, drops.alias("drops"))
    )


def daily_cars(listings_with_region: DataFrame) -> DataFrame:
    """Return one row per day, region and id with its price range."""
    return listings_with_region.groupBy("crawled_at", "region", "id").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )


def daily_supply(cars: DataFrame) -> DataFrame:
    """Aggregate ``daily_cars`` rows to a distinct id count and price range per day and region."""
    return cars.groupBy("crawled_at", "region").agg(
        count_distinct("id").alias("cars"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
