"""Entity resolution for cars that are marked sold and soon relisted under a new id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from forecourt.operators.components import connected_components
from forecourt.operators.skew import join_back
from forecourt.sources.scratch import Scratch, materialize

_MATCH_KEY = ["name", "model_year", "fuel"]
_PROFILE_COLUMNS = [*_MATCH_KEY, "km", "crawled_at", "left_on"]

# Match candidates are bucketed into mileage and time cells to reduce skew from common models.
_CELL_KM = 1024
_CELL_DAYS = 64


def build_relisting_chains(
    tracked: DataFrame, max_days: int = 14, max_km: int = 500
) -> DataFrame:
    """Return every id with its relisting chain's lowest id, id count and sale count.

    A sold id is linked to any id with the same name, model year and fuel that was listed within
    ``max_days`` after the sale with at most ``max_km`` additional mileage. A chain is a connected
    component of these links. Ids with identical profiles have the same links, so they are
    collapsed into a single node.
    """
    cars = tracked.withColumn("left_on", when(col("is_sold"), col("sold_at")))
    with Scratch(tracked.sparkSession) as scratch:
        profiles = scratch.table(
            cars.filter(col("name") != "")
            .groupBy(*_PROFILE_COLUMNS)
            .agg(
                F.min("id").alias("node"),
                count("*").alias("ids"),
                count_if("is_sold").alias("sales"),
            )
        )
        components = connected_components(
            build_spanning_edges(profiles, max_days, max_km), scratch
        )
        linked_profiles = materialize(profiles.join(components, "node"))
    chains = linked_profiles.groupBy("component").agg(
        F.min("node").alias("chain_id"),
        F.sum("ids").alias("chain_size"),
        F.sum("sales").alias("chain_sales"),
    )
    return join_back(
        cars, join_back(linked_profiles, chains, ["component"]), _PROFILE_COLUMNS
    ).select(
        "id",
        coalesce("chain_id", "id").alias("chain_id"),
        coalesce("chain_size", lit(1)).alias("chain_size"),
        coalesce("chain_sales", col("is_sold").cast("bigint")).alias("chain_sales"),
    )


def build_spanning_edges(profiles: DataFrame, max_days: int, max_km: int) -> DataFrame:
    """Return a linear number of edges (``a``, ``b``) with the same connectivity as all links.

    For each match key and listing day, that day's listings and the sales they could follow are
    sorted by mileage. A sale matches a contiguous range of those listings, so it is enough to link
    each row to the next listing when that listing is within ``max_km`` of the nearest sale at or
    before the row.
    """
    km, is_listing = col("km"), col("is_listing")
    first_day = col("first_day")
    last_day = col("last_day")
    common_cols = [*_MATCH_KEY, "node", km.cast("bigint")]
    listings = profiles.select(*common_cols, unix_date("crawled_at"), lit(True))
    sales = profiles.dropna(subset="left_on").select(
        *common_cols, unix_date("left_on"), lit(False)
    )
    last_km = when(is_listing, km).otherwise(km + max_km)
    km_cells = sequence(floor(km / _CELL_KM), floor(last_km / _CELL_KM))
    day_cells = sequence(floor(first_day / _CELL_DAYS), floor(last_day / _CELL_DAYS))
    cell_key = ["km_cell", "day_cell", *_MATCH_KEY]

    # The leading hash only speeds up the sorts, which would otherwise compare long names.
    km_window = Window.partitionBy(
        xxhash64("cell_hash", "day"), "day", "cell_hash", *cell_key
    ).orderBy("km", "is_listing", "node")
    next_listing = expr(
        "lead(IF(is_listing, struct(km, node), NULL)) IGNORE NULLS"
    ).over(km_window)
    running_window = km_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    km_upper_bound = F.max(when(~is_listing, km)).over(running_window) + max_km
    bucketed_df = (
        listings.union(sales)
        .toDF(*_MATCH_KEY, "node", "km", "first_day", "is_listing")
        .withColumn(
            "last_day", when(is_listing, first_day).otherwise(first_day + max_days)
        )
        .withColumn("km_cell", explode(km_cells))
        .withColumn("day_cell", explode(day_cells))
    )
    listing_days = (
        bucketed_df.filter(is_listing)
        .groupBy(*cell_key)
        .agg(collect_set(first_day).alias("days"))
    )
    days_in_range = F.filter("days", lambda day: day.between(first_day, last_day))
    return (
        join_back(bucketed_df, listing_days, cell_key, "inner")
        .withColumn("cell_hash", xxhash64(*cell_key))
        .withColumn("day", explode(days_in_range))
        .withColumns({"next": next_listing, "reach": km_upper_bound})
        .filter(col("next.km") <= col("reach"))
        .select(col("node").alias("a"), col("next.node").alias("b"))
    )
