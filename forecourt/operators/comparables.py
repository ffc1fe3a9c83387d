"""Exact k-nearest-neighbour search by mileage, without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    flatten,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from forecourt.operators.skew import join_back, with_total_before
from forecourt.operators.view import PEER_KEY, with_peer_key
from forecourt.sources.scratch import materialize

_MILEAGE_KEY = [*PEER_KEY, "km"]
_BLOCK_KM = 8192


def comparable_sales(cars: DataFrame, k: int = 5) -> DataFrame:
    """For each unsold car, find the ``k`` sold cars of its model and year nearest in mileage.

    Ties are broken by lowest id. Cars with the same mileage have the same neighbours, so the search
    runs over distinct mileages: those with a sale are indexed in order, and each mileage with an
    unsold car looks up only the ``k`` positions on either side of it.
    """
    peers = with_peer_key(cars)
    unsold_df = peers.filter(~col("is_sold")).select("id", "price", *_MILEAGE_KEY)
    has_sales = size("sales") > 0
    mileages = materialize(_aggregate_by_mileage(peers, k))
    indexed_df = with_total_before(
        mileages, PEER_KEY, "km", has_sales.cast("int"), _BLOCK_KM
    )

    position = col("total_before")
    sold_df = indexed_df.filter(has_sales).select(
        *PEER_KEY,
        position.alias("place"),
        col("km").cast("bigint").alias("sold_km"),
        "sales"
    )
    lookups = indexed_df.filter("on_sale").select(
        *_MILEAGE_KEY, explode(sequence(position - k, position + k - 1)).alias("place")
    )

    def with_km_gap(sale: Column) -> Column:
        km_gap = F.abs(col("sold_km") - col("km")).alias("km_gap")
        return struct(
            km_gap, sale["id"].alias("sold_id"), sale["price"].alias("sold_price")
        )

    candidates = flatten(collect_list(transform("sales", with_km_gap)))
    nearest_df = (
        join_back(lookups, sold_df, [*PEER_KEY, "place"], "inner")
        .groupBy(*_MILEAGE_KEY)
        .agg(F.slice(sort_array(candidates), 1, k).alias("nearest"))
    )
    return (
        join_back(unsold_df, nearest_df, _MILEAGE_KEY, "inner")
        .select("id", "price", posexplode("nearest").alias("index", "sale"))
        .withColumn("rank", col("index") + 1)
        .select("id", "rank", "price", "sale.sold_id", "sale.sold_price", "sale.km_gap")
    )


def _aggregate_by_mileage(peers: DataFrame, k: int) -> DataFrame:
    """Per mileage key, flag whether any car is unsold and collect the ``k`` lowest-id sales.

    Ties are broken by id, so no other sale at that mileage can be selected.
    """
    id_window = Window.partitionBy(*_MILEAGE_KEY, "is_sold").orderBy("id")
    return (
        peers.withColumn("nth", row_number().over(id_window))
        .filter(col("nth") <= k)
        .groupBy(*_MILEAGE_KEY)
        .agg(
            bool_or(~col("is_sold")).alias("on_sale"),
            collect_list(when(col("is_sold"), struct("id", "price"))).alias("sales"),
        )
    )
