"""Aggregates over the full snapshot history that shuffle sketches and counts instead of rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from forecourt.operators.view import MODEL_KEY, filter_named


def rolling_vehicle_counts(listings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return row counts and approximate daily and 7-day distinct car counts per branch and day.

    The rolling count unions the daily HyperLogLog sketches. The default sketch size has a relative
    error of about 0.8%.
    """
    rolling_window = (
        Window.partitionBy("area").orderBy(unix_date("crawled_at")).rangeBetween(-6, 0)
    )
    return (
        listings.dropna(subset=["id", "area", "crawled_at"])
        .groupBy("area", "crawled_at")
        .agg(
            count("*").alias("sightings"),
            hll_sketch_agg("id", sketch_bits).alias("ids"),
        )
        .withColumn("cars_day", hll_sketch_estimate("ids"))
        .withColumn(
            "cars_7d", hll_sketch_estimate(hll_union_agg("ids").over(rolling_window))
        )
        .drop("ids")
    )


def price_quantiles(listings: DataFrame, accuracy: int = 500) -> DataFrame:
    """Return the row count and approximate p10, p50 and p90 prices per brand and day.

    The relative rank error is ``1 / accuracy``.
    """
    percentiles = [10, 50, 90]
    estimates = percentile_approx("price", [p / 100 for p in percentiles], accuracy)
    return (
        filter_named(listings.dropna(subset=["price", "crawled_at"]))
        .groupBy("brand", "crawled_at")
        .agg(count("*").alias("n"), estimates.alias("prices"))
        .withColumns({f"p{p}": col("prices")[i] for i, p in enumerate(percentiles)})
        .drop("prices")
    )


def frequent_models(listings: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the models that make up at least ``min_percent`` of named rows, with the ``total``.

    Pre-aggregating by name reduces each partition to its distinct names, which makes exact counts
    cheaper than a sketch that would have to split the name of every row.
    """
    counts = (
        filter_named(listings.groupBy("name").count())
        .groupBy(*MODEL_KEY)
        .agg(F.sum("count").alias("sightings"))
    )
    counts_with_total = counts.withColumn(
        "total", counts.agg(F.sum("sightings")).scalar()
    )
    return counts_with_total.filter(
        col("sightings") * 100 >= col("total") * min_percent
    )
