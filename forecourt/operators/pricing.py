"""Pricing analysis: depreciation, peer comparison, price against mileage and payment plans.

Unless stated otherwise, functions take ``priced_cars``: one row per car with its lowest price.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    row_number,
    try_divide,
    try_multiply,
    try_subtract,
    when,
    xxhash64,
)

from forecourt.operators import quantiles
from forecourt.operators.skew import join_back
from forecourt.operators.view import MODEL_KEY, PEER_KEY, filter_named, with_peer_key

_SERIES_KEY = [*MODEL_KEY, "is_sold"]
_EPSILON = 1e-9
_EXACT_INTEGER_TYPE = "decimal(38, 0)"


def depreciation_curves(cars: DataFrame) -> DataFrame:
    """Return the median sold price per model and year, and its ratio to the newest year's."""
    sold_cars = with_peer_key(cars.filter("is_sold"))
    price_counts = quantiles.histogram(
        sold_cars, PEER_KEY, col("price"), total_km=F.sum("km")
    )
    newest_first = Window.partitionBy(*MODEL_KEY).orderBy(desc("year"))
    newest_price = first("median_price").over(newest_first)
    return (
        price_counts.groupBy(*PEER_KEY)
        .agg(
            F.sum("count").alias("cars"),
            (F.sum("total_km") / F.sum("count")).alias("mean_km"),
            quantiles.interpolated_quantile(0.5).alias("median_price"),
        )
        .withColumn("retention", try_divide("median_price", newest_price))
    )


def payment_plan_mix(tracked_cars: DataFrame, offers: DataFrame) -> DataFrame:
    """Return car count, share, mean cost and cheapest-plan count per brand, status and plan."""
    cost = col("monthly_cost")
    per_car = offers.groupBy("id").agg(
        when(count("*") > 1, F.min(cost)).alias("cheapest_of_several"),
        F.min("pc_type").alias("first_plan"),
    )
    cars = (
        filter_named(tracked_cars).select("id", "brand", "is_sold").join(per_car, "id")
    )
    # Count each car only under its first plan, so the counts sum to the brand's car count.
    brand_car_count = F.sum("counted_cars").over(Window.partitionBy("brand", "is_sold"))
    return (
        join_back(offers, cars, ["id"], "inner")
        .groupBy("brand", "is_sold", "pc_type")
        .agg(
            count("*").alias("cars"),
            count_if(col("pc_type") == col("first_plan")).alias("counted_cars"),
            avg(cost).alias("mean_monthly_cost"),
            count_if(cost == col("cheapest_of_several")).alias("cheapest_for"),
        )
        .withColumn("share", col("cars") / brand_car_count)
        .select(
            "brand",
            "is_sold",
            "pc_type",
            "cars",
            "share",
            "mean_monthly_cost",
            "cheapest_for",
        )
    )


def price_outliers(
    cars: DataFrame, min_peers: int = 4, iqr_factor: float = 1.5
) -> DataFrame:
    """Rate each unsold car's price using Tukey's fences over all cars of its model and year."""
    peers = with_peer_key(cars)
    quartiles = (
        quantiles.histogram(peers, PEER_KEY, col("price"))
        .groupBy(*PEER_KEY)
        .agg(
            F.sum("count").alias("peers"),
            quantiles.interpolated_quantile(0.25).alias("q1"),
            quantiles.interpolated_quantile(0.75).alias("q3"),
        )
    )
    price = col("price")
    q1 = col("q1")
    q3 = col("q3")
    rating = (
        when(col("peers") < min_peers, "unrated")
        .when(price < q1 - iqr_factor * (q3 - q1), "low")
        .when(price > q3 + iqr_factor * (q3 - q1), "high")
        .otherwise("normal")
    )
    on_sale = peers.filter(~col("is_sold")).select("id", *PEER_KEY, "price")
    return join_back(on_sale, quartiles, PEER_KEY).withColumn("rating", rating)


def best_value_frontier(cars: DataFrame) -> DataFrame:
    """Return the unsold cars on their model's Pareto frontier of price and mileage.

    Only the lowest mileage at each price can qualify, and only if every cheaper car has a higher
    mileage. The window therefore scans a model's distinct prices, avoiding pairwise comparisons.
    """
    on_sale = filter_named(cars.filter(~col("is_sold"))).select(
        "id", *MODEL_KEY, "price", "km"
    )
    by_price = Window.partitionBy(*MODEL_KEY).orderBy("price")
    min_cheaper_km = F.min("km").over(
        by_price.rowsBetween(Window.unboundedPreceding, -1)
    )
    frontier = (
        on_sale.groupBy(*MODEL_KEY, "price")
        .agg(F.min("km").alias("km"))
        .withColumn("beaten", (min_cheaper_km <= col("km")).eqNullSafe(True))
        .filter(~col("beaten"))
    )
    return join_back(on_sale, frontier, [*MODEL_KEY, "price", "km"], "left_semi")


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)


def _determinant(*column_names: str) -> Column:
    """Compute ``a * d - b * c`` for four integer columns; exact if the products fit 38 digits."""
    a, b, c, d = (col(name).cast(_EXACT_INTEGER_TYPE) for name in column_names)
    exact = try_subtract(try_multiply(a, d), try_multiply(b, c))
    return coalesce(exact.cast("double"), a.cast("double") * d - b.cast("double") * c)


def price_mileage_fit(cars: DataFrame, km_unit: int = 10_000) -> DataFrame:
    """Fit a least-squares line of price on mileage (in ``km_unit``) per model and status.

    The sums are accumulated as exact integers, so the result does not depend on row order.
    """
    x = col("km").cast("bigint")
    y = col("price").cast("bigint")
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    sums = (
        F.sum(term.cast(_EXACT_INTEGER_TYPE)).alias(name)
        for name, term in terms.items()
    )
    scaled_km_var = _determinant("cars", "x", "x", "xx")
    scaled_price_var = _determinant("cars", "y", "y", "yy")
    scaled_cov = _determinant("cars", "x", "y", "xy")
    fit = {
        "intercept": try_divide(_determinant("y", "x", "xy", "xx"), scaled_km_var),
        "slope": try_divide(scaled_cov * km_unit, scaled_km_var),
        "r2": try_divide(scaled_cov * scaled_cov, scaled_km_var * scaled_price_var),
    }
    return (
        filter_named(cars)
        .groupBy(*_SERIES_KEY)
        .agg(count("*").alias("cars"), *sums)
        .select(
            *_SERIES_KEY,
            "cars",
            *(_snap_to_zero(v).alias(name) for name, v in fit.items()),
        )
    )


def scatter_sample(cars: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Return a uniform, deterministic sample of at most ``size`` cars per model and status.

    The cars with the lowest hashes are selected. Spark applies the limit within each task before
    the shuffle, so no task shuffles more than ``size`` cars per group, even for a popular model.
    """
    points = filter_named(cars).select("id", *_SERIES_KEY, "price", "km")
    by_hash = Window.partitionBy(*_SERIES_KEY).orderBy(xxhash64(lit(seed), "id"), "id")
    sampled = points.withColumn("lot", row_number().over(by_hash)).filter(
        col("lot") <= size
    )
    group_sizes = points.groupBy(*_SERIES_KEY).agg(count("*").alias("group_size"))
    return sampled.join(group_sizes, _SERIES_KEY).select(*points.columns, "group_size")
