"""Sales velocity and stock ageing: trends, time to sell and turnover."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    grouping_id,
    lag,
    lit,
    log1p,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from forecourt.functions.dates import week_start
from forecourt.functions.numbers import percent_change
from forecourt.functions.text import first_word
from forecourt.operators import quantiles
from forecourt.operators.regions import with_region
from forecourt.operators.view import MODEL_KEY, filter_named

# Maps each age band's label to its inclusive upper bound in days on sale.
AGE_BANDS = {"0-7": 7, "8-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BAND = "91+"


def daily_trend(sale_status: DataFrame, as_of: date) -> DataFrame:
    """Count new listings and sales per day from the first listing to ``as_of``, zero-filled."""
    first_day = col("first_day")
    last_day = lit(as_of)
    date_spine = (
        sale_status.agg(F.min("crawled_at").alias("first_day"))
        .filter(first_day <= last_day)
        .select(explode(sequence(first_day, last_day)).alias("day"))
    )
    listings = sale_status.select(
        col("crawled_at").alias("day"), lit(False).alias("sale")
    )
    sales = sale_status.filter("is_sold").select("sold_at", lit(True))
    counts = (
        listings.union(sales)
        .groupBy("day")
        .agg(count_if(~col("sale")).alias("listed"), count_if("sale").alias("sold"))
    )
    # This unpartitioned window is safe: it has one row per day, regardless of inventory size.
    by_day = Window.orderBy("day")
    return (
        date_spine.join(counts, "day", "left")
        .fillna(0)
        .withColumn("change_pct", percent_change(col("sold"), lag("sold").over(by_day)))
        .withColumn("sold_7d_mean", avg("sold").over(by_day.rowsBetween(-6, 0)))
    )


def dated_sales(tracked_cars: DataFrame) -> DataFrame:
    """Return the sold cars that have a sale date and a brand."""
    return filter_named(
        tracked_cars.filter(col("is_sold") & col("sold_at").isNotNull())
    )


def weekly_brand_sales(tracked_cars: DataFrame) -> DataFrame:
    """Return sales per brand and Monday-to-Sunday week, with change, market share and rank."""
    sold = col("sold")
    by_week = Window.partitionBy("week_start")
    by_brand = Window.partitionBy("brand").orderBy(unix_date("week_start"))
    previous_week = by_brand.rangeBetween(-7, -7)
    return (
        dated_sales(tracked_cars)
        .groupBy(week_start(col("sold_at")).alias("week_start"), "brand")
        .agg(count("*").alias("sold"))
        .withColumn("sold_last_week", zeroifnull(F.sum(sold).over(previous_week)))
        .withColumn("change_pct", percent_change(sold, col("sold_last_week")))
        .withColumn("share", sold / F.sum(sold).over(by_week))
        .withColumn("rank", row_number().over(by_week.orderBy(sold.desc(), "brand")))
    )


def days_to_sell(tracked_cars: DataFrame) -> DataFrame:
    """Return the mean, median and 90th percentile of days from listing to sale per model."""
    days = datediff("sold_at", "crawled_at")
    durations = quantiles.histogram(
        dated_sales(tracked_cars).filter(days >= 0), MODEL_KEY, days
    )
    return durations.groupBy(*MODEL_KEY).agg(
        F.sum("count").alias("sold"),
        (F.sum(col("value") * col("count")) / F.sum("count")).alias("mean_days"),
        quantiles.nearest_rank_percentile(50).alias("median_days"),
        quantiles.nearest_rank_percentile(90).alias("p90_days"),
    )


def survival_curves(tracked_cars: DataFrame, as_of: date) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of cars unsold, per brand and days listed.

    Cars still on sale are right-censored: they count as at risk up to ``as_of``.
    """
    end_date = when(col("is_sold"), col("sold_at")).otherwise(lit(as_of))
    by_days = Window.partitionBy("brand").orderBy("days")
    cars = col("cars")
    sold = col("sold")
    at_risk = col("at_risk")
    prior_exits = F.sum(cars).over(by_days) - cars
    survival = exp(F.sum(log1p(-sold / at_risk)).over(by_days))
    return (
        filter_named(tracked_cars)
        .withColumn("days", datediff(end_date, "crawled_at"))
        .filter(col("days") >= 0)
        .groupBy("brand", "days")
        .agg(count("*").alias("cars"), count_if("is_sold").alias("sold"))
        .withColumn(
            "at_risk", F.sum(cars).over(Window.partitionBy("brand")) - prior_exits
        )
        .filter(sold > 0)
        .withColumn("survival", when(sold == at_risk, 0.0).otherwise(survival))
        .select("brand", "days", "at_risk", "sold", "survival")
    )


def age_band(age: Column) -> Column:
    """Return the age band label for a number of days on sale."""
    band_matches = [
        when(age <= max_days, label) for label, max_days in AGE_BANDS.items()
    ]
    return coalesce(*band_matches, lit(OLDEST_BAND))


def stock_ageing(cars: DataFrame, branches: DataFrame, as_of: date) -> DataFrame:
    """Return the count and total asking price of unsold cars per region and age band."""
    age = datediff(lit(as_of), "crawled_at")
    by_branch = (
        cars.filter(~col("is_sold"))
        .groupBy("area", age_band(age).alias("band"))
        .agg(count("*").alias("cars"), F.sum("price").alias("stock_value"))
    )
    return (
        with_region(by_branch, branches)
        .groupBy("region", "band")
        .agg(F.sum("cars").alias("cars"), F.sum("stock_value").alias("stock_value"))
        .withColumn(
            "share", col("cars") / F.sum("cars").over(Window.partitionBy("region"))
        )
    )


def sell_through_cube(
    tracked_cars: DataFrame, branches: DataFrame, as_of: date, days: int = 28
) -> DataFrame:
    """Compare stock with recent sales for every combination of region, brand and fuel.

    A rolled-up dimension shows ``*``; ``level`` is the grouping id (4 for region, 2 for brand, 1
    for fuel). Rows are pre-aggregated, so only the counts are expanded into the 8 grouping sets.
    """
    dimensions = ["region", "brand", "fuel"]
    sold_recently = col("sold_at").between(as_of - timedelta(days=days - 1), as_of)
    base_counts = (
        tracked_cars.filter(~col("is_sold") | sold_recently)
        .groupBy("area", first_word(col("name")).alias("brand"), "fuel")
        .agg(
            count_if(~col("is_sold")).alias("available"),
            count_if("is_sold").alias("sold"),
        )
    )
    available = col("available")
    sold = col("sold")
    return (
        with_region(base_counts, branches)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum(available).alias("available"),
            F.sum(sold).alias("sold"),
        )
        .fillna("*", dimensions)
        .select("level", *dimensions, available, sold)
        .withColumn("sell_through", sold / (sold + available))
        .withColumn("days_of_supply", try_divide(days * available, sold))
    )
