"""Daily pricing review: the price reports combined into one row per car on sale."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, datediff, isnotnull, lit, zeroifnull

from forecourt.operators import pricing, sales
from forecourt.operators.comparables import comparable_sales
from forecourt.operators.regions import with_region
from forecourt.operators.skew import join_back
from forecourt.operators.view import MODEL_KEY, with_brand_model


def review_sheet(
    cars: DataFrame,
    tracked_cars: DataFrame,
    fair_prices: DataFrame,
    branches: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return each unsold car's listing age, price rating, comparable sales and fair price.

    A car is ``overdue`` once its listing age exceeds its model's 90th percentile of days to sell.
    """
    age = datediff(lit(as_of), "crawled_at")
    on_sale = with_region(with_brand_model(cars.filter(~col("is_sold"))), branches)
    comparables = (
        comparable_sales(cars)
        .groupBy("id")
        .agg(
            count("*").alias("comparables"), avg("sold_price").alias("comparable_price")
        )
    )
    frontier = pricing.best_value_frontier(cars).select(
        "id", lit(True).alias("best_value")
    )
    return (
        join_back(on_sale, sales.days_to_sell(tracked_cars), MODEL_KEY)
        .join(pricing.price_outliers(cars).select("id", "rating"), "id", "left")
        .join(comparables, "id", "left")
        .join(frontier, "id", "left")
        .join(fair_prices.select("id", "fair_price"), "id", "left")
        .select(
            "id",
            "price",
            "region",
            age.alias("age_days"),
            sales.age_band(age).alias("band"),
            "rating",
            zeroifnull("comparables").alias("comparables"),
            "comparable_price",
            isnotnull("best_value").alias("best_value"),
            (age > col("p90_days")).alias("overdue"),
            "fair_price",
        )
    )
