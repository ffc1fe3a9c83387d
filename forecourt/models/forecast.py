"""Daily sales forecasts per brand: recent sales rate times market-wide weekday seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    get,
    lit,
    median,
    pmod,
    sequence,
    zeroifnull,
)

from forecourt.operators.sales import dated_sales
from forecourt.sources.scratch import materialize

_HALF_LIFE_DAYS = 42
# Pseudo-count added to every weekday to smooth the seasonality when there are few sales.
_SEASONALITY_PRIOR = 30


def brand_sales_forecast(
    tracked: DataFrame, cutoff_date: date, horizon: int = 7
) -> DataFrame:
    """Return ``forecast`` and ``actual`` sales per brand and day after ``cutoff_date``.

    Only brands with a sale by the cutoff are included. The sales rate is an exponentially weighted
    mean of daily sales. Seasonality uses each weekday's median of total sales over all brands, so
    it is robust to the artificial dip and spike around a crawler outage. Sales after the cutoff
    only populate ``actual``.
    """
    age, sold = col("age"), col("sold")
    daily_sales = materialize(
        dated_sales(tracked)
        .groupBy("brand", datediff(lit(cutoff_date), "sold_at").alias("age"))
        .agg(count("*").alias("sold"))
    )
    history = daily_sales.filter(age >= 0)
    history_days = (history.agg(F.max(age)).first()[0] or 0) + 1

    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    total_weight = (1 - decay**history_days) / (1 - decay)
    sales_rate = F.sum(sold * F.pow(lit(decay), age)) / total_weight
    return (
        history.groupBy("brand")
        .agg(sales_rate.alias("pace"))
        .withColumn("age", explode(sequence(lit(-horizon), lit(-1))))
        .join(daily_sales, ["brand", "age"], "left")
        .select(
            "brand",
            date_sub(lit(cutoff_date), age).alias("day"),
            zeroifnull(sold).alias("actual"),
            F.round(col("pace") * _weekday_seasonality(history, history_days), 6).alias(
                "forecast"
            ),
        )
    )


def _weekday_seasonality(history: DataFrame, history_days: int) -> Column:
    """Return the seasonal index for the weekday of a row's ``age``, where 1 is average."""
    weekday = pmod("age", lit(7))
    zero_fill = history.sparkSession.range(history_days, numPartitions=1).select(
        "id", lit(0)
    )
    daily_totals = (
        history.select("age", "sold").union(zero_fill).groupBy("age").sum("sold")
    )
    medians = dict(daily_totals.groupBy(weekday).agg(median("sum(sold)")).collect())
    default_median = sum(medians.values()) / len(medians)
    weeks = history_days / 7
    weights = [
        medians.get(day, default_median) * weeks + _SEASONALITY_PRIOR
        for day in range(7)
    ]
    return get(lit([7 * weight / sum(weights) for weight in weights]), weekday)
