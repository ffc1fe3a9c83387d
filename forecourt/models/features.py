"""Feature engineering shared by the price and sale models."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from forecourt.functions.dates import age_in_months
from forecourt.functions.numbers import clamp
from forecourt.operators.view import with_brand_model

WEAR_FEATURES = ["age", "age_squared", "age_unknown", "mileage", "mileage_squared"]


class WearLimits(NamedTuple):
    """Upper bounds at which age and mileage are clipped, so outliers cannot distort a fit."""

    months: int = 300
    km: int = 400_000


def add_features(cars: DataFrame, as_of: Column, limits: WearLimits) -> DataFrame:
    """Add lowercase ``brand`` and ``model``, and the ``WEAR_FEATURES`` columns at date ``as_of``.

    The wear features are scaled to [0, 1] and are never null.
    """
    age_months = col("age_months")
    return (
        with_brand_model(cars.withColumn("name", lower("name")))
        .withColumn("age_months", age_in_months(col("model_year"), as_of))
        .withColumn("age", clamp(age_months, 0, limits.months) / limits.months)
        .withColumn("age_squared", col("age") * col("age"))
        .withColumn("age_unknown", age_months.isNull().cast("double"))
        .withColumn("mileage", clamp(col("km"), 0, limits.km) / limits.km)
        .withColumn("mileage_squared", col("mileage") * col("mileage"))
    )
