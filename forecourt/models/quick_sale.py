"""The probability that a car sells soon after it is listed."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, exp, lit, when

from forecourt.models.features import WEAR_FEATURES, WearLimits, add_features
from forecourt.models.regression import NestedRegression

# Individual outcomes are noisy, so strong priors shrink small groups towards their parent group.
_QUICK_SALE_MODEL = NestedRegression(
    WEAR_FEATURES, {"brand": 20.0, "model": 12.0}, ridge=0.5
)


def quick_sale_probability(
    cars: DataFrame,
    split_date: date,
    as_of: date,
    quick_days: int = 14,
    limits: WearLimits = WearLimits(),
) -> DataFrame:
    """Train on cars listed before ``split_date`` and score those listed on or after it.

    ``quick`` is the observed label, null for cars listed less than ``quick_days`` before ``as_of``.
    ``probability`` is null if there is no training data.
    """
    listed_on = col("crawled_at")
    within_window = datediff("sold_at", listed_on).between(0, quick_days)
    is_quick_sale = (col("is_sold") & within_window).eqNullSafe(True)
    label = when(listed_on <= as_of - timedelta(days=quick_days), is_quick_sale).alias(
        "quick"
    )
    features_df = add_features(cars, listed_on, limits)
    scoring_df = features_df.filter(listed_on >= split_date)
    model = _QUICK_SALE_MODEL.fit(
        features_df.filter(listed_on < split_date), is_quick_sale.cast("double")
    )
    if model is None:
        return scoring_df.select(
            "id", label, lit(None).cast("double").alias("probability")
        )
    probability = F.round(_to_probability(col("prediction"), model.mean), 6)
    return model.predict(scoring_df).select(
        "id", label, probability.alias("probability")
    )


def _to_probability(prediction: Column, base_rate: float) -> Column:
    """Map a linear prediction onto the logistic curve that is tangent to it at the base rate.

    This is the first Newton step of a logistic regression. Further steps would each cost a pass
    over all cars and barely change the ranking.
    """
    variance = base_rate * (1 - base_rate)
    if variance <= 0:
        return lit(base_rate)
    log_odds = (
        math.log(base_rate / (1 - base_rate)) + (prediction - base_rate) / variance
    )
    return 1 / (1 + exp(-log_odds))
