"""Fair price estimates for unsold cars, trained on the last prices of sold cars."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log

from forecourt.functions.numbers import clamp
from forecourt.models.features import WEAR_FEATURES, WearLimits, add_features
from forecourt.models.regression import NestedRegression

# Prices vary far more between car models than within one, so the model-level prior is weak.
_LOG_PRICE_MODEL = NestedRegression(
    WEAR_FEATURES, {"brand": 2.0, "model": 0.2, "fuel": 5.0}, ridge=0.001
)
_PRICE_RANGE = (1, 2**31 - 1)


def fair_prices(
    cars: DataFrame, as_of: date, limits: WearLimits = WearLimits()
) -> DataFrame:
    """Return each unsold car's ``price`` and ``fair_price``, which is null if no car has sold.

    Log price is modelled as a quadratic in age and mileage plus nested intercepts for brand, model
    and fuel.
    """
    features_df = add_features(cars, lit(as_of), limits)
    unsold_df = features_df.filter(~col("is_sold"))
    model = _LOG_PRICE_MODEL.fit(
        features_df.filter(col("is_sold") & (col("price") > 0)), log("price")
    )
    if model is None:
        return unsold_df.select(
            "id", "price", lit(None).cast("double").alias("fair_price")
        )
    fair_price = F.round(clamp(exp("prediction"), *_PRICE_RANGE), 2)
    return model.predict(unsold_df).select(
        "id", "price", fair_price.alias("fair_price")
    )
