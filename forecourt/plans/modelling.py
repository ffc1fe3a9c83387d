"""Jobs that fit a model to the current state and apply it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from forecourt.models import branch_effects, fair_price, forecast, quick_sale, segments
from forecourt.operators.view import priced_cars, tracked_vehicles
from forecourt.settings import DEFAULT_REPORT_DATE
from forecourt.sources.state import read_state


def _read_priced_cars(
    spark: SparkSession, data_dir: str, state_dir: str | None
) -> DataFrame:
    return priced_cars(read_state(spark, data_dir, state_dir))


def branch_price_effects(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Estimate each branch's price premium or discount, controlling for model and year."""
    return branch_effects.branch_price_effects(
        _read_priced_cars(spark, data_dir, state_dir)
    )


def fair_price_estimates(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_REPORT_DATE,
    state_dir: str | None = None,
) -> DataFrame:
    """Predict a fair price for each unsold car using a model trained on sold cars."""
    return fair_price.fair_prices(_read_priced_cars(spark, data_dir, state_dir), as_of)


def quick_sale_probability(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_REPORT_DATE,
    learn_before: date | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of a sale within two weeks for cars listed since ``learn_before``.

    ``learn_before`` is the training cutoff and defaults to the first day of the previous month,
    relative to ``as_of``.
    """
    learn_before = learn_before or (as_of.replace(day=1) - timedelta(days=1)).replace(
        day=1
    )
    return quick_sale.quick_sale_probability(
        _read_priced_cars(spark, data_dir, state_dir), learn_before, as_of
    )


def market_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_REPORT_DATE,
    state_dir: str | None = None,
) -> DataFrame:
    """Cluster unsold cars into eight segments by price, mileage and age."""
    return segments.market_segments(
        _read_priced_cars(spark, data_dir, state_dir), as_of
    )


def brand_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_REPORT_DATE,
    held_out_days: int = 7,
    state_dir: str | None = None,
) -> DataFrame:
    """Forecast each brand's daily sales one week ahead, alongside actual sales.

    The last ``held_out_days`` full days before ``as_of`` are held out from training for evaluation.
    With no holdout, the forecast starts on ``as_of``.
    """
    train_end_date = as_of - timedelta(days=held_out_days + 1)
    state = read_state(spark, data_dir, state_dir)
    return forecast.brand_sales_forecast(tracked_vehicles(state), train_end_date)
