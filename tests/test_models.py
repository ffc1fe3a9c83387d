"""Tests that the models beat simple baselines on held-out cars without data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from forecourt.models.branch_effects import branch_price_effects
from forecourt.models.fair_price import fair_prices
from forecourt.models.forecast import brand_sales_forecast
from forecourt.models.quick_sale import quick_sale_probability
from forecourt.operators.view import priced_cars
from forecourt.plans import market, modelling
from forecourt.plans.common_sql import CARS, TRACKED
from forecourt.sources.state import read_state
from tests.support import (
    TODAY,
    assert_same_rows,
    make_car,
    days_ago,
    to_records,
    run_sql,
    values,
    write_state,
)

FEBRUARY = date(2025, 2, 1)


def table(result):
    return pd.DataFrame(to_records(result))


def query_cars(data_dir, condition):
    return table(run_sql(data_dir, f"WITH {CARS} SELECT * FROM cars WHERE {condition}"))


def least_squares_factors(data_dir):
    """Return reference branch price factors from a dense least-squares fit, one row per car."""
    cars = query_cars(data_dir, "price > 0 AND brand IS NOT NULL AND year IS NOT NULL")
    branch_dummies = pd.get_dummies(cars.area, dtype=float)
    scale = np.sqrt(branch_dummies.sum())
    group_keys = [cars.brand, cars.model, cars.year]
    design, target = (
        x - x.groupby(group_keys).transform("mean")
        for x in (branch_dummies, np.log(cars.price))
    )
    factors = np.exp(np.linalg.lstsq(design / scale, target, rcond=1e-9)[0] / scale)
    return [
        {
            "area": area,
            "cars": int(branch_dummies[area].sum()),
            "price_factor": float(factor),
        }
        for area, factor in factors.items()
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_branch_effects_match_least_squares_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        modelling.branch_price_effects(spark, data_dir), least_squares_factors(data_dir)
    )


def test_branch_effects_match_least_squares_fit_above_pair_limit(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("forecourt.models.branch_effects.MAX_BRANCH_PAIRS", 10)
    actual = modelling.branch_price_effects(spark, sample_dir)
    assert_same_rows(actual, least_squares_factors(sample_dir))


def test_branches_with_no_shared_model_are_centred_separately(spark, tmp_path):
    stock = [
        ("a", "x", 100),
        ("b", "x", 400),
        ("c", "y", 90),
        ("d", "y", 10),
        ("", "z", 7),
    ]
    cars = [make_car(id, area=a, name=n, price=p) for id, (a, n, p) in enumerate(stock)]
    priced = priced_cars(read_state(spark, write_state(tmp_path, cars)))
    factors = dict(values(branch_price_effects(priced), "area", "price_factor"))
    assert factors == pytest.approx({"a": 1 / 2, "b": 2, "c": 3, "d": 1 / 3, "": 1})


def test_fair_prices_halve_median_baseline_error(spark, sample_dir):
    median_price = query_cars(sample_dir, "is_sold AND price > 0").price.median()
    cars = table(modelling.fair_price_estimates(spark, sample_dir)).query("price > 0")
    error, baseline_error = (
        (x / cars.price - 1).abs().median() for x in (cars.fair_price, median_price)
    )
    assert error <= baseline_error / 2


def test_every_unsold_car_gets_a_fair_price_independent_of_asking_prices(
    spark, odd_dir
):
    cars = priced_cars(read_state(spark, odd_dir))
    estimates = values(fair_prices(cars, TODAY), "id", "fair_price")
    assert [id for id, _ in estimates] == sorted(query_cars(odd_dir, "NOT is_sold").id)
    assert all(0 < price < np.inf for _, price in estimates)
    repriced = cars.withColumn(
        "price", when(F.col("is_sold"), F.col("price")).otherwise(1)
    )
    assert values(fair_prices(repriced, TODAY), "id", "fair_price") == estimates


def test_quick_sale_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, sample_dir
):
    scored = table(modelling.quick_sale_probability(spark, sample_dir)).dropna()
    is_quick = scored.quick.astype(bool)
    score_diffs = np.subtract.outer(
        *(scored.probability[mask].to_numpy() for mask in (is_quick, ~is_quick))
    )
    assert (np.sign(score_diffs).mean() + 1) / 2 >= 0.6
    assert scored.probability.mean() == pytest.approx(is_quick.mean(), abs=0.1)


def test_held_out_cars_are_labelled_and_scored_without_label_leakage(spark, odd_dir):
    cars = priced_cars(read_state(spark, odd_dir))
    scored = to_records(quick_sale_probability(cars, FEBRUARY, TODAY))
    labels_sql = f"""
        WITH {CARS}
        SELECT id, CASE WHEN crawled_at <= DATE '2025-03-11'
            THEN coalesce(is_sold AND sold_at - crawled_at BETWEEN 0 AND 14, false) END AS quick
        FROM cars WHERE crawled_at >= DATE '{FEBRUARY}'
    """
    assert values(scored, "id", "quick") == values(
        run_sql(odd_dir, labels_sql), "id", "quick"
    )
    assert all(0 <= score <= 1 for score in values(scored, "probability"))
    masked_cars = cars.withColumn(
        "is_sold", F.col("is_sold") & (F.col("crawled_at") < FEBRUARY)
    )
    rescored = quick_sale_probability(masked_cars, FEBRUARY, TODAY)
    assert values(rescored, "id", "probability") == values(scored, "id", "probability")


def test_estimates_are_null_without_training_data(spark, tmp_path):
    data_dir = write_state(tmp_path, [make_car(1), make_car(2)])
    assert (
        values(modelling.fair_price_estimates(spark, data_dir), "fair_price")
        == [None] * 2
    )
    assert (
        values(modelling.quick_sale_probability(spark, data_dir), "probability")
        == [None] * 2
    )
    segments = modelling.market_segments(spark, data_dir)
    assert values(segments, "age_months", "segment") == [(58, 0)] * 2


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_eight_segments_explain_most_of_the_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cars = table(modelling.market_segments(spark, data_dir))
    valid_filter = "NOT is_sold AND price > 0 AND regexp_full_match(model_year, '\\d{4}-(0[1-9]|1[0-2])')"
    assert sorted(cars.id) == sorted(query_cars(data_dir, valid_filter).id)
    features = cars[["km", "age_months"]].assign(log_price=np.log(cars.price))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(cars.segment).transform("mean")
    assert set(cars.segment) == set(range(8))
    assert (residuals**2).sum().sum() <= 0.3 * (features**2).sum().sum()
    assert cars.groupby(["price", "km", "age_months"]).segment.nunique().max() == 1


def test_forecast_beats_four_week_mean_baseline(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    baseline_sql = f"""
        WITH {TRACKED}
        SELECT brand, count(*) FILTER (sold_at > DATE '2025-02-17') / 28 AS mean FROM tracked
        WHERE is_sold AND sold_at <= DATE '2025-03-17' AND brand IS NOT NULL GROUP BY brand
    """
    baseline = table(run_sql(data_dir, baseline_sql))
    forecasts = table(modelling.brand_sales_forecast(spark, data_dir)).merge(
        baseline, how="outer"
    )
    assert len(forecasts) == 7 * len(baseline)
    error, baseline_error = (
        (forecasts[col] - forecasts.actual).abs().sum() for col in ("forecast", "mean")
    )
    assert error <= 0.95 * baseline_error


def test_sales_after_cutoff_count_as_actuals_but_do_not_affect_forecast(
    spark, tmp_path
):
    train = [make_car(days, days_ago(days)) for days in range(8, 60)]
    holdout = [
        make_car(100, days_ago(7)),
        make_car(101, days_ago(7)),
        make_car(102, days_ago(1), name="새 상표"),
    ]
    cars = priced_cars(
        read_state(
            spark, write_state(tmp_path, [*train, *holdout, make_car(103, TODAY)])
        )
    )
    forecast = brand_sales_forecast(cars, days_ago(8))
    assert values(forecast, "day", "brand", "actual", "forecast") == [
        (days_ago(days), "가람", 2 * (days == 7), 1.0) for days in range(7, 0, -1)
    ]


def test_weekly_seasonality_uses_all_forty_weeks(spark, tmp_path):
    # Only the oldest 21 weeks have a peak day, so a median over recent weeks would miss it.
    day_offsets = [*range(280), *(7 * week for week in range(19, 40) for _ in range(7))]
    sold = [make_car(id, days_ago(offset + 8)) for id, offset in enumerate(day_offsets)]
    cars = priced_cars(read_state(spark, write_state(tmp_path, sold)))
    *regular_days, peak_day = values(
        brand_sales_forecast(cars, days_ago(8)), "day", "forecast"
    )
    assert peak_day[1] / regular_days[0][1] == pytest.approx(
        (8 * 40 + 30) / (40 + 30), rel=1e-4
    )


@pytest.mark.parametrize(
    "job",
    [
        modelling.branch_price_effects,
        modelling.fair_price_estimates,
        modelling.quick_sale_probability,
        modelling.market_segments,
        modelling.brand_sales_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert to_records(job(spark, empty_dir)) == []


def test_trend_lines_match_floating_point_regression(spark, sample_dir):
    regression_sql = f"""
        WITH {CARS}
        SELECT brand, model, is_sold, count(*) AS cars, regr_r2(price, km) AS r2,
            regr_intercept(price, km / 10000) AS intercept, regr_slope(price, km / 10000) AS slope
        FROM cars WHERE brand IS NOT NULL GROUP BY brand, model, is_sold HAVING count(*) >= 20
    """
    trend_lines = market.price_mileage_fit(spark, sample_dir).where("cars >= 20")
    assert_same_rows(trend_lines, run_sql(sample_dir, regression_sql))
