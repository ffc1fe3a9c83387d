"""Daily time series from each day's closing run. Other runs are filtered out before shuffling."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, explode, lag, log, struct

from forecourt.operators.regions import with_region
from forecourt.operators.run_calendar import Run, RunCalendar
from forecourt.operators.view import filter_named


def _forward_fill_calendar(calendar: RunCalendar) -> RunCalendar:
    """Return a gap-free daily calendar, forward-filled with the highest ``run_seq`` to date."""
    run_seq_by_day = {run.day: run.run_seq for run in calendar.closing_runs().runs}
    if not run_seq_by_day:
        return calendar
    day = min(run_seq_by_day)
    last_day = max(run_seq_by_day)
    runs = [Run(run_seq_by_day[day], day)]
    while day < last_day:
        day += timedelta(days=1)
        prev_run_seq = runs[-1].run_seq
        runs.append(Run(max(prev_run_seq, run_seq_by_day.get(day, prev_run_seq)), day))
    return RunCalendar(runs)


def daily_closing_stock(
    listings: DataFrame,
    calendar: RunCalendar,
    branches: DataFrame,
    map_regions: DataFrame,
) -> DataFrame:
    """Return the end-of-day car count and total asking price for each map region.

    Days without a run are forward-filled from the previous day.
    """
    cars = (
        calendar.closing_runs()
        .number(listings)
        .groupBy("id", "run_seq")
        .agg(F.min(struct("price", "area")).alias("cheapest"))
        .select("run_seq", "cheapest.*")
    )
    stock = (
        with_region(cars, branches)
        .groupBy(col("run_seq").alias("closing_run"), "region")
        .agg(count("*").alias("cars"), F.sum("price").alias("stock_value"))
    )
    daily_calendar = _forward_fill_calendar(calendar)
    step = col("step")
    grid = map_regions.select(
        "region", explode(daily_calendar.steps()).alias("step")
    ).select(
        daily_calendar.day_at(step).alias("day"),
        "region",
        daily_calendar.run_at(step).alias("closing_run"),
    )
    filled_df = grid.join(stock, ["closing_run", "region"], "left").fillna(
        0, ["cars", "stock_value"]
    )
    return filled_df.select(*grid.columns, "cars", "stock_value")


def matched_price_index(listings: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Compute a chained daily index of asking prices per brand, with base 100.

    Each day's link is the geometric mean price ratio of the cars that were also on sale at the
    previous close, so changes in the stock mix do not affect the index.
    """
    closing_calendar = calendar.closing_runs()
    car_window = Window.partitionBy("id", "name").orderBy("step")
    step = col("step")
    price = col("price")
    old_price = col("old_price")
    changes_by_name = (
        closing_calendar.number(listings)
        .groupBy("id", "name", "step")
        .agg(F.min("price").alias("price"))
        .withColumns(
            {
                "old_price": lag(price).over(car_window),
                "since": lag(step).over(car_window),
            }
        )
        .filter((col("since") == step - 1) & (price > 0) & (old_price > 0))
        .groupBy("name", "step")
        .agg(
            count("*").alias("matched"), F.sum(log(price / old_price)).alias("log_move")
        )
    )
    links = (
        filter_named(changes_by_name)
        .groupBy("brand", "step")
        .agg(F.sum("matched").alias("matched"), F.sum("log_move").alias("log_move"))
    )
    log_link = col("log_move") / col("matched")
    log_index = F.sum(log_link).over(Window.partitionBy("brand").orderBy("step"))
    return links.select(
        "brand",
        closing_calendar.day_at(step).alias("day"),
        "matched",
        exp(log_link).alias("link"),
        (100 * exp(log_index)).alias("price_index"),
    )
