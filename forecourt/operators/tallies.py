"""Dashboard counts, maintained incrementally from signed deltas instead of being recomputed.

*Tallies* are a small aggregate table of counts ``n``: ids by listing date, sales by sale date,
stock by ``area`` and sold listings by ``brand``. They do not depend on the current date, so metrics
can be derived for any date. A run adds one for an id's new status and subtracts one for its
previous status, which is how a relisting reverses a sale.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.text import brand_of
from forecourt.operators import regions, view
from forecourt.operators.kpis import count_conditions
from forecourt.operators.replay import status_history
from forecourt.operators.run_calendar import RunCalendar
from forecourt.operators.view import DISPLAY_COLUMNS
from forecourt.schemas import State
from forecourt.sources.scratch import Scratch

KEY = ["crawled_at", "is_sold", "sold_at", "has_vehicle", "area", "brand"]


def count_state(state: State) -> DataFrame:
    """Compute the tallies from the full state."""
    statuses = view.status_with_attributes(state).withColumn("n", lit(1))
    stock = regions.branch_stock(view.tracked_vehicles(state)).withColumnRenamed(
        "cnt", "n"
    )
    sold = view.listing_view(state).filter("is_sold AND brand IS NOT NULL")
    parts = [
        *_tally_by_day(statuses),
        _with_stock_flags(stock),
        sold.select("brand", lit(1).alias("n")),
    ]
    return _union_and_sum(parts)


def compute_tally_deltas(
    before: State,
    tallies: DataFrame,
    staged: DataFrame,
    sightings: DataFrame,
    calendar: RunCalendar,
    scratch: Scratch,
) -> DataFrame:
    """Compute the deltas to ``tallies`` for each calendar ``step``, starting from state ``before``.

    Only ids whose status changes in a run are looked up in the state. Stock needs no lookup,
    because the stock after a run is exactly the set of cars seen in that run.
    """
    step = col("step")
    until = col("until")
    num_steps = len(calendar)
    history = status_history(before.sale_status, sightings, calendar)
    changed = scratch.table(history.filter((step > 0) | (until <= num_steps)))
    attributes = before.vehicles.join(changed, "id", "left_semi").withColumn(
        "stored", lit(True)
    )
    has_vehicle = coalesce("stored", col("first_step") < step).alias("has_vehicle")
    changed = scratch.table(
        changed.join(attributes, "id", "left").select("*", has_vehicle)
    )

    run_stock = (
        calendar.number(staged)
        .groupBy("step", "area")
        .agg(count_distinct("id").alias("n"))
    )
    initial_stock = tallies.filter(col("area").isNotNull()).select(lit(0), "area", "n")
    stock = _with_stock_flags(run_stock.union(initial_stock)).withColumn(
        "until", step + 1
    )
    parts = [
        *_tally_by_day(_spans_to_deltas(changed, lit(1), num_steps), "step"),
        _spans_to_deltas(stock, col("n"), num_steps),
        _brand_sales_deltas(
            before, changed.filter("is_sold"), staged, calendar, scratch
        ),
    ]
    return _union_and_sum(parts, "step")


def apply_tally_deltas(tallies: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the tallies with all ``deltas`` applied."""
    return _union_and_sum([tallies, deltas])


def metrics_by_run(
    tallies: DataFrame,
    deltas: DataFrame,
    calendar: RunCalendar,
    branches: DataFrame,
    map_regions: DataFrame,
) -> DataFrame:
    """Return the post-run ``cnt`` and its ``change`` for each run, ``section`` and ``item``.

    Both are computed as of the run's date. A brand is included if it has sales immediately before
    or after the run.
    """
    step = col("step")
    n = col("n")
    key_window = Window.partitionBy(*KEY).orderBy("step")
    until = lead("step", 1, len(calendar) + 1).over(key_window)
    running_totals = (
        deltas.unionByName(tallies.withColumn("step", lit(0)))
        .withColumns({"cnt": F.sum(n).over(key_window), "since": step, "until": until})
        .withColumn("step", explode(sequence("since", col("until") - 1)))
        .withColumn("change", when(step == col("since"), n).otherwise(0))
        .filter("step > 0 AND (cnt != 0 OR change != 0)")
    )
    conditions = count_conditions(calendar.day_at(step))
    items = [
        _item_struct("main", when(condition, name))
        for name, condition in conditions.items()
    ]
    items.append(_item_struct("region", when(col("area").isNotNull(), col("region"))))
    items.append(_item_struct("brand", col("brand")))
    item_counts = regions.with_region(running_totals, branches)
    item_counts = item_counts.select("step", inline(array(*items)), "cnt", "change")

    main_items = inline(
        array(*(_item_struct("main", lit(name)) for name in conditions))
    )
    region_items = map_regions.select(
        explode(calendar.steps()), lit("region"), "region"
    )
    required_items = (
        calendar.table(tallies.sparkSession)
        .select("step", main_items)
        .union(region_items)
    )
    return (
        item_counts.unionByName(
            required_items.withColumn("always", lit(True)), allowMissingColumns=True
        )
        .filter(col("item").isNotNull())
        .groupBy(calendar.run_at(step).alias("run_seq"), "section", "item")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in ("cnt", "change")),
            bool_or("always").alias("always"),
        )
        .filter("always OR section = 'brand'")
        .drop("always")
    )


def brand_sales(tallies: DataFrame) -> DataFrame:
    """Return the number of sold listings, ``cnt``, for each ``brand`` that has any."""
    return tallies.filter(col("brand").isNotNull()).select(
        "brand", col("n").alias("cnt")
    )


def _item_struct(section: str, item: Column) -> Column:
    return struct(lit(section).alias("section"), item.alias("item"))


def _union_and_sum(dfs: list[DataFrame], *extra_keys: str) -> DataFrame:
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return (
        combined.groupBy(*extra_keys, *KEY)
        .agg(F.sum("n").alias("n"))
        .filter(col("n") != 0)
    )


def _tally_by_day(statuses: DataFrame, *extra_keys: str) -> list[DataFrame]:
    """Count by listing date and by sale date separately, to avoid a row for every date pair."""
    sale_columns = ["is_sold", "sold_at", "has_vehicle"]
    cohorts = statuses.fillna({"has_vehicle": False}).groupBy(
        *extra_keys, "crawled_at", *sale_columns
    )
    cohorts = cohorts.agg(F.sum("n").alias("n"))
    sales = cohorts.filter("is_sold").select(*extra_keys, *sale_columns, "n")
    return [cohorts.select(*extra_keys, "crawled_at", "n"), sales]


def _with_stock_flags(area_counts: DataFrame) -> DataFrame:
    return area_counts.withColumns({"is_sold": lit(False), "has_vehicle": lit(True)})


def _spans_to_deltas(spans: DataFrame, amount: Column, num_steps: int) -> DataFrame:
    """Convert each span to deltas that add ``amount`` at ``step`` and subtract it at ``until``."""
    deltas = (
        struct(col(boundary).alias("step"), (sign * amount).alias("n"))
        for boundary, sign in (("step", 1), ("until", -1))
    )
    exploded = spans.withColumn("turn", explode(array(*deltas))).drop(
        "step", "until", "n"
    )
    return (
        exploded.select("*", "turn.*")
        .drop("turn")
        .filter(col("step").between(1, num_steps))
    )


def _brand_sales_deltas(
    before: State,
    sales: DataFrame,
    staged: DataFrame,
    calendar: RunCalendar,
    scratch: Scratch,
) -> DataFrame:
    """Compute the change in the number of sold listings per step and ``brand``.

    A sale uses the rows from the last run in which the car was seen. Ids with identical rows are
    deduplicated into one listing, counted from when the first is sold until the last is relisted.
    """
    step = col("step")
    n = col("n")
    prices = before.offers.select("id", "price")
    sale_columns = ["id", "step", "until", *DISPLAY_COLUMNS]
    last_run = calendar.run_at(step - 1).alias("run_seq")
    staged_sales = sales.select("id", "step", "until", last_run).join(
        staged, ["id", "run_seq"]
    )
    stored_sales = sales.filter("stored AND step <= 1").join(prices, "id")
    sale_spans = (
        staged_sales.select(*sale_columns)
        .union(stored_sales.select(*sale_columns))
        .distinct()
    )
    deltas = _spans_to_deltas(sale_spans, lit(1), len(calendar)).select(
        *DISPLAY_COLUMNS, "step", "n"
    )
    deltas = scratch.table(deltas)

    affected_state = before._replace(
        vehicles=before.vehicles.join(deltas, "url", "left_semi")
    )
    already_sold = (
        view.tracked_vehicles(affected_state).filter("is_sold").join(prices, "id")
    )
    already_sold = already_sold.select("id", *DISPLAY_COLUMNS).distinct()
    id_count = F.sum(n).over(Window.partitionBy(*DISPLAY_COLUMNS).orderBy("step"))
    listing_delta = (id_count > 0).cast("int") - (id_count - n > 0).cast("int")
    return (
        deltas.union(already_sold.select(*DISPLAY_COLUMNS, lit(0), lit(1)))
        .groupBy(*DISPLAY_COLUMNS, "step")
        .agg(F.sum(n).alias("n"))
        .select("step", brand_of(col("name")).alias("brand"), listing_delta.alias("n"))
        .filter("step > 0 AND brand IS NOT NULL")
    )
