"""Merge a batch of runs in one pass, with the same result as merging them sequentially.

An id's final status depends only on its stored status and the set of runs it appears in, and its
attributes and prices only on the last of those runs. A backlog of runs therefore costs one
aggregation by id instead of a full pass over the state per run.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_distinct,
    date_from_unix_date,
    explode,
    get,
    greatest,
    lag,
    lit,
    posexplode_outer,
    sequence,
    unix_date,
    when,
)

from forecourt.operators.cleaning import parse_plans
from forecourt.operators.folding import collect_runs, filter_rows_in_run, unfold_runs
from forecourt.operators.kpis import count_conditions
from forecourt.operators.merge import repartition_by_bucket, replace_staged_ids
from forecourt.operators.run_calendar import RunCalendar
from forecourt.operators.sieve import filter_by_keys
from forecourt.operators.skew import join_back
from forecourt.schemas import PLAN_COLUMNS, STATUS_COLUMNS, State

_DAY_RANGE = 1 << 32


def sightings_by_id(snapshots: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return each id's steps (``shown_in``) and earliest date in its first run (``first_seen``)."""
    # Pack step and date into one integer so that a hash aggregation can compute the minimum.
    day = unix_date("crawled_at").cast("bigint") + _DAY_RANGE // 2
    rows = calendar.number(snapshots)
    per_id = collect_runs(rows, ["id"], "step", earliest=col("step") * _DAY_RANGE + day)
    first_seen = date_from_unix_date(col("earliest") % _DAY_RANGE - _DAY_RANGE // 2)
    return per_id.select("id", "shown_in", first_seen.alias("first_seen"))


def plans_to_stage(folded: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return the plan rows of each calendar run. Rows repeated across runs are parsed once."""
    return calendar.number(unfold_runs(parse_plans(folded))).select(
        *PLAN_COLUMNS, "run_seq"
    )


def last_listings_of_sold(folded: DataFrame, calendar: RunCalendar) -> DataFrame:
    """For each id missing from the final run, return its rows from the last run it appeared in."""
    last_steps = (
        calendar.number(unfold_runs(folded))
        .groupBy("id")
        .agg(F.max("step").alias("step"))
    )
    sold = last_steps.filter(col("step") < len(calendar))
    last_runs = sold.select("id", calendar.run_at(col("step")).alias("last_run"))
    return filter_rows_in_run(join_back(folded, last_runs, ["id"], "inner"), "last_run")


def status_history(
    sale_status: DataFrame, sightings: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Return each id's status intervals, valid from ``step`` (inclusive) to ``until`` (exclusive).

    The stored status is step 0 and has no ``event``. After that, the status changes only when a
    run contains an id that was not on sale at the previous step, or vice versa:

    ========  ======  ============  ==========================  =============
    before    in run  ``event``     ``crawled_at``              ``sold_at``
    ========  ======  ============  ==========================  =============
    unknown   yes     ``new``       its first date in that run  null
    on sale   no      ``sold``      unchanged                   the run's day
    sold      yes     ``relisted``  the run's day               null
    ========  ======  ============  ==========================  =============
    """
    is_stored = col("is_sold").isNotNull()
    seen_steps = coalesce("shown_in", array().cast("array<int>"))
    transitions = _prepend_step_zero(is_stored, calendar.turning_points(col("on_sale")))
    intervals = (
        sale_status.join(sightings, "id", "full")
        .withColumn("on_sale", _prepend_step_zero(~col("is_sold"), seen_steps))
        .withColumn("turns", transitions)
        .select("*", posexplode_outer("turns").alias("index", "step"))
    )
    index, step = col("index"), col("step")
    is_sold = ~array_contains("on_sale", step)
    # A sale closes the listing period opened by the previous transition. An id's first listing
    # period keeps its original date.
    listed_index = when(is_sold, index - 1).otherwise(index)
    crawled_at = when(listed_index > 0, calendar.day_at(get("turns", listed_index)))
    sold_at = when(step == 0, col("sold_at")).when(is_sold, calendar.day_at(step))
    event = when(is_sold, "sold").when(index == 0, "new").otherwise("relisted")
    return intervals.select(
        "id",
        coalesce(crawled_at, "crawled_at", "first_seen").alias("crawled_at"),
        is_sold.alias("is_sold"),
        sold_at.alias("sold_at"),
        "step",
        coalesce(get("turns", index + 1), lit(len(calendar) + 1)).alias("until"),
        when(step > 0, event).alias("event"),
        get("shown_in", 0).alias("first_step"),
    )


def _prepend_step_zero(condition: Column, steps: Column) -> Column:
    return concat(when(condition, array(lit(0))).otherwise(array()), steps)


def final_status(history: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return the status table after the last run."""
    return history.filter(col("until") > len(calendar)).select(*STATUS_COLUMNS)


def sale_events(history: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return one row per status change, keyed by run and id."""
    step = col("step")
    return history.filter(step > 0).select(
        calendar.run_at(step).alias("run_seq"),
        "id",
        "event",
        calendar.day_at(step).alias("day"),
    )


def apply_runs(
    state: State,
    staged: DataFrame,
    sightings: DataFrame,
    calendar: RunCalendar,
    buckets: int | None = None,
) -> State:
    """Return the state after merging the staged plan rows and sightings of all calendar runs.

    If the state is already partitioned by id into ``buckets``, its rows are not shuffled.
    """
    if not calendar:
        return state
    last_runs = sightings.select(
        "id", calendar.run_at(array_max("shown_in")).alias("run_seq")
    )
    latest = filter_by_keys(staged, last_runs)
    history = status_history(
        state.sale_status, repartition_by_bucket(sightings, buckets), calendar
    )
    return State(
        replace_staged_ids(state.vehicles, latest, buckets),
        replace_staged_ids(state.offers, latest, buckets),
        final_status(history, calendar),
    )


def affected_ids(
    state: State, staged: DataFrame, calendar: RunCalendar, steps: list[int]
) -> DataFrame:
    """Return the ids whose final state may depend on whether the runs at ``steps`` are merged.

    Merging the same rows is idempotent, regardless of the day. A run therefore affects only ids
    whose rows differ from the previous run or, for the first run, from the unsold cars in
    ``state``.
    """
    data_cols = [name for name in PLAN_COLUMNS if name != "crawled_at"]
    diff_steps = {*steps, *(step - 1 for step in steps)}
    rows = (
        calendar.number(staged)
        .filter(col("step").isin(diff_steps))
        .select(*data_cols, "step")
    )
    if 0 in diff_steps:
        stock = state.sale_status.filter(~col("is_sold"))
        stock = stock.join(state.vehicles, "id", "left").join(
            state.offers, "id", "left"
        )
        rows = rows.union(stock.select(*data_cols, lit(0)))
    transitions = calendar.turning_points(col("shown_in"))
    changed = collect_runs(rows, data_cols, "step").filter(
        arrays_overlap(transitions, lit(steps))
    )
    return changed.select("id").distinct()


def load_ledger(
    state: State, staged: DataFrame, sightings: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Return each run's new, sold and relisted id counts and the resulting state table sizes."""
    step = col("step")
    first_step = lit(1)
    one = lit(1)
    history = status_history(state.sale_status, sightings, calendar)
    new_vehicles = sightings.join(state.vehicles, "id", "left_anti")
    # Each entry has columns (step, kind, amount). Existing rows are attributed to the first step.
    entries = [
        calendar.table(staged.sparkSession).select(step, lit("new"), lit(0)),
        history.select(
            greatest(step, first_step), coalesce("event", lit("stored")), one
        ),
        state.vehicles.select(first_step, lit("vehicles"), one),
        new_vehicles.select(array_min("shown_in"), lit("vehicles"), one),
        state.offers.select(first_step, lit("offers"), one),
        _offer_count_deltas(state.offers, staged, calendar).select(
            step, lit("offers"), "growth"
        ),
    ]
    totals = [
        F.sum(when(col("kind") == kind, col("amount")).otherwise(0)).alias(kind)
        for kind in ("stored", "new", "sold", "relisted", "vehicles", "offers")
    ]
    per_run = (
        reduce(DataFrame.union, entries).toDF("step", "kind", "amount").groupBy("step")
    )
    cumulative = Window.orderBy("step")
    return per_run.agg(*totals).select(
        calendar.run_at(step).alias("run_seq"),
        calendar.day_at(step).alias("as_of"),
        *(col(event).alias(f"{event}_ids") for event in ("new", "sold", "relisted")),
        F.sum("vehicles").over(cumulative).alias("vehicle_rows"),
        F.sum("offers").over(cumulative).alias("offer_rows"),
        F.sum(col("stored") + col("new")).over(cumulative).alias("status_rows"),
    )


def _offer_count_deltas(
    offers: DataFrame, staged: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Return the change in each id's plan count at every step it appears in."""
    plan_count = count_distinct("pc_type").alias("count")
    counts = calendar.number(staged).groupBy("id", "step").agg(plan_count)
    stored_counts = offers.groupBy("id").count().withColumn("step", lit(0))
    prev_count = lag("count", 1, 0).over(Window.partitionBy("id").orderBy("step"))
    deltas = counts.unionByName(stored_counts).withColumn(
        "growth", col("count") - prev_count
    )
    return deltas.filter(col("step") > 0)


def counts_after_each_run(
    state: State, sightings: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Return the dashboard's KPI counts as of the end of each run.

    Ids with the same status over the same step range are aggregated first, so only the aggregated
    counts are exploded into one row per run.
    """
    step = col("step")
    vehicle_ids = state.vehicles.select("id", lit(True).alias("described"))
    has_vehicle = coalesce("described", col("first_step") <= step, lit(False))
    cohorts = (
        status_history(state.sale_status, sightings, calendar)
        .withColumn("step", greatest(step, lit(1)))
        .filter(step < col("until"))
        .join(vehicle_ids, "id", "left")
        .groupBy("step", "until", *STATUS_COLUMNS[1:], has_vehicle.alias("has_vehicle"))
        .count()
    )
    counts = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in count_conditions(col("as_of")).items()
    ]
    return (
        cohorts.withColumn("step", explode(sequence(step, col("until") - 1)))
        .withColumns({"run_seq": calendar.run_at(step), "as_of": calendar.day_at(step)})
        .groupBy("run_seq", "as_of")
        .agg(*counts)
    )
