"""Derive from snapshots the history that state tables overwrite: changes, spells, versions, transfers.

Every function takes listings without nulls (duplicates are allowed) and a calendar of the runs to
include. If an id has multiple values within a run, the minimum is used.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    map_zip_with,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from forecourt.operators.regions import with_region
from forecourt.operators.run_calendar import RunCalendar
from forecourt.operators.timeline import build_plan_timeline, build_timeline
from forecourt.operators.view import filter_named
from forecourt.schemas import VEHICLE_ATTRIBUTES


def _id_step_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("step")


def _previous_value(column: str) -> Column:
    return lag(column).over(_id_step_window())


def _build_value_timeline(
    listings: DataFrame, calendar: RunCalendar, columns: list[str]
) -> DataFrame:
    """Build the timeline of ``columns``, with the minimum struct of their values as ``now``."""
    return build_timeline(listings, calendar, columns, now=struct(*columns))


def change_feed(listings: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return the ids added, removed or changed in each run, with their old and new minimum price."""
    tracked_columns = ["price", "pc_type", *VEHICLE_ATTRIBUTES]
    step = col("step")
    change_type = (
        when(col("old_price").isNull(), "added")
        .when(col("new_price").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        build_timeline(listings, calendar, tracked_columns, new_price=col("price"))
        .withColumn("old_price", _previous_value("new_price"))
        .filter(step > 1)
        .select(
            calendar.run_at(step).alias("run_seq"),
            "id",
            calendar.run_at(step - 1).alias("prev_run_seq"),
            change_type.alias("change"),
            "old_price",
            "new_price",
        )
    )


def _build_spells(price_timeline: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate a ``price`` timeline into one row per id and spell (continuous listing period)."""
    price = col("price")
    is_spell_start = col("shown") & col("old_price").isNull()
    return (
        price_timeline.withColumn("old_price", _previous_value("price"))
        .withColumn("spell_no", count_if(is_spell_start).over(_id_step_window()))
        .filter("shown")
        .groupBy("id", "spell_no")
        .agg(
            F.min("step").alias("step"),
            F.max("until").alias("until"),
            min_by(price, "step").alias("first_price"),
            max_by(price, "step").alias("last_price"),
            count_if(price < col("old_price")).alias("cuts"),
            *extra_aggs,
        )
    )


def listing_spells(listings: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return every continuous listing period, including those whose sale a relisting reversed."""
    price_timeline = build_timeline(listings, calendar, ["price"], price=col("price"))
    step, until = col("step"), col("until")
    return _build_spells(price_timeline).select(
        "id",
        col("spell_no").cast("int"),
        calendar.run_at(step).alias("first_run"),
        calendar.run_at(until - 1).alias("last_run"),
        (until - step).cast("bigint").alias("runs"),
        calendar.day_at(step).alias("listed_on"),
        calendar.day_at(until).alias("sold_on"),
        "first_price",
        "last_price",
    )


def markdowns_before_sale(listings: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Summarize per brand the number and size of price cuts during each sold car's final spell."""
    min_columns = {"price": col("price"), "name": col("name")}
    price_timeline = build_timeline(
        listings, calendar, list(min_columns), **min_columns
    )
    final_spells = (
        _build_spells(price_timeline, max_by("name", "step").alias("name"))
        .withColumn("returned", lead("step").over(_id_step_window()).isNotNull())
        .filter(~col("returned") & (col("until") <= len(calendar)))
    )
    total_first_price = F.sum("first_price")
    total_last_price = F.sum("last_price")
    return (
        filter_named(final_spells)
        .groupBy("brand")
        .agg(
            count("*").alias("sold"),
            count_if(col("cuts") > 0).alias("with_cut"),
            F.sum("cuts").alias("cuts"),
            total_first_price.alias("first_value"),
            total_last_price.alias("last_value"),
            try_divide(total_first_price - total_last_price, total_first_price).alias(
                "discount"
            ),
        )
    )


def vehicle_versions(listings: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Build an SCD Type 2 history of each id's attributes by run. Absence does not close a version."""
    return (
        _build_value_timeline(listings, calendar, VEHICLE_ATTRIBUTES)
        .filter("shown")
        .withColumn("earlier", _previous_value("now"))
        .filter(~col("now").eqNullSafe(col("earlier")))
        .select(
            "id",
            row_number().over(_id_step_window()).alias("version"),
            "now.*",
            calendar.run_at(col("step")).alias("from_run"),
            calendar.run_at(lead("step").over(_id_step_window())).alias("to_run"),
        )
    )


def offer_changes(listings: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return every plan added, dropped or repriced since the last run that listed its car."""
    offers_by_plan = map_zip_with(
        "earlier", "plans", lambda _, before, after: array(before, after)
    )
    old, new = col("offers")[0], col("offers")[1]
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("repriced")
    )
    return (
        build_plan_timeline(listings, calendar)
        .withColumn("earlier", _previous_value("plans"))
        .select("id", "step", explode(offers_by_plan).alias("pc_type", "offers"))
        .filter(~old.eqNullSafe(new))
        .select(
            calendar.run_at(col("step")).alias("run_seq"),
            "id",
            "pc_type",
            change_type.alias("change"),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
            old["monthly_cost"].alias("old_cost"),
            new["monthly_cost"].alias("new_cost"),
        )
    )


def reappearing_ids(listings: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Classify each id reappearance as ``reused`` (another car), ``missed`` (one run) or ``relisted``."""
    current = col("now")
    previous = col("earlier")
    absent_since = col("left_at")
    runs_absent = (col("step") - absent_since).cast("bigint")
    kind = (
        when(current.dropFields("km") != previous.dropFields("km"), "reused")
        .when(runs_absent == 1, "missed")
        .otherwise("relisted")
    )
    return (
        _build_value_timeline(listings, calendar, ["name", "model_year", "fuel", "km"])
        .filter("shown")
        .withColumns(
            {"earlier": _previous_value("now"), "left_at": _previous_value("until")}
        )
        .filter(runs_absent > 0)
        .select(
            "id",
            calendar.run_at(col("step")).alias("run_seq"),
            calendar.run_at(absent_since - 1).alias("last_seen_run"),
            runs_absent.alias("runs_absent"),
            kind.alias("kind"),
            (current["km"].cast("bigint") - previous["km"]).alias("km_change"),
        )
    )


def sales_restatements(listings: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Count the sales reported on each run date and those later reversed when the id reappeared."""
    step = col("step")
    sales = (
        build_timeline(listings, calendar, [])
        .filter(~col("shown"))
        .select("step", (col("until") <= len(calendar)).alias("returned"))
    )
    calendar_df = calendar.table(listings.sparkSession)
    reported = count("returned")
    withdrawn = count_if("returned")
    return (
        sales.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy(calendar.day_at(step).alias("day"))
        .agg(
            reported.alias("reported"),
            withdrawn.alias("withdrawn"),
            (reported - withdrawn).alias("standing"),
            try_divide(withdrawn, reported).alias("withdrawn_share"),
        )
    )


def branch_transfers(
    listings: DataFrame, calendar: RunCalendar, branches: DataFrame
) -> DataFrame:
    """Count branch transfers between consecutive runs, and the distinct cars moved, per route."""
    routes = (
        build_timeline(listings, calendar, ["area"], to_area=col("area"))
        .withColumn("from_area", _previous_value("to_area"))
        .filter(col("from_area") != col("to_area"))
        .groupBy("from_area", "to_area")
        .agg(count("*").alias("moves"), count_distinct("id").alias("cars"))
    )
    routes = with_region(routes, branches, "from_area", "from_region")
    routes = with_region(routes, branches, "to_area", "to_region")
    return routes.select(
        "from_area", "to_area", "from_region", "to_region", "moves", "cars"
    )
