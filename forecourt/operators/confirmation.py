"""Distinguishing real sales from cars that were missed by a crawl or relisted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    exists,
    explode,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from forecourt.functions.text import first_word
from forecourt.operators.run_calendar import RunCalendar
from forecourt.operators.skew import join_back
from forecourt.operators.timeline import build_timeline
from forecourt.sources.scratch import materialize

_MATCH_KEY = ["name", "model_year", "fuel"]
_CELL_KEY = ["looks", "day_cell", "km_cell"]


def confirmed_sales(
    tracked: DataFrame,
    listings: DataFrame,
    calendar: RunCalendar,
    max_days: int = 14,
    max_km: int = 500,
) -> DataFrame:
    """Count ``reported`` sales per day and brand, broken down by outcome.

    A sale is ``returned`` if the id's next listing spell has the same name, model year and fuel.
    Otherwise it is ``renumbered`` if another id with that match key was listed within ``max_days``
    with at most ``max_km`` additional mileage. Any other sale is ``confirmed``.
    """
    spells = materialize(_build_spells(tracked, listings, calendar))
    spell_starts = spells.select("id", "first.*", unix_date("listed_on").alias("day"))
    sales = spells.select(
        "id", "spell", "returned", "last.*", unix_date("sold_on").alias("day")
    )
    sales = sales.filter("day IS NOT NULL")
    relisted_df = _find_relisted_under_new_id(
        sales.filter(~col("returned")), spell_starts, max_days, max_km
    )
    returned = col("returned")
    renumbered = isnotnull("renumbered")
    day = date_from_unix_date("day")
    brand = first_word(col("looks.name"))
    return (
        sales.join(
            relisted_df.withColumn("renumbered", lit(True)), ["id", "spell"], "left"
        )
        .groupBy(day.alias("day"), brand.alias("brand"))
        .agg(
            count("*").alias("reported"),
            count_if(returned).alias("returned"),
            count_if(renumbered).alias("renumbered"),
            count_if(~returned & ~renumbered).alias("confirmed"),
        )
    )


def _build_spells(
    tracked: DataFrame, listings: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Sessionize each id into continuous listing spells with ``first`` and ``last`` attributes.

    The stored state is step 0. The first run may extend that spell unless the car is marked sold.
    """
    attributes = struct(
        struct(*_MATCH_KEY).alias("looks"), col("km").cast("bigint").alias("km")
    )
    stored_df = tracked.withColumns(
        {"step": lit(0), "until": lit(1), "now": attributes}
    )
    stored_df = stored_df.select(
        "id", "step", "until", "now", "crawled_at", "is_sold", "sold_at"
    )
    observed_df = build_timeline(
        listings, calendar, [*_MATCH_KEY, "km"], now=attributes
    ).filter("shown")
    id_window = Window.partitionBy("id").orderBy("step")
    already_sold = col("is_sold").eqNullSafe(True)
    continues_spell = (
        lag(when(~already_sold, col("until"))).over(id_window).eqNullSafe(col("step"))
    )
    first_absent_on = calendar.day_at(F.max("until"))
    sold_on = when(F.max(already_sold), F.max("sold_at")).otherwise(first_absent_on)
    returned = lead("first.looks").over(id_window).eqNullSafe(col("last.looks"))
    return (
        stored_df.unionByName(observed_df, allowMissingColumns=True)
        .withColumn("opens", ~continues_spell)
        .withColumn("spell", count_if("opens").over(id_window))
        .groupBy("id", "spell")
        .agg(
            F.min("step").alias("step"),
            coalesce(F.max("crawled_at"), calendar.day_at(F.min("step"))).alias(
                "listed_on"
            ),
            sold_on.alias("sold_on"),
            min_by("now", "step").alias("first"),
            max_by("now", "step").alias("last"),
        )
        .withColumn("returned", returned)
    )


def _find_relisted_under_new_id(
    sales: DataFrame, spell_starts: DataFrame, max_days: int, max_km: int
) -> DataFrame:
    """Return the ``id`` and ``spell`` of sales followed by a matching listing under another id.

    A bucketed range join avoids comparing all pairs. Cells are as wide as the mileage tolerance, so
    a sale's range covers the top of its own cell and the bottom of the next. Only the two ids with
    the highest mileage and the two with the lowest are therefore needed per cell and day.
    """
    day, km = col("day"), col("km")
    cells = {
        "day_cell": floor(day / (max_days + 1)),
        "km_cell": floor(km / (max_km + 1)),
    }
    rank_window = Window.partitionBy(*_CELL_KEY, "day", "side").orderBy(
        "signed_km", "id"
    )
    candidates = (
        spell_starts.filter(col("looks.name") != "")
        .withColumns(cells | {"side": explode(lit([1, -1]))})
        .groupBy(*_CELL_KEY, "day", "side", "id")
        .agg(F.min(km * col("side")).alias("signed_km"))
        .withColumn("rank", row_number().over(rank_window))
        .filter("rank <= 2")
        .withColumn("km", col("signed_km") * col("side"))
        .groupBy(*_CELL_KEY)
        .agg(collect_set(struct("id", day, km)).alias("starts"))
    )

    def is_relisting(start: Column) -> Column:
        in_range = (start["day"] - day).between(0, max_days) & (
            start["km"] - km
        ).between(0, max_km)
        return in_range & (start["id"] != col("id"))

    for name, cell in cells.items():
        sales = sales.withColumn(name, explode(array(cell, cell + 1)))
    matched_df = join_back(sales, candidates, _CELL_KEY, "inner").filter(
        exists("starts", is_relisting)
    )
    return matched_df.select("id", "spell").distinct()
