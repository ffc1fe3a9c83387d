"""Compress each id's history to the steps at which it changed.

A car appears in dozens of runs but changes in only a few. Window functions over a timeline thus
sort a small fraction of the snapshot rows, and never more rows per id than there are runs.

Each distinct value of an id, a *variant*, has a bitmap with a bit set for every step it appears in.
Each bitmap block starts with the last step of the previous block, so all *transitions*, the steps
at which a variant appears or disappears, can be found by comparing adjacent bits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    collect_list,
    explode,
    floor,
    getbit,
    lead,
    map_from_entries,
    sequence,
    shiftleft,
    struct,
    when,
)

from forecourt.operators.cleaning import parse_plans
from forecourt.operators.folding import bit_at, bit_offset_range
from forecourt.operators.run_calendar import RunCalendar
from forecourt.operators.skew import join_back

_BLOCK_STEPS = 63


def _build_variant_bitmaps(
    listings: DataFrame, calendar: RunCalendar, columns: list[str]
) -> DataFrame:
    step = col("step")
    blocks = sequence(floor((step - 1) / _BLOCK_STEPS), floor(step / _BLOCK_STEPS))
    step_bits = (
        calendar.table(listings.sparkSession)
        .withColumn("block", explode(blocks.cast("array<int>")))
        .withColumn("bit", bit_at(step - col("block") * _BLOCK_STEPS))
    )
    # Spark would infer this filter for only one consumer of the variants and shuffle them twice.
    sightings = calendar.number(listings, step_bits.filter(col("block").isNotNull()))
    return sightings.groupBy("id", *columns, "block").agg(bit_or("bit").alias("bits"))


def _transition_bits() -> Column:
    return col("bits").bitwiseXOR(shiftleft("bits", 1))


def _explode_transitions(
    variants: DataFrame, transition_mask: Column, calendar: RunCalendar
) -> DataFrame:
    """Return one row per variant and ``step`` in ``transition_mask``, with a ``shown`` flag."""
    offset = col("offset")
    return (
        variants.withColumn(
            "offset", explode(bit_offset_range(transition_mask.bitwiseAND(~1)))
        )
        .withColumn("step", col("block") * _BLOCK_STEPS + offset)
        .filter((getbit(transition_mask, offset) == 1) & (col("step") <= len(calendar)))
        .withColumn("shown", getbit("bits", offset) == 1)
    )


def _explode_all_id_transitions(
    variants: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Apply ``_explode_transitions`` at every step where any variant of the same id transitions."""
    id_masks = variants.groupBy("id", "block").agg(
        bit_or(_transition_bits()).alias("turns")
    )
    return _explode_transitions(
        join_back(variants, id_masks, ["id", "block"], "inner"), col("turns"), calendar
    )


def build_timeline(
    listings: DataFrame, calendar: RunCalendar, columns: list[str], **min_exprs: Column
) -> DataFrame:
    """Return one row per id and ``step`` at which the id's set of ``columns`` values changes.

    Each row is valid up to step ``until``, exclusive. ``shown`` indicates whether the id is listed
    during that interval. Each of ``min_exprs`` is aggregated to its minimum over the listed values.
    """
    variants = _build_variant_bitmaps(listings, calendar, columns)
    shown = col("shown")
    if columns:
        min_aggs = (
            F.min(when(shown, value)).alias(name) for name, value in min_exprs.items()
        )
        by_step = _explode_all_id_transitions(variants, calendar).groupBy("id", "step")
        changes = by_step.agg(bool_or(shown).alias("shown"), *min_aggs)
    else:
        changes = _explode_transitions(variants, _transition_bits(), calendar).select(
            "id", "step", "shown"
        )
    next_change = lead("step", 1, len(calendar) + 1)
    return changes.withColumn(
        "until", next_change.over(Window.partitionBy("id").orderBy("step"))
    )


def build_plan_timeline(listings: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Return one row per id and ``step`` where it is listed with valid plans that may have changed.

    ``plans`` maps each label to its lowest ``price`` and the lowest ``monthly_cost`` at that price.
    """
    variants = parse_plans(
        _build_variant_bitmaps(listings, calendar, ["pc_type", "price"])
    )
    return (
        _explode_all_id_transitions(variants, calendar)
        .filter("shown")
        .groupBy("id", "step", "pc_type")
        .agg(F.min(struct("price", "monthly_cost")).alias("offer"))
        .groupBy("id", "step")
        .agg(map_from_entries(collect_list(struct("pc_type", "offer"))).alias("plans"))
    )
