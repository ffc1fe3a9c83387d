"""Repair card ids that were lost or misaligned by a missing or duplicated photo."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    struct,
    transform,
    when,
)

from forecourt.functions.cards import get_card_parse_error, typed_card
from forecourt.functions.numbers import parse_bigint
from forecourt.operators import extraction, gate
from forecourt.operators.extraction import CARD_KEY, CARD_TEXT_FIELDS, SiteConfig
from forecourt.operators.skew import join_back
from forecourt.schemas import LISTING_COLUMNS

# Natural key for a car whose id is unknown. Price and branch are excluded because they can change.
IDENTITY_COLUMNS = ["name", "model_year", "km", "fuel"]


def cards_with_own_ids(parsed: DataFrame) -> DataFrame:
    """Return typed cards with their own id (the preceding photo's) and positional ``paired_id``."""

    def to_typed_card(card: Column, index: Column) -> Column:
        paired_id = parse_bigint(get("photos", index)["id_text"])
        typed = typed_card(card, extraction.own_id_text(card, index))
        return typed.withField("paired_id", paired_id)

    return extraction.explode_items(parsed, transform("cards", to_typed_card))


def own_id_ranges(cards: DataFrame) -> DataFrame:
    """Return the ``least`` and ``greatest`` own id per run and ``IDENTITY_COLUMNS``.

    ``cards`` is the output of ``cards_with_own_ids``.
    """
    id_struct = when(col("id").isNotNull(), struct("id", "id_text"))
    id_bounds = F.min(id_struct).alias("least"), F.max("id").alias("greatest")
    return cards.groupBy(*IDENTITY_COLUMNS, "run_seq").agg(*id_bounds)


def repair_ids(cards: DataFrame, id_ranges: DataFrame | None = None) -> DataFrame:
    """Fill in missing ids in the output of ``cards_with_own_ids`` and add each id's ``source``.

    The source is ``photo`` for a card's own id, ``history`` if earlier runs map the card's
    ``IDENTITY_COLUMNS`` to exactly one own id, and ``none`` otherwise. To look up ids from runs
    outside ``cards``, pass the ``own_id_ranges`` of both those runs and ``cards``.
    """
    without_id = cards.filter(col("id").isNull())
    join_key = [*IDENTITY_COLUMNS, "run_seq"]
    id_ranges = own_id_ranges(cards) if id_ranges is None else id_ranges
    # Ids are pre-aggregated per run, so each window partition has at most one row per run.
    prior_runs = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("run_seq")
    prior_runs = prior_runs.rowsBetween(Window.unboundedPreceding, -1)
    least = F.min("least").over(prior_runs)
    greatest = F.max("greatest").over(prior_runs)
    candidates = id_ranges.join(
        without_id.select(*IDENTITY_COLUMNS).distinct(), IDENTITY_COLUMNS, "left_semi"
    )
    id_lookup = candidates.select(
        *join_key, when(least["id"] == greatest, least).alias("recalled")
    )
    recovered = join_back(without_id, id_lookup, join_key).withColumns(
        {
            "id": col("recalled.id"),
            "id_text": coalesce("recalled.id_text", "id_text"),
            "source": when(col("recalled").isNull(), "none").otherwise("history"),
        }
    )
    with_own_id = cards.filter(col("id").isNotNull()).withColumn("source", lit("photo"))
    return with_own_id.unionByName(recovered.drop("recalled"))


def is_mispaired() -> Column:
    """Return whether a repaired card has no own id, or one that differs from its positional id."""
    return (col("source") != "photo") | ~col("id").eqNullSafe(col("paired_id"))


def audit_repairs(repaired: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's card count, mispaired counts by id source, and ``refusal`` if any."""
    source_by_column = {
        "from_photo": "photo",
        "from_history": "history",
        "without_id": "none",
    }
    counts = (
        count_if(is_mispaired() & (col("source") == source)).alias(name)
        for name, source in source_by_column.items()
    )
    per_run = repaired.groupBy("run_seq").agg(count("*").alias("cards"), *counts)
    audit = runs.select("run_seq").distinct().join(per_run, "run_seq", "left").fillna(0)
    return audit.withColumn("refusal", when(col("without_id") > 0, gate.WITHOUT_ID))


def list_repairs(repaired: DataFrame) -> DataFrame:
    """Return each mispaired card with its positional id, repaired id and id source."""
    return repaired.filter(is_mispaired()).select(
        *CARD_KEY, "paired_id", "id", "source"
    )


def audit_repaired_runs(
    parsed: DataFrame, repair_audit: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Update ``extraction.audit_runs`` with ``audit_repairs`` and ``split_valid_and_rejected``.

    All cards are counted, including those left without a photo to pair with. A card without an id
    is counted under ``without_id``, not ``rejected``.
    """
    parse_error_count = count_if(col("reason") != "id").alias("rejected")
    error_counts = rejected.groupBy("run_seq").agg(
        count("*").alias("faulty"), parse_error_count
    )
    return (
        extraction.audit_runs(parsed)
        .drop("rejected")
        .join(repair_audit.drop("refusal"), "run_seq")
        .join(error_counts, "run_seq", "left")
        .fillna(0, ["faulty", "rejected"])
        .withColumn("extracted", col("cards") - col("faulty"))
        .withColumn("total_matches", col("extracted") == col("advertised"))
        .drop("cards", "faulty")
    )


def split_valid_and_rejected(
    repaired: DataFrame, audit: DataFrame, site: SiteConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the valid listings from accepted runs, and the rejected cards with their reason."""
    cards = extraction.with_url_and_crawl_date(repaired, site)
    cards = cards.withColumn("reason", get_card_parse_error(struct(*LISTING_COLUMNS)))
    accepted_runs = audit.filter(col("refusal").isNull())
    is_valid = col("reason").isNull()
    listings = cards.filter(is_valid).join(accepted_runs, "run_seq", "left_semi")
    raw_columns = (f"raw.{name}" for name in CARD_TEXT_FIELDS)
    rejected = cards.filter(~is_valid).select(
        *CARD_KEY, "id_text", "reason", *raw_columns
    )
    return listings.select(*CARD_KEY, *LISTING_COLUMNS), rejected
