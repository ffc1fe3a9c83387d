"""Infer a redesigned site's layout from known listings (wrapper induction).

Most cars remain listed after a redesign, and photo URLs identify which ones are on a page. Elements
are labelled by joining their text to those cars' known values. A car's *card* is the innermost
element containing most of its values, and the *container* is the innermost one containing most
cards. Each labelled element votes for every selector that matches it, and the selector with the
most distinct votes is chosen for each role. Voting makes the result robust to price changes, reused
ids and similar-looking markup.
"""

from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    avg,
    broadcast,
    col,
    concat,
    count_distinct,
    create_map,
    desc,
    element_at,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    min_by,
    posexplode,
    rank,
    regexp_extract_all,
    size,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.cards import extract_vehicle_id, typed_card
from forecourt.functions.numbers import parse_bigint, parse_int
from forecourt.functions.payments import split_plans
from forecourt.functions.text import strip, remove_substrings
from forecourt.operators.extraction import DETAIL_FIELDS, LAYOUT, NEXT_PAGE_ALT
from forecourt.operators.markup import scan_elements
from forecourt.schemas import PAGE_KEY
from forecourt.session import run_concurrently
from forecourt.sources.scratch import Scratch

# Maps each field to the role of the element that contains it.
_FIELD_ROLES = {"name": "name", "price": "price", "pc_type": "plan"}
_FIELD_ROLES |= dict.fromkeys(DETAIL_FIELDS, "detail")
# When nested elements tie on votes, these roles prefer the innermost and all others the outermost.
_LEAF_ROLES = [*_FIELD_ROLES.values(), "total"]
_MIN_FIELDS = len(_FIELD_ROLES) // 2 + 1
# Maximum relative difference between an advertised total and the number of ids in its search.
_TOTAL_TOLERANCE = 0.25
_URL_PATTERN = r"""https://[^\s"'<>]+"""
_CAR_KEY = ["page", "id"]


class LayoutEstimate(NamedTuple):
    """The inferred value (or ``None``) and support count for one ``extraction.LAYOUT`` entry."""

    value: Any
    witnesses: int


def learn_layout(
    pages: DataFrame, known_listings: DataFrame, scratch: Scratch, max_pages: int = 500
) -> dict[str, LayoutEstimate]:
    """Infer every layout entry for ``pages`` using only ``known_listings``.

    All pages are scanned for known cars. The layout is fitted on at most ``max_pages`` of the
    matching pages, sampled by a hash of the page key.
    """
    page_hash = xxhash64(*PAGE_KEY).alias("page")
    address = explode(regexp_extract_all("html", lit(_URL_PATTERN), 0)).alias("address")
    page_cars = pages.select(*PAGE_KEY, address).select(
        *PAGE_KEY, page_hash, _parse_id_from_url("address")
    )
    page_cars = scratch.table(page_cars.dropna().distinct())
    matched_pages = (
        page_cars.join(known_listings, "id", "left_semi").drop("id").distinct()
    )
    sample_keys = broadcast(
        scratch.table(matched_pages.orderBy("page").limit(max_pages))
    )
    # The sample is small but slow to parse, so it must not be coalesced into one partition.
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    sample = pages.join(sample_keys, PAGE_KEY, "left_semi").repartition(
        min(parallelism, max_pages), *PAGE_KEY
    )
    searches = page_cars.groupBy(*PAGE_KEY[:2]).agg(count_distinct("id").alias("cars"))
    elements, facts, search_sizes = scratch.tables(
        scan_elements(sample.dropDuplicates(PAGE_KEY)).select(
            page_hash, inline("elements")
        ),
        _expected_field_values(
            known_listings.join(
                page_cars.join(sample_keys, "page", "left_semi").select(*_CAR_KEY), "id"
            )
        ),
        searches.join(sample_keys, PAGE_KEY[:2]).select("page", "cars"),
    )

    candidates = elements.join(scratch.table(_candidate_field_values(elements)), "text")
    matches = candidates.join(facts, ["page", "field", "value"]).drop(
        "text", "classes", "attributes"
    )
    matches = scratch.table(matches)
    cards = scratch.table(_locate_cards(matches))
    fields = matches.join(cards, _CAR_KEY).filter(
        array_contains("ancestors", col("card"))
    )
    votes = _card_votes(cards, fields) + _page_votes(cards, elements, search_sizes)
    votes = reduce(DataFrame.union, votes)
    selectors, photo_selectors = run_concurrently(
        pages.sparkSession,
        partial(_choose_selectors, votes, elements),
        partial(_infer_photo_selector, elements, facts),
    )
    estimates = (
        selectors
        | photo_selectors
        | _infer_detail_positions(fields, selectors.get("detail"))
    )
    return {entry: estimates.get(entry, LayoutEstimate(None, 0)) for entry in LAYOUT}


def _parse_id_from_url(address: str) -> Column:
    return parse_bigint(extract_vehicle_id(col(address))).alias("id")


def _unpivot_fields(df: DataFrame, id_columns: list[str]) -> DataFrame:
    strings_df = df.select(
        *id_columns, *(col(field).cast("string") for field in _FIELD_ROLES)
    )
    return strings_df.unpivot(id_columns, list(_FIELD_ROLES), "field", "value").filter(
        col("value") != ""
    )


def _expected_field_values(cars: DataFrame) -> DataFrame:
    """Return the ``field`` and ``value`` pairs expected on a page for each known car."""
    plans = cars.withColumn("pc_type", explode_outer(split_plans(col("pc_type"))))
    return _unpivot_fields(plans, _CAR_KEY).distinct()


def _candidate_field_values(elements: DataFrame) -> DataFrame:
    """Parse each distinct ``text`` as every ``field`` and return the resulting ``value``."""
    text = col("text")
    card = struct(
        text.alias("name_text"),
        text.alias("price_text"),
        array(text).alias("plans"),
        array_repeat(text, len(DETAIL_FIELDS)).alias("details"),
    )
    typed_df = (
        elements.select("text")
        .distinct()
        .select("text", typed_card(card, text).alias("typed"))
    )
    return _unpivot_fields(typed_df.select("text", "typed.*"), ["text"])


def _explode_ancestors(df: DataFrame) -> DataFrame:
    return df.select("*", posexplode("ancestors").alias("depth", "ancestor"))


def _locate_cards(matches: DataFrame) -> DataFrame:
    """Find known cars' cards in each page's ``container``, with its path from the root as ``frame``."""
    best_match_window = Window.partitionBy(*_CAR_KEY).orderBy(
        desc("fields"), desc("depth")
    )
    card_ancestors = F.slice("ancestors", 1, col("depth")).alias("ancestors")
    cards = (
        _explode_ancestors(matches)
        .groupBy(*_CAR_KEY, col("ancestor").alias("card"), "depth", card_ancestors)
        .agg(count_distinct("field").alias("fields"))
        .withColumn("rank", rank().over(best_match_window))
        .filter((col("rank") == 1) & (col("fields") >= _MIN_FIELDS))
        .select(*_CAR_KEY, "card", "ancestors")
    )
    container_path = F.slice("ancestors", 1, col("depth") + 1).alias("frame")
    containers = (
        _explode_ancestors(
            cards.withColumn("ancestors", array_append("ancestors", cards.card))
        )
        .groupBy("page", container_path)
        .agg(count_distinct("id").alias("cars"))
        .withColumn("most", F.max("cars").over(Window.partitionBy("page")))
        .filter((2 * col("cars") > col("most")) & (col("cars") > 1))
        .groupBy("page")
        .agg(
            min_by("frame", struct(-size("frame"), -col("cars"), "frame")).alias(
                "frame"
            )
        )
        .withColumn("container", element_at("frame", -1))
    )
    is_in_container = array_contains("ancestors", col("container"))
    return cards.join(containers, "page").filter(is_in_container).drop("ancestors")


def _build_votes(
    df: DataFrame, role: Column, position_col: str, *vote_keys: str
) -> DataFrame:
    """Build ``role`` votes for elements at ``position_col``; equal page and ``vote_keys`` count once."""
    vote_hash = xxhash64("page", *vote_keys).alias("witness")
    return df.select(
        role.alias("role"), "page", col(position_col).alias("place"), vote_hash
    )


def _card_votes(cards: DataFrame, fields: DataFrame) -> list[DataFrame]:
    role = create_map(*(lit(text) for pair in _FIELD_ROLES.items() for text in pair))[
        col("field")
    ]
    list_candidates = _explode_ancestors(fields.filter(role.isin("plan", "detail")))
    list_candidates = list_candidates.filter(col("ancestor") > col("card"))
    return [
        _build_votes(cards, lit("container"), "container"),
        _build_votes(cards, lit("card"), "card", "id"),
        _build_votes(fields, role, "place", "id", "field", "value"),
        _build_votes(
            list_candidates,
            concat(role, lit("_list")),
            "ancestor",
            "id",
            "field",
            "value",
        ),
    ]


def _page_votes(
    cards: DataFrame, elements: DataFrame, search_sizes: DataFrame
) -> list[DataFrame]:
    """Build votes from the next-page arrow and the approximate car total outside the container."""
    outer_elements = elements.join(
        cards.select("page", "container", "frame").distinct(), "page"
    )
    outer_elements = outer_elements.filter(
        ~array_contains("ancestors", col("container"))
    )
    abs_error = F.abs(
        parse_int(remove_substrings(strip(col("text")), ",")) - col("cars")
    )
    totals = outer_elements.join(search_sizes, "page").filter(
        abs_error <= _TOTAL_TOLERANCE * col("cars")
    )
    next_page_arrows = outer_elements.filter(col("attributes")["alt"] == NEXT_PAGE_ALT)
    wrapper = explode(array_except("ancestors", "frame"))
    return [
        _build_votes(totals, lit("total"), "place"),
        _build_votes(totals.withColumn("wrapper", wrapper), lit("heading"), "wrapper"),
        _build_votes(
            next_page_arrows.withColumn("wrapper", wrapper), lit("pager"), "wrapper"
        ),
    ]


def _choose_selectors(
    votes: DataFrame, elements: DataFrame
) -> dict[str, LayoutEstimate]:
    """Pick each role's top-voted selector. Ties favour selectors with a class and fewer matches."""
    class_names = array_distinct(array_append("classes", array_join("classes", " ")))
    depth = size("ancestors").alias("depth")
    class_name = explode(class_names).alias("mark")
    selectors = elements.select("page", "place", "tag", depth, class_name)
    match_counts = selectors.groupBy("tag", "mark").agg(F.count("*").alias("uses"))
    innermost_first = when(col("role").isin(_LEAF_ROLES), -col("depth"))
    sort_keys = [-col("witnesses"), col("mark") == "", innermost_first, "uses", "depth"]
    sort_keys += [-length("mark"), "tag", "mark", "witnesses"]
    best_selectors = (
        votes.join(selectors, ["page", "place"])
        .groupBy("role", "tag", "mark")
        .agg(count_distinct("witness").alias("witnesses"), avg("depth").alias("depth"))
        .join(match_counts, ["tag", "mark"])
        .groupBy("role")
        .agg(F.min(struct(*sort_keys)))
    )
    return {
        role: LayoutEstimate([best.tag, best.mark], best.witnesses)
        for role, best in best_selectors.collect()
    }


def _infer_photo_selector(
    elements: DataFrame, facts: DataFrame
) -> dict[str, LayoutEstimate]:
    """Infer which image attribute contains known vehicle ids, and the alt text of those images."""
    alt = col("attributes")["alt"].alias("alt")
    attributes = elements.select(
        "page", alt, explode("attributes").alias("attribute", "address")
    )
    photos = attributes.select("*", _parse_id_from_url("address")).join(
        facts, _CAR_KEY, "left_semi"
    )
    candidates = (
        photos.groupBy("attribute", "alt")
        .count()
        .orderBy(desc("count"), "attribute", "alt")
    )
    for *selector, count in candidates.take(1):
        return {
            "image": LayoutEstimate(["img", ""], count),
            "photo": LayoutEstimate(selector, count),
        }
    return {}


def _infer_detail_positions(
    fields: DataFrame, detail_selector: LayoutEstimate | None
) -> dict[str, LayoutEstimate]:
    """Infer each field's index in the detail list from its most frequent position."""
    if detail_selector is None:
        return {}
    details = fields.filter(
        col("field").isin(DETAIL_FIELDS) & (col("tag") == detail_selector.value[0])
    )
    counts = details.groupBy("field", "sibling").count()
    most_frequent = (
        counts.groupBy("field").agg(F.max(struct("count", "sibling"))).collect()
    )
    return {
        field: LayoutEstimate(position, count)
        for field, (count, position) in most_frequent
    }
