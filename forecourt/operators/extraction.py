"""Parse captured result pages into cards, photos and typed listings, and audit each crawl."""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_xor,
    bool_and,
    col,
    concat,
    count,
    count_if,
    get,
    least,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from forecourt.functions.cards import (
    get_card_parse_error,
    extract_vehicle_id,
    typed_card,
)
from forecourt.functions.dates import local_date
from forecourt.functions.numbers import parse_int
from forecourt.functions.text import strip, remove_substrings
from forecourt.operators.markup import SELECTORS, scan_markup
from forecourt.schemas import LISTING_COLUMNS, PAGE_KEY
from forecourt.settings import DETAIL_URL, TIME_ZONE

# Markers for vehicle photos and the next-page link. The typo in PHOTO_ALT matches the site's HTML.
PHOTO_ALT = "챠량이미지"
PHOTO_URL_PATTERN = r"(?U)https://[\w.]+/\w"
NEXT_PAGE_ALT = "다음"
DETAIL_FIELDS = ["model_year", "km", "fuel", "area"]
# Default page layout: the selector for each role, the URL attribute and alt text of a
# vehicle photo, and the index of each field in a card's detail list.
LAYOUT = SELECTORS | {"photo": ("src", PHOTO_ALT)}
LAYOUT |= {field: position for position, field in enumerate(DETAIL_FIELDS)}

CARD_KEY = [*PAGE_KEY, "pos"]
CARD_TEXT_FIELDS = ["name_text", "price_text", "plans", "details"]
PAIRING_COLUMNS = [*PAGE_KEY, "captured_at", "pairs"]


class SiteConfig(NamedTuple):
    """Per-site settings: detail page URL prefix, time zone and layout overrides.

    ``selectors`` is a JSON object that overrides entries of ``LAYOUT``, such as
    ``{"card": ["li", "offer"], "km": 0}``. A null entry matches nothing.
    """

    detail_url: str = DETAIL_URL
    time_zone: str = TIME_ZONE
    selectors: str | None = None

    def layout(self) -> dict:
        """Return ``LAYOUT`` with this site's overrides applied."""
        overrides = json.loads(self.selectors or "{}")
        if unknown_keys := overrides.keys() - LAYOUT.keys():
            raise ValueError(f"No such roles in a page: {sorted(unknown_keys)}")
        return LAYOUT | overrides


def parse_pages(pages: DataFrame, site: SiteConfig = SiteConfig()) -> DataFrame:
    """Return one row per distinct page with its status, cards, photos and typed ``pairs``.

    The result, batch or streaming, is the input to the other transforms in this module. All columns
    are derived before deduplication, so only those that the caller uses are shuffled.
    """
    total = parse_int(remove_substrings(strip(col("total_text")), ","))
    status = (
        when(~col("has_container") | col("pager_alt").isNull(), "error")
        .when(col("pager_alt") == NEXT_PAGE_ALT, "more")
        .when(total.isNotNull(), "last")
        .otherwise("error")
    )
    layout = site.layout()
    selectors = {role: layout[role] for role in SELECTORS if layout[role]}
    url_attribute, alt = layout["photo"] or ("", None)
    return (
        scan_markup(pages, selectors, url_attribute)
        .withColumn("cards", _normalize_detail_order(col("cards"), layout))
        .withColumns({"photos": _vehicle_photos(col("images"), alt), "status": status})
        .withColumn("pairs", _build_typed_pairs(col("cards"), col("photos.id_text")))
        .withColumns(
            {
                "advertised": when(col("status") == "last", total),
                "card_count": size("cards"),
                "photo_count": size("photos"),
                "image_count": size("images"),
                "id_count": size(array_distinct("photos.id_text")),
                "reject_count": size(array_compact("pairs.reason")),
                "displaced_count": size(F.filter("photos", _is_photo_misplaced)),
            }
        )
        .drop("images", "total_text", "pager_alt")
        .dropDuplicates(PAGE_KEY)
    )


def _normalize_detail_order(cards: Column, layout: dict) -> Column:
    """Reorder each card's details to match ``DETAIL_FIELDS``."""
    positions = [layout[field] for field in DETAIL_FIELDS]
    if positions == list(range(len(positions))):
        return cards

    def reorder_details(card: Column) -> Column:
        details = (
            get(card["details"], lit(position).cast("int")) for position in positions
        )
        return card.withField("details", array_compact(array(*details)))

    return transform(cards, reorder_details)


def _vehicle_photos(images: Column, alt: str | None) -> Column:
    photos = F.filter(
        images, lambda i: i["alt"].eqNullSafe(alt) & i["src"].rlike(PHOTO_URL_PATTERN)
    )
    return transform(
        photos, lambda i: i.withField("id_text", extract_vehicle_id(i["src"]))
    )


def _build_typed_pairs(cards: Column, id_texts: Column) -> Column:
    """Pair each card with a photo id and parse it, setting ``reason`` and ``raw`` if it is invalid.

    Cards have no id, so they can only be matched by position. Extra cards or photos are dropped.
    """
    pair_count = least(size(cards), size(id_texts))
    pairs = F.slice(zip_with(cards, id_texts, typed_card), 1, pair_count)
    validated = transform(
        pairs, lambda pair: pair.withField("reason", get_card_parse_error(pair))
    )
    return transform(
        validated,
        lambda pair: pair.withField(
            "raw", when(pair["reason"].isNotNull(), pair["raw"])
        ),
    )


def _is_photo_misplaced(photo: Column, index: Column) -> Column:
    """Check whether a page's nth photo is outside the range from the previous card to the nth card."""
    card_pos, prev_card_pos = (get("cards", n)["place"] for n in (index, index - 1))
    return (
        ~photo["place"].between(zeroifnull(prev_card_pos), card_pos)
        & card_pos.isNotNull()
    )


def explode_items(parsed_df: DataFrame, items: Column) -> DataFrame:
    """Explode a page's ``items`` into one row per struct, with its fields and a 1-based ``pos``."""
    exploded_df = parsed_df.select(
        *PAGE_KEY, "captured_at", posexplode(items).alias("pos", "item")
    )
    return exploded_df.select(
        *PAGE_KEY, (col("pos") + 1).alias("pos"), "captured_at", "item.*"
    )


def extract_cards(parsed_df: DataFrame) -> DataFrame:
    """Return each card's raw text fields and 1-based position on its page."""
    return explode_items(parsed_df, col("cards")).select(*CARD_KEY, *CARD_TEXT_FIELDS)


def extract_ids(parsed_df: DataFrame) -> DataFrame:
    """Return each vehicle photo's URL, id text and 1-based position on its page."""
    return explode_items(parsed_df, col("photos")).select(*CARD_KEY, "src", "id_text")


def pair_cards(parsed_df: DataFrame, site: SiteConfig = SiteConfig()) -> DataFrame:
    """Return the cards paired with a photo, with listing columns and any rejection ``reason``."""
    return with_url_and_crawl_date(explode_items(parsed_df, col("pairs")), site)


def with_url_and_crawl_date(cards: DataFrame, site: SiteConfig) -> DataFrame:
    """Add ``url`` and ``crawled_at``, the two listing columns that are not read from the card."""
    return cards.withColumns(
        {
            "url": concat(lit(site.detail_url), "id_text"),
            "crawled_at": local_date(col("captured_at"), site.time_zone),
        }
    )


def extract_listings(
    parsed_df: DataFrame, site: SiteConfig = SiteConfig()
) -> DataFrame:
    """Return the paired cards that parsed successfully, as listings."""
    valid_df = pair_cards(parsed_df, site).filter(col("reason").isNull())
    return valid_df.select(*CARD_KEY, *LISTING_COLUMNS)


def rejected_cards(parsed_df: DataFrame) -> DataFrame:
    """Return the paired cards that failed to parse, with the reason and their raw text fields."""
    rejected_df = pair_cards(parsed_df).filter(col("reason").isNotNull())
    return rejected_df.select(
        *CARD_KEY, "id_text", "reason", *(f"raw.{name}" for name in CARD_TEXT_FIELDS)
    )


def own_id_text(card: Column, index: Column) -> Column:
    """Return the id text of the last photo between the nth card and the previous one, or null."""
    prev_card_pos = zeroifnull(get("cards", index - 1)["place"])
    card_photos = F.filter(
        "photos", lambda photo: photo["place"].between(prev_card_pos, card["place"])
    )
    return try_element_at(card_photos, lit(-1))["id_text"]


def mispaired_cards(parsed_df: DataFrame) -> DataFrame:
    """Return the cards whose positionally assigned id differs from the preceding photo's id.

    ``id_text`` is the id that extraction assigns, null if there are too few photos. ``own_id_text``
    is the id of the last photo since the previous card, null if the card's photo is missing.
    """

    def build_id_comparison(card: Column, index: Column) -> Column:
        return struct(
            get("photos", index)["id_text"].alias("id_text"),
            own_id_text(card, index).alias("own_id_text"),
            strip(card["name_text"]).alias("name"),
        )

    paired_df = explode_items(parsed_df, transform("cards", build_id_comparison)).drop(
        "captured_at"
    )
    return paired_df.filter(~col("id_text").eqNullSafe(col("own_id_text")))


def page_status(parsed_df: DataFrame) -> DataFrame:
    """Return each page's pagination status and whether its card and photo counts match."""
    return parsed_df.select(
        *PAGE_KEY,
        "status",
        "advertised",
        col("card_count").alias("cards"),
        col("photo_count").alias("photos"),
        (col("card_count") == col("photo_count")).alias("aligned"),
    )


def search_progress(parsed_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Summarize crawl progress per run and search, with any ``extra_aggs``. Supports streaming.

    A search is finished when it has exactly pages 1 to n, and only page n is marked as last.
    """
    last_page = when(col("status") == "last", col("page_no"))
    page_count = count("*")
    error_count = count_if(col("status") == "error")
    is_contiguous = (
        (F.min("page_no") == 1) & (F.max("page_no") == page_count) & (error_count == 0)
    )
    return parsed_df.groupBy("run_seq", "search_id").agg(
        page_count.alias("pages"),
        error_count.alias("error_pages"),
        F.max("page_no").alias("highest_page"),
        F.min(last_page).alias("last_page"),
        min_by("advertised", last_page).alias("advertised"),
        (is_contiguous & F.min(last_page).eqNullSafe(F.max("page_no"))).alias(
            "finished"
        ),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def run_digests(pages: DataFrame, manifests: DataFrame, settings: str) -> DataFrame:
    """Compute a ``digest`` per run from its pages, its end timestamp and the parser ``settings``.

    The digest requires no parsing and is unaffected by duplicate pages or page order.
    """
    content_hash = xxhash64(*PAGE_KEY, "captured_at", "html").alias("content")
    page_hashes = pages.select("run_seq", content_hash).distinct()
    run_hashes = page_hashes.groupBy("run_seq").agg(bit_xor("content").alias("content"))
    digest = xxhash64("content", "run_ts", lit(settings)).alias("digest")
    return run_hashes.join(manifests, "run_seq", "left").select("run_seq", digest)


def audit_runs(parsed_df: DataFrame) -> DataFrame:
    """Report per run whether all searches finished, and the extracted versus advertised counts."""
    searches = search_progress(
        parsed_df,
        extracted=F.sum(least("card_count", "photo_count") - col("reject_count")),
        rejected=F.sum("reject_count"),
        all_totals=F.sum("advertised"),
    ).withColumn("advertised", col("all_totals"))
    sum_columns = ["pages", "error_pages", "advertised", "extracted", "rejected"]
    return searches.groupBy("run_seq").agg(
        count("*").alias("searches"),
        *(F.sum(name).alias(name) for name in sum_columns),
        bool_and("finished").alias("complete"),
        (F.sum("extracted") == F.sum("advertised")).alias("total_matches"),
    )
