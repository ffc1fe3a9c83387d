"""Streaming jobs over captured pages. Out-of-order and redelivered pages are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from forecourt.operators import extraction
from forecourt.schemas import LISTING_COLUMNS
from forecourt.settings import DETAIL_URL, TIME_ZONE
from forecourt.sources.scratch import new_scratch_path
from forecourt.streaming.runner import read_stream
from forecourt.streaming.sinks import append_with_quarantine, write_aggregate_changes


def stream_extract_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    detail_url: str = DETAIL_URL,
    time_zone: str = TIME_ZONE,
    selectors: str | None = None,
) -> DataFrame:
    """Append the listings from each new page to a table and quarantine unparseable cards."""
    site_config = extraction.SiteConfig(detail_url, time_zone, selectors)
    pages = read_stream(spark, data_dir, "result_pages", files_per_batch)
    is_unparseable = col("reason").isNotNull()
    raw_card = when(is_unparseable, struct("reason", "id_text", "raw.*"))
    cards = extraction.pair_cards(
        extraction.parse_pages(pages, site_config), site_config
    ).select(*extraction.CARD_KEY, *LISTING_COLUMNS, raw_card.alias("raw_card"))
    output_dir = output_dir or new_scratch_path(spark, "stream")
    listings = append_with_quarantine(
        cards, col("raw_card").isNotNull(), output_dir, every
    )
    return listings.drop("raw_card")


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Maintain a table with the page count and completion status of each search."""
    parsed = extraction.parse_pages(
        read_stream(spark, data_dir, "result_pages", files_per_batch)
    )
    output_dir = output_dir or new_scratch_path(spark, "stream")
    progress = extraction.search_progress(parsed)
    return write_aggregate_changes(
        progress, ["run_seq", "search_id"], output_dir, every, compact
    )
