"""Jobs that parse and audit the crawled result pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import extraction, layout
from forecourt.session import run_concurrently
from forecourt.settings import DETAIL_URL, TIME_ZONE
from forecourt.sources.scratch import Scratch, new_scratch_path
from forecourt.sources.tables import read_table, write_by_run


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_pages")


def _read_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.parse_pages(_read_pages(spark, data_dir))


def extract_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    detail_url: str = DETAIL_URL,
    time_zone: str = TIME_ZONE,
    selectors: str | None = None,
) -> DataFrame:
    """Write parsed cards to ``listings`` and unparseable ones to ``bad_cards``, both by run."""
    output_dir = output_dir or new_scratch_path(spark, "extraction")
    site_config = extraction.SiteConfig(detail_url, time_zone, selectors)
    parsed = extraction.parse_pages(_read_pages(spark, data_dir), site_config)
    with Scratch(spark) as scratch:
        parsed = scratch.table(parsed.select(*extraction.PAIRING_COLUMNS))
        valid = extraction.extract_listings(parsed, site_config)
        rejects = extraction.rejected_cards(parsed)
        listings, _ = run_concurrently(
            spark,
            partial(write_by_run, valid, f"{output_dir}/listings", parsed),
            partial(write_by_run, rejects, f"{output_dir}/bad_cards", parsed),
        )
    return listings


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw name, price, plan and detail text of each card."""
    return extraction.extract_cards(_read_parsed_pages(spark, data_dir))


def extract_photo_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each vehicle photo's URL and the vehicle id it contains."""
    return extraction.extract_ids(_read_parsed_pages(spark, data_dir))


def card_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine unparseable cards with their raw text and return the rejection reasons."""
    rejects = extraction.rejected_cards(_read_parsed_pages(spark, data_dir))
    output_dir = output_dir or new_scratch_path(spark, "bad_cards")
    return write_by_run(rejects, output_dir, _read_pages(spark, data_dir)).drop(
        *extraction.CARD_TEXT_FIELDS
    )


def page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's pagination status (more, last or broken) and card-to-photo alignment."""
    return extraction.page_status(_read_parsed_pages(spark, data_dir))


def audit_page_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run reached its last pages; compare listings to the advertised total."""
    return extraction.audit_runs(_read_parsed_pages(spark, data_dir))


def mispaired_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards given the wrong id by a missing or duplicate photo, with their correct id."""
    return extraction.mispaired_cards(_read_parsed_pages(spark, data_dir))


def detect_page_layout_drift(
    spark: SparkSession,
    data_dir: str,
    from_run: int | None = None,
    selectors: str | None = None,
) -> DataFrame:
    """Flag runs where markup changes may be dropping cards or pairing them with the wrong ids.

    A warning persists as long as its cause does. Set ``from_run`` to reset the baseline to that run.
    """
    pages = _read_pages(spark, data_dir)
    pages = pages if from_run is None else pages.filter(pages.run_seq >= from_run)
    return layout.layout_drift(
        extraction.parse_pages(pages, extraction.SiteConfig(selectors=selectors))
    )
