"""Jobs that recover listings from pages that the standard extraction would drop or mispair."""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.operators import extraction, repair
from forecourt.operators.induction import learn_layout
from forecourt.operators.view import join_state_tables
from forecourt.plans.loader import Loader
from forecourt.schemas import LEARNED_LAYOUT_SCHEMA, TABLE_SCHEMAS
from forecourt.session import run_concurrently
from forecourt.settings import DETAIL_URL, TIME_ZONE
from forecourt.sources.scratch import Scratch, new_scratch_path
from forecourt.sources.tables import read_table, create_small_df, write_by_run
from forecourt.sources.versioned import VersionedTables


def recover_redesigned_pages(
    spark: SparkSession,
    pages_path: str,
    known_path: str,
    output_dir: str | None = None,
    detail_url: str = DETAIL_URL,
    time_zone: str = TIME_ZONE,
    max_pages: int = 500,
) -> DataFrame:
    """Infer a redesigned site's layout from known listings and use it to extract all pages.

    The layout is fitted on at most ``max_pages`` pages that contain known cars. Two tables are
    written under ``layout``: ``findings``, which shows whether each entry was ``learned``, and
    ``selectors``, to pass to later jobs. Writes and returns ``listings``, partitioned by run and
    numbered within each page. Cards that cannot be parsed are written to ``bad_cards``.
    """
    output_dir = output_dir or new_scratch_path(spark, "recovery")
    pages = spark.read.schema(TABLE_SCHEMAS["result_pages"]).parquet(pages_path)
    known_listings = spark.read.schema(TABLE_SCHEMAS["listings"]).parquet(known_path)
    with Scratch(spark) as scratch:
        layout = learn_layout(pages, known_listings, scratch, max_pages)
        to_json = partial(json.dumps, ensure_ascii=False)
        selectors = to_json({entry: finding.value for entry, finding in layout.items()})
        findings = [
            (entry, value is not None, to_json(value), support_count)
            for entry, (value, support_count) in layout.items()
        ]
        VersionedTables(spark, f"{output_dir}/layout").replace(
            findings=create_small_df(spark, findings, LEARNED_LAYOUT_SCHEMA),
            selectors=spark.sql(
                "SELECT :selectors AS selectors", {"selectors": selectors}
            ),
        )

        site = extraction.SiteConfig(detail_url, time_zone, selectors)
        parsed = extraction.parse_pages(pages, site).select(*extraction.PAIRING_COLUMNS)
        parsed = scratch.table(parsed)
        valid_pairs = F.filter("pairs", lambda pair: pair["reason"].isNull())
        valid_listings = extraction.extract_listings(
            parsed.withColumn("pairs", valid_pairs), site
        )
        bad_cards = extraction.rejected_cards(parsed)
        listings, _ = run_concurrently(
            spark,
            partial(write_by_run, valid_listings, f"{output_dir}/listings", parsed),
            partial(write_by_run, bad_cards, f"{output_dir}/bad_cards", parsed),
        )
    return listings


def repair_shifted_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    detail_url: str = DETAIL_URL,
    time_zone: str = TIME_ZONE,
    selectors: str | None = None,
) -> DataFrame:
    """Assign each mispaired card the id from its own photo, falling back to an earlier sighting.

    A run is rejected if any of its cards still has no id. The remaining runs are written to
    ``listings`` with the repaired ids, invalid cards to ``bad_cards`` and each run's outcome to
    ``runs``. Writes and returns ``repairs``, with one row per mispaired card.
    """
    output_dir = output_dir or new_scratch_path(spark, "repair")
    site = extraction.SiteConfig(detail_url, time_zone, selectors)
    pages = read_table(spark, data_dir, "result_pages")
    with Scratch(spark) as scratch:
        cards = scratch.table(
            repair.cards_with_own_ids(extraction.parse_pages(pages, site))
        )
        repaired = scratch.table(repair.repair_ids(cards))
        audit = scratch.table(repair.audit_repairs(repaired, pages))
        listings, bad_cards = repair.split_valid_and_rejected(repaired, audit, site)
        is_rejected = col("refusal").isNotNull().alias("run_refused")
        repairs = repair.list_repairs(repaired).join(
            audit.select("run_seq", is_rejected), "run_seq"
        )
        tables = {
            "repairs": repairs,
            "listings": listings,
            "bad_cards": bad_cards,
            "runs": audit,
        }
        writes = (
            partial(write_by_run, tables[name], f"{output_dir}/{name}", audit)
            for name in tables
        )
        return run_concurrently(spark, *writes)[0]


def ingest_repaired_pages(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    archive_dir: str | None = None,
    report_dir: str | None = None,
    detail_url: str = DETAIL_URL,
    time_zone: str = TIME_ZONE,
    selectors: str | None = None,
) -> DataFrame:
    """Load pages from new runs, repairing shifted ids so a missing photo causes no false sale.

    Ids are repaired as in ``repair_shifted_ids`` and runs are validated as in
    ``ingest_pages_to_state``. A run is also rejected if any card still has no id. If an id
    recovered from an earlier sighting also appears elsewhere in the run, it is a duplicate when the
    two cards match and a conflict otherwise. Repaired cards are written to ``repairs`` in
    ``report_dir``. Returns the final state, with one row per id and plan.
    """
    loader = Loader.at(
        spark, data_dir, state_dir, archive_dir, report_dir, time_zone=time_zone
    )
    pages, runs = (
        read_table(spark, data_dir, name) for name in ("result_pages", "crawl_runs")
    )
    loader.load_mended_pages(
        pages, runs, extraction.SiteConfig(detail_url, time_zone, selectors)
    )
    return join_state_tables(loader.store.current())
