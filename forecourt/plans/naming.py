"""Jobs that match manually entered and crawled names to the manufacturers' model catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from forecourt.operators import model_matching, unlisted
from forecourt.operators.model_matching import AMBIGUOUS, MATCHED, UNKNOWN
from forecourt.operators.skew import join_back
from forecourt.operators.view import tracked_vehicles
from forecourt.session import run_concurrently
from forecourt.sources.scratch import Scratch, new_scratch_path
from forecourt.sources.state import read_state
from forecourt.sources.tables import read_table
from forecourt.sources.versioned import VersionedTables

_SOURCES = ["book", "vehicles"]


def _read_catalog(
    spark: SparkSession, data_dir: str, audit_dir: str | None
) -> DataFrame:
    """Read the model catalog, or the extended catalog published by an audit in ``audit_dir``."""
    if audit_dir:
        return VersionedTables(spark, audit_dir).read("model_catalog")
    return read_table(spark, data_dir, "model_catalog")


def _entries(spark: SparkSession, data_dir: str, vehicles: DataFrame) -> DataFrame:
    """Union the sales book entries and ``vehicles`` as ``source``, ``id`` and ``name`` rows."""
    sales_book = (
        read_table(spark, data_dir, "sales_book").select("entry_id", "name").distinct()
    )
    sales_book = sales_book.selectExpr("'book' AS source", "entry_id AS id", "name")
    return sales_book.union(vehicles.selectExpr("'vehicles'", "id", "name"))


def _match_distinct_names(
    entries: DataFrame, catalog: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each distinct name with its catalog match and its entry count per source."""
    counts = (count_if(col("source") == source).alias(source) for source in _SOURCES)
    name_counts = entries.groupBy("name").agg(*counts)
    return scratch.table(model_matching.match_names(name_counts, catalog, scratch))


def match_names_to_catalog(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    output_dir: str | None = None,
    audit_dir: str | None = None,
) -> DataFrame:
    """Match each sales book entry and vehicle to a catalog model, or record why it has no match.

    Matching tolerates marketing words, one typo per word and a missing space after the brand.
    Publishes and returns ``matches``. Unknown and ambiguous names are written to ``review``, with
    their counts and tied candidate models. If ``audit_dir`` points to the output of
    ``audit_model_catalog``, the models found by that audit are included in the catalog.
    """
    output = VersionedTables(spark, output_dir or new_scratch_path(spark, "matches"))
    catalog = _read_catalog(spark, data_dir, audit_dir)
    entries = _entries(spark, data_dir, read_state(spark, data_dir, state_dir).vehicles)
    with Scratch(spark) as scratch:
        name_matches = _match_distinct_names(entries, catalog, scratch)
        matches = join_back(
            entries, name_matches.select("name", "model_id", "outcome"), ["name"]
        )
        unresolved = name_matches.filter(col("outcome").isin(UNKNOWN, AMBIGUOUS))
        review = unresolved.select("name", "outcome", "candidates", *_SOURCES)
        return output.read(
            "matches", output.replace(matches=matches.drop("name"), review=review)
        )


def catalog_best_sellers(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    state_dir: str | None = None,
    output_dir: str | None = None,
    audit_dir: str | None = None,
) -> DataFrame:
    """Rank each brand's catalog models by combined sales from the sales book and the crawl.

    Publishes and returns ``ranking``. Sales without a unique model match are counted in
    ``left_out``, by source and reason. See ``match_names_to_catalog`` for ``audit_dir``.
    """
    output = VersionedTables(
        spark, output_dir or new_scratch_path(spark, "best-sellers")
    )
    catalog = _read_catalog(spark, data_dir, audit_dir)
    sold = tracked_vehicles(read_state(spark, data_dir, state_dir)).filter("is_sold")
    with Scratch(spark) as scratch:
        name_matches = _match_distinct_names(
            _entries(spark, data_dir, sold), catalog, scratch
        )
        sales = name_matches.selectExpr(
            "model_id", "book AS book_sales", "vehicles AS crawled_sales"
        )
        unmatched = (
            name_matches.filter(col("outcome") != MATCHED)
            .unpivot("outcome", _SOURCES, "source", "sales")
            .filter(col("sales") > 0)
            .groupBy("source", col("outcome").alias("reason"))
            .agg(F.sum("sales").alias("sales"))
        )
        ranking = model_matching.best_sellers(sales, catalog, k)
        return output.read(
            "ranking", output.replace(ranking=ranking, left_out=unmatched)
        )


def audit_model_catalog(
    spark: SparkSession,
    data_dir: str,
    min_entries: int = 5,
    min_share: float = 0.001,
    max_slip_rate: float = 0.05,
    state_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Find traded models missing from the catalog, and catalog models that were never traded.

    An unlisted model needs at least ``min_entries`` entries and ``min_share`` of its brand's sales
    book entries and vehicles. To rule out typos, its frequency relative to any model one edit away
    must exceed ``max_slip_rate``. Publishes and returns ``findings``: every model with its entry
    counts under the extended and original catalogs. The extended catalog, which includes the
    unlisted models, is published as ``model_catalog``.
    """
    output = VersionedTables(
        spark, output_dir or new_scratch_path(spark, "catalog-audit")
    )
    catalog = read_table(spark, data_dir, "model_catalog")
    entries = _entries(spark, data_dir, read_state(spark, data_dir, state_dir).vehicles)
    with Scratch(spark) as scratch:
        name_counts = scratch.table(
            entries.groupBy("name").agg(count("*").alias("entries"))
        )
        thresholds = (min_entries, min_share, max_slip_rate)
        new_models, matches_before = run_concurrently(
            spark,
            lambda: scratch.table(
                unlisted.unlisted_models(name_counts, catalog, scratch, *thresholds)
            ),
            partial(model_matching.match_names, name_counts, catalog, scratch),
        )
        extended = catalog.unionByName(new_models)
        matches_after = model_matching.match_names(name_counts, extended, scratch)
        findings = unlisted.catalog_findings(
            catalog, new_models, matches_before, matches_after
        )
        return output.read(
            "findings", output.replace(findings=findings, model_catalog=extended)
        )
