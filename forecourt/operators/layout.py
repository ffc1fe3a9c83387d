"""Detect drift in the site's markup that would not cause extraction to fail."""

import math
from collections import deque
from statistics import median

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    mode,
    struct,
    when,
)

from forecourt.operators.extraction import search_progress
from forecourt.operators.folding import collect_runs
from forecourt.operators.skew import join_back
from forecourt.sources.scratch import materialize

LOST_CARDS = "lost_cards"
WRONG_IDS = "wrong_ids"
UNKNOWN_IDS = "ids_unknown_to_sound_runs"
# Inventory turnover adds new ids, especially after an outage, so only a large increase is flagged.
UNKNOWN_IDS_MIN_RISE = 0.4

_DRIFT_SCHEMA = """
    run_seq bigint, signal string, risk string, affected bigint, items bigint,
    share double, baseline double, drifted boolean
"""


def _page_signals() -> dict[str, tuple[str, Column, Column]]:
    """Map each signal to its risk and its per-page expressions for affected and total items."""
    captured = col("captured")
    has_container = col("has_container")
    cards = col("card_count")
    photos = col("photo_count")
    images = col("image_count")
    pairs = least(cards, photos)
    has_error = col("status") == "error"
    implied_cards = greatest(cards, "name_count", "price_count")
    all_cards = col("page_card_count")
    capacity = when(col("status") == "more", col("page_size"))
    return {
        "cards_outside_the_container": (LOST_CARDS, all_cards - cards, all_cards),
        "empty_places_on_full_pages": (
            LOST_CARDS,
            capacity - least(cards, capacity),
            capacity,
        ),
        "pages_without_container": (LOST_CARDS, captured & ~has_container, captured),
        "pages_without_cards": (
            LOST_CARDS,
            has_container & (cards == 0),
            has_container,
        ),
        "unreadable_pagers": (LOST_CARDS, has_container & has_error, has_container),
        "fields_outside_cards": (LOST_CARDS, implied_cards - cards, implied_cards),
        "unreadable_cards": (LOST_CARDS, col("reject_count"), pairs),
        "images_not_taken_as_photos": (WRONG_IDS, images - photos, images),
        "misaligned_pages": (WRONG_IDS, cards != photos, has_container),
        "photos_away_from_their_card": (WRONG_IDS, col("displaced_count"), pairs),
        "ids_repeated_on_a_page": (WRONG_IDS, photos - col("id_count"), photos),
    }


def layout_drift(
    parsed_df: DataFrame,
    lookback: int = 8,
    min_increase: float = 0.02,
    min_sigmas: float = 4.0,
) -> DataFrame:
    """Return the affected share of items, its baseline and a ``drifted`` flag per run and signal.

    Every run has a few errors, so the baseline is the median share over the last ``lookback`` runs
    without drift. Excluding drifted runs keeps a persistent failure from becoming the baseline. A
    share has drifted if it exceeds the baseline by at least ``min_increase`` and ``min_sigmas``
    standard errors. Errors are correlated within a page, so the standard error uses the run's page
    count as the sample size rather than its card count.
    """

    def detect_drift(runs: pa.Table) -> pa.Table:
        """Evaluate one signal in run order. Input is one row per run, whatever the data volume."""
        recent_shares = deque(maxlen=lookback)
        drifted_runs = set()
        results = []
        runs = runs.sort_by("run_seq")
        for run in runs.to_pylist():
            suspect_count = sum(
                n for origin, n in run["origins"] or () if origin in drifted_runs
            )
            affected = (run["affected"] or 0) + suspect_count
            share = affected / run["items"] if run["items"] else None
            baseline = median(recent_shares) if recent_shares else None
            drifted = False
            if share is not None and run["signal"] == UNKNOWN_IDS:
                drifted = share - (baseline or 0) >= UNKNOWN_IDS_MIN_RISE
            elif share is not None and baseline is not None:
                expected = (baseline * run["pages"] + 1) / (run["pages"] + 2)
                std_error = math.sqrt(expected * (1 - expected) / run["pages"])
                drifted = share - baseline >= max(min_increase, min_sigmas * std_error)
            if drifted:
                drifted_runs.add(run["run_seq"])
            elif share is not None:
                recent_shares.append(share)
            results.append((affected, share, baseline, drifted))
        dtypes = {
            "affected": "int64",
            "share": "double",
            "baseline": "double",
            "drifted": "bool",
        }
        result_cols = dict(zip(dtypes, map(pa.array, zip(*results), dtypes.values())))
        input_cols = {
            name: runs[name] for name in ("run_seq", "signal", "risk", "items")
        }
        return pa.table(input_cols | result_cols)

    pages = parsed_df.withColumn("ids", col("photos.id_text")).drop(
        "cards", "photos", "pairs"
    )
    pages = materialize(pages)
    metrics = _page_metrics(pages).unionByName(_search_shortfalls(pages))
    metrics = metrics.unionByName(_id_origins(pages), allowMissingColumns=True)
    page_counts = pages.groupBy("run_seq").agg(count_if("captured").alias("pages"))
    return (
        metrics.join(page_counts, "run_seq")
        .groupBy("signal")
        .applyInArrow(detect_drift, _DRIFT_SCHEMA)
    )


def _signal_aggregates(
    signal: str, risk: str, affected: Column, items: Column
) -> list[Column]:
    return [
        lit(signal).alias("signal"),
        lit(risk).alias("risk"),
        F.sum(affected.cast("bigint")).alias("affected"),
        F.sum(items.cast("bigint")).alias("items"),
    ]


def _page_metrics(pages: DataFrame) -> DataFrame:
    """Aggregate the page-level signals per run.

    The expected page size is the running maximum of each run's modal card count on non-final pages.
    """
    modal_size = mode(when(col("status") == "more", col("card_count")), True).alias(
        "usual"
    )
    page_size = F.max("usual").over(Window.orderBy("run_seq")).alias("page_size")
    page_sizes = pages.groupBy("run_seq").agg(modal_size).select("run_seq", page_size)
    metrics = [
        struct(*_signal_aggregates(name, *spec))
        for name, spec in _page_signals().items()
    ]
    per_run = join_back(pages, page_sizes, ["run_seq"]).groupBy("run_seq")
    return per_run.agg(array(*metrics).alias("measures")).select(
        "run_seq", inline("measures")
    )


def _search_shortfalls(pages: DataFrame) -> DataFrame:
    """Count the cars that finished searches advertised but did not return, per run."""
    searches = search_progress(pages, found=F.sum(least("card_count", "photo_count")))
    advertised = greatest("advertised", "found")
    missing = advertised - col("found")
    aggs = _signal_aggregates(
        "advertised_cars_missing", LOST_CARDS, missing, advertised
    )
    return searches.filter("finished").groupBy("run_seq").agg(*aggs)


def _id_origins(pages: DataFrame) -> DataFrame:
    """Count new ids per run after the first. ``origins`` holds its id counts by first-seen run."""
    id_runs = collect_runs(
        pages.select("run_seq", explode("ids").alias("id")), ["id"], "run_seq"
    )
    origin, id_count = col("origin"), col("count")
    origins = map_from_entries(collect_list(struct(origin, id_count))).alias("origins")
    aggs = _signal_aggregates(
        UNKNOWN_IDS, WRONG_IDS, when(origin == col("run_seq"), id_count), id_count
    )
    return (
        id_runs.select(
            explode("shown_in").alias("run_seq"), get("shown_in", 0).alias("origin")
        )
        .groupBy("run_seq", "origin")
        .count()
        .groupBy("run_seq")
        .agg(*aggs, origins)
        .orderBy("run_seq")
        .offset(1)
    )
