"""Detect models that are traded but missing from the manufacturers' catalog.

Fuzzy matching leaves such a model unmatched or, worse, treats it as a typo of a catalog model one
edit away. A single name cannot distinguish the two cases, but frequencies can: typos are spread
over many spellings, each rare relative to the correct one, while a real model is spelled
consistently.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    first,
    get,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.text import words_of
from forecourt.operators.misses import wilson_interval
from forecourt.operators.model_matching import normalize_text, split_words
from forecourt.operators.similarity import fuzzy_match_pairs
from forecourt.operators.skew import join_back
from forecourt.sources.scratch import Scratch

TRADED = "traded"
NEVER_TRADED = "never_traded"
UNLISTED = "unlisted"
_HEAD_KEY = ["maker", "text", "listed"]


def unlisted_models(
    names: DataFrame,
    catalog: DataFrame,
    scratch: Scratch,
    min_entries: int = 5,
    min_share: float = 0.001,
    max_typo_rate: float = 0.05,
) -> DataFrame:
    """Infer the rows missing from ``catalog`` from each distinct ``name`` and its ``entries``.

    A name's *head word* is the word after the brand that identifies the model. An unlisted head
    word counts as a model if it has at least ``min_entries`` and ``min_share`` of its brand's
    entries, and is too frequent to be a typo of any head word one edit away: with 95% confidence,
    its share of their combined entries exceeds ``max_typo_rate``. Names without a correctly spelled
    brand are ignored.

    Each inferred ``model`` is a single lowercase word. Its ``model_id`` is a negative hash of its
    brand and name, so it is stable across calls.
    """
    name_words, model_words = (
        words_of(normalize_text(column)) for column in ("name", "model")
    )
    indexed_names, models = scratch.tables(
        names.withColumns(
            {"name_id": monotonically_increasing_id(), "words": name_words}
        ),
        catalog.select(
            "brand", normalize_text("brand").alias("maker"), model_words.alias("words")
        ),
    )
    head_words = _count_head_words(
        scratch.table(_words_after_brand(indexed_names, models))
    )
    totals = head_words.groupBy("maker").agg(F.sum("entries").alias("total"))
    is_frequent = col("entries") >= greatest(lit(min_entries), min_share * col("total"))
    frequent = scratch.table(
        join_back(head_words, totals, ["maker"]).filter(is_frequent)
    )

    unlisted = frequent.filter("NOT listed").join(
        _find_typos(frequent, max_typo_rate), _HEAD_KEY, "left_anti"
    )
    brands = models.groupBy("maker").agg(F.min("brand").alias("brand"))
    model_id = -1 - shiftrightunsigned(xxhash64("maker", "model"), 1)
    new_models = unlisted.join(brands, "maker").withColumnRenamed("text", "model")
    return new_models.select(model_id.alias("model_id"), "brand", "model")


def catalog_findings(
    catalog: DataFrame, added: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return ``finding``, ``entries`` and ``entries_before`` for each catalog or ``added`` model.

    ``before`` and ``after`` are the names matched without and with the added models. If a catalog
    model has fewer entries afterwards, another model's entries had been misattributed to it.
    """
    matches = before.selectExpr("model_id", "0 AS entries", "entries AS entries_before")
    matches = matches.union(after.selectExpr("model_id", "entries", "0"))
    counts = matches.groupBy("model_id").agg(
        *(F.sum(name).alias(name) for name in matches.columns[1:])
    )
    models = catalog.unionByName(added.withColumn("finding", lit(UNLISTED)), True)
    listed_finding = when(col("entries") > 0, TRADED).otherwise(NEVER_TRADED)
    model_counts = models.join(counts, "model_id", "left").fillna(
        0, matches.columns[1:]
    )
    return model_counts.withColumn("finding", coalesce("finding", listed_finding))


def _words_after_brand(names: DataFrame, models: DataFrame) -> DataFrame:
    """Return one row per word after a name's first brand (``maker``), with the name's ``entries``.

    ``listed`` is true if an exact match for one of the maker's models starts at that word.
    ``known`` is true if the name contains any such word.
    """
    max_model_words = models.agg(F.max(size("words"))).first()[0] or 1
    makers = models.select("maker", col("maker").alias("text")).distinct()
    by_first_word = models.groupBy("maker", get("words", 0).alias("text"))
    by_first_word = by_first_word.agg(collect_set("words").alias("models"))

    name_window = Window.partitionBy("name_id")
    preceding_window = name_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lookahead_window = name_window.orderBy("place").rowsBetween(0, max_model_words - 1)
    words = (
        join_back(
            split_words(names, makers.selectExpr("text AS term")), makers, ["text"]
        )
        .withColumn("maker", first("maker", ignorenulls=True).over(preceding_window))
        .withColumn("ahead", collect_list("text").over(lookahead_window))
        .filter(col("maker").isNotNull())
    )
    listed = exists("models", lambda model: F.slice("ahead", 1, size(model)) == model)
    return (
        join_back(words, by_first_word, ["maker", "text"])
        .withColumn("listed", listed.eqNullSafe(True))
        .select(
            "name_id",
            "place",
            *_HEAD_KEY,
            bool_or("listed").over(name_window).alias("known")
        )
        .join(names.select("name_id", "entries"), "name_id")
    )


def _count_head_words(words: DataFrame) -> DataFrame:
    """Sum ``entries`` per head word: a name's first listed word, or else its first non-stop word.

    Stop words (``ordinary``), such as prefixes, engines and trims, are those that mostly co-occur
    with a catalog model.
    """
    entries = col("entries")
    listed = col("listed")
    known = col("known")
    cooccurrences = F.sum(entries * (known & ~listed).cast("int"))
    stop_word_flags = words.groupBy("text").agg(
        (2 * cooccurrences > F.sum(entries)).alias("ordinary")
    )
    return (
        join_back(words, stop_word_flags, ["text"])
        .filter(listed | ~(known | col("ordinary")))
        .groupBy("name_id")
        .agg(min_by(struct(*_HEAD_KEY, entries), "place").alias("head"))
        .select("head.*")
        .groupBy(*_HEAD_KEY)
        .agg(F.sum(entries).alias("entries"))
    )


def _find_typos(head_words: DataFrame, max_typo_rate: float) -> DataFrame:
    """Return the unlisted head words that are rare relative to a similar one of the same maker."""
    unlisted = head_words.filter("NOT listed")
    candidates = head_words.selectExpr(
        "maker", "text AS term", "listed AS is_model", "entries AS others"
    )
    share_lower_bound, _ = wilson_interval(
        col("entries"), col("entries") + col("others"), 1.96
    )
    return (
        unlisted.join(fuzzy_match_pairs(unlisted, candidates), "text")
        .join(candidates, ["maker", "term"])
        .filter(
            (col("is_model") | (col("edits") > 0))
            & (share_lower_bound <= max_typo_rate)
        )
        .select(*_HEAD_KEY)
    )
