"""Match free-text car names to the manufacturers' model catalog.

Matching runs once per distinct name and the similarity join once per distinct word, so a hot name
shared by 5% of all cars costs no more than any other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    get,
    least,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    rank,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from forecourt.functions.text import normalize_unicode, words_of
from forecourt.operators.similarity import fuzzy_match_pairs
from forecourt.operators.skew import join_back
from forecourt.sources.scratch import Scratch

MATCHED = "matched"
AMBIGUOUS = "ambiguous"
UNKNOWN = "unknown"
BLANK = "blank"


def match_names(
    names: DataFrame, catalog: DataFrame, scratch: Scratch, max_edits: int = 1
) -> DataFrame:
    """Add a match ``outcome`` and ``model_id`` to rows with distinct ``name`` values.

    Text is compared in NFC and lower case. A word that starts with a brand is split after the
    longest such brand, and two words match if their edit distance is at most ``max_edits``. A model
    is a candidate if its words match consecutive words anywhere in the name and its brand matches
    an earlier word. The brand is not required if no word in the name matches any brand. Candidates
    are ranked by fewest edits in the model's first word, then most words, then fewest total edits.

    The outcome is ``matched`` for one top-ranked model, ``ambiguous`` for several, ``unknown`` for
    none and ``blank`` for a name without words. ``candidates`` lists the top-ranked models, and
    ``model_edits`` counts the edits in their words.
    """
    name_words, model_words = (
        words_of(normalize_text(column)) for column in ("name", "model")
    )
    indexed_names, models = scratch.tables(
        names.withColumns(
            {"name_id": monotonically_increasing_id(), "words": name_words}
        ),
        catalog.select(
            "model_id",
            normalize_text("brand").alias("brand"),
            model_words.alias("words"),
        ),
    )
    brands = models.select(col("brand").alias("term")).distinct()
    words = scratch.table(split_words(indexed_names, brands))
    terms = brands.union(models.select(explode("words")))
    fuzzy_pairs = scratch.table(fuzzy_match_pairs(words, terms, max_edits))
    best_matches = _select_best_matches(words.join(fuzzy_pairs, "text"), models, brands)

    num_candidates = size("candidates")
    outcome = when(size("words") == 0, BLANK).when(num_candidates == 1, MATCHED)
    return indexed_names.join(best_matches, "name_id", "left").select(
        *names.columns,
        when(num_candidates == 1, get("candidates", 0)).alias("model_id"),
        outcome.when(num_candidates > 1, AMBIGUOUS).otherwise(UNKNOWN).alias("outcome"),
        "candidates",
        "model_edits",
    )


def best_sellers(sales: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return each brand's top ``k`` catalog models by sales, with their share of the top-k total.

    ``sales`` may have any number of rows per ``model_id``, with ``book_sales`` and
    ``crawled_sales`` columns.
    """
    sales_cols = ["book_sales", "crawled_sales"]
    by_brand = Window.partitionBy("brand")
    totals = sales.groupBy("model_id").agg(
        *(F.sum(name).alias(name) for name in sales_cols)
    )
    by_sales = by_brand.orderBy(desc("cnt"), "model", "model_id")
    return (
        catalog.join(totals, "model_id")
        .withColumn("cnt", col("book_sales") + col("crawled_sales"))
        .withColumn("rank", row_number().over(by_sales))
        .filter(col("rank") <= k)
        .withColumn("share", col("cnt") / F.sum("cnt").over(by_brand))
    )


def normalize_text(column: str) -> Column:
    """Normalize text to NFC and lower case for matching, treating null as an empty string."""
    return lower(normalize_unicode(coalesce(column, lit("")), "NFC"))


def split_words(names: DataFrame, brands: DataFrame) -> DataFrame:
    """Explode names into words (``text``) and positions (``place``), splitting brand prefixes."""
    max_brand_len = brands.agg(F.max(length("term"))).first()[0] or 1
    words = names.select("name_id", posexplode("words").alias("index", "word"))
    word, prefix_len = col("word"), col("cut")
    split_points = (
        words.select("word")
        .distinct()
        .withColumn(
            "cut", explode(sequence(lit(1), least(length(word), lit(max_brand_len))))
        )
        .join(brands, left(word, prefix_len) == col("term"), "left_semi")
        .groupBy("word")
        .agg(F.max("cut").alias("cut"))
        .filter(prefix_len < length(word))
    )
    brand_and_suffix = array(left(word, prefix_len), substr(word, prefix_len + 1))
    tokens = posexplode(
        when(prefix_len.isNull(), array(word)).otherwise(brand_and_suffix)
    )
    position = row_number().over(
        Window.partitionBy("name_id").orderBy("index", "piece")
    )
    tokens_df = join_back(words, split_points, ["word"]).select(
        "*", tokens.alias("piece", "text")
    )
    return tokens_df.select("name_id", position.alias("place"), "text")


def _select_best_matches(
    matches: DataFrame, models: DataFrame, brands: DataFrame
) -> DataFrame:
    """Select the top-ranked models per ``name_id``.

    ``matches`` has one row per word position (``place``) and matching ``term``, with its ``edits``.
    """
    offset, edits = col("offset"), col("edits")
    model_words = models.select(
        "model_id",
        "brand",
        size("words").alias("size"),
        posexplode("words").alias("offset", "term"),
    )
    spans = (
        matches.join(model_words, "term")
        .groupBy(
            "name_id",
            "model_id",
            "brand",
            "size",
            (col("place") - offset).alias("start"),
        )
        .agg(
            count("*").alias("found"),
            F.sum(edits).alias("model_edits"),
            min_by(edits, offset).alias("first_edits"),
        )
        .filter(col("found") == col("size"))
    )
    mentions = matches.join(brands, "term", "left_semi").groupBy("name_id")
    mentions = mentions.agg(
        collect_list(struct("term", "place", "edits")).alias("mentions")
    )
    brand_matches = F.filter(
        "mentions", lambda m: (m["term"] == col("brand")) & (m["place"] < col("start"))
    )
    brand_edits = when(col("mentions").isNull(), 0).otherwise(
        array_min(brand_matches["edits"])
    )
    rank_window = Window.partitionBy("name_id").orderBy(
        "first_edits", desc("size"), "all_edits"
    )
    return (
        spans.join(mentions, "name_id", "left")
        .withColumn("all_edits", col("model_edits") + brand_edits)
        .filter(col("all_edits").isNotNull())
        .withColumn("rank", rank().over(rank_window))
        .filter(col("rank") == 1)
        .groupBy("name_id")
        .agg(
            sort_array(collect_set("model_id")).alias("candidates"),
            F.min("model_edits").alias("model_edits"),
        )
    )
