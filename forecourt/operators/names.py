"""Canonicalize sellers' free-text car names to a single brand and model.

No dictionary is required. Brands, promotional words, prefixes, two-word models and typos are all
inferred from word usage across the inventory. If a manufacturers' catalog is available, it takes
precedence for the models it contains.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    overlay,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.text import first_word, normalize_unicode
from forecourt.operators.model_matching import match_names
from forecourt.operators.skew import join_back
from forecourt.sources.scratch import Scratch, materialize

# A brand must be the first word in at least this share of its occurrences.
BRAND_SHARE_THRESHOLD = 0.3
# A word is a leading model word if at least this share of its occurrences come right after a brand.
LEADING_WORD_SHARE_THRESHOLD = 0.1
# A word is a prefix ("the", "new") if at least this share of occurrences precede a leading word.
PREFIX_SHARE_THRESHOLD = 0.4
# A spelling is a typo if another at edit distance 1 is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 20
# Skip short names and names with digits, such as K5 and K7, which differ by one character by design.
_TYPO_CANDIDATE_PATTERN = r"(?U)\A\D{5,}\z"
# A single letter or a small integer after a model name distinguishes models in the same series.
_SERIES_CODE_PATTERN = r"\A(?:[A-Za-z]|[0-9]{1,2})\z"


def canonicalize_names(vehicles: DataFrame) -> DataFrame:
    """Return each distinct ``name`` with its canonical ``brand``, ``model`` and ``cars`` count.

    The brand is the first word inferred to be a brand, and the model is the next word that is not a
    prefix. The model includes a second word if that word is a series code, as in ``Model Y``, or if
    the first is always followed by a model-specific word, as in ``Grand Cherokee``. The remaining
    words are treated as trim and promotional text. Matching ignores case, Unicode form, punctuation
    and typos, and the output uses the most frequent spelling. A name may have no brand; a name with
    only a brand gets an empty model.
    """
    with Scratch(vehicles.sparkSession) as scratch:
        names = scratch.table(_tokenize_names(vehicles))
        with_brand = scratch.table(
            _consume_word(names, _find_brand_positions(names, scratch), "brand")
        )
        with_model = scratch.table(
            _consume_word(with_brand, _find_model_positions(with_brand), "model")
        )
        with_model = scratch.table(_correct_typos(with_model, "model_key", "brand_key"))
        parsed = materialize(_extend_two_word_models(with_model))
    canonical = parsed.drop("brand", "model")
    for field in ("brand", "model"):
        canonical = join_back(
            canonical, _most_common_spelling(parsed, field), [f"{field}_key"]
        )
    return canonical.select("name", "brand", "model", "cars").fillna({"model": ""})


def apply_catalog_models(canonical: DataFrame, catalog: DataFrame) -> DataFrame:
    """Override the ``brand`` and ``model`` from ``canonicalize_names`` where the catalog matches.

    Word usage alone cannot tell whether a code after a model name denotes a different model, but
    the catalog can. The catalog may omit a model that is one edit from a listed one, so a fuzzy
    match is accepted only if the inferred model starts with the same word as the catalog model.
    """
    catalog_models = catalog.select(
        "model_id", struct("brand", "model").alias("listed")
    )
    inferred_word, catalog_word = (
        lower(first_word(col(name))) for name in ("model", "listed.model")
    )
    accepted = when(
        (col("model_edits") == 0) | (inferred_word == catalog_word), col("listed")
    )
    overrides = {
        field: coalesce(accepted[field], field) for field in ("brand", "model")
    }
    with Scratch(canonical.sparkSession) as scratch:
        matched = match_names(canonical, catalog, scratch).join(
            catalog_models, "model_id", "left"
        )
        return materialize(matched.withColumns(overrides).select(*canonical.columns))


def top_canonical_models(
    tracked: DataFrame, canonical: DataFrame, k: int = 10
) -> DataFrame:
    """Return each brand's top ``k`` canonical models by sales, with stock and ``names`` counts."""
    name_counts = tracked.groupBy("name").agg(
        count_if("is_sold").alias("sold"), count_if(~col("is_sold")).alias("available")
    )
    by_sales = Window.partitionBy("brand").orderBy(desc("sold"), "model")
    return (
        name_counts.join(canonical.filter(col("model") != ""), "name")
        .groupBy("brand", "model")
        .agg(
            *(F.sum(c).alias(c) for c in ("sold", "available")),
            count("*").alias("names"),
        )
        .withColumn("rank", row_number().over(by_sales))
        .filter(col("rank") <= k)
    )


def _tokenize_names(vehicles: DataFrame) -> DataFrame:
    """Tokenize distinct names into ``words`` and their normalized, NFD-decomposed ``keys``.

    Tokens that start with a symbol, such as ``[new]`` or text wrapped in stars, are dropped.
    """
    text = normalize_unicode(coalesce("name", lit("")), "NFKC")
    words = regexp_extract_all(text, lit(r"(?U)(?<!\S)\p{Alnum}\S*"), 0)
    cleaned = lower(regexp_replace(array_join("words", " "), r"(?U)[^\p{Alnum} ]", ""))
    keys = regexp_extract_all(normalize_unicode(cleaned, "NFD"), lit("[^ ]+"), 0)
    names = vehicles.groupBy("name").agg(count("*").alias("cars"))
    return names.withColumn("words", words).withColumn("keys", keys)


def _count_cars_where(condition: Column) -> Column:
    return F.sum(when(condition, col("cars")).otherwise(0))


def _share_of_cars(condition: Column) -> Column:
    return _count_cars_where(condition) / F.sum("cars")


def _consume_word(names: DataFrame, positions: DataFrame, field: str) -> DataFrame:
    """Extract the word at each name's ``place`` into ``field`` and keep only the words after it."""
    position = col("place")
    remaining = {
        column: F.slice(column, coalesce(position + 2, lit(1)), size(column))
        for column in ("words", "keys")
    }
    extracted = {field: get("words", position), f"{field}_key": col("key")}
    return (
        names.join(positions, "name", "left")
        .withColumns(extracted | remaining)
        .drop("place", "key")
    )


def _find_brand_positions(names: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the position (``place``) and ``key`` of the brand in each name.

    A brand is usually the first word. Promotional words can also come first, but they usually
    precede a word that is the first word for more cars.
    """
    is_first = col("place") == 0
    first_words = names.groupBy(get("keys", 0).alias("word")).agg(
        F.sum("cars").alias("cars")
    )
    first_words = _correct_typos(first_words.withColumn("key", col("word")), "key")
    first_word_count = F.sum("cars").over(Window.partitionBy("key")).alias("led")
    tokens = names.select("name", "cars", posexplode("keys").alias("place", "word"))
    tokens = join_back(
        tokens, first_words.select("word", "key", first_word_count), ["word"], "inner"
    )
    is_outranked = col("led") < F.max("led").over(Window.partitionBy("name"))
    tokens = scratch.table(tokens.withColumn("outranked", is_outranked))
    is_brand = _share_of_cars(is_first) >= BRAND_SHARE_THRESHOLD
    is_brand &= 2 * _count_cars_where(is_first & col("outranked")) < _count_cars_where(
        is_first
    )
    brands = tokens.groupBy("key").agg(is_brand.alias("is_brand")).filter("is_brand")
    return _first_occurrence_per_name(
        join_back(tokens, brands, ["key"], "left_semi"), "key"
    )


def _first_occurrence_per_name(tokens: DataFrame, key: str) -> DataFrame:
    aggs = [F.min("place").alias("place"), min_by(key, "place").alias("key")]
    return tokens.groupBy("name").agg(*aggs)


def _find_model_positions(names: DataFrame) -> DataFrame:
    """Return the ``place`` and ``key`` of the first non-prefix word after each name's brand."""
    position = col("place")
    tokens = names.select(
        "name", "cars", "keys", posexplode("keys").alias("place", "word")
    )
    bigrams = tokens.groupBy(
        "word",
        get("keys", position + 1).alias("follower"),
        (position == 0).alias("opens"),
    ).agg(F.sum("cars").alias("cars"))
    leading_word_flags = bigrams.groupBy(col("word").alias("follower")).agg(
        (_share_of_cars(col("opens")) >= LEADING_WORD_SHARE_THRESHOLD).alias(
            "before_opener"
        )
    )
    prefixes = (
        join_back(bigrams, leading_word_flags, ["follower"])
        .groupBy("word")
        .agg(_share_of_cars(col("before_opener")).alias("share"))
        .filter(col("share") >= PREFIX_SHARE_THRESHOLD)
    )
    return _first_occurrence_per_name(
        join_back(tokens, prefixes, ["word"], "left_anti"), "word"
    )


def _extend_two_word_models(names: DataFrame) -> DataFrame:
    """Append the next word to ``model`` and ``model_key`` when it is part of the model name.

    This applies to series codes and to models that are always followed by a model-specific word,
    meaning an alphabetic word that follows no other model. In the latter case, at least one name
    must continue with a trim, meaning a word that also appears directly after a model.
    """
    second, third = get("keys", 0), get("keys", 1)
    trigrams = names.groupBy(
        "model_key", second.alias("second"), third.alias("third")
    ).count()
    model_counts = trigrams.groupBy("second").agg(
        count_distinct("model_key").alias("models")
    )
    trims = model_counts.dropna().select(
        col("second").alias("third"), lit(True).alias("trim_next")
    )
    is_model_specific = (col("models") == 1) & col("second").rlike(
        r"(?U)\A\p{Alpha}+\z"
    )
    incomplete_flags = (
        join_back(join_back(trigrams, model_counts, ["second"]), trims, ["third"])
        .groupBy("model_key")
        .agg(
            (bool_and(is_model_specific.eqNullSafe(True)) & bool_or("trim_next")).alias(
                "incomplete"
            )
        )
    )
    should_extend = col("incomplete") | get("words", 0).rlike(_SERIES_CODE_PATTERN)
    extended_cols = {
        name: when(should_extend, concat_ws(" ", name, get(tokens_col, 0))).otherwise(
            col(name)
        )
        for name, tokens_col in (("model", "words"), ("model_key", "keys"))
    }
    return (
        join_back(names, incomplete_flags, ["model_key"])
        .withColumns(extended_cols)
        .drop("words", "keys")
    )


def _correct_typos(df: DataFrame, column: str, *group_cols: str) -> DataFrame:
    """Replace typos in ``column`` with a much more frequent spelling, weighted by ``cars``.

    Uses symmetric-delete matching: spellings one edit apart are equal after deleting at most one
    character from each. Each spelling is therefore compared only with the most frequent spelling
    for each of its deletion variants.
    """
    key, delete_pos = col(column), col("drop")
    variants = (
        df.filter(key.rlike(_TYPO_CANDIDATE_PATTERN))
        .groupBy(*group_cols, column)
        .agg(F.sum("cars").alias("cars"))
        .withColumn("drop", explode(sequence(lit(1), length(key) + 1)))
        .withColumn("remainder", xxhash64(overlay(key, lit(""), delete_pos, 1)))
    )
    most_common = variants.groupBy(*group_cols, "remainder").agg(
        F.max(struct("cars", column)).alias("usual")
    )
    corrections = (
        join_back(variants, most_common, [*group_cols, "remainder"])
        .filter(col("usual.cars") >= col("cars") * TYPO_FREQUENCY_RATIO)
        .filter(levenshtein(key, f"usual.{column}", 1) == 1)
        .groupBy(*group_cols, column)
        .agg(F.max("usual")[column].alias("meant"))
    )
    with_corrections = join_back(df, corrections, [*group_cols, column])
    return with_corrections.withColumn(column, coalesce("meant", column)).drop("meant")


def _most_common_spelling(parsed: DataFrame, field: str) -> DataFrame:
    spellings = parsed.groupBy(f"{field}_key", field).agg(F.sum("cars").alias("cars"))
    most_common = min_by(field, struct(-col("cars"), field))
    return spellings.groupBy(f"{field}_key").agg(most_common.alias(field))
