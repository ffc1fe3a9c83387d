"""An exact edit-distance similarity join for short texts, using prefix filtering.

One edit changes at most ``q`` of a text's q-grams. Under a global gram ordering, two texts within
``k`` edits therefore share a gram among the first ``q k + 1`` of each, their *prefixes*, so no
cross join is needed. Ordering the rarest grams first keeps the equi-join on prefixes small
(Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning", 2006).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    col,
    concat,
    count,
    explode,
    levenshtein,
    lit,
    row_number,
    sequence,
    substr,
    transform,
)


def fuzzy_match_pairs(
    texts: DataFrame, terms: DataFrame, max_edits: int = 1, q: int = 2
) -> DataFrame:
    """Return the ``text`` and ``term`` pairs within ``max_edits``, with their distance ``edits``.

    An edit inserts, deletes or replaces a code point. Inputs are deduplicated; nulls never match.
    """
    edit_distance = levenshtein("text", "term")
    pairs = candidate_pairs(texts, terms, max_edits, q).withColumn(
        "edits", edit_distance
    )
    return pairs.filter(col("edits") <= max_edits)


def candidate_pairs(
    texts: DataFrame, terms: DataFrame, max_edits: int, q: int = 2
) -> DataFrame:
    """Return the ``text`` and ``term`` pairs that have similar lengths and share a prefix gram."""
    terms = terms.select(col("term").alias("text")).dropna().distinct()
    max_term_length = terms.agg(F.max(F.length("text"))).first()[0] or 0
    texts = (
        texts.select("text")
        .filter(F.length("text") <= max_term_length + max_edits)
        .distinct()
    )
    gram_counts = (
        _explode_qgrams(terms, q).groupBy("gram").agg(count("*").alias("uses"))
    )

    length = F.length("text")
    allowed_lengths = explode(sequence(length - max_edits, length + max_edits))
    probes = _prefix_qgrams(texts, gram_counts, max_edits, q).withColumn(
        "length", length
    )
    index = _prefix_qgrams(terms, gram_counts, max_edits, q).withColumn(
        "length", allowed_lengths
    )
    pairs = probes.join(index.withColumnRenamed("text", "term"), ["gram", "length"])
    return pairs.select("text", "term").distinct()


def _explode_qgrams(texts: DataFrame, q: int) -> DataFrame:
    padding = lit(" " * (q - 1))
    padded = concat(padding, "text", padding)
    starts = sequence(lit(1), _qgram_count(q))
    grams = transform(starts, lambda start: substr(padded, start, lit(q)))
    return texts.select("text", explode(array_distinct(grams)).alias("gram"))


def _qgram_count(q: int) -> Column:
    return F.length("text") + q - 1


def _prefix_qgrams(
    texts: DataFrame, gram_counts: DataFrame, max_edits: int, q: int
) -> DataFrame:
    """Return each text's prefix grams.

    Texts so short that edits could change all their grams also get the empty gram as a join key.
    """
    rarest_first = Window.partitionBy("text").orderBy(asc_nulls_first("uses"), "gram")
    ranked = _explode_qgrams(texts, q).join(gram_counts, "gram", "left")
    ranked = ranked.withColumn("rank", row_number().over(rarest_first))
    short_texts = texts.filter(_qgram_count(q) <= q * max_edits).withColumn(
        "gram", lit("")
    )
    return (
        ranked.filter(col("rank") <= q * max_edits + 1)
        .select("text", "gram")
        .union(short_texts)
    )
