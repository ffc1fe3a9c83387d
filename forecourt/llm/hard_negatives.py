"""Hard negative mining: find rows of other labels that score just below an anchor's positives.

A negative that scores as high as the positive is often a mislabelled match, and one that scores
far lower gives no training signal. Each (anchor, positive) pair therefore defines a score window,
which is searched exactly over Hilbert-ordered blocks with zone maps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, lit, transform

from forecourt.llm.runtime import Workspace
from forecourt.llm.vector_blocks import MAX_SCORE, store_blocks
from forecourt.llm.window_search import WINDOW_KEY, top_k_in_windows


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 10,
    min_percent: int = 30,
    max_percent: int = 90,
    scale: int = 256,
    block_rows: int = 256,
    results: Workspace | None = None,
) -> DataFrame:
    """Build training triplets from rows of ``vec_id``, ``embedding`` and an integer ``label``.

    Anchors are the rows where ``is_anchor`` is true. Each component ``x`` is quantised to
    ``floor(scale * x)``, and a row's score is its integer inner product with the anchor. Rows are
    ranked by score descending, then id ascending. An anchor's positives are the top
    ``num_positives`` other rows with the same label. For each positive, the negatives are the top
    ``num_negatives`` rows with a different label that score between ``min_percent`` and
    ``max_percent`` of the positive's score. A positive that scores below zero has no negatives.

    Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``, materialised in ``results``. ``block_rows`` does not
    affect the output.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Short or
    empty vectors are zero-padded, duplicate rows count once, other columns are ignored, and empty
    input gives empty output. Scores that would overflow 64 bits raise an error.
    """
    if not 0 <= min_percent <= max_percent <= 100:
        raise ValueError("The percentages must rise from 0 to at most 100")
    spark = embeddings.sparkSession
    with Workspace(spark) as scratch:
        index = store_blocks(
            _quantise_embeddings(embeddings, is_anchor, scale), scratch, block_rows
        )
        anchors_df = index.rows.filter("is_anchor").selectExpr(
            "vec_id AS anchor_id", "label", "vector"
        )
        unbounded_window = {"window_id": 0, "low": -MAX_SCORE, "high": MAX_SCORE}
        windows_df = anchors_df.withColumns(
            {name: lit(value).cast("long") for name, value in unbounded_window.items()}
        )
        positives_df = top_k_in_windows(
            index, windows_df, num_positives, True, scratch
        ).selectExpr("anchor_id", "vec_id AS window_id", "score AS positive_score")
        windows_df = positives_df.filter("positive_score >= 0").selectExpr(
            *WINDOW_KEY,
            f"({min_percent} * positive_score + 99) div 100 AS low",
            f"{max_percent} * positive_score div 100 AS high",
        )
        windows_df = windows_df.join(anchors_df, "anchor_id")
        negatives_df = top_k_in_windows(
            index, windows_df, num_negatives, False, scratch
        )
        triplets_df = negatives_df.join(positives_df, WINDOW_KEY).selectExpr(
            "anchor_id",
            "window_id AS positive_id",
            "rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
        return (results or Workspace(spark)).table(triplets_df)


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return embeddings.filter(has_id_and_label & is_finite).select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        is_anchor.alias("is_anchor"),
        transform(vector, lambda x: floor(scale * x)).alias("vector"),
    )
