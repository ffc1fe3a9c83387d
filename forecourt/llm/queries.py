"""Reports that apply each corpus operator to the tables in a data directory.

The directory stores ``documents``, ``embeddings``, ``labels`` and ``benchmark`` as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    count,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
    zeroifnull,
)

from forecourt.llm.context_mixing import fit_context_mixer
from forecourt.llm.decontamination import find_leaks
from forecourt.llm.embedding_dedup import cluster_embeddings
from forecourt.llm.hard_negatives import mine_hard_negatives
from forecourt.llm.language import fit_language_model
from forecourt.llm.lexical_search import SignatureIndex
from forecourt.llm.license_templates import COMMON_NAMES, TEMPLATES
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.packing import pack_documents
from forecourt.llm.quality import QualityModel, fit_quality_model
from forecourt.llm.runtime import Workspace
from forecourt.llm.simhash import cluster_by_simhash
from forecourt.llm.substring_dedup import remove_repeated_passages
from forecourt.llm.suffix_dedup import remove_repeated_bytes
from forecourt.llm.toxicity import fit_toxicity
from forecourt.llm.unigram import unigram_scores

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int, holdout_fold: int) -> Column:
    """Flag documents in the holdout fold. Folds are assigned by the CRC-32 of the id string."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds == holdout_fold).alias("held_out")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier, holding out one fifth of the documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter(~held_out(5, 0)).selectExpr(
        "doc_id", "quality AS label"
    )
    return fit_quality_model(docs, train_labels, metadata=["n_chars"])


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its cluster and its keep flag."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint, cluster (Hamming distance <= 3) and keep flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    clusters = cluster_by_simhash(docs, shingle_words=3, max_distance=3)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 20-word passages; return word counts and a hash of the remaining text."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    text = trim(regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(text, 256).alias("kept_sha256")
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100-byte substrings; return counts and a hash of the remaining bytes."""
    deduped = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), length=100
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of every chunk."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, capacity=2048, with_ids=False)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it is at least ``MIN_QUALITY``."""
    score = train_quality_model(spark, data_dir).score(spark).alias("score")
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", held_out(5, 0), score
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is at least ``MIN_TOXICITY``."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter(~held_out(3, 1)).selectExpr("doc_id", "toxic AS label")
    predicted = (col("score") >= MIN_TOXICITY).cast("int").alias("predicted")
    scored = fit_toxicity(docs, train_labels).score(docs)
    return scored.select("doc_id", held_out(3, 1), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and spans, training on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = fit_language_model(docs.filter(~held_out(5, 0))).identify(docs)
    return predictions.select("doc_id", held_out(5, 0), "lang_pred", "score", "spans")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and highest-overlap item.

    Ties on overlap go to the highest item id.
    """
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    closest = F.max(struct("overlap", "item_id")).alias("closest")
    leaks = (
        find_leaks(docs, items)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), closest)
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "zeroifnull(n_items) AS n_items",
            "closest.item_id",
            "zeroifnull(closest.overlap) AS overlap",
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context mixing and a word unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_docs = docs.filter(~held_out(7, 2))
    scores = unigram_scores(docs, train_docs)
    with Workspace(spark) as workspace:
        scores = scores.join(
            fit_context_mixer(train_docs, results=workspace).score(docs), "doc_id"
        )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scores.select(
        "doc_id", held_out(7, 2), *count_cols, "base_score", "score", "bits_per_byte"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license ``labels`` and its highest template containment as ``score``.

    The baseline columns summarize only the matches of ``COMMON_NAMES``.
    """

    def format_labels(labels_col: str) -> Column:
        return array_join(array_sort(array_distinct(labels_col)), ",")

    common_template_ids = [TEMPLATES.index(name) for name in COMMON_NAMES]
    scans = scan_licenses(read_corpus_table(spark, data_dir, "documents"), TEMPLATES)
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(common_template_ids)
    )
    return scans.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        zeroifnull(array_max("matches.containment")).alias("score"),
    )


def hard_negative_triples(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine positives and hard negatives for vectors whose id is divisible by ``anchor_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_every == 0)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    with Workspace(spark) as scratch:
        return SignatureIndex.build(docs, scratch.new_path()).search(items, k=20)
