"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory, which also
contains ``labels`` and ``benchmark``. All stages except the last preserve the input columns.

Every stage treats null text as empty, reads texts without truncation, drops rows with a null id,
passes other columns through regardless of name, and returns no rows for empty input. Duplicate rows
get the same result, except in the near-duplicate stage, which keeps only one of them.

A stage's result may read from intermediate tables, which are stored in ``working`` if provided.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from forecourt.llm.decontamination import find_leaks
from forecourt.llm.packing import pack_documents
from forecourt.llm.queries import MIN_QUALITY, train_quality_model, read_corpus_table
from forecourt.llm.runtime import Workspace
from forecourt.llm.simhash import cluster_by_simhash
from forecourt.llm.substring_dedup import deduplicate_passages
from forecourt.llm.texts import get_escaped_columns


def drop_low_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, working: Workspace | None = None
) -> DataFrame:
    """Keep the documents accepted by a quality classifier trained on the ``labels`` table."""
    score = train_quality_model(spark, sf_dir).score(spark)
    return _filter_non_null_ids(docs).filter(score >= MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, working: Workspace | None = None
) -> DataFrame:
    """Keep one row per SimHash cluster, by smallest id. Texts with no words form one cluster."""
    clusters = cluster_by_simhash(
        docs, shingle_words=3, max_distance=3, results=working
    )
    retained_docs = docs.join(
        clusters.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
    return retained_docs.dropDuplicates(["doc_id"]).select(get_escaped_columns(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, working: Workspace | None = None
) -> DataFrame:
    """Remove 20-word spans that already occurred, and drop documents that lose all their words.

    ``n_chars`` is set to the length of the remaining text.
    """
    deduped = deduplicate_passages(docs, window=20, results=working)
    return deduped.withColumn("n_chars", length("text").cast("long")).select(
        get_escaped_columns(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str, working: Workspace | None = None
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or paraphrased."""
    leaks = find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), results=working
    )
    clean_docs = _filter_non_null_ids(docs).join(
        leaks.select("doc_id"), "doc_id", "left_anti"
    )
    return clean_docs.select(get_escaped_columns(docs))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, working: Workspace | None = None
) -> DataFrame:
    """Tokenise documents and pack each chunk, with its token ids, into a 2,048-token sequence."""
    return pack_documents(docs, capacity=2048, results=working)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet.

    Only the final stage's table is retained in the shared directory.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Workspace(spark) as staging:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            destination = Workspace(spark) if stage_number == len(STAGES) else staging
            with Workspace(spark) as working:
                docs = destination.table(stage(spark, docs, sf_dir, working))
    return docs


def _filter_non_null_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(col("doc_id").isNotNull())
