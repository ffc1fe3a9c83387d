"""Read listing records from JSON Lines files and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, when
from pyspark.sql.types import StringType, StructField, StructType

from forecourt.schemas import TABLE_SCHEMAS
from forecourt.sources import files
from forecourt.sources.changes import write_batch

_QUARANTINE_SCHEMA = (
    "file_path string, file_name string, broken_line string, batch_id bigint"
)


def read_listing_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each non-empty line into a listing or a ``broken_line``, with its source file."""
    schema = StructType(
        [*TABLE_SCHEMAS["listings"], StructField("unreadable", StringType())]
    )
    record = from_json("value", schema, {"columnNameOfCorruptRecord": "unreadable"})
    is_malformed = col("record.unreadable").isNotNull() | col("record.run_seq").isNull()
    return (
        spark.read.text(input_dir)
        .filter(col("value") != "")
        .select(
            "value",
            "_metadata.file_name",
            "_metadata.file_path",
            record.alias("record"),
        )
        .select(
            *(f"record.{name}" for name in TABLE_SCHEMAS["listings"].names),
            when(is_malformed, col("value")).alias("broken_line"),
            when(is_malformed, col("file_name")).alias("file_name"),
            "file_path",
        )
    )


def get_valid_listings(lines: DataFrame) -> DataFrame:
    """Return the successfully parsed listings, each with its ``file_path``."""
    return lines.filter(col("broken_line").isNull()).select(
        *TABLE_SCHEMAS["listings"].names, "file_path"
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines with invalid JSON, a schema mismatch or no ``run_seq``, each with its file."""
    malformed_df = lines.filter(col("broken_line").isNotNull())
    return malformed_df.select("file_path", "file_name", "broken_line")


def quarantine(lines: DataFrame, path: str) -> None:
    """Append an import's malformed ``lines`` to the Parquet table at ``path``.

    A reimported file that is already quarantined also gets a marker row with a null
    ``broken_line``, which clears it from quarantine if it has been fixed.
    """
    spark = lines.sparkSession
    quarantined_df = read_quarantine(spark, path).select("file_path").distinct()
    markers_df = quarantined_df.join(
        lines.select("file_path").distinct(), "file_path", "left_semi"
    )
    write_batch(
        spark,
        get_malformed_lines(lines)
        .unionByName(markers_df, allowMissingColumns=True)
        .write,
        path,
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Return the malformed lines from the latest import of each file."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], _QUARANTINE_SCHEMA).limit(0).drop("batch_id")
    quarantine_df = spark.read.schema(_QUARANTINE_SCHEMA).parquet(path)
    latest_df = quarantine_df.groupBy("file_path").agg(
        F.max("batch_id").alias("batch_id")
    )
    return get_malformed_lines(
        quarantine_df.join(latest_df, ["file_path", "batch_id"], "left_semi")
    )
