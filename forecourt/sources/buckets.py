"""Parquet directories bucketed by a key, so that joins on that key avoid a shuffle.

Spark stores bucketing metadata only in its catalog, so a directory is registered as an external
table just long enough to write it or to plan a read. The key must never be null.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources import files


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` to a new bucketed directory.

    Each task writes one file per bucket it holds, so partition ``df`` to match the bucketing.
    """
    spark = df.sparkSession
    with _temp_table_name(spark) as table_name:
        writer = df.write.format("parquet").bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(
            table_name, path=files.qualify_path(spark, path), compression="zstd"
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, buckets: int
) -> DataFrame:
    """Read a directory written by ``write_bucketed`` with the same ``key`` and ``buckets``."""
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION :path",
            {"path": files.qualify_path(spark, path)},
        )
        # Spark 4.1 incorrectly treats a union of two bare bucketed scans as bucketed. This filter
        # removes no rows, but makes such a union actually preserve the bucket partitioning.
        return spark.table(table_name).filter(f"{key} IS NOT NULL")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"forecourt_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
