"""Parquet I/O for input tables in a data directory and output tables partitioned by run."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.schemas import TABLE_SCHEMAS
from forecourt.sources import files
from forecourt.sources.scratch import Scratch

_RUN_PARTITION_PREFIX = "run_seq="


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table ``name`` exists in ``data_dir``."""
    return files.exists(spark, f"{data_dir}/{name}.parquet")


def create_small_df(
    spark: SparkSession, rows: list[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so the optimiser knows its size."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_by_run(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_by_run``, or an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_by_run(
    rows: DataFrame, path: str, runs: DataFrame | None = None, gathered: bool = False
) -> DataFrame:
    """Write ``rows`` partitioned by ``run_seq`` and return the full stored table.

    Dynamic partition overwrite replaces only the runs being written, so retries are idempotent.
    ``runs`` holds every processed ``run_seq``; partitions of those that no longer have rows are
    emptied. Rows are first rebalanced by run, letting Spark split large runs as needed. Set
    ``gathered`` to skip this if they are already suitably partitioned.
    """
    spark = rows.sparkSession
    existing_runs = [] if runs is None else _filter_stored_runs(path, runs)
    files_before = {
        run: files.list_names(spark, f"{path}/{_RUN_PARTITION_PREFIX}{run}")
        for run in existing_runs
    }
    partitioned_df = rows if gathered else rows.hint("rebalance", "run_seq")
    writer = partitioned_df.write.partitionBy("run_seq").option("compression", "zstd")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    for run, file_names in files_before.items():
        partition_dir = f"{path}/{_RUN_PARTITION_PREFIX}{run}"
        if set(files.list_names(spark, partition_dir)) == set(file_names):
            rows.drop("run_seq").limit(0).write.mode("overwrite").parquet(partition_dir)
    return read_by_run(spark, path, rows.schema)


def upsert_by_run(
    rows: DataFrame, path: str, keys: DataFrame, gathered: bool = False
) -> DataFrame:
    """Upsert ``rows`` into a table partitioned by run, replacing only rows that match ``keys``.

    Late data must not overwrite the rest of its run, as a missing row would count as a sale. With
    ``gathered``, rows are shuffled only if they must be merged with existing partitions.
    """
    spark = rows.sparkSession
    existing_df = read_by_run(spark, path, rows.schema)
    matched_df = existing_df.join(keys, keys.columns, "left_semi")
    runs = rows.select("run_seq").union(matched_df.select("run_seq"))
    affected_runs = _filter_stored_runs(path, runs)
    if not affected_runs:
        return write_by_run(rows, path, gathered=gathered)
    with Scratch(spark) as scratch:
        unmatched_df = existing_df.where(col("run_seq").isin(affected_runs)).join(
            keys, keys.columns, "left_anti"
        )
        return write_by_run(rows.unionByName(scratch.table(unmatched_df)), path, runs)


def list_run_partitions(spark: SparkSession, path: str) -> list[int]:
    """Return the ``run_seq`` partition values of a table written by ``write_by_run``."""
    names = [
        name
        for name in files.list_names(spark, path)
        if name.startswith(_RUN_PARTITION_PREFIX)
    ]
    return [int(name.removeprefix(_RUN_PARTITION_PREFIX)) for name in names]


def _filter_stored_runs(path: str, runs: DataFrame) -> list[int]:
    """Return the ``run_seq`` values in ``runs`` that already have a partition under ``path``."""
    partitions = list_run_partitions(runs.sparkSession, path)
    if not partitions:
        return []
    is_stored = col("run_seq").isin(partitions)
    return [
        row.run_seq
        for row in runs.where(is_stored).select("run_seq").distinct().collect()
    ]
