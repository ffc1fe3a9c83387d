"""Idempotent streaming sinks. A batch replayed after a failure is applied exactly once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType, StructField, StructType

from forecourt.operators.run_calendar import fetch_runs
from forecourt.sources import files
from forecourt.sources.changes import ChangeLog, write_batch
from forecourt.sources.tables import empty_table
from forecourt.streaming.runner import run_stream


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty_table(spark, schema)


def append_with_quarantine(
    df: DataFrame, is_invalid: Column, output_dir: str, every: str | None
) -> DataFrame:
    """Write a stream to ``<output_dir>/table`` and return the valid rows written so far.

    Invalid rows go to the table's ``outcome=quarantined`` partition, so valid and invalid rows
    are written in one pass and committed together.
    """
    spark = df.sparkSession
    path = f"{output_dir}/table"
    tagged_df = df.withColumn(
        "outcome", when(is_invalid, "quarantined").otherwise("accepted")
    )
    writer = (
        tagged_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path)
    )
    run_stream(spark, writer, output_dir, every)
    written_df = _read_or_empty(spark, path, tagged_df.schema)
    return written_df.filter(col("outcome") == "accepted").drop("outcome")


def write_aggregate_changes(
    agg_df: DataFrame, key: list[str], output_dir: str, every: str | None, compact: bool
) -> DataFrame:
    """Append a streaming aggregation's updates to ``<output_dir>/table``; return current rows."""
    spark = agg_df.sparkSession
    change_log = ChangeLog(spark, f"{output_dir}/table", key)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark only commits state when the batch is evaluated, so force evaluation on replay too.
        if not change_log.append(batch_df, batch_id):
            batch_df.write.format("noop").mode("append").save()

    writer = agg_df.writeStream.outputMode("update").foreachBatch(append_batch)
    run_stream(spark, writer, output_dir, every)
    return read_current_rows(change_log, agg_df.schema, compact)


def read_current_rows(
    change_log: ChangeLog, schema: StructType, compact: bool
) -> DataFrame:
    """Return the current rows of a change log, optionally compacting it first."""
    if compact:
        change_log.compact()
    return change_log.read(schema)


class BatchLog:
    """An append-only table with one directory per batch, written atomically and exactly once.

    Each batch is partitioned by ``period``, the name of a run or day column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        period: str = "run_seq",
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._period = period

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless an earlier attempt already did, and return its stored rows."""
        writer = df.hint("rebalance", self._period).write.partitionBy(self._period)
        write_batch(self._spark, writer, self._path, batch_id)
        batch_dir = f"{self._path}/batch_id={batch_id}"
        return (
            self._spark.read.schema(self._schema)
            .parquet(batch_dir)
            .select(*self._schema.names)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch id less than ``before``."""
        schema = StructType([*self._schema, StructField("batch_id", LongType())])
        df = _read_or_empty(self._spark, self._path, schema)
        if before is not None:
            df = df.filter(col("batch_id") < before)
        return df.select(*self._schema.names)

    def read_periods_of(
        self, batch_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Like ``read``, but prune partitions to the runs or days present in ``batch_df``."""
        if before == 0:
            return empty_table(self._spark, self._schema)
        periods = fetch_runs(
            batch_df.select(col(self._period).alias("run_seq")).distinct()
        )
        return self.read(before).filter(
            col(self._period).isin([row[0] for row in periods])
        )
