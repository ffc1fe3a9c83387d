"""Helpers for reading tables as file streams and running checkpointed streaming queries."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from forecourt.schemas import TABLE_SCHEMAS
from forecourt.sources import files

# These streams accept arbitrarily late data, so no watermark bounds their state. Keep it on disk.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_START_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream using the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    # The file source requires a directory or a glob, so wrap a single file's name in a glob.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if files.is_file(spark, path) else path
    )


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    every: str | None = None,
) -> None:
    """Process all data that has arrived since the checkpoint in ``output_dir``, then stop.

    If ``every`` is set (e.g. ``"5 minutes"``), keep running with that trigger interval instead.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint").trigger(
        **trigger
    )
    with _STREAM_START_LOCK, _use_rocksdb_state_store(spark):
        query = writer.start()
    query.awaitTermination()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this context, unless a state store is already set."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
