"""An append-only change log that stores a table's changed rows as plain Parquet::

    <path>/batch_id=0/part-....parquet
    <path>/batch_id=1/part-....parquet

Any engine can read the current table by selecting the row with the highest ``batch_id`` per key.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import max_by, regexp_extract, struct
from pyspark.sql.types import StructType

from forecourt.sources import files
from forecourt.sources.tables import empty_table

_BATCH_PARTITION_PREFIX = "batch_id="


def list_batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Return the ids of the batches stored under ``path``, in ascending order."""
    names = [
        name
        for name in files.list_names(spark, path)
        if name.startswith(_BATCH_PARTITION_PREFIX)
    ]
    return sorted(int(name.removeprefix(_BATCH_PARTITION_PREFIX)) for name in names)


def write_batch(
    spark: SparkSession, writer: DataFrameWriter, path: str, batch_id: int | None = None
) -> bool:
    """Atomically write a batch, by default with the next id. Return False if it already exists."""
    if batch_id is None:
        batch_id = max(list_batch_ids(spark, path), default=-1) + 1
    batch_dir = f"{path}/{_BATCH_PARTITION_PREFIX}{batch_id}"
    temp_dir = f"{path}/_pending-{uuid.uuid4().hex}"
    if files.exists(spark, batch_dir):
        return False
    writer.parquet(temp_dir)
    files.rename_no_overwrite(spark, temp_dir, batch_dir)
    return True


class ChangeLog:
    """A log of change batches under one path. ``resolve`` overrides the last-write-wins default."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        resolve: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._compacted = f"{path}-compacted"
        self._key, self._resolve = key, resolve or self._last_rows

    def append(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Append one row per changed key. Return False if a stream replays an existing batch."""
        return write_batch(self._spark, df.write, self._path, batch_id)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Return the current rows, or an empty table with ``schema`` if there are no batches."""
        batch_ids = list_batch_ids(self._spark, self._path)
        if batch_ids:
            return self._through(batch_ids)
        if schema is None:
            raise FileNotFoundError(f"Nothing has been stored under {self._path}")
        return empty_table(self._spark, schema)

    def compact(self) -> None:
        """Write the current rows to ``<path>-compacted`` so that reads skip all existing batches."""
        if batch_ids := list_batch_ids(self._spark, self._path):
            write_batch(
                self._spark,
                self._through(batch_ids).write,
                self._compacted,
                batch_ids[-1],
            )

    def _through(self, batch_ids: list[int]) -> DataFrame:
        compacted_ids = list_batch_ids(self._spark, self._compacted)[-1:]
        paths = [
            f"{self._compacted}/{_BATCH_PARTITION_PREFIX}{n}" for n in compacted_ids
        ]
        paths += [
            f"{self._path}/{_BATCH_PARTITION_PREFIX}{n}"
            for n in batch_ids
            if n > max(compacted_ids, default=-1)
        ]
        batch_id = regexp_extract(
            "_metadata.file_path", rf"/{_BATCH_PARTITION_PREFIX}([0-9]+)/[^/]+\z", 1
        )
        df = self._spark.read.parquet(*paths, mergeSchema=True)
        return self._resolve(df.withColumn("batch_id", batch_id.cast("long"))).select(
            df.columns
        )

    def _last_rows(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.drop(*self._key).columns), "batch_id").alias(
            "last"
        )
        return df.groupBy(*self._key).agg(latest_row).select(*self._key, "last.*")
