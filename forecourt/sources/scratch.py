"""Intermediate tables materialized to shared storage, so they survive executor loss."""

import tempfile
import uuid
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import run_concurrently
from forecourt.sources import files


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="forecourt-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A cluster must name one. A local session without one gets a temporary folder that lasts as long
    as this process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file://{_get_local_temp_dir().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """A per-job directory of intermediate tables.

    When used as a context manager, it deletes the directory on exit. Otherwise the tables are
    retained, for results that are read after the job returns.
    """

    write_options = {"compression": "zstd"}

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def table(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back, truncating lineage and providing size statistics."""
        path = self.new_path()
        rows.write.options(**self.write_options).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def tables(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize several independent DataFrames concurrently using ``table``."""
        return run_concurrently(self._spark, *(partial(self.table, df) for df in dfs))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        fs, hadoop_path = files.resolve_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back. The files are retained."""
    return Scratch(rows.sparkSession).table(rows)
