"""Versioned Parquet tables with atomic multi-table commits.

Each commit writes all its tables to a new directory, then creates a small numbered commit marker
that points to it. Readers use the highest-numbered marker, so they never see a partially written
version, and a failed write needs no cleanup before the next one::

    <path>/versions/<random>/<table>.parquet
    <path>/commits/0000000001.json
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, fields
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.session import run_concurrently
from forecourt.sources import files
from forecourt.sources.tables import empty_table

KEEP_VERSIONS_SETTING = "spark.forecourt.keepVersions"


@dataclass(frozen=True)
class Version:
    """Metadata for a complete set of tables. ``progress`` is its last run or batch, if any.

    For state versions, ``buckets`` is the bucket count of the three state tables.
    """

    number: int
    folder: str
    schemas: dict[str, Any]
    progress: int | None
    buckets: int | None = None


class VersionedTables:
    """A versioned set of tables stored under one path.

    By default all versions are retained, so readers can use one indefinitely. If ``keep_versions``
    or ``spark.forecourt.keepVersions`` is set, a long-running writer retains only that many of the
    latest versions it published itself; readers must finish before their version is deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ):
        self.spark = spark
        self.path = path
        self._keep_versions = keep_versions or int(
            spark.conf.get(KEEP_VERSIONS_SETTING, "0")
        )
        self._own: list[Version] = []

    def latest(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        names = files.list_names(self.spark, f"{self.path}/commits")
        last_marker = max(
            (name for name in names if name.endswith(".json")), default=None
        )
        return (
            None
            if last_marker is None
            else self.numbered(int(last_marker.removesuffix(".json")))
        )

    def numbered(self, number: int) -> Version:
        """Return the published version with the given number."""
        marker = json.loads(files.read_text(self.spark, self._marker_path(number)))
        return Version(*(marker.get(field.name) for field in fields(Version)))

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """Read a table from ``version``, which defaults to the latest."""
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published under {self.path}")
        schema = StructType.fromJson(version.schemas[name])
        return self.spark.read.schema(schema).parquet(self.table_path(version, name))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table from the latest version, or an empty DataFrame with ``schema`` if absent."""
        version = self.latest()
        if version and name in version.schemas:
            return self.read(name, version)
        return empty_table(self.spark, schema)

    def draft(
        self,
        tables: Mapping[str, DataFrame],
        after: Version | None,
        progress: int | None = None,
        buckets: int | None = None,
    ) -> Version:
        """Write the version that follows ``after``. It is invisible to readers until published."""
        version = Version(
            number=after.number + 1 if after else 1,
            folder=f"versions/{uuid.uuid4().hex}",
            schemas={name: df.schema.jsonValue() for name, df in tables.items()},
            progress=progress,
            buckets=buckets,
        )
        writes = [
            partial(self.write_table, version, name, df) for name, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)
        return version

    def write_table(self, version: Version, name: str, rows: DataFrame) -> None:
        """Write one table of a draft version."""
        rows.write.parquet(self.table_path(version, name))

    def publish(self, version: Version) -> Version:
        """Commit a draft. Raises ``FileExistsError`` if a concurrent writer committed first."""
        files.create_text_file(
            self.spark, self._marker_path(version.number), json.dumps(vars(version))
        )
        if self._keep_versions:
            self._own.append(version)
            self._retire_own()
        return version

    def replace(self, **tables: DataFrame) -> Version:
        """Publish ``tables`` as a full refresh, independent of the previous version."""
        return self.publish(self.draft(tables, after=self.latest()))

    def table_path(self, version: Version, name: str) -> str:
        """Return the path of a table in ``version``."""
        return f"{self.path}/{version.folder}/{name}.parquet"

    def _retire_own(self) -> None:
        while len(self._own) > self._keep_versions:
            fs, hadoop_path = files.resolve_path(
                self.spark, f"{self.path}/{self._own.pop(0).folder}"
            )
            fs.delete(hadoop_path, True)

    def _marker_path(self, number: int) -> str:
        return f"{self.path}/commits/{number:010d}.json"
