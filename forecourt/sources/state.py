"""Storage for the three state tables.

Each load buckets them by ``id`` with the same bucket count. The next load then shuffles only its
snapshot's rows, and reports join the three tables without a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.schemas import TABLE_SCHEMAS, State
from forecourt.sources import files
from forecourt.sources.buckets import read_bucketed, write_bucketed
from forecourt.sources.tables import empty_table, read_table
from forecourt.sources.versioned import Version, VersionedTables

BUCKETS_SETTING = "spark.forecourt.stateBuckets"
BUCKET_BYTES = 128 << 20
# Tables with this name prefix describe a single version and are not carried forward to the next.
SUMMARY = "current_"


def read_initial_state(spark: SparkSession, data_dir: str) -> State:
    """Read the initial, unversioned state tables in ``data_dir``. Loads never modify them."""
    return State(*(read_table(spark, data_dir, name) for name in State._fields))


class StateStore(VersionedTables):
    """Versioned store for the state published by loads.

    Before the first version, the state is read from ``opening_dir``, or is empty if that is unset.
    """

    def __init__(self, spark: SparkSession, path: str, opening_dir: str | None = None):
        super().__init__(spark, path)
        self.opening_dir = opening_dir

    def state_at(self, version: Version | None) -> State:
        """Return the state tables of ``version``, or the initial state if it is ``None``."""
        if version:
            return State(*(self._state_table(name, version) for name in State._fields))
        if self.opening_dir:
            return read_initial_state(self.spark, self.opening_dir)
        return State(
            *(empty_table(self.spark, TABLE_SCHEMAS[name]) for name in State._fields)
        )

    def state_in_buckets(self, version: Version | None, buckets: int) -> State:
        """Return the state partitioned by id, avoiding a shuffle if the bucket count matches."""
        state = self.state_at(version)
        if version and version.buckets == buckets:
            return state
        return State(*(df.repartition(buckets, "id") for df in state))

    def buckets_after(self, version: Version | None) -> int:
        """Return the bucket count for the next version.

        Unless the session config overrides it, the count starts at one per core (capped by the
        shuffle partitions) and doubles while the average bucket size exceeds ``BUCKET_BYTES``.
        """
        conf = self.spark.conf
        if configured_buckets := conf.get(BUCKETS_SETTING, None):
            return int(configured_buckets)
        cores = self.spark.sparkContext.defaultParallelism
        buckets = min(cores, int(conf.get("spark.sql.shuffle.partitions")))
        buckets = (version and version.buckets) or buckets
        total_bytes = sum(
            files.size(self.spark, path) for path in self._state_paths(version)
        )
        while buckets * BUCKET_BYTES < total_bytes:
            buckets *= 2
        return buckets

    def holds(self, version: Version | None) -> bool:
        """Return whether all three state tables of ``version`` still exist."""
        return all(
            files.exists(self.spark, path) for path in self._state_paths(version)
        )

    def records_at(self, version: Version | None) -> dict[str, DataFrame]:
        """Return the auxiliary tables, such as the ledger, to carry forward from ``version``."""
        names = set(version.schemas) - set(State._fields) if version else ()
        return {
            name: self.read(name, version)
            for name in names
            if not name.startswith(SUMMARY)
        }

    def current(self) -> State:
        """Return the latest published state. Later loads do not affect the returned DataFrames."""
        return self.state_at(self.latest())

    def write_table(self, version: Version, name: str, rows: DataFrame) -> None:
        if version.buckets and name in State._fields:
            write_bucketed(rows, self.table_path(version, name), "id", version.buckets)
        else:
            super().write_table(version, name, rows)

    def _state_table(self, name: str, version: Version) -> DataFrame:
        if not version.buckets:
            return self.read(name, version)
        path = self.table_path(version, name)
        schema = StructType.fromJson(version.schemas[name])
        # The catalog would read a missing directory as an empty table.
        if not files.exists(self.spark, path):
            raise FileNotFoundError(path)
        return read_bucketed(self.spark, path, schema, "id", version.buckets)

    def _state_paths(self, version: Version | None) -> list[str]:
        if version:
            return [self.table_path(version, name) for name in State._fields]
        return [
            f"{self.opening_dir}/{name}.parquet"
            for name in State._fields
            if self.opening_dir
        ]


def read_state(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> State:
    """Read the latest state in ``state_dir`` (default ``<data_dir>/state``), or the initial one."""
    return StateStore(spark, state_dir or f"{data_dir}/state", data_dir).current()
