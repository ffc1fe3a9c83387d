"""Bulk transfer between Spark and a relational database over JDBC."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

URL_SETTING = "spark.forecourt.jdbc.url"
USER_SETTING = "spark.forecourt.jdbc.user"
PASSWORD_SETTING = "spark.forecourt.jdbc.password"
BATCH_ROWS = 20_000
DEFAULT_CONNECTIONS = 8

_MAX_UPLOAD_ATTEMPTS = 3
_JDBC_CATALOG_CLASS = (
    "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
)
# Number of bins in the key histogram. Bins are split until none exceeds 1/8 of a partition's rows.
_CELLS = 256
_CELLS_PER_SHARE = 8
_DERBY_DROPPED_SQLSTATE = "08006"
# Derby inserts twice as fast with table-level locking as with row-level locking.
_DERBY_TABLE_LOCKS_SQL = "ALTER TABLE {table} LOCKSIZE TABLE"
_DERBY_WAIT_FOR_LOCKS_SQL = (
    "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '-1')"
)


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds connection properties such as user and password.

    ``connections`` limits the number of concurrent tasks that access it. ``table_setup`` is a SQL
    template that prepares a new ``{table}`` for loading.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    table_setup: str | None = None

    def append(self, df: DataFrame, table: str, batch_rows: int = BATCH_ROWS) -> None:
        """Append ``df`` to ``table`` atomically and exactly once, creating the table if needed."""
        with self.landed(df, table, batch_rows) as staging_table:
            self._move(staging_table, table, df.columns)

    @contextmanager
    def landed(
        self, df: DataFrame, table: str, batch_rows: int = BATCH_ROWS
    ) -> Iterator[str]:
        """Load ``df`` into a staging table for ``table``, yield its name and drop it on exit.

        A task that is lost just after committing is retried and writes duplicates, so the staging
        table's row count is validated and the upload is retried on a mismatch.
        """
        expected_count = df.count()
        for _ in range(_MAX_UPLOAD_ATTEMPTS):
            staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
            try:
                self.upload(df, staging_table, batch_rows)
                if self.fetch(f"SELECT COUNT(*) FROM {staging_table}") == [
                    [expected_count]
                ]:
                    yield staging_table
                    return
            finally:
                if self.has(staging_table):
                    self.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"No upload for {table} held the expected {expected_count:,} rows"
        )

    def upload(self, df: DataFrame, table: str, batch_rows: int) -> None:
        """Create ``table`` and insert ``df`` in batches, with one transaction per task.

        Spark types map to their database equivalents; strings use an unbounded text type.
        """
        options = {**self._options(table), "batchsize": batch_rows}
        df.limit(0).write.save(format="jdbc", **options)
        if self.table_setup:
            self.execute(self.table_setup.format(table=table))
        df.write.save(format="jdbc", mode="append", **options)

    def read(
        self, table: str, schema: StructType, partition_column: str = "id"
    ) -> DataFrame:
        """Read a table, or a parenthesised and aliased subquery, and conform it to ``schema``.

        Each connection reads one of the ``key_ranges`` of the integer ``partition_column``.
        """
        read = self.spark.read.jdbc
        ranges = self.key_ranges(table, partition_column)
        return read(
            self.url, table, predicates=ranges, properties=dict(self.properties)
        ).to(schema)

    def key_ranges(self, table: str, column: str) -> list[str]:
        """Return disjoint predicates that cover every row, at most one per connection.

        Plain range predicates can use an index. The bounds are key quantiles, which balances
        partitions despite skew. The outer ranges are open-ended to include rows inserted later.
        """
        key = self.quoted(column)
        bounds = self._quantiles(table, key)
        if not bounds:
            return ["1 = 1"]
        inner_ranges = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_ranges,
            f"{key} >= {bounds[-1]}",
        ]

    def table(self, name: str) -> DataFrame:
        """Read a table through Spark's JDBC catalog, with aggregate pushdown enabled."""
        options = {**self.properties, "url": self.url, "pushDownAggregate": "true"}
        catalog = f"database_{uuid.uuid5(uuid.NAMESPACE_URL, repr(options)).hex}"
        settings = {
            f"spark.sql.catalog.{catalog}.{key}": value
            for key, value in options.items()
        }
        settings[f"spark.sql.catalog.{catalog}"] = _JDBC_CATALOG_CLASS
        with self._connection() as connection:
            # The catalog quotes identifiers, so they must match the case the database stores.
            metadata = connection.getMetaData()
            name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
            name = name.lower() if metadata.storesLowerCaseIdentifiers() else name
        for setting, value in settings.items():
            self.spark.conf.set(setting, value)
        try:
            return self.spark.table(f"{catalog}.{name}")
        finally:
            for setting in settings:
                self.spark.conf.unset(setting)

    def fetch(self, query: str) -> list[list[int | None]]:
        """Run a query and return its rows. Intended for small, integer-only result sets."""
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(query)
            rows = []
            indexes = range(1, result.getMetaData().getColumnCount() + 1)
            while result.next():
                rows.append(
                    [value and int(value) for value in map(result.getString, indexes)]
                )
            return rows

    def create(self, table: str, schema: StructType, key: list[str]) -> None:
        """Create an empty ``table`` with primary ``key``, mapping types as ``upload`` does."""
        sql = self.spark._jvm.org.apache.spark.sql
        columns = []
        for column in schema:
            dtype = sql.types.DataType.fromJson(column.dataType.json())
            db_type = sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
                dtype, self._dialect()
            )
            not_null = " NOT NULL" if column.name in key else ""
            columns.append(
                f"{self.quoted(column.name)} {db_type.databaseTypeDefinition()}{not_null}"
            )
        column_ddl = ", ".join(columns)
        self.execute(
            f"CREATE TABLE {table} ({column_ddl}, PRIMARY KEY ({self.quoted(*key)}))"
        )

    def index(self, table: str, key: list[str]) -> None:
        """Create a unique index on ``key`` for an already loaded ``table``."""
        index_name = f"{table.rpartition('.')[2]}_key"
        self.execute(
            f"CREATE UNIQUE INDEX {index_name} ON {table} ({self.quoted(*key)})"
        )

    def has(self, table: str) -> bool:
        """Return whether ``table`` exists and is readable."""
        try:
            self.execute(self._dialect().getTableExistsQuery(table))
        except Py4JJavaError:
            return False
        return True

    def execute(self, *statements: str) -> None:
        """Run ``statements`` in a single transaction, rolling back if any of them fails."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def quoted(self, *columns: str) -> str:
        """Return comma-separated column names, quoted for this database's SQL dialect."""
        return ", ".join(map(self._dialect().quoteIdentifier, columns))

    def _move(self, staging_table: str, table: str, columns: list[str]) -> None:
        if self.has(table):
            col_list = self.quoted(*columns)
            self.execute(
                f"INSERT INTO {table} ({col_list}) SELECT {col_list} FROM {staging_table}"
            )
        elif self.url.startswith("jdbc:derby:"):
            self.execute(f"RENAME TABLE {staging_table} TO {table.rpartition('.')[2]}")
        else:
            self.execute(
                f"ALTER TABLE {staging_table} RENAME TO {table.rpartition('.')[2]}"
            )

    def _options(self, table: str) -> dict[str, object]:
        overrides = {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
        }
        return {**self.properties, **overrides}

    def _dialect(self) -> Any:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _connection(self) -> closing:
        properties = self.spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        return closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def _quantiles(self, table: str, key: str) -> list[int]:
        """Return the lower bound of each partition but the first, using in-database histograms."""
        select_stats = f"SELECT MIN({key}), MAX({key}), COUNT({key}) FROM"
        pending_bins = self.fetch(f"{select_stats} {table}")
        bins = []
        total = pending_bins[0][2]
        if not total or self.connections == 1:
            return []
        while pending_bins:
            low, high, count = pending_bins.pop()
            if low == high or count * _CELLS_PER_SHARE * self.connections <= total:
                bins.append((low, count))
                continue
            bin_expr = f"{key} - MOD({key}, {(high - low) // _CELLS + 1}) AS cell"
            subquery = f"SELECT {key}, {bin_expr} FROM {table} WHERE {key} BETWEEN {low} AND {high}"
            pending_bins += self.fetch(
                f"{select_stats} ({subquery}) binned GROUP BY cell"
            )
        lower_bounds, offset = {}, 0
        for low, count in sorted(bins):
            partition = min(
                (offset + count // 2) * self.connections // total, self.connections - 1
            )
            lower_bounds.setdefault(partition, low)
            offset += count
        return list(lower_bounds.values())[1:]


@contextmanager
def connect(
    spark: SparkSession,
    url: str | None = None,
    user: str | None = None,
    password: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> Iterator[Database]:
    """Yield a ``Database``. The URL and credentials default to ``spark.forecourt.jdbc.*``.

    Without a URL, a local session gets a new in-memory Derby database that is dropped on exit.
    That database is only visible to its own process, so a cluster must provide a URL.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    if url:
        credentials = {
            "user": user or spark.conf.get(USER_SETTING, None),
            "password": password or spark.conf.get(PASSWORD_SETTING, None),
        }
        yield Database(
            spark, url, {k: v for k, v in credentials.items() if v}, connections
        )
        return
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"Executors cannot see an embedded database; set {URL_SETTING}."
        )
    derby_url = f"jdbc:derby:memory:forecourt{uuid.uuid4().hex}"
    no_log_property = (
        "derby.stream.error.method",
        "java.io.OutputStream.nullOutputStream",
    )
    spark._jvm.System.getProperties().putIfAbsent(*no_log_property)
    open_connection = spark._jvm.java.sql.DriverManager.getConnection
    with closing(open_connection(f"{derby_url};create=true")) as connection:
        connection.createStatement().execute(_DERBY_WAIT_FOR_LOCKS_SQL)
    try:
        yield Database(
            spark,
            derby_url,
            connections=connections,
            table_setup=_DERBY_TABLE_LOCKS_SQL,
        )
    finally:
        try:
            open_connection(f"{derby_url};drop=true")
        except Py4JJavaError as exc:
            # Derby reports even a successful drop as an exception.
            if exc.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
