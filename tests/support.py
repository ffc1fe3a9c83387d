"""Helpers for building test tables and comparing results. All cars, branches and addresses are fictional."""

import math
import os
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.schemas import TABLE_SCHEMAS

TODAY = date(2025, 3, 25)


def days_ago(days):
    return TODAY - timedelta(days=days)


def make_listing(id, run_seq=1, **overrides):
    """Build a valid listing row that also has the columns of a vehicle row and a plan row."""
    return {
        "id": id,
        "name": "가람 한별 2.0 고급",
        "price": 1000,
        "pc_type": "할부 월 20만원",
        "model_year": "2020-05",
        "km": 50_000,
        "fuel": "가솔린",
        "area": "강변",
        "url": f"https://cars.example/detail?id={id}",
        "crawled_at": TODAY,
        "monthly_cost": 20,
        "run_seq": run_seq,
        **overrides,
    }


def make_car(id, sold_at=None, **overrides):
    """Build a row with the columns of all three state tables."""
    return (
        make_listing(id, pc_type="할부", is_sold=bool(sold_at), sold_at=sold_at)
        | overrides
    )


def make_manifest(run_seq, day=TODAY, hour=12, complete=True):
    """Build the manifest of a run that ended at the given day and hour, Seoul time."""
    run_ts = datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(
        hours=hour - 9
    )
    return {"run_seq": run_seq, "run_ts": run_ts, "attempt": 1, "complete": complete}


def make_arrow_table(table_name, records):
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def make_df(spark, table_name, records):
    """Create a DataFrame from records using the schema of ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, records))


def add_file(folder, table_name, records):
    """Append a Parquet file to a table, with a later modification time than its existing files."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number:03d}.parquet"
    pq.write_table(make_arrow_table(table_name, records), path)
    os.utime(path, (1_700_000_000 + part_number,) * 2)


def write_tables(folder, **tables):
    """Write all tables to a data folder. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        add_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def write_state(folder, cars, **tables):
    return write_tables(folder, vehicles=cars, offers=cars, sale_status=cars, **tables)


def read_records(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder, sql):
    """Run DuckDB SQL against a data folder and return the result as a list of dicts."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{folder}/{table_name}.parquet")
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def to_records(result):
    """Collect a DataFrame as a list of dicts. Lists are returned unchanged."""
    return result if isinstance(result, list) else result.toArrow().to_pylist()


def values(result, *columns):
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [tuple(row[name] for name in columns) for row in to_records(result)]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert equal columns and rows, ignoring order and comparing floats with a 1e-9 tolerance."""

    def non_float_sort_key(row):
        return repr(
            [row[name] for name in sorted(row) if not isinstance(row[name], float)]
        )

    def is_close(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual, expected = (
        sorted(to_records(rows), key=non_float_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)
