"""Tests for the incremental, atomic sync of the loaded state to a database."""

from dataclasses import dataclass, field

import pytest

from forecourt.plans.transfer import sync_state_to_database
from forecourt.sources.database import Database, connect
from tests.support import (
    TODAY,
    make_car,
    make_listing,
    make_manifest,
    values,
    write_state,
)

CHANGE_COLUMNS = ("vehicle_change", "offer_change", "status_change")
LONG_NAME = "가람 한별 " + "긴" * 40_000


@dataclass(frozen=True)
class CountingDatabase(Database):
    sent: list = field(default_factory=list)

    def upload(self, rows, table, batch_rows):
        super().upload(rows, table, batch_rows)
        self.sent.append(rows.count())


def list_table_names(database):
    query = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
    return values(database.spark.read.jdbc(database.url, query), "TABLENAME")


def test_sync_upserts_changes_and_is_idempotent(spark, tmp_path):
    initial_cars = [make_car(1), make_car(2), make_car(3), make_car(4)]
    listings = [
        make_listing(1),
        make_listing(2, name=LONG_NAME, price=900),
        make_listing(5),
    ]
    listings.append(make_listing(3, pc_type="렌트 월 30만원"))
    data_dir = write_state(
        tmp_path / "data",
        initial_cars,
        listings=listings,
        crawl_runs=[make_manifest(1)],
    )
    with connect(spark) as database:
        sync_args = (
            data_dir,
            f"{tmp_path}/state",
            database.url,
            "cars",
            "prices",
            "sales",
        )
        first_sync_df = sync_state_to_database(spark, *sync_args, connections=2)
        second_sync_df = sync_state_to_database(spark, *sync_args, connections=2)
        assert list_table_names(database) == ["CARS", "PRICES", "SALES"]
    assert values(
        first_sync_df, "id", "pc_type", "price", "sold_at", *CHANGE_COLUMNS
    ) == [
        (1, "할부", 1000, None, "kept", "kept", "kept"),
        (2, "할부", 900, None, "updated", "updated", "kept"),
        (3, "렌트", 1000, None, "kept", "inserted", "kept"),
        (4, "할부", 1000, TODAY, "kept", "kept", "updated"),
        (5, "할부", 1000, None, "inserted", "inserted", "inserted"),
    ]
    assert values(first_sync_df.filter("id = 2"), "name") == [LONG_NAME]
    state_columns = first_sync_df.drop(*CHANGE_COLUMNS).columns
    assert values(second_sync_df, *state_columns) == values(
        first_sync_df, *state_columns
    )
    assert set(values(second_sync_df, *CHANGE_COLUMNS)) == {("kept",) * 3}
