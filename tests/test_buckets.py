"""Tests that bucketed state tables are merged and joined without being shuffled."""

import re

import pytest

from forecourt.operators import merge, replay, view
from forecourt.operators.run_calendar import Run, RunCalendar
from forecourt.plans import merging
from forecourt.schemas import State
from forecourt.sources import state as state_module
from forecourt.sources.state import BUCKETS_SETTING, StateStore
from tests.support import TODAY, assert_same_rows, make_car, make_df, values


@pytest.fixture(scope="module")
def store(spark, odd_dir, tmp_path_factory):
    """Return a three-bucket store in a session with eight shuffle partitions and auto-broadcast off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BUCKETS_SETTING, "3")
    state_dir = f"{tmp_path_factory.mktemp('buckets')}/it's a 상태"
    merging.merge_staged_snapshot(session, odd_dir, state_dir=state_dir)
    return StateStore(session, state_dir)


def read_unbucketed_state(store):
    return State(*map(store.read, State._fields))


def get_shuffle_keys_per_scan(df):
    """Return the keys of the exchanges downstream of each Parquet scan in the physical plan."""
    ancestor_exchanges, keys_per_scan = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.match(r"[\s:+-]*", line).end()
        ancestor_exchanges = [
            (level, key) for level, key in ancestor_exchanges if level < depth
        ]
        if exchange := re.search(r"Exchange \w+\((\w+)", line):
            ancestor_exchanges.append((depth, exchange[1]))
        elif "FileScan parquet" in line:
            keys_per_scan.append([key for _, key in ancestor_exchanges])
    return keys_per_scan


def test_bucketed_state_tables_join_without_shuffle(store):
    assert (
        get_shuffle_keys_per_scan(view.join_state_tables(read_unbucketed_state(store)))
        == [["id"]] * 3
    )
    assert (
        get_shuffle_keys_per_scan(view.join_state_tables(store.current())) == [[]] * 3
    )
    listings_df = view.listing_view(store.current())
    assert all("id" not in keys for keys in get_shuffle_keys_per_scan(listings_df))
    assert_same_rows(listings_df, view.listing_view(read_unbucketed_state(store)))
    assert store.spark.catalog.listTables() == []


def test_merge_shuffles_only_the_snapshot(store):
    staged_df = make_df(
        store.spark, "staged_plans", [make_car(id) for id in range(190, 230)]
    )
    staged_df = staged_df.selectExpr("*", "1L AS run_seq")
    calendar = RunCalendar([Run(1, TODAY)])
    initial_state = store.current()
    sightings = replay.sightings_by_id(staged_df, calendar)
    expected_state = merge.apply_snapshot(
        read_unbucketed_state(store), staged_df, TODAY
    )
    for merged_state in (
        merge.apply_snapshot(initial_state, staged_df, TODAY, 3),
        replay.apply_runs(initial_state, staged_df, sightings, calendar, 3),
    ):
        for actual_df, expected_df in zip(merged_state, expected_state):
            assert get_shuffle_keys_per_scan(actual_df) == [[]]
            assert_same_rows(actual_df, expected_df)
    draft = store.draft(merged_state._asdict(), store.latest(), buckets=3)
    assert all(len(df.inputFiles()) <= 2 * 3 for df in store.state_at(draft))


def test_union_of_bucketed_tables_aggregates_across_both_inputs(store):
    union_df = store.current().vehicles.union(store.current().vehicles)
    assert set(values(union_df.groupBy("id").count(), "count")) == {2}


def test_bucket_count_grows_with_state_size(spark, store, monkeypatch):
    auto_sized_store = StateStore(spark, store.path)
    expected_df = view.join_state_tables(store.current())
    assert auto_sized_store.buckets_after(store.latest()) == 3
    monkeypatch.setattr(state_module, "BUCKET_BYTES", 4000)
    num_buckets = auto_sized_store.buckets_after(store.latest())
    assert num_buckets in (6, 12, 24)
    tables = auto_sized_store.state_in_buckets(store.latest(), num_buckets)._asdict()
    draft = auto_sized_store.draft(tables, store.latest(), buckets=num_buckets)
    assert_same_rows(view.join_state_tables(store.state_at(draft)), expected_df)
