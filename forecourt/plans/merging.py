"""Jobs that merge the single snapshot in ``staged_plans`` into one or all of the state tables.

A rejected snapshot changes nothing. Each job publishes a ``verdict`` and any ``conflicts`` found.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.operators import gate, merge
from forecourt.operators.view import join_state_tables
from forecourt.session import run_concurrently
from forecourt.settings import DEFAULT_MERGE_DATE
from forecourt.sources.journal import Journal
from forecourt.sources.scratch import Scratch, new_scratch_path
from forecourt.sources.state import StateStore, read_state
from forecourt.sources.tables import read_table
from forecourt.sources.versioned import Version, VersionedTables


def _get_output_store(spark: SparkSession, output_dir: str | None) -> VersionedTables:
    return VersionedTables(spark, output_dir or new_scratch_path(spark, "merge"))


def _create_draft_version(store: StateStore, staged: DataFrame, as_of: date) -> Version:
    base, journal = store.latest(), Journal(store)
    buckets = store.buckets_after(base)
    new_state = merge.apply_snapshot(
        store.state_in_buckets(base, buckets), staged, as_of, buckets
    )
    entries = [*journal.entries(base), journal.keep_staged(staged, as_of)]
    return journal.draft(
        store.records_at(base) | new_state._asdict(), entries, base, buckets
    )


def merge_staged_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_MERGE_DATE,
    state_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Apply the staged snapshot to all three state tables atomically.

    The snapshot is materialized first so that validation and the merge see the same rows. Returns
    the resulting state, one row per id and plan.
    """
    store = StateStore(spark, state_dir or new_scratch_path(spark, "state"), data_dir)
    with Scratch(spark) as scratch:
        staged = scratch.table(read_table(spark, data_dir, "staged_plans"))
        accepted, report = gate.validate_staged(staged, gate.find_key_conflicts(staged))
        write_report = partial(_get_output_store(spark, report_dir).replace, **report)
        if accepted:
            draft, _ = run_concurrently(
                spark,
                partial(_create_draft_version, store, staged, as_of),
                write_report,
            )
            store.publish(draft)
        else:
            write_report()
    return join_state_tables(store.current())


def upsert_vehicles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Upsert the staged vehicles by id and publish the next ``vehicles`` table."""
    staged = read_table(spark, data_dir, "staged_plans")
    accepted, report = gate.validate_staged(
        staged, gate.find_key_conflicts(staged, "vehicles")
    )
    existing = read_state(spark, data_dir, state_dir).vehicles
    vehicles = merge.upsert_vehicles(existing, staged.filter(lit(accepted)))
    output = _get_output_store(spark, output_dir)
    return output.read("vehicles", output.replace(vehicles=vehicles, **report))


def merge_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Publish the next ``offers`` table and a ``deleted`` table of plans withdrawn from listed cars.

    Returns the union of both tables, with each row's ``action``.
    """
    staged = read_table(spark, data_dir, "staged_plans")
    accepted, report = gate.validate_staged(
        staged, gate.find_key_conflicts(staged, "offers")
    )
    existing = read_state(spark, data_dir, state_dir).offers
    staged = staged.filter(lit(accepted))
    output = _get_output_store(spark, output_dir)
    version = output.replace(
        offers=merge.upsert_offers(merge.prune_offers(existing, staged), staged),
        deleted=merge.withdrawn_offers(existing, staged).withColumn(
            "action", lit("deleted")
        ),
        **report,
    )
    return output.read("offers", version).unionByName(output.read("deleted", version))


def update_sale_status(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_MERGE_DATE,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Publish the next ``sale_status``: add new ids, mark missing ids sold, relist returning ids."""
    staged = read_table(spark, data_dir, "staged_plans")
    accepted, report = gate.validate_staged(staged, conflicts=None)
    existing = read_state(spark, data_dir, state_dir).sale_status
    active_listings = staged if accepted else existing.filter(~col("is_sold"))
    sale_status = merge.update_status(existing, active_listings, as_of)
    output = _get_output_store(spark, output_dir)
    return output.read("sale_status", output.replace(sale_status=sale_status, **report))
