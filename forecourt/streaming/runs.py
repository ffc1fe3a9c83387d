"""Streaming jobs driven by run manifests.

Sales are inferred from missing listings, so only complete snapshots can be merged, and a
micro-batch of listing rows may be partial. Because a manifest is written after its run's listings,
these jobs stream the manifests and look up the listings. No sales are inferred without a new run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from forecourt.operators import catalog, gate, replay, tallies
from forecourt.operators.folding import unfold_runs
from forecourt.operators.run_calendar import fetch_runs
from forecourt.operators.view import join_state_tables
from forecourt.plans.loader import (
    Loader,
    PendingMerge,
    accepted_history,
    filter_after_last_run,
)
from forecourt.schemas import RUN_METRICS_SCHEMA, SALE_EVENTS_SCHEMA
from forecourt.sources.geography import read_branches, read_map_regions
from forecourt.sources.scratch import Scratch, new_scratch_path
from forecourt.sources.state import StateStore
from forecourt.sources.tables import read_table
from forecourt.sources.versioned import VersionedTables
from forecourt.streaming.runner import read_stream, run_stream
from forecourt.streaming.sinks import BatchLog


def _read_batch_snapshots(
    spark: SparkSession, data_dir: str, manifests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the listings and the deduplicated runs for a batch of manifests."""
    runs = gate.reject_incomplete_runs(manifests).dropDuplicates(["run_seq"])
    run_seqs = [run.run_seq for run in fetch_runs(runs)]
    return (
        read_table(spark, data_dir, "listings").filter(col("run_seq").isin(run_seqs)),
        runs,
    )


def _build_load_stream(
    loader: Loader, data_dir: str, files_per_batch: int | None
) -> DataStreamWriter:
    """Build a stream writer that loads each micro-batch of manifests with ``loader``."""
    spark = loader.store.spark

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        loader.load(*_read_batch_snapshots(spark, data_dir, batch_df))

    manifests = read_stream(spark, data_dir, "crawl_runs", files_per_batch)
    return manifests.writeStream.foreachBatch(load_batch)


def stream_ingest_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Merge each complete snapshot into ``state`` exactly once, in order, as its manifest arrives.

    Validation results are written to ``reports``, and snapshots to ``archive_dir`` if it is set.
    The state records its last run, so replayed batches and redelivered manifests are no-ops.
    Returns the final state, with one row per id and plan.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    store = StateStore(spark, f"{output_dir}/state", data_dir)
    loader = Loader(store, f"{output_dir}/reports", archive_dir)
    run_stream(
        spark, _build_load_stream(loader, data_dir, files_per_batch), output_dir, every
    )
    return join_state_tables(store.current())


def stream_dashboard_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge runs like ``stream_ingest_runs`` and update the dashboard counts incrementally.

    The full state is aggregated once, and again only if another job has modified it. Each version
    of ``state`` includes ``current_tallies``, ``current_top_brands`` and all ``run_figures``, so
    they are always consistent with it. Returns ``run_figures``: the headline counts, regional
    stock and brand sales after each run, along with that run's deltas.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    store = StateStore(spark, f"{output_dir}/state", data_dir)

    def build_summary_tables(merge: PendingMerge) -> dict[str, DataFrame]:
        base, previous, records, staged, observations, calendar, scratch = merge
        if base and "current_tallies" in base.schemas:
            base_counts = store.read("current_tallies", base)
        else:
            base_counts = scratch.table(tallies.count_state(store.state_at(base)))
        deltas = tallies.compute_tally_deltas(
            previous, base_counts, staged, observations, calendar, scratch
        )
        deltas = scratch.table(deltas)
        geography = read_branches(spark, data_dir), read_map_regions(spark, data_dir)
        metrics = tallies.metrics_by_run(base_counts, deltas, calendar, *geography)
        current_counts = tallies.apply_tally_deltas(base_counts, deltas)
        return {
            "current_tallies": current_counts,
            "current_top_brands": catalog.best_brands(
                tallies.brand_sales(current_counts)
            ),
            "run_figures": records.get("run_figures", metrics.limit(0)).unionByName(
                metrics
            ),
        }

    loader = Loader(store, f"{output_dir}/reports", summarise=build_summary_tables)
    run_stream(
        spark, _build_load_stream(loader, data_dir, files_per_batch), output_dir, every
    )
    return store.read_or_empty("run_figures", RUN_METRICS_SCHEMA)


def stream_sale_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append an event for each new listing, inferred sale and relisting as its run arrives.

    A batch's events are written before the resulting ``status`` is published. If the job fails
    between the two steps, the retry starts from the same status and produces the same events.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    event_log = BatchLog(spark, f"{output_dir}/table", SALE_EVENTS_SCHEMA)
    status_store = VersionedTables(spark, f"{output_dir}/status")
    initial_status = read_table(spark, data_dir, "sale_status")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        base = status_store.latest()
        with Scratch(spark) as scratch:
            snapshots = _read_batch_snapshots(
                spark, data_dir, filter_after_last_run(batch_df, base)
            )
            collapsed, calendar = accepted_history(*snapshots, scratch)
            if not calendar:
                return
            previous_status = (
                status_store.read("status", base) if base else initial_status
            )
            observations = replay.sightings_by_id(unfold_runs(collapsed), calendar)
            history = scratch.table(
                replay.status_history(previous_status, observations, calendar)
            )
            event_log.append(replay.sale_events(history, calendar), batch_id)
            updated_tables = {"status": replay.final_status(history, calendar)}
            status_store.publish(
                status_store.draft(updated_tables, base, calendar.runs[-1].run_seq)
            )

    manifests = read_stream(spark, data_dir, "crawl_runs", files_per_batch)
    run_stream(
        spark, manifests.writeStream.foreachBatch(process_batch), output_dir, every
    )
    return event_log.read()
