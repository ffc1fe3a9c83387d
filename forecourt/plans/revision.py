"""Revise the state's history by backfilling late runs and retracting merged runs.

Both operations write a new list of snapshots to the journal. The state is replayed from the latest
stored version shared by the old and new lists, across all sources, and only for the ids that the
change can affect. Rows for all other ids are left unchanged.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from forecourt.operators import gate, replay
from forecourt.operators.extraction import SiteConfig
from forecourt.operators.run_calendar import Run, RunCalendar
from forecourt.operators.sieve import filter_by_keys
from forecourt.plans.intake import ValidatedRuns
from forecourt.plans.loader import Loader, reject_retracted_runs
from forecourt.schemas import LEDGER_SCHEMA, State
from forecourt.session import run_concurrently
from forecourt.sources.journal import (
    LISTINGS,
    PAGES,
    STAGED,
    UNRECORDED,
    JournalEntry,
    Journal,
)
from forecourt.sources.scratch import Scratch
from forecourt.sources.state import StateStore
from forecourt.sources.tables import has_table, read_table
from forecourt.sources.versioned import Version, VersionedTables


def backfill_runs(
    loader: Loader,
    data_dir: str,
    run_filter: Column,
    site: SiteConfig,
    staged_on: date | None = None,
) -> None:
    """Merge the valid runs in ``data_dir`` that match ``run_filter`` as if they arrived on time.

    Runs are ordered by ``run_seq``, with ``listings`` before pages, and each is merged only once.
    If ``staged_on`` is given, the staged snapshot is also merged once, ahead of any merged runs on
    or after that date. Nothing is published if there is no new data.
    """
    store = loader.store
    journal = Journal(loader.store)
    intake = loader.intake
    spark, latest = store.spark, store.latest()
    old_entries = journal.entries(latest)
    records = store.records_at(latest)
    manifests = read_table(spark, data_dir, "crawl_runs")
    if old_entries[0].run_seq is not None:
        run_filter &= col("run_seq") > old_entries[0].run_seq

    def ingest_source(source: str) -> tuple[ValidatedRuns | None, list[JournalEntry]]:
        is_new = run_filter & ~col("run_seq").isin(
            [e.run_seq for e in old_entries if e.source == source]
        )
        df = read_table(spark, data_dir, source).filter(is_new)
        new_manifests = manifests.filter(is_new)
        if source == PAGES:
            df, runs = intake.read_pages(df, new_manifests, site, scratch)
        else:
            runs = gate.reject_incomplete_runs(new_manifests)
        validated = intake.judge(
            source, df, reject_retracted_runs(runs, records), scratch
        )
        if not (validated and validated.accepted):
            return validated, []
        return validated, journal.keep(
            source, validated.folded_plans(), validated.accepted.runs
        )

    def ingest_staged() -> tuple[None, list[JournalEntry]]:
        staged = scratch.table(read_table(spark, data_dir, STAGED))
        accepted, report = gate.validate_staged(staged, gate.find_key_conflicts(staged))
        VersionedTables(spark, f"{loader.report_dir}/staged").replace(**report)
        return None, [journal.keep_staged(staged, staged_on)] if accepted else []

    def record_runs() -> None:
        archived = manifests.filter(
            col("run_seq").isin([entry.run_seq for entry in old_entries])
        )
        for validated in filter(None, (validated for validated, _ in results)):
            intake.record(validated, archived)

    sources = {source: partial(ingest_source, source) for source in (LISTINGS, PAGES)}
    if staged_on and (STAGED, staged_on) not in [
        (entry.source, entry.as_of) for entry in old_entries
    ]:
        sources = {STAGED: ingest_staged} | sources
    with Scratch(spark) as scratch:
        actions = (
            ingest
            for name, ingest in sources.items()
            if has_table(spark, data_dir, name)
        )
        results = run_concurrently(spark, *actions)
        new_entries = _insert_in_run_order(
            old_entries, [entry for _, entries in results for entry in entries]
        )
        if new_entries == old_entries:
            record_runs()
            return
        write_draft = _prepare_revision(
            store, latest, old_entries, new_entries, records, scratch
        )
        store.publish(run_concurrently(spark, write_draft, record_runs)[0])


def retract_runs(loader: Loader, run_seqs: Collection[int]) -> None:
    """Publish the state as if the runs in ``run_seqs`` had been rejected, regardless of source.

    The runs are recorded as ``retracted`` so that later loads do not merge them. Runs that are not
    merged are skipped, and nothing is published if all of them are skipped.
    """
    store = loader.store
    journal = Journal(loader.store)
    latest = loader.store.latest()
    old_entries = journal.entries(latest)
    records = store.records_at(latest)
    new_entries = [
        old_entries[0],
        *(entry for entry in old_entries[1:] if entry.run_seq not in run_seqs),
    ]
    if new_entries == old_entries:
        return
    retracted = journal.table(
        [entry for entry in old_entries[1:] if entry.run_seq in run_seqs]
    )
    retracted_seqs = retracted.select("run_seq")
    records["retracted"] = (
        records.get("retracted", retracted_seqs).union(retracted_seqs).distinct()
    )
    with Scratch(store.spark) as scratch:
        draft = _prepare_revision(
            store, latest, old_entries, new_entries, records, scratch
        )()
    verdict = lit(gate.RETRACTED).alias("verdict")
    loader.run_reports.append(retracted.select("source", "run_seq", "as_of", verdict))
    store.publish(draft)


def get_state_as_of(
    store: StateStore, as_of: date, id_filter: Column, scratch: Scratch
) -> State:
    """Return the state after the last snapshot on or before ``as_of``, for ids in ``id_filter``.

    Only snapshots since the latest preceding stored version are replayed, and the predicate on
    ``id`` is pushed down to both scans. Returns the initial state if ``as_of`` precedes the first
    snapshot. Raises ``FileNotFoundError`` if the journal does not go back that far.
    """
    journal, latest = Journal(store), store.latest()
    entries = journal.entries(latest)
    last_index = max(
        (i for i, entry in enumerate(entries[1:], 1) if entry.as_of <= as_of), default=0
    )
    if entries[last_index].source == UNRECORDED:
        raise FileNotFoundError(
            f"{store.path} has no record of the snapshots up to {as_of}"
        )
    num_applied, base_store, base_version = journal.latest_stored(
        entries[: last_index + 1]
    )
    to_replay = entries[num_applied : last_index + 1]
    buckets = store.buckets_after(latest)
    base_state = State(
        *(
            table.filter(id_filter)
            for table in base_store.state_in_buckets(base_version, buckets)
        )
    )
    if not to_replay:
        return base_state
    staged = scratch.table(journal.plan_rows(to_replay).filter(id_filter))
    calendar = _build_run_calendar(to_replay)
    sightings = scratch.table(replay.sightings_by_id(staged, calendar))
    return replay.apply_runs(base_state, staged, sightings, calendar, buckets)


def require_journal_coverage(store: StateStore, run_seqs: Collection[int]) -> None:
    """Raise ``FileNotFoundError`` if any run in ``run_seqs`` predates the start of the journal."""
    start_seq = Journal(store).entries(store.latest())[0].run_seq
    if start_seq is not None and any(run_seq <= start_seq for run_seq in run_seqs):
        raise FileNotFoundError(
            f"{store.path} has no record of the runs up to {start_seq}"
        )


def _insert_in_run_order(
    merged_entries: list[JournalEntry], late_entries: list[JournalEntry]
) -> list[JournalEntry]:
    """Insert each late entry immediately before the first snapshot that should follow it."""

    def follows(other: JournalEntry, entry: JournalEntry) -> bool:
        if entry.source == STAGED:
            return other.as_of is not None and other.as_of >= entry.as_of
        sort_key = (other.run_seq, other.source == PAGES)
        return other.source in (LISTINGS, PAGES) and sort_key > (
            entry.run_seq,
            entry.source == PAGES,
        )

    entries = list(merged_entries)
    for entry in late_entries:
        later_indexes = (i for i, other in enumerate(entries) if follows(other, entry))
        entries.insert(next(later_indexes, len(entries)), entry)
    return entries


def _prepare_revision(
    store: StateStore,
    latest: Version | None,
    old_entries: list[JournalEntry],
    new_entries: list[JournalEntry],
    records: dict[str, DataFrame],
    scratch: Scratch,
) -> partial[Version]:
    """Check that ``new_entries`` can be replayed and return a callable that writes the draft.

    ``new_entries`` is the journal ``old_entries`` with entries either added or removed.
    """
    journal = Journal(store)
    buckets = store.buckets_after(latest)
    prefix_len = next(
        i
        for i, pair in enumerate(zip([*old_entries, None], [*new_entries, None]))
        if len(set(pair)) > 1
    )
    num_applied, base_store, base_version = journal.latest_stored(
        old_entries[:prefix_len]
    )
    base_state, to_replay = (
        base_store.state_in_buckets(base_version, buckets),
        new_entries[num_applied:],
    )
    staged = journal.plan_rows(to_replay)
    calendar = _build_run_calendar(to_replay)

    # Replay only the affected ids, unless there is a ledger (its counts need all ids) or the replay
    # starts from the latest version (filtering would save no work).
    affected_ids = None
    if num_applied < len(old_entries) and "ledger" not in records:
        all_entries = max(old_entries, new_entries, key=len)[num_applied:]
        changed = set(old_entries) ^ set(new_entries)
        changed_steps = [
            step for step, entry in enumerate(all_entries, 1) if entry in changed
        ]
        df = staged if all_entries == to_replay else journal.plan_rows(all_entries)
        ids = replay.affected_ids(
            base_store.state_at(base_version),
            df,
            _build_run_calendar(all_entries),
            changed_steps,
        )
        affected_ids = scratch.table(ids).repartition(buckets, "id")
        base_state = State(
            *(table.join(affected_ids, "id", "left_semi") for table in base_state)
        )
        staged = filter_by_keys(staged, affected_ids)

    staged = scratch.table(staged)
    sightings = scratch.table(replay.sightings_by_id(staged, calendar))
    tables = replay.apply_runs(
        base_state, staged, sightings, calendar, buckets
    )._asdict()
    if affected_ids is not None:
        for name, df in store.state_in_buckets(latest, buckets)._asdict().items():
            tables[name] = df.join(affected_ids, "id", "left_anti").unionByName(
                tables[name]
            )
    if "ledger" in records:
        runs = journal.table(to_replay, 1).select("step", "run_seq").dropna()
        new_ledger = replay.load_ledger(base_state, staged, sightings, calendar)
        new_ledger = (
            new_ledger.withColumnRenamed("run_seq", "step")
            .join(runs, "step")
            .select(*LEDGER_SCHEMA.names)
        )
        base_ledger = records["ledger"].join(
            journal.table(old_entries[num_applied:]), "run_seq", "left_anti"
        )
        tables["ledger"] = base_ledger.unionByName(new_ledger)
    entries = [
        *new_entries[:prefix_len],
        *(entry._replace(version=None) for entry in new_entries[prefix_len:]),
    ]
    return partial(journal.draft, records | tables, entries, latest, buckets)


def _build_run_calendar(entries: list[JournalEntry]) -> RunCalendar:
    return RunCalendar(
        [Run(step, entry.as_of) for step, entry in enumerate(entries, 1)]
    )
