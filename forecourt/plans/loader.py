"""Load logic shared by the scheduled, streaming and backfill jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.operators import cleaning, extraction, gate, misses, replay
from forecourt.operators.folding import fold_runs, unfold_runs
from forecourt.operators.run_calendar import RunCalendar, fetch_runs
from forecourt.plans.intake import Intake, ValidatedRuns
from forecourt.schemas import LEDGER_SCHEMA, State
from forecourt.session import run_concurrently
from forecourt.settings import TIME_ZONE
from forecourt.sources.archive import read_archived_runs, find_superseded_runs
from forecourt.sources.changes import ChangeLog
from forecourt.sources.journal import LISTINGS, PAGES, Journal
from forecourt.sources.scratch import Scratch, new_scratch_path
from forecourt.sources.state import StateStore
from forecourt.sources.tables import empty_table, read_table
from forecourt.sources.versioned import Version


def read_snapshots(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the raw or archived listings and their runs, marking incomplete runs as rejected.

    An archive holds one run per hour, so other runs in that hour are rejected as superseded.
    """
    manifests = read_table(spark, data_dir, "crawl_runs")
    runs = gate.reject_incomplete_runs(manifests)
    complete_runs = manifests.filter("complete")
    if not archive_dir:
        return read_table(spark, data_dir, "listings"), runs
    runs = gate.reject_runs(runs, find_superseded_runs(complete_runs), gate.SUPERSEDED)
    return read_archived_runs(spark, archive_dir, complete_runs), runs


def accepted_history(
    listings: DataFrame, runs: DataFrame, scratch: Scratch, dated: bool = True
) -> tuple[DataFrame, RunCalendar]:
    """Return the clean listings, folded and stored in ``scratch``, and the accepted run calendar.

    If ``dated`` is false, ``crawled_at`` is dropped. Validation does not depend on it, and the
    listings fold into far fewer rows without it.
    """
    clean = cleaning.drop_nulls(listings)
    folded = scratch.table(fold_runs(clean if dated else clean.drop("crawled_at")))
    verdicts = gate.validate_runs(runs, gate.inspect_runs(folded, scratch))
    return folded, RunCalendar.of(verdicts.filter(col("verdict") == gate.ACCEPTED))


def is_after_last_run(version: Version | None) -> Column:
    """Return a predicate matching runs after the last one included in ``version``."""
    if version is None or version.progress is None:
        return lit(True)
    return col("run_seq") > version.progress


def filter_after_last_run(df: DataFrame, version: Version | None) -> DataFrame:
    """Keep the rows from runs after the last one included in ``version``."""
    return df.filter(is_after_last_run(version))


def reject_retracted_runs(
    runs: DataFrame, aux_tables: dict[str, DataFrame]
) -> DataFrame:
    """Mark runs as rejected if they are listed in the state's ``retracted`` table."""
    if "retracted" not in aux_tables:
        return runs
    return gate.reject_runs(runs, aux_tables["retracted"], gate.RETRACTED)


class PendingMerge(NamedTuple):
    """An in-progress merge: its base version, its starting state and the runs it applies."""

    base: Version | None
    before: State
    records: dict[str, DataFrame]
    staged: DataFrame
    sightings: DataFrame
    calendar: RunCalendar
    scratch: Scratch


@dataclass(frozen=True)
class Loader:
    """Merges the runs accepted by ``intake`` into a state store.

    With ``keep_ledger``, all subsequent state versions include a ``ledger`` audit table of each
    merged run's changes. ``summarise`` may derive extra tables, published atomically with the state.

    Loads are idempotent: the new state is published last and every earlier step is safe to retry.
    A failed load can simply be rerun, and rerunning a successful load is a no-op.
    """

    store: StateStore
    report_dir: str
    archive_dir: str | None = None
    keep_ledger: bool = False
    time_zone: str = TIME_ZONE
    summarise: Callable[[PendingMerge], dict[str, DataFrame]] | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        data_dir: str,
        state_dir: str | None,
        archive_dir: str | None,
        report_dir: str | None,
        **options: bool | str,
    ) -> "Loader":
        """Create a loader with its initial state in ``data_dir``.

        Unspecified locations default to new scratch directories.
        """
        return cls(
            StateStore(spark, state_dir or new_scratch_path(spark, "state"), data_dir),
            report_dir or new_scratch_path(spark, "reports"),
            archive_dir or new_scratch_path(spark, "archive"),
            **options,
        )

    @property
    def intake(self) -> Intake:
        """The ``Intake`` that cleans, validates, archives and reports on this loader's runs."""
        return Intake(
            self.store.spark, self.report_dir, self.archive_dir, self.time_zone
        )

    @property
    def run_reports(self) -> ChangeLog:
        """The latest validation report for each processed run."""
        return self.intake.run_reports

    @property
    def witness_reports(self) -> ChangeLog:
        """The latest ``misses.verify_run_absences`` result per run seen by ``load_witnessed``."""
        return ChangeLog(self.store.spark, f"{self.report_dir}/witnesses", ["run_seq"])

    def ledger(self) -> DataFrame:
        """Return one row per merged run with its added, sold and relisted ids and table sizes."""
        return self.store.read_or_empty("ledger", LEDGER_SCHEMA)

    def load(
        self, listings: DataFrame, runs: DataFrame, source: str = LISTINGS
    ) -> None:
        """Validate the runs that are newer than the state and merge the accepted ones.

        ``runs`` has one row per manifest with ``run_seq``, ``run_ts`` and any known ``refusal``.
        """
        base = self.store.latest()
        listings = filter_after_last_run(listings, base)
        runs = filter_after_last_run(runs, base)
        self._apply(source, listings, runs, base, base, self.store.records_at(base))

    def load_witnessed(
        self, listings: DataFrame, runs: DataFrame, max_miss_rate: float, reach: int
    ) -> None:
        """Like ``load``, but reject runs that ``misses.verify_run_absences`` flags as ``short``.

        A run awaiting verification also blocks all later runs. Only the last ``reach`` merged runs
        are reread.
        """
        spark = self.store.spark
        base = self.store.latest()
        run_seq = col("run_seq")
        merged = [
            e.run_seq for e in Journal(self.store).entries(base) if e.source == LISTINGS
        ]
        recent = (
            listings.filter(run_seq >= merged[-reach])
            if len(merged) > reach
            else listings
        )
        with Scratch(spark) as scratch:
            ids = cleaning.drop_nulls(recent).select("id", "run_seq")
            sightings = unfold_runs(scratch.table(fold_runs(ids)))
            manifests = runs.withColumn("complete", col("refusal").isNull())
            calendar = RunCalendar.of_complete_runs(sightings, manifests)
            report = misses.verify_run_absences(
                sightings, calendar, max_miss_rate, reach
            )
            report = scratch.table(filter_after_last_run(report, base))
            self.witness_reports.append(report)
            pending_runs = fetch_runs(report.filter(col("finding") == misses.WAITING))
            is_ready = run_seq < pending_runs[0].run_seq if pending_runs else lit(True)
            runs = gate.reject_runs(
                runs, report.filter(col("finding") == gate.SHORT), gate.SHORT
            )
            self.load(listings.filter(is_ready), runs.filter(is_ready))

    def load_pages(
        self,
        pages: DataFrame,
        manifests: DataFrame,
        site: extraction.SiteConfig,
        refuse_mispaired: bool = False,
    ) -> None:
        """Parse captured pages with ``Intake.read_pages`` and load the result.

        A rejected run is reparsed only if its pages, its manifest or the settings change.
        """
        intake = self.intake
        is_new = is_after_last_run(self.store.latest())
        settings = repr((*site, refuse_mispaired))
        rejected_run_seqs = intake.still_refused(pages, manifests, settings, is_new)
        pages = pages.filter(is_new & ~col("run_seq").isin(rejected_run_seqs))
        with Scratch(self.store.spark) as scratch:
            extracted = intake.read_pages(
                pages, manifests, site, scratch, refuse_mispaired
            )
            self.load(*extracted, source=PAGES)
        intake.note_refusals(
            filter_after_last_run(pages, self.store.latest()), manifests, settings
        )

    def load_mended_pages(
        self, pages: DataFrame, manifests: DataFrame, site: extraction.SiteConfig
    ) -> None:
        """Parse and repair captured pages with ``Intake.read_mended_pages`` and load the result."""
        is_new = is_after_last_run(self.store.latest())
        with Scratch(self.store.spark) as scratch:
            extracted = self.intake.read_mended_pages(
                pages, manifests, site, scratch, is_new
            )
            self.load(*extracted, source=PAGES)

    def rebuild(self, listings: DataFrame, runs: DataFrame) -> None:
        """Merge the accepted runs into the initial state and publish it as the next version."""
        store, latest = self.store, self.store.latest()
        aux_tables = store.records_at(latest)
        if "ledger" in aux_tables:
            aux_tables["ledger"] = aux_tables["ledger"].limit(0)
        if not self._apply(LISTINGS, listings, runs, None, latest, aux_tables):
            journal = Journal(store)
            buckets = store.buckets_after(None)
            tables = aux_tables | store.state_in_buckets(None, buckets)._asdict()
            store.publish(journal.draft(tables, journal.entries(None), latest, buckets))

    def _apply(
        self,
        source: str,
        listings: DataFrame,
        runs: DataFrame,
        base: Version | None,
        latest: Version | None,
        aux_tables: dict[str, DataFrame],
    ) -> bool:
        """Merge into ``base`` and publish after ``latest``. Return False if no run was merged."""
        with Scratch(self.store.spark) as scratch:
            validated = self.intake.judge(
                source, listings, reject_retracted_runs(runs, aux_tables), scratch
            )
            if validated is None:
                return False
            draft, _ = run_concurrently(
                self.store.spark,
                partial(
                    self._write_draft, validated, base, latest, aux_tables, scratch
                ),
                partial(self.intake.record, validated),
            )
            return bool(draft and self.store.publish(draft))

    def _write_draft(
        self,
        validated: ValidatedRuns,
        base: Version | None,
        latest: Version | None,
        aux_tables: dict[str, DataFrame],
        scratch: Scratch,
    ) -> Version | None:
        """Stage the accepted runs' plan rows by run and write the next version's tables from them.

        Staging uses this load's own scratch directory, so it is cleaned up after the merge and
        leftovers from a failed load cannot affect a later one.
        """
        store = self.store
        journal = Journal(self.store)
        calendar = validated.accepted
        if not calendar:
            return None

        def stage_runs() -> tuple[DataFrame, DataFrame]:
            staged = validated.stage(scratch)
            return staged, scratch.table(replay.sightings_by_id(staged, calendar))

        buckets = store.buckets_after(latest)
        (staged, sightings), state, base_entries, new_entries = run_concurrently(
            store.spark,
            stage_runs,
            partial(store.state_in_buckets, base, buckets),
            partial(journal.entries, base),
            partial(
                journal.keep, validated.source, validated.folded_plans(), calendar.runs
            ),
        )
        tables = (
            aux_tables
            | replay.apply_runs(state, staged, sightings, calendar, buckets)._asdict()
        )
        if self.keep_ledger or "ledger" in aux_tables:
            new_ledger_rows = replay.load_ledger(state, staged, sightings, calendar)
            ledger = aux_tables.get("ledger", empty_table(store.spark, LEDGER_SCHEMA))
            tables["ledger"] = ledger.unionByName(new_ledger_rows)
        if self.summarise:
            sightings = sightings.repartition(buckets, "id")
            merge = PendingMerge(
                base, state, aux_tables, staged, sightings, calendar, scratch
            )
            tables |= self.summarise(merge)
        return journal.draft(tables, base_entries + new_entries, latest, buckets)
