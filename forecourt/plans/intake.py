"""Clean, validate, archive and report on crawl runs before they are merged into the state."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.operators import cleaning, extraction, gate, repair, replay
from forecourt.operators.folding import fold_runs, gather_runs, filter_runs, unfold_runs
from forecourt.operators.run_calendar import Run, RunCalendar, fetch_runs
from forecourt.schemas import TABLE_SCHEMAS
from forecourt.session import run_concurrently
from forecourt.settings import TIME_ZONE
from forecourt.sources.archive import find_superseded_runs, write_archive
from forecourt.sources.changes import ChangeLog, list_batch_ids
from forecourt.sources.journal import PAGES
from forecourt.sources.scratch import Scratch
from forecourt.sources.tables import list_run_partitions, write_by_run


class ValidatedRuns(NamedTuple):
    """Validation results for one ``source``: folded clean listings, verdicts and accepted runs."""

    source: str
    clean: DataFrame
    findings: gate.RunFindings
    report: DataFrame
    accepted: RunCalendar

    def folded_plans(self) -> DataFrame:
        """Return the payment plan rows of the accepted runs in folded form."""
        run_seqs = [run.run_seq for run in self.accepted.runs]
        return cleaning.parse_plans(filter_runs(self.clean, run_seqs))

    def stage(self, scratch: Scratch) -> DataFrame:
        """Stage the accepted runs' plan rows in a temporary directory, partitioned by run."""
        plans = replay.plans_to_stage(gather_runs(self.clean), self.accepted)
        sorted_plans = plans.sortWithinPartitions("run_seq", "id")
        return write_by_run(sorted_plans, scratch.new_path(), gathered=True)


@dataclass(frozen=True)
class Intake:
    """Validates crawl runs and persists the results.

    Writes ``runs`` (each run's verdict and quality counts), ``bad_plans`` and ``conflicts`` under
    ``report_dir``. Runs are archived only if ``archive_dir`` is set. Every step is idempotent.
    """

    spark: SparkSession
    report_dir: str
    archive_dir: str | None = None
    time_zone: str = TIME_ZONE

    @property
    def run_reports(self) -> ChangeLog:
        """The latest validation report for each processed run, keyed by ``source`` and run."""
        return ChangeLog(self.spark, f"{self.report_dir}/runs", ["source", "run_seq"])

    def read_pages(
        self,
        pages: DataFrame,
        manifests: DataFrame,
        site: extraction.SiteConfig,
        scratch: Scratch,
        refuse_mispaired: bool = False,
    ) -> tuple[DataFrame, DataFrame]:
        """Parse captured pages into listings and runs, writing unparseable cards to ``bad_cards``.

        With ``refuse_mispaired``, also reject runs in which a card was assigned another vehicle's
        id, and write those cards to ``mispaired_cards``.
        """
        parsed = extraction.parse_pages(pages, site)
        parsed = scratch.table(
            parsed if refuse_mispaired else parsed.drop("cards", "photos")
        )
        write_by_run(
            extraction.rejected_cards(parsed), f"{self.report_dir}/bad_cards", parsed
        )
        runs = gate.reject_broken_crawls(extraction.audit_runs(parsed), manifests)
        if refuse_mispaired:
            mispaired = extraction.mispaired_cards(parsed)
            mispaired = write_by_run(
                mispaired, f"{self.report_dir}/mispaired_cards", parsed
            )
            runs = gate.reject_runs(runs, mispaired, gate.MISPAIRED)
        return (
            extraction.extract_listings(parsed, site).select(
                *TABLE_SCHEMAS["listings"].names
            ),
            runs,
        )

    def read_mended_pages(
        self,
        pages: DataFrame,
        manifests: DataFrame,
        site: extraction.SiteConfig,
        scratch: Scratch,
        is_new: Column,
    ) -> tuple[DataFrame, DataFrame]:
        """Parse the runs matching ``is_new`` like ``read_pages``, repairing misaligned ids.

        Repaired cards are written to ``repairs``. Missing ids are looked up in ``sightings``, which
        stores each run's vehicles as identified by their own photos, so an old run is parsed only
        if it is not in that table yet.
        """
        report_dir = self.report_dir
        is_known = col("run_seq").isin(
            list_run_partitions(self.spark, f"{report_dir}/sightings")
        )
        parsed = extraction.parse_pages(pages.filter(is_new | ~is_known), site)
        parsed = scratch.table(parsed.drop("pairs"))
        cards = scratch.table(repair.cards_with_own_ids(parsed))
        sightings = write_by_run(
            repair.own_id_ranges(cards), f"{report_dir}/sightings", parsed
        )

        parsed = parsed.filter(is_new)
        repaired = scratch.table(repair.repair_ids(cards.filter(is_new), sightings))
        outcomes = scratch.table(repair.audit_repairs(repaired, parsed))
        listings, bad_cards = repair.split_valid_and_rejected(repaired, outcomes, site)
        run_concurrently(
            self.spark,
            partial(write_by_run, bad_cards, f"{report_dir}/bad_cards", outcomes),
            partial(
                write_by_run,
                repair.list_repairs(repaired),
                f"{report_dir}/repairs",
                outcomes,
            ),
        )
        audit = repair.audit_repaired_runs(parsed, outcomes, bad_cards)
        runs = gate.reject_broken_crawls(audit, manifests)
        runs = gate.reject_runs(
            runs, outcomes.filter(col("without_id") > 0), gate.WITHOUT_ID
        )
        return listings.select(*TABLE_SCHEMAS["listings"].names), runs

    def still_refused(
        self, pages: DataFrame, manifests: DataFrame, settings: str, is_new: Column
    ) -> list[int]:
        """Return the new runs already rejected with identical pages, manifests and ``settings``."""
        if not list_batch_ids(self.spark, self._refusals_dir):
            return []
        rejected = (
            ChangeLog(self.spark, self._refusals_dir, ["run_seq"]).read().filter(is_new)
        )
        stored_digests = {run.run_seq: run.digest for run in fetch_runs(rejected)}
        rejected_pages = pages.filter(col("run_seq").isin(list(stored_digests)))
        current_runs = fetch_runs(
            extraction.run_digests(rejected_pages, manifests, settings)
        )
        return [
            run.run_seq
            for run in current_runs
            if run.digest == stored_digests[run.run_seq]
        ]

    def note_refusals(
        self, pages: DataFrame, manifests: DataFrame, settings: str
    ) -> None:
        """Store digests of the rejected runs in the validated ``pages`` for ``still_refused``.

        Retracted runs are excluded because a retraction depends on the state, not on the pages.
        """
        if pages.isEmpty():
            return
        is_invalid = ~col("verdict").isin(gate.ACCEPTED, gate.RETRACTED)
        rejected = self.run_reports.read().filter((col("source") == PAGES) & is_invalid)
        digests = extraction.run_digests(pages, manifests, settings)
        rejection_log = ChangeLog(self.spark, self._refusals_dir, ["run_seq"])
        rejection_log.append(digests.join(rejected, "run_seq", "left_semi"))

    @property
    def _refusals_dir(self) -> str:
        return f"{self.report_dir}/refused_pages"

    def judge(
        self, source: str, listings: DataFrame, runs: DataFrame, scratch: Scratch
    ) -> ValidatedRuns | None:
        """Clean the listings and validate each run. Return ``None`` if there are no runs.

        ``runs`` has one row per manifest with ``run_seq``, ``run_ts`` and any known ``refusal``.
        """
        # Sorting by id improves compression in files and shuffles.
        deduplicated = scratch.table(fold_runs(listings).sortWithinPartitions("id"))
        clean = cleaning.drop_nulls(deduplicated)
        _, bad_plans, conflicts = gate.inspect_runs(clean, scratch)
        row_counts = cleaning.quality_report(listings, deduplicated)
        row_counts = row_counts.withColumnRenamed("rows_out", "clean_rows")
        findings = gate.RunFindings(*scratch.tables(row_counts, bad_plans, conflicts))
        report = scratch.table(gate.validate_runs(runs, findings, self.time_zone))
        verdicts = fetch_runs(report.select("run_seq", "as_of", "verdict"))
        accepted = [
            Run(r.run_seq, r.as_of) for r in verdicts if r.verdict == gate.ACCEPTED
        ]
        return (
            ValidatedRuns(source, clean, findings, report, RunCalendar(accepted))
            if verdicts
            else None
        )

    def record(
        self, validated: ValidatedRuns, archived: DataFrame | None = None
    ) -> None:
        """Archive the runs, persist their verdicts and quarantine the rows that caused rejections.

        A late-arriving run is not archived if the ``archived`` manifests contain a run with a
        higher ``run_seq`` in the same hour.
        """
        report, (_, bad_plans, conflicts) = validated.report, validated.findings
        verdicts = report.drop("refusal").withColumn("source", lit(validated.source))
        run_concurrently(
            self.spark,
            partial(self._archive, validated, archived),
            partial(self.run_reports.append, verdicts),
            partial(write_by_run, bad_plans, f"{self.report_dir}/bad_plans", report),
            partial(write_by_run, conflicts, f"{self.report_dir}/conflicts", report),
        )

    def _archive(self, validated: ValidatedRuns, archived: DataFrame | None) -> None:
        """Archive complete snapshots, including those rejected for bad plans or key conflicts."""
        if not self.archive_dir:
            return
        is_complete = col("verdict").isin(gate.ACCEPTED, gate.BAD_PLAN, gate.CONFLICT)
        runs = validated.report.filter(is_complete).select("run_seq", "run_ts")
        if archived is not None:
            candidates = runs.union(archived.select("run_seq", "run_ts"))
            runs = runs.join(find_superseded_runs(candidates), "run_seq", "left_anti")
        rows = unfold_runs(gather_runs(validated.clean))
        write_archive(
            rows, runs, self.archive_dir, self.time_zone, gathered=True, compressed=True
        )
