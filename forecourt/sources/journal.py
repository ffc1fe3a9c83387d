"""Ordered journal of the snapshots merged into the state, with their sources and plan rows.

Each state version stores its journal in the ``merged_runs`` table. The plan rows are written once,
compacted by ``fold_runs``, to the ``history`` directory next to the versions. A correction can then
replay them without reparsing pages or reading a staging table that has since been overwritten.
"""

import uuid
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from forecourt.operators.folding import fold_runs, unfold_runs
from forecourt.operators.run_calendar import Run, fetch_runs
from forecourt.schemas import HISTORY_SCHEMA, MERGED_RUNS_SCHEMA, PLAN_COLUMNS
from forecourt.sources import files
from forecourt.sources.state import StateStore
from forecourt.sources.tables import empty_table, create_small_df
from forecourt.sources.versioned import Version

JOURNAL_TABLE = "merged_runs"
# A journal starts from the initial tables, or from a version that was published without a journal.
OPENING = "opening"
UNRECORDED = "unrecorded"
STAGED = "staged_plans"
LISTINGS = "listings"
PAGES = "result_pages"


class JournalEntry(NamedTuple):
    """One merged snapshot. Staged snapshots have no ``run_seq``.

    ``rows_at`` is the directory containing its rows, and ``kept_rows`` is that directory's total
    row count. ``version`` is the state version right after the merge, if one was published.
    """

    source: str
    run_seq: int | None = None
    as_of: date | None = None
    rows_at: str | None = None
    kept_rows: int | None = None
    version: int | None = None


class Journal:
    """Reads and writes the journals of a state store."""

    def __init__(self, store: StateStore):
        self._store, self._spark = store, store.spark

    def entries(self, version: Version | None) -> list[JournalEntry]:
        """Return the base entry of ``version``, followed by its snapshots in merge order."""
        if version is None:
            path = self._store.opening_dir
            return [
                JournalEntry(
                    OPENING, rows_at=path and files.qualify_path(self._spark, path)
                )
            ]
        if JOURNAL_TABLE not in version.schemas:
            return [JournalEntry(UNRECORDED, version.progress, version=version.number)]
        return [
            JournalEntry(*values)
            for _, *values in sorted(
                fetch_runs(self._store.read(JOURNAL_TABLE, version))
            )
        ]

    def keep(
        self, source: str, plans_df: DataFrame, runs: Sequence[Run]
    ) -> list[JournalEntry]:
        """Write the compacted plan rows of ``runs`` and return their journal entries."""
        history_dir = f"history/{uuid.uuid4().hex}"
        df = plans_df.withColumn("rows_at", lit(history_dir)).select(
            *HISTORY_SCHEMA.names
        )
        df.write.parquet(f"{self._store.path}/{history_dir}", compression="zstd")
        row_count = self._read([history_dir]).count()
        return [JournalEntry(source, *run, history_dir, row_count) for run in runs]

    def keep_staged(self, staged_df: DataFrame, as_of: date) -> JournalEntry:
        """Write the plan rows of a staged snapshot, which has no run, and return its entry."""
        compacted_df = fold_runs(staged_df.withColumn("run_seq", lit(0).cast("bigint")))
        return self.keep(STAGED, compacted_df, [Run(None, as_of)])[0]

    def draft(
        self,
        tables: dict[str, DataFrame],
        entries: list[JournalEntry],
        after: Version | None,
        buckets: int,
    ) -> Version:
        """Write ``tables`` and their journal ``entries`` as a draft version following ``after``."""
        entries = [
            *entries[:-1],
            entries[-1]._replace(version=after.number + 1 if after else 1),
        ]
        last_run = max(
            (e.run_seq for e in entries if e.run_seq is not None), default=None
        )
        return self._store.draft(
            tables | {JOURNAL_TABLE: self.table(entries)}, after, last_run, buckets
        )

    def table(self, entries: Sequence[JournalEntry], first_step: int = 0) -> DataFrame:
        """Convert ``entries`` to a DataFrame with a sequential ``step`` column."""
        rows = [(step, *entry) for step, entry in enumerate(entries, first_step)]
        return create_small_df(self._spark, rows, MERGED_RUNS_SCHEMA).coalesce(1)

    def plan_rows(self, entries: Sequence[JournalEntry]) -> DataFrame:
        """Read the plan rows of ``entries``, using each entry's 1-based position as ``run_seq``.

        Raises ``FileNotFoundError`` if any rows are missing, as each would count as a false sale.
        """
        row_counts = {entry.rows_at: entry.kept_rows for entry in entries}
        compacted_df = self._read(list(row_counts))
        if compacted_df.count() != sum(row_counts.values()):
            raise FileNotFoundError(
                f"Rows of merged runs are gone from {self._store.path}/history"
            )
        steps_df = broadcast(self.table(entries, 1).fillna({"run_seq": 0}))
        plans_df = unfold_runs(compacted_df).join(steps_df, ["rows_at", "run_seq"])
        return plans_df.select(*PLAN_COLUMNS, col("step").alias("run_seq"))

    def latest_stored(
        self, entries: Sequence[JournalEntry]
    ) -> tuple[int, StateStore, Version | None]:
        """Find the latest stored state, returning (number of entries covered, store, version)."""
        for count, entry in reversed(list(enumerate(entries, 1))):
            if entry.version and self._store.holds(
                version := self._store.numbered(entry.version)
            ):
                return count, self._store, version
        initial_store = StateStore(self._spark, self._store.path, entries[0].rows_at)
        if entries[0].source != OPENING or not initial_store.holds(None):
            raise FileNotFoundError(
                f"No state to replay from is left for {self._store.path}"
            )
        return 1, initial_store, None

    def _read(self, history_dirs: list[str]) -> DataFrame:
        paths = [f"{self._store.path}/{history_dir}" for history_dir in history_dirs]
        paths = [path for path in paths if files.exists(self._spark, path)]
        if not paths:
            return empty_table(self._spark, HISTORY_SCHEMA)
        return self._spark.read.schema(HISTORY_SCHEMA).parquet(*paths)
