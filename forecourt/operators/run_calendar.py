"""Consecutive numbering of accepted runs.

A car missing from a run is treated as sold, so a failed run or a gap in ``run_seq`` must never look
like an empty run. History is therefore indexed by *step*: the first accepted run is step 1, the
next is step 2, and step 0 is the prior state.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    concat,
    expr,
    get,
    lit,
    sequence,
    sort_array,
    transform,
)

from forecourt.functions.dates import local_date

# Runs are scheduled, so their number does not grow with the inventory. At four a day this limit
# covers over sixty years; exceeding it means that the input is not a table of run manifests.
MAX_RUNS = 100_000


class Run(NamedTuple):
    """A run and the business day on which it ended."""

    run_seq: int
    day: date


def fetch_runs(per_run: DataFrame) -> list[Row]:
    """Collect a one-row-per-run table in run order, raising if it exceeds ``MAX_RUNS`` rows."""
    rows = per_run.orderBy("run_seq").take(MAX_RUNS + 1)
    if len(rows) > MAX_RUNS:
        raise ValueError(f"Expected one row per run, but found more than {MAX_RUNS:,}")
    return rows


def _literal_at_step(literals: Iterable[str], sql_type: str, step: Column) -> Column:
    return get(
        expr(f"array({', '.join(literals)})").cast(f"array<{sql_type}>"), step - 1
    )


class RunCalendar:
    """An ordered sequence of runs, with lookups between runs, steps and days."""

    def __init__(self, runs: Sequence[Run]):
        self.runs = list(runs)

    def __len__(self) -> int:
        return len(self.runs)

    @classmethod
    def of(cls, manifests: DataFrame) -> "RunCalendar":
        """Build a calendar of all runs in ``manifests`` (``run_seq``, ``run_ts``)."""
        run_dates = manifests.select("run_seq", local_date(col("run_ts")))
        return cls([Run(*row) for row in fetch_runs(run_dates)])

    @classmethod
    def of_complete_runs(
        cls, listings: DataFrame, manifests: DataFrame
    ) -> "RunCalendar":
        """Build a calendar of runs that reached their last page and have rows in ``listings``."""
        non_empty_runs = listings.select("run_seq").distinct()
        return cls.of(non_empty_runs.join(manifests.filter("complete"), "run_seq"))

    def closing_runs(self) -> "RunCalendar":
        """Return a calendar of the run with the highest ``run_seq`` per day, ordered by day."""
        last_run_by_day = {run.day: run for run in sorted(self.runs)}
        return RunCalendar([last_run_by_day[day] for day in sorted(last_run_by_day)])

    def steps(self) -> Column:
        """Return an array column of all steps."""
        return F.slice(sequence(lit(1), lit(len(self))), 1, len(self))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``step``."""
        return spark.tvf.explode(self.steps()).toDF("step")

    def number(self, df: DataFrame, steps: DataFrame | None = None) -> DataFrame:
        """Filter ``df`` to the calendar's runs and add ``step``. Other runs are pruned early.

        ``steps`` may be the calendar's ``table`` with extra columns to include in the result.
        """
        run_seqs = [run.run_seq for run in self.runs]
        in_range = col("run_seq").between(
            min(run_seqs, default=1), max(run_seqs, default=0)
        )
        steps = self.table(df.sparkSession) if steps is None else steps
        lookup = broadcast(steps.withColumn("run_seq", self.run_at(col("step"))))
        return df.filter(in_range).join(lookup, "run_seq")

    def run_at(self, step: Column) -> Column:
        """Return the ``run_seq`` of a step, or null if the step is out of range."""
        return _literal_at_step(
            (f"{run.run_seq}L" for run in self.runs), "bigint", step
        )

    def day_at(self, step: Column) -> Column:
        """Return the day of a step, or null if the step is out of range."""
        return _literal_at_step(
            (f"DATE '{run.day}'" for run in self.runs), "date", step
        )

    def turning_points(self, steps: Column) -> Column:
        """Return the sorted steps at which an item present in ``steps`` appears or disappears."""
        shifted = transform(steps, lambda step: step + 1)
        transitions = concat(array_except(steps, shifted), array_except(shifted, steps))
        return sort_array(
            F.filter(transitions, lambda step: step.between(1, len(self)))
        )
