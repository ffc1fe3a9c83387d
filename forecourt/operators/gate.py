"""Validate snapshots before merging, since any missing row would be recorded as a false sale."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    percentile,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.dates import local_date
from forecourt.functions.payments import is_routine
from forecourt.operators.cleaning import malformed_plans, parse_plans
from forecourt.operators.folding import (
    count_per_run,
    fold_runs,
    overlapping_run_bits,
    unfold_runs,
)
from forecourt.operators.sieve import sifted
from forecourt.operators.skew import join_back
from forecourt.schemas import OFFER_PRICES, VEHICLE_ATTRIBUTES
from forecourt.settings import TIME_ZONE
from forecourt.sources.scratch import Scratch

ACCEPTED = "accepted"
UNLOGGED = "unlogged"
INCOMPLETE = "incomplete"
BAD_CARD = "bad_card"
MISPAIRED = "mispaired"
WITHOUT_ID = "card_without_id"
SUPERSEDED = "superseded"
RETRACTED = "retracted"
SHORT = "short"
EMPTY = "empty"
BAD_PLAN = "bad_plan"
CONFLICT = "conflict"


def _conflict_candidate(
    target: str, label: Column, payload_columns: list[str]
) -> Column:
    values = array(*(col(name).cast("string") for name in payload_columns))
    return struct(
        lit(target).alias("target"), label.alias("pc_type"), values.alias("payload")
    )


def find_key_conflicts(plans: DataFrame, target: str | None = None) -> DataFrame:
    """Return the keys that would make an upsert ambiguous, per run if ``run_seq`` is present.

    For ``target`` ``vehicles``, a conflict is an id with multiple attribute sets. For ``offers``, it
    is an id and plan with multiple prices or costs. By default both are checked in a single pass.
    """
    run_key = ["run_seq"] if "run_seq" in plans.columns else []
    candidates_by_target = {
        "vehicles": _conflict_candidate("vehicles", lit(""), VEHICLE_ATTRIBUTES),
        "offers": _conflict_candidate("offers", col("pc_type"), OFFER_PRICES),
    }
    candidates = (
        [candidates_by_target[target]] if target else candidates_by_target.values()
    )
    return (
        plans.select(*run_key, "id", inline(array(*candidates)))
        .groupBy(*run_key, "target", "id", "pc_type")
        .agg(count_distinct("payload").alias("variants"))
        .filter(col("variants") > 1)
    )


def validate_staged(
    staged_df: DataFrame, conflicts: DataFrame | None
) -> tuple[bool, dict[str, DataFrame]]:
    """Return whether a staged snapshot can be merged, and its ``verdict`` and ``conflicts`` tables."""
    report, verdict = {}, ACCEPTED
    if staged_df.isEmpty():
        verdict = EMPTY
    elif conflicts is not None and not conflicts.isEmpty():
        report["conflicts"], verdict = conflicts, CONFLICT
    report["verdict"] = staged_df.sparkSession.sql(
        "SELECT :verdict AS verdict", {"verdict": verdict}
    )
    return verdict == ACCEPTED, report


def find_history_conflicts(folded: DataFrame, scratch: Scratch) -> DataFrame:
    """Apply ``find_key_conflicts`` to every run in a folded history of clean listings.

    An id can only conflict if it has multiple distinct rows in a run or nonstandard plan text. These
    candidates are found first, and only their rows in the affected runs are unfolded and compared.
    They are materialized in ``scratch`` so Spark has size statistics before planning the join. If
    there are too many to broadcast, a prefilter keeps most other rows out of the shuffle.
    """
    run_bits = col("run_bits")
    candidate_bits = col("in_doubt")
    nonstandard_bits = bit_or(when(is_routine(col("pc_type")), 0).otherwise(run_bits))
    candidates = scratch.table(
        folded.groupBy("id", "run_block")
        .agg(overlapping_run_bits().bitwiseOR(nonstandard_bits).alias("in_doubt"))
        .filter(candidate_bits != 0)
    )
    join_keys = ["id", "run_block"]
    candidate_rows = (
        join_back(
            sifted(folded, candidates.select(*join_keys)),
            candidates,
            join_keys,
            "inner",
        )
        .withColumn("run_bits", run_bits.bitwiseAND(candidate_bits))
        .filter(run_bits != 0)
    )
    return find_key_conflicts(unfold_runs(parse_plans(candidate_rows)))


def reject_incomplete_runs(manifests: DataFrame) -> DataFrame:
    """Prepare manifests for ``validate_runs``, setting ``refusal`` on runs not marked complete."""
    rejection_reason = when(~col("complete").eqNullSafe(True), INCOMPLETE)
    return manifests.select("run_seq", "run_ts", rejection_reason.alias("refusal"))


def reject_runs(runs: DataFrame, rejected_runs: DataFrame, reason: str) -> DataFrame:
    """Set ``refusal`` to ``reason`` for the runs in ``rejected_runs``, unless it is already set."""
    reasons_df = rejected_runs.select("run_seq", lit(reason).alias("reason")).distinct()
    joined_df = runs.join(reasons_df, "run_seq", "left")
    return joined_df.withColumn("refusal", coalesce("refusal", "reason")).drop("reason")


def reject_broken_crawls(audit: DataFrame, manifests: DataFrame) -> DataFrame:
    """Prepare audited crawls for ``validate_runs``, rejecting incomplete runs or invalid cards."""
    rejection_reason = when(~col("complete"), INCOMPLETE).when(
        col("rejected") > 0, BAD_CARD
    )
    run_timestamps = manifests.select("run_seq", "run_ts")
    return audit.withColumn("refusal", rejection_reason).join(
        run_timestamps, "run_seq", "left"
    )


class RunFindings(NamedTuple):
    """Data quality results computed from each run's rows. Every table has a ``run_seq`` column."""

    sizes: DataFrame
    bad_plans: DataFrame
    conflicts: DataFrame


def inspect_runs(folded: DataFrame, scratch: Scratch) -> RunFindings:
    """Compute row counts, malformed plans and conflicts for a folded history of clean listings."""
    return RunFindings(
        sizes=count_per_run(folded, clean_rows=lit(True)),
        bad_plans=unfold_runs(malformed_plans(folded)),
        conflicts=find_history_conflicts(folded, scratch),
    )


def validate_runs(
    runs: DataFrame, findings: RunFindings, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Return each run's ``as_of`` date, row counts and ``verdict``.

    ``runs`` must have ``run_seq``, ``run_ts`` and a nullable ``refusal`` from earlier checks. Its
    columns are preserved.
    """
    failures = (
        findings.bad_plans.select("run_seq", lit(True).alias("malformed"))
        .union(findings.conflicts.select("run_seq", lit(False)))
        .groupBy("run_seq")
        .agg(when(bool_or("malformed"), BAD_PLAN).otherwise(CONFLICT).alias("fault"))
    )
    verdict = coalesce(
        when(col("run_ts").isNull(), UNLOGGED),
        "refusal",
        when(col("clean_rows") == 0, EMPTY),
        "fault",
        lit(ACCEPTED),
    )
    return (
        runs.join(findings.sizes.join(failures, "run_seq", "left"), "run_seq", "full")
        .fillna({"clean_rows": 0})
        .withColumns(
            {"as_of": local_date(col("run_ts"), time_zone), "verdict": verdict}
        )
        .drop("fault")
    )


def volume_anomalies(
    listings: DataFrame, manifests: DataFrame, lookback: int = 8, min_percent: int = 80
) -> DataFrame:
    """Flag complete runs whose car count is below ``min_percent`` of the trailing median.

    The median covers the previous ``lookback`` complete runs.
    """
    car_counts = count_per_run(
        fold_runs(listings.dropna().select("id", "run_seq")), cars=lit(True)
    )
    # An unpartitioned window is safe here: it has one row per run, regardless of inventory size.
    lookback_window = Window.orderBy("run_seq").rowsBetween(-lookback, -1)
    is_below_threshold = col("cars") * 100 < col("baseline") * min_percent
    return (
        manifests.filter("complete")
        .join(car_counts, "run_seq", "left")
        .select("run_seq", zeroifnull("cars").alias("cars"))
        .withColumn("baseline", percentile("cars", 0.5).over(lookback_window))
        .withColumn("suspect", is_below_threshold.eqNullSafe(True))
    )
