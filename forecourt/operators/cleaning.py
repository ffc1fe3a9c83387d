"""Cleaning raw snapshots and reshaping them to one row per payment plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnull, posexplode

from forecourt.functions.payments import (
    is_routine,
    plan_cost,
    plan_fault,
    plan_label,
    split_plans,
)
from forecourt.operators.folding import count_per_run, fold_runs, unfold_runs
from forecourt.schemas import LISTING_COLUMNS


def has_null() -> Column:
    """Return a predicate that is true when any listing column is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in LISTING_COLUMNS))


def drop_duplicates(listings: DataFrame) -> DataFrame:
    """Deduplicate rows within each run, comparing all columns rather than just ``id``."""
    if "run_seq" not in listings.columns:
        return listings.distinct()
    return unfold_runs(fold_runs(listings)).select(*listings.columns)


def drop_nulls(listings: DataFrame) -> DataFrame:
    """Remove rows with a null in any column. Empty strings are not treated as null."""
    return listings.dropna()


def clean(listings: DataFrame) -> DataFrame:
    """Drop rows with nulls and deduplicate the rest."""
    return drop_duplicates(drop_nulls(listings))


def null_profile(folded: DataFrame) -> DataFrame:
    """Count nulls per column, and rows with and without nulls, for each run of a folded history."""
    null_flags = {f"null_{name}": isnull(name) for name in LISTING_COLUMNS}
    return count_per_run(
        folded, **null_flags, rows_with_nulls=has_null(), rows_out=~has_null()
    )


def quality_report(listings: DataFrame, folded: DataFrame | None = None) -> DataFrame:
    """Count the rows that cleaning removes per run: duplicates first, then rows with nulls.

    Pass ``folded`` if the result of ``fold_runs`` is already available, to avoid a shuffle.
    """
    profile = null_profile(fold_runs(listings) if folded is None else folded)
    input_counts = listings.groupBy("run_seq").agg(count("*").alias("rows_in"))
    duplicates = col("rows_in") - col("rows_with_nulls") - col("rows_out")
    return input_counts.join(profile, "run_seq").select(
        "run_seq", "rows_in", duplicates.alias("duplicates"), *profile.columns[1:]
    )


def explode_plans(listings: DataFrame) -> DataFrame:
    """Explode ``pc_type`` to one row per plan, with ``plan_text`` and a 1-based ``plan_pos``."""
    plans = posexplode(split_plans(col("pc_type"))).alias("plan_pos", "plan_text")
    return listings.select("*", plans).withColumn("plan_pos", col("plan_pos") + 1)


def parse_plans(listings: DataFrame) -> DataFrame:
    """Return one row per valid plan, with its label as ``pc_type`` and its ``monthly_cost``."""
    plan = col("plan_text")
    return (
        explode_plans(listings)
        .withColumns({"pc_type": plan_label(plan), "monthly_cost": plan_cost(plan)})
        .filter(col("monthly_cost").isNotNull())
        .drop("plan_pos", "plan_text")
    )


def malformed_plans(listings: DataFrame) -> DataFrame:
    """Return one row per plan that ``parse_plans`` rejects, with the ``reason``."""
    nonstandard_df = listings.filter(~is_routine(col("pc_type")))
    plans = explode_plans(nonstandard_df).withColumn(
        "reason", plan_fault(col("plan_text"))
    )
    return plans.filter(col("reason").isNotNull())
