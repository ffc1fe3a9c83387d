"""Estimate how many cars a crawl missed, using capture-recapture.

A car seen in both adjacent runs was almost certainly on sale in between. These cars form the
reference sample (``witnesses``) for the middle run: the share of them that it missed estimates its
miss rate over the whole inventory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_union,
    col,
    exists,
    explode,
    flatten,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
)

from forecourt.operators.folding import collect_runs
from forecourt.operators.gate import SHORT
from forecourt.operators.run_calendar import RunCalendar

ORDINARY = "ordinary"
WAITING = "waiting"
CONFIRMED = "confirmed"


def estimate_crawl_misses(
    listings: DataFrame,
    calendar: RunCalendar,
    max_miss_rate: float = 0.05,
    z: float = 1.96,
) -> DataFrame:
    """Estimate the miss rate of each run in the calendar.

    Returns the counts of ``cars``, ``witnesses`` and ``missed`` witnesses, and derives from them
    the ``miss_rate``, its confidence interval and the ``estimated_stock``. A run is ``suspect`` if
    the interval's lower bound exceeds ``max_miss_rate``. The first and last runs have no witnesses,
    so their estimates are null.
    """
    seen_in = col("shown_in")
    step = col("step")
    id_count = col("count")
    next_steps = transform(seen_in, lambda n: n + 1)
    prev_steps = transform(seen_in, lambda n: n - 1)
    is_seen = array_contains(seen_in, step)
    is_witness = array_contains("between", step)
    flags = {"cars": is_seen, "witnesses": is_witness, "missed": is_witness & ~is_seen}
    # Pre-aggregate ids seen in the same set of runs before exploding to one row per run.
    counts = (
        collect_runs(calendar.number(listings), ["id"], "step")
        .groupBy("shown_in")
        .count()
        .withColumn("between", array_intersect(next_steps, prev_steps))
        .withColumn("step", explode(array_union(seen_in, "between")))
        .groupBy("step")
        .agg(
            *(
                F.sum(id_count * flag.cast("int")).alias(name)
                for name, flag in flags.items()
            )
        )
    )
    witnesses = col("witnesses")
    missed = col("missed")
    lower, upper = wilson_interval(missed, witnesses, z)
    return counts.select(
        calendar.run_at(step).alias("run_seq"),
        *flags,
        try_divide(missed, witnesses).alias("miss_rate"),
        lower.alias("miss_low"),
        upper.alias("miss_high"),
        (col("cars") * try_divide(witnesses, witnesses - missed)).alias(
            "estimated_stock"
        ),
        (lower > max_miss_rate).eqNullSafe(True).alias("suspect"),
    )


def verify_run_absences(
    listings: DataFrame,
    calendar: RunCalendar,
    max_miss_rate: float = 0.05,
    window_runs: int = 2,
    z: float = 1.96,
) -> DataFrame:
    """Return a ``finding`` per calendar run on whether its absent cars were really delisted.

    Cars seen in any of the previous ``window_runs`` runs are ``expected``. A run is ``ordinary``
    unless the share of them that ``vanished`` is significantly above ``max_miss_rate``. In that
    case it is ``waiting`` until ``window_runs`` later runs are available. Expected cars seen in any
    of those later runs are its ``witnesses``. The run is then ``short`` if the share of witnesses
    it ``missed`` is also significantly above the threshold; otherwise its sales are ``confirmed``.
    This detects outages of up to ``window_runs`` runs, and every finding but ``waiting`` is final.
    """
    if window_runs < 1:
        raise ValueError("A run needs at least one neighbour on either side")
    seen_in = col("shown_in")
    step = col("step")
    id_count = col("count")
    seen_before = exists(seen_in, lambda n: n.between(step - window_runs, step - 1))
    seen_after = exists(seen_in, lambda n: n.between(step + 1, step + window_runs))
    is_absent = seen_before & ~array_contains(seen_in, step)
    flags = dict(
        expected=seen_before,
        vanished=is_absent,
        witnesses=seen_before & seen_after,
        missed=is_absent & seen_after,
    )
    steps_in_window = flatten(
        transform(seen_in, lambda n: sequence(n, n + window_runs))
    )
    counts = (
        collect_runs(calendar.number(listings), ["id"], "step")
        .groupBy("shown_in")
        .count()
        .withColumn("step", explode(array_distinct(steps_in_window)))
        .filter(step <= len(calendar))
        .groupBy("step")
        .agg(
            *(
                F.sum(id_count * flag.cast("int")).alias(name)
                for name, flag in flags.items()
            )
        )
    )

    def exceeds_max_miss_rate(count_col: str, total_col: str) -> Column:
        lower, _ = wilson_interval(col(count_col), col(total_col), z)
        return (lower > max_miss_rate).eqNullSafe(True)

    finding = (
        when(~exceeds_max_miss_rate("vanished", "expected"), ORDINARY)
        .when(step + window_runs > len(calendar), WAITING)
        .when(exceeds_max_miss_rate("missed", "witnesses"), SHORT)
        .otherwise(CONFIRMED)
    )
    return counts.select(
        calendar.run_at(step).alias("run_seq"), *flags, finding.alias("finding")
    )


def wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the Wilson score interval of a proportion: null without trials, exact at 0 and 1."""
    proportion = try_divide(successes, trials)
    denominator = trials + z * z
    centre = (successes + z * z / 2) / denominator
    margin = z * sqrt(successes * (1 - proportion) + z * z / 4) / denominator
    lower = when(proportion == 0, 0.0).otherwise(centre - margin)
    return lower, when(proportion == 1, 1.0).otherwise(centre + margin)
