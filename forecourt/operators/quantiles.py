"""Exact per-group quantiles computed from a histogram.

Equal values are pre-aggregated before the shuffle. A group's cost therefore depends on its number
of distinct values (prices, days) rather than its row count, and no task holds a group in memory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when


def histogram(
    df: DataFrame, keys: list[str], value: Column, **extra_aggs: Column
) -> DataFrame:
    """Return the row ``count``, rows ``below`` and group ``size`` for each group and ``value``.

    Group the result by ``keys`` again to use this module's aggregate expressions.
    """
    by_group = Window.partitionBy(*keys)
    value_counts = df.groupBy(*keys, value.alias("value")).agg(
        count("*").alias("count"),
        *(column.alias(name) for name, column in extra_aggs.items())
    )
    return value_counts.withColumns(
        {
            "below": F.sum("count").over(by_group.orderBy("value")) - col("count"),
            "size": F.sum("count").over(by_group),
        }
    )


def _value_at(index: Column) -> Column:
    return F.max(when(col("below") <= index, col("value")))


def nearest_rank_percentile(percent: int) -> Column:
    """Return the lowest value with at least ``percent`` percent of the group at or below it."""
    return _value_at(ceil(col("size") * percent / 100) - 1)


def interpolated_quantile(fraction: float) -> Column:
    """Return the ``fraction`` quantile, interpolating linearly between adjacent ranks."""
    index = (col("size") - 1) * fraction
    lower = _value_at(floor(index))
    upper = _value_at(ceil(index))
    return lower + (upper.cast("double") - lower) * F.max(index - floor(index))
