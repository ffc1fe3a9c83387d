"""Join and running-total helpers that stay parallel under data skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, zeroifnull


def join_back(
    rows: DataFrame, summary: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join a one-row-per-group ``summary`` to ``rows`` using null-safe equality on ``keys``.

    This replaces a window over the group, which would send a hot key to a single task. Spark
    broadcasts the summary if it is small, and otherwise splits the skewed partitions of ``rows``.
    Splitting requires both sides to come directly from a shuffle. Null-safe keys ensure this,
    because they do not match the output partitioning of the summary's aggregation.
    """
    key_aliases = {key: f"summary_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(summary.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_total_before(
    rows: DataFrame, keys: list[str], order_col: str, amount: Column, block_width: int
) -> DataFrame:
    """Add ``total_before``: the sum of ``amount`` over the group's rows with a lower ``order_col``.

    ``order_col`` must be unique within a group. Each group is split into blocks by ``order_col``
    range. Rows are summed within their block, so only block totals need a group-wide window.
    """
    blocked = rows.withColumn("block", floor(col(order_col) / block_width))
    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocked.groupBy(*keys, "block")
        .agg(F.sum(amount).alias("amount"))
        .select(
            *keys,
            "block",
            zeroifnull(F.sum("amount").over(prior_blocks)).alias("offset"),
        )
    )
    within_block = Window.partitionBy(*keys, "block").orderBy(order_col)
    running_total = F.sum(amount).over(
        within_block.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocked.withColumn("total_before", zeroifnull(running_total))
        .join(offsets, [*keys, "block"])
        .withColumn("total_before", col("total_before") + col("offset"))
        .drop("block", "offset")
    )
