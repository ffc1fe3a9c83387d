"""Bitmap-encode a snapshot history so that rows repeated across runs are processed once.

Consecutive full snapshots are mostly identical. A *folded* table has one row per distinct record
and block of 64 runs, with a bit set in ``run_bits`` for each run containing the record. Folding is
a single hash aggregation that also deduplicates rows within a run. It is otherwise lossless:
unfolding returns exactly the distinct input rows.
"""

import ctypes
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    getbit,
    least,
    lit,
    log2,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    transform,
    try_subtract,
    when,
    xxhash64,
)

_BLOCK_SHIFT = 6
_BLOCK_RUNS = 1 << _BLOCK_SHIFT
# Unfolded rows per write task: few enough to sort by run in memory, enough to justify a task.
_MOST_ROWS, _FEWEST_ROWS = 400_000, 50_000
# Bucket rows by first run, 16 runs per bucket, so each task writes to few partition directories.
_NEARBY_SHIFT = 4


def bit_at(offset: Column) -> Column:
    """Return a bigint with only the bit at ``offset`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), offset)


def _run_block(run_col: str) -> Column:
    return shiftright(run_col, _BLOCK_SHIFT)


def _run_offset(run_col: str) -> Column:
    return col(run_col).bitwiseAND(_BLOCK_RUNS - 1).cast("int")


def _fold(
    rows: DataFrame, keys: list[str], run_col: str, *extra_aggs: Column
) -> DataFrame:
    block = _run_block(run_col).alias("run_block")
    bit = bit_at(_run_offset(run_col))
    return rows.groupBy(*keys, block).agg(bit_or(bit).alias("run_bits"), *extra_aggs)


def _lowest_set_bit_offset(bits: Column) -> Column:
    """Return the offset of the lowest set bit, or null if it is the sign bit."""
    return bit_count(bits.bitwiseXOR(try_subtract(bits, lit(1)))) - 1


def bit_offset_range(bits: Column) -> Column:
    """Return offsets from the lowest to the highest set bit, plus at most one more; null for zero."""
    # log2 may round up beyond 53 bits. It is null when the sign bit is set, which gives offset 63.
    lowest = _lowest_set_bit_offset(bits)
    highest = least((log2(bits) + 1e-9).cast("int"), lit(63))
    return when(bits != 0, sequence(coalesce(lowest, highest), highest))


def _run_bit_offsets() -> Column:
    return bit_offset_range(col("run_bits"))


def _is_bit_set(offset: Column) -> Column:
    return getbit("run_bits", offset) == 1


def _run_seq_at(offset: Column) -> Column:
    return shiftleft("run_block", _BLOCK_SHIFT) + offset


def fold_runs(rows: DataFrame) -> DataFrame:
    """Replace ``run_seq`` with ``run_block`` and ``run_bits``, merging otherwise equal rows."""
    return _fold(rows, [name for name in rows.columns if name != "run_seq"], "run_seq")


def filter_runs(folded: DataFrame, runs: Iterable[int]) -> DataFrame:
    """Restrict a folded table to the given ``runs``."""
    masks: dict[int, int] = defaultdict(int)
    for run in runs:
        masks[run >> _BLOCK_SHIFT] |= 1 << run % _BLOCK_RUNS
    map_entries = ", ".join(
        f"{block}L, {ctypes.c_int64(mask).value}L" for block, mask in masks.items()
    )
    mask = expr(f"map({map_entries})").cast("map<bigint, bigint>")[col("run_block")]
    masked_df = folded.withColumn("run_bits", col("run_bits").bitwiseAND(mask))
    return masked_df.filter(col("run_bits") != 0)


def unfold_runs(folded: DataFrame) -> DataFrame:
    """Explode each folded row into one row per run, with its ``run_seq``. Requires no shuffle."""
    offset = col("run_offset")
    return (
        folded.withColumn("run_offset", explode(_run_bit_offsets()))
        .filter(_is_bit_set(offset))
        .withColumn("run_seq", _run_seq_at(offset))
        .drop("run_offset", "run_block", "run_bits")
    )


def gather_runs(folded: DataFrame) -> DataFrame:
    """Range-partition materialized folded listings evenly by first-run bucket and id.

    Once unfolded, they can be written partitioned by run, so each row is shuffled once rather than
    once per run.
    """
    total_rows = folded.agg(F.sum(bit_count("run_bits"))).first()[0] or 0
    parallelism = folded.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        total_rows // _MOST_ROWS + 1, min(parallelism, total_rows // _FEWEST_ROWS)
    )
    start_bucket = shiftright(
        _lowest_set_bit_offset(col("run_bits")), _NEARBY_SHIFT
    ).asc_nulls_last()
    return folded.repartitionByRange(
        num_partitions, "run_block", start_bucket, "id", xxhash64(*folded.columns)
    )


def filter_rows_in_run(folded: DataFrame, run_col: str) -> DataFrame:
    """Keep folded rows present in the run given by ``run_col``, renaming it to ``run_seq``."""
    is_in_run = (col("run_block") == _run_block(run_col)) & _is_bit_set(
        _run_offset(run_col)
    )
    return (
        folded.filter(is_in_run)
        .withColumnRenamed(run_col, "run_seq")
        .drop("run_block", "run_bits")
    )


def count_per_run(folded: DataFrame, **conditions: Column) -> DataFrame:
    """Count the rows matching each condition per run. Only the aggregated counts are unfolded."""
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    partial_counts = unfold_runs(folded.groupBy("run_block", "run_bits").agg(*counts))
    return partial_counts.groupBy("run_seq").agg(
        *(F.sum(name).alias(name) for name in conditions)
    )


def overlapping_run_bits() -> Column:
    """Aggregate one block's folded rows into a bitmask covering every run with multiple rows.

    Runs with exactly two rows cancel out under XOR, which identifies them. In the rare group where
    they do not account for all the extra rows, the mask includes every run with any row.
    """
    present_bits = bit_or("run_bits")
    duplicate_bits = present_bits.bitwiseXOR(bit_xor("run_bits"))
    extra_row_count = F.sum(bit_count("run_bits")) - bit_count(present_bits)
    return when(extra_row_count == bit_count(duplicate_bits), duplicate_bits).otherwise(
        present_bits
    )


def collect_runs(
    rows: DataFrame, keys: list[str], run_col: str, **min_columns: Column
) -> DataFrame:
    """Group by ``keys`` and collect the sorted distinct values of ``run_col`` as ``shown_in``.

    Each entry of ``min_columns`` adds the minimum of a column. The array size is bounded by the
    number of runs, and folding first is about twice as fast as ``collect_set`` on the raw rows.
    """
    folded = _fold(
        rows,
        keys,
        run_col,
        *(F.min(value).alias(name) for name, value in min_columns.items()),
    )
    runs = transform(F.filter(_run_bit_offsets(), _is_bit_set), _run_seq_at)
    return folded.groupBy(*keys).agg(
        sort_array(flatten(collect_list(runs))).alias("shown_in"),
        *(F.min(name).alias(name) for name in min_columns),
    )
