"""Branch price premiums for the same model and year, estimated by two-way fixed effects.

The model-year effects are absorbed on the cluster. This leaves a small linear system with one
equation per branch, which is solved by the conjugate gradient method.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, log, size, struct

from forecourt.operators.view import PEER_KEY, with_peer_key
from forecourt.sources.scratch import Scratch

LinearMap = Callable[[np.ndarray], np.ndarray]

# The driver holds a few values per branch. Larger inputs raise an error and are never truncated.
MAX_BRANCHES = 1_000_000
# Maximum branch pairs collected to the driver. Above this, each solver iteration is a Spark job.
MAX_BRANCH_PAIRS = 1_000_000

_CELLS_PER_BLOCK = 2048
_TOLERANCE = 1e-12


def branch_price_effects(cars: DataFrame) -> DataFrame:
    """Return each branch's car count and ``price_factor``, fitted by least squares on log price.

    Only differences between branches that share models are identifiable. The minimum-norm solution
    is chosen, so the geometric mean of the factors over all cars is 1.
    """
    spark = cars.sparkSession
    with Scratch(spark) as scratch:
        cells = scratch.table(_aggregate_cells(cars))
        totals = cells.groupBy("area").agg(
            *(F.sum(c).alias(c) for c in ("cars", "excess"))
        )
        branches = totals.orderBy("area").limit(MAX_BRANCHES + 1).toArrow()
        if branches.num_rows > MAX_BRANCHES:
            raise ValueError(
                f"Over {MAX_BRANCHES:,} distinct areas cannot be a dealer's branches"
            )
        absorb = _build_absorption_operator(cells, branches["area"], scratch)
        effects = _solve_conjugate_gradient(
            absorb, branches["cars"].to_numpy(), branches["excess"].to_numpy()
        )
    factors = pa.array(np.exp(effects))
    return spark.createDataFrame(
        branches.drop("excess").append_column("price_factor", factors)
    )


def _peer_weighted_mean(value: Column) -> Column:
    peer_window = Window.partitionBy(*PEER_KEY)
    return F.sum(col("cars") * value).over(peer_window) / F.sum("cars").over(
        peer_window
    )


def _aggregate_cells(cars: DataFrame) -> DataFrame:
    """Count cars and sum peer-demeaned log prices (``excess``) per model, year and branch."""
    mean_log_price = col("level")
    return (
        with_peer_key(cars.filter(col("price") > 0))
        .groupBy(*PEER_KEY, "area")
        .agg(count("*").alias("cars"), avg(log("price")).alias("level"))
        .withColumn(
            "excess",
            col("cars") * (mean_log_price - _peer_weighted_mean(mean_log_price)),
        )
    )


def _build_absorption_operator(
    cells: DataFrame, areas: pa.ChunkedArray, scratch: Scratch
) -> LinearMap:
    """Return the linear map from branch effects to the part absorbed by each branch's peer groups.

    The map is a sparse matrix with an entry for each pair of branches that share a model and year.
    It is materialized only when it is guaranteed to be small.
    """
    num_branches = len(areas)
    branch_index = cells.sparkSession.createDataFrame(
        pa.table({"area": areas, "n": np.arange(num_branches)})
    )
    spreads = (
        cells.join(branch_index, "area")
        .groupBy(*PEER_KEY)
        .agg(collect_list(struct("n", "cars")).alias("spread"))
        .select("spread")
    )
    if num_branches**2 > MAX_BRANCH_PAIRS:
        spreads = scratch.table(spreads)
        if spreads.agg(F.sum(F.pow(size("spread"), 2))).first()[0] > MAX_BRANCH_PAIRS:
            return partial(_compute_absorption_matrix_free, spreads)
    return _build_absorption_matrix(spreads, num_branches)


def _compute_absorption_matrix_free(
    spreads: DataFrame, effects: np.ndarray
) -> np.ndarray:
    """Sum car count times peer-group mean effect per branch, without building branch pairs."""
    broadcast_effects = spreads.sparkSession.sparkContext.broadcast(effects)
    num_branches = len(effects)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_branches)
        for batch in batches:
            branch_idx, car_counts = (
                np.asarray(field) for field in batch["spread"].flatten().flatten()
            )
            group_idx = np.repeat(
                np.arange(len(batch)), batch["spread"].value_lengths()
            )
            means = np.bincount(
                group_idx, car_counts * broadcast_effects.value[branch_idx]
            ) / np.bincount(group_idx, car_counts)
            np.add.at(sums, branch_idx, car_counts * means[group_idx])
        yield pa.record_batch({"n": np.flatnonzero(sums), "amount": sums[sums != 0]})

    sums = (
        spreads.mapInArrow(sum_partition, "n bigint, amount double")
        .groupBy("n")
        .sum("amount")
    )
    branch_idx, amount = (column.to_numpy() for column in sums.toArrow().columns)
    broadcast_effects.destroy()
    return np.bincount(branch_idx, amount, num_branches)


def _build_absorption_matrix(peer_groups: DataFrame, num_branches: int) -> LinearMap:
    """Build the sparse absorption matrix by summing one dense product per block of peer groups."""

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = np.cumsum(batch["spread"].value_lengths()) // _CELLS_PER_BLOCK
            _, starts, counts = np.unique(
                block_ids, return_index=True, return_counts=True
            )
            for spreads in map(batch["spread"].slice, starts, counts):
                branch_idx, car_counts = (
                    np.asarray(field) for field in spreads.flatten().flatten()
                )
                block_branches, col_idx = np.unique(branch_idx, return_inverse=True)
                block = np.zeros((len(spreads), len(block_branches)))
                block[
                    np.repeat(np.arange(len(spreads)), spreads.value_lengths()), col_idx
                ] = car_counts
                product = block.T @ (block / block.sum(axis=1, keepdims=True))
                a, b = np.nonzero(product)
                yield pa.record_batch(
                    {
                        "a": block_branches[a],
                        "b": block_branches[b],
                        "weight": product[a, b],
                    }
                )

    products = peer_groups.mapInArrow(
        multiply_blocks, "a bigint, b bigint, weight double"
    )
    entries = products.groupBy("a", "b").sum("weight").toArrow()
    a, b, weight = (column.to_numpy() for column in entries.columns)
    return lambda effects: np.bincount(a, weight * effects[b], num_branches)


def _solve_conjugate_gradient(
    absorb: LinearMap, car_counts: np.ndarray, excess: np.ndarray
) -> np.ndarray:
    """Solve ``car_counts * x - absorb(x) = excess`` by preconditioned conjugate gradients.

    Starting from zero with ``car_counts`` as the diagonal preconditioner, the method converges to
    the solution with the smallest car-weighted sum of squares.
    """
    effects = np.zeros(len(car_counts))
    residual = excess
    direction = residual / car_counts
    error = residual @ direction
    for _ in range(10 * len(car_counts) + 1):
        if error <= _TOLERANCE**2 * car_counts.sum():
            return effects
        matvec = car_counts * direction - absorb(direction)
        step_size = error / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        error, prev_error = residual @ (residual / car_counts), error
        direction = residual / car_counts + error / prev_error * direction
    raise ArithmeticError("The branch effects did not converge")
