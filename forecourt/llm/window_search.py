"""Top-k inner product search within score windows, over zone-mapped vector blocks.

The search scans shards in rounds of increasing size. Each window is routed only to the shards whose
score bounds overlap it, and shards that overlap no window are not read. Within a shard, blocks are
pruned in the same way. Once a window has ``k`` results, its lower bound is raised to the k-th best
score, so later blocks and rounds are pruned more often and return fewer rows. Neither windows nor
vectors are collected to the driver.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
)

from forecourt.llm.arrays import run_start_mask
from forecourt.llm.ranking import top_k_per_group, top_k_indices
from forecourt.llm.runtime import Workspace, broadcast_with_code
from forecourt.llm.vector_blocks import VectorSpace, VectorBlocks, Zones

WINDOW_KEY = ["anchor_id", "window_id"]
# Each round scans this many times as many shards as all previous rounds combined.
ROUND_GROWTH = 16
# Each round broadcasts its zone maps, so rounds are capped to keep them within this size.
MAX_ZONE_BYTES = 32 << 20
WINDOWS_PER_TASK = 100_000
_BOUNDS_AT_ONCE = 1 << 21
_WINDOWS_AT_ONCE = 2048
_FOUND = "anchor_id long, window_id long, vec_id long, score long"


def top_k_in_windows(
    index: VectorBlocks,
    windows: DataFrame,
    k: int,
    same_label: bool,
    workspace: Workspace,
) -> DataFrame:
    """Return each window's top ``k`` matches: its key, ``vec_id``, ``score`` and ``rank``.

    Each window has the ``WINDOW_KEY`` columns, its anchor's ``label`` and packed ``vector``, and
    inclusive ``low`` and ``high`` score bounds. Matches exclude the anchor, and have the anchor's
    label if ``same_label`` is set or a different label otherwise. The smaller id breaks ties.
    """
    spark = windows.sparkSession
    windows = workspace.table(windows.filter("low <= high"))
    lanes = windows.count() // WINDOWS_PER_TASK + 1
    max_round_shards = max(MAX_ZONE_BYTES // (16 * len(index.space.lows)), 1)
    top_k_df = spark.createDataFrame([], f"{_FOUND}, rank int").limit(0)
    next_shard = 0
    while next_shard < index.shards:
        shards = range(
            next_shard,
            next_shard + min(ROUND_GROWTH * max(next_shard, 1), max_round_shards),
        )
        zones = index.zones.filter(
            F.col("shard").between(shards[0], shards[-1])
        ).toArrow()
        zones_bc = broadcast_with_code(
            spark, (zones["shard"].to_pylist(), Zones.of(zones, index.space))
        )
        thresholds_df = top_k_df.filter(F.col("rank") == k).select(*WINDOW_KEY, "score")
        narrowed_df = windows.join(thresholds_df, WINDOW_KEY, "left")
        narrowed_df = narrowed_df.withColumn("low", greatest("low", "score")).drop(
            "score"
        )
        schema = narrowed_df.withColumn("shard", lit(None).cast("int")).schema
        routed_df = narrowed_df.mapInArrow(
            partial(_route_windows_to_shards, zones=zones_bc, space=index.space), schema
        )
        if tiles_df := _build_tiles(index.blocks, routed_df, lanes):
            scan = partial(_scan_tile, space=index.space, k=k, same_label=same_label)
            candidates_df = top_k_df.drop("rank").union(
                tiles_df.mapInArrow(scan, _FOUND)
            )
            top_k_df = workspace.table(
                top_k_per_group(candidates_df, WINDOW_KEY, "vec_id", k)
            )
        zones_bc.destroy()
        next_shard = shards.stop
    return top_k_df


def _clamp_window_bounds(
    windows: pa.RecordBatch, space: VectorSpace
) -> list[np.ndarray]:
    """Return the windows' low and high bounds, clamped to a range the score type holds exactly."""
    limit = space.reach() + 1
    bounds = (windows[name].to_numpy().clip(-limit, limit) for name in ("low", "high"))
    return [bound.astype(space.exact_type()) for bound in bounds]


def _split_batch(batch: pa.RecordBatch, zones: Zones) -> Iterator[pa.RecordBatch]:
    chunk_size = min(_WINDOWS_AT_ONCE, _BOUNDS_AT_ONCE // max(len(zones.lows), 1) + 1)
    return (
        batch.slice(offset, chunk_size) for offset in range(0, len(batch), chunk_size)
    )


def _route_windows_to_shards(
    batches: Iterator[pa.RecordBatch], zones: Broadcast, space: VectorSpace
) -> Iterator[pa.RecordBatch]:
    shards, shard_zones = zones.value
    for batch in batches:
        for windows in _split_batch(batch, shard_zones):
            vectors = space.unpack(windows["vector"]).astype(space.exact_type())
            (min_scores, max_scores), (low, high) = shard_zones.score_ranges(
                vectors
            ), _clamp_window_bounds(windows, space)
            for shard, overlaps in zip(
                shards, (max_scores >= low) & (min_scores <= high)
            ):
                routed = windows.filter(overlaps)
                yield routed.append_column(
                    "shard", pa.array(np.full(len(routed), shard, np.int32))
                )


def _build_tiles(
    blocks_df: DataFrame, routed_df: DataFrame, lanes: int
) -> DataFrame | None:
    """Co-partition blocks and windows by shard and lane (anchor hash bucket), blocks first.

    Only shards with a routed window are read. Returns None if there are none.
    """
    shard_ids = sorted(
        row.shard for row in routed_df.select("shard").distinct().collect()
    )
    if not shard_ids:
        return None
    all_lanes = explode(sequence(lit(0), lit(lanes - 1)))
    replicated_blocks_df = blocks_df.filter(F.col("shard").isin(shard_ids)).withColumn(
        "lane", all_lanes
    )
    windows_df = routed_df.withColumn("lane", pmod(F.hash("anchor_id"), lit(lanes)))
    partition_id = (F.col("shard") - shard_ids[0]) * lanes + F.col("lane")
    combined_df = replicated_blocks_df.unionByName(windows_df, allowMissingColumns=True)
    partitioned_df = combined_df.repartitionById(
        (shard_ids[-1] - shard_ids[0] + 1) * lanes, partition_id
    )
    return partitioned_df.sortWithinPartitions(asc_nulls_first("anchor_id"))


def _scan_tile(
    batches: Iterator[pa.RecordBatch], space: VectorSpace, k: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    block_batches, shard = [], None
    for batch in batches:
        n_blocks = batch["anchor_id"].null_count
        if n_blocks:
            block_batches.append(batch.slice(0, n_blocks))
        if n_blocks < len(batch):
            shard = shard or Shard(pa.Table.from_batches(block_batches), space)
            for windows in _split_batch(batch.slice(n_blocks), shard.zones):
                yield shard.search(windows, k, same_label)


class Shard:
    """The in-memory blocks of one shard. ``reads`` counts the (block, window) pairs scanned."""

    def __init__(self, table: pa.Table, space: VectorSpace):
        self.zones = Zones.of(table, space)
        self.reads = 0
        self._space = space
        ids, labels, vectors = (
            table[n].combine_chunks() for n in ("ids", "labels", "vectors")
        )
        columns = (
            ids.flatten().to_numpy(),
            labels.flatten().to_numpy(),
            space.unpack(vectors),
        )
        split_points = np.cumsum(ids.value_lengths().to_numpy())[:-1]
        self._blocks = list(
            zip(*(np.split(column, split_points) for column in columns))
        )

    def search(
        self, windows: pa.RecordBatch, k: int, same_label: bool
    ) -> pa.RecordBatch:
        """Return each window's top ``k`` matches. Windows of the same anchor must be contiguous."""
        anchor_ids, anchor_labels = (
            windows[name].to_numpy() for name in ("anchor_id", "label")
        )
        vectors = self._space.unpack(windows["vector"]).astype(self._space.exact_type())
        min_scores, max_scores = self.zones.score_ranges(vectors)
        low, high = _clamp_window_bounds(windows, self._space)
        candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), low[:0])]

        def prune_to_top_k() -> None:
            window_idx, ids, scores = map(np.concatenate, zip(*candidates))
            top_idx = top_k_indices(window_idx, scores, ids, k)
            candidates[:] = [(window_idx[top_idx], ids[top_idx], scores[top_idx])]
            counts = np.bincount(window_idx[top_idx], minlength=len(low))
            low[counts == k] = scores[top_idx[np.cumsum(counts)[counts == k] - 1]]

        for block_idx, (ids, labels, block_vectors) in enumerate(self._blocks):
            active_windows = np.flatnonzero(
                (max_scores[block_idx] >= low) & (min_scores[block_idx] <= high)
            )
            if not len(active_windows):
                continue
            self.reads += len(active_windows)
            is_new_anchor = run_start_mask(anchor_ids[active_windows])
            scores = vectors[active_windows[is_new_anchor]] @ block_vectors.T.astype(
                vectors.dtype
            )
            scores = scores[np.cumsum(is_new_anchor) - 1]
            in_range = (scores >= low[active_windows, None]) & (
                scores <= high[active_windows, None]
            )
            row, col = np.divmod(np.flatnonzero(in_range), len(ids))
            window_idx = active_windows[row]
            is_match = (labels[col] == anchor_labels[window_idx]) == same_label
            is_match &= ids[col] != anchor_ids[window_idx]
            candidates.append(
                (window_idx[is_match], ids[col[is_match]], scores[row, col][is_match])
            )
            if sum(len(chunk[0]) for chunk in candidates) > 2 * k * len(windows):
                prune_to_top_k()
        prune_to_top_k()
        [(window_idx, ids, scores)] = candidates
        matches = (
            windows.select(WINDOW_KEY)
            .take(window_idx)
            .append_column("vec_id", pa.array(ids))
        )
        return matches.append_column("score", pa.array(scores.astype(np.int64)))
