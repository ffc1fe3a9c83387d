"""Store labelled integer vectors as Parquet blocks in Hilbert order, with zone maps.

Vectors that are close on the Hilbert curve are close in space, so each block has a small bounding
box: its *zone*, the minimum and maximum value in each dimension. Consecutive blocks form a *shard*,
a partition directory with its own zone. Interval arithmetic bounds the inner product of any vector
with all vectors in a zone, which lets a search prune shards and blocks without reading them.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    collect_list,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.hilbert import hilbert_keys
from forecourt.llm.runtime import Workspace, get_shuffle_partitions
from forecourt.llm.texts import Texts

SHARD_BYTES = 32 << 20
# Maximum number of dimensions in the Hilbert key; those with the widest ranges are used.
CURVE_DIMENSIONS = 64
# Leaves headroom to compute a percentage of any inner product without 64-bit overflow.
MAX_SCORE = (1 << 63) // 100
_NUMBERS = pa.list_(pa.int64())
BLOCK = pa.schema(
    {"shard": pa.int32()}
    | dict.fromkeys(["lows", "highs", "ids", "labels"], _NUMBERS)
    | {"vectors": pa.binary()}
)


class VectorSpace(NamedTuple):
    """Per-dimension bounds of all vectors, extended to include zero."""

    lows: np.ndarray
    highs: np.ndarray

    def reach(self) -> int:
        """Return an upper bound on the magnitude of any inner product or of its partial sums."""
        return sum(
            max(-low, high) ** 2 for low, high in zip(*map(np.ndarray.tolist, self))
        )

    def stored_type(self) -> np.dtype:
        """Return the narrowest integer dtype that holds every component."""
        return np.min_scalar_type(
            -1 - max(-self.lows.min(), self.highs.max())
        ).newbyteorder("<")

    def exact_type(self) -> type:
        """Return the fastest numeric type that represents every inner product exactly."""
        score_bound = self.reach()
        return (
            np.float32
            if score_bound < 1 << 23
            else np.float64 if score_bound < 1 << 52 else np.int64
        )

    def unpack(self, column: pa.Array) -> np.ndarray:
        """Deserialize a binary column into a matrix with one vector per row."""
        return np.frombuffer(Texts.of(column).data, self.stored_type()).reshape(
            -1, len(self.lows)
        )


class Zones(NamedTuple):
    """Bounding boxes, with one row of ``lows`` and ``highs`` per zone."""

    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, space: VectorSpace) -> "Zones":
        """Build zones from the ``lows`` and ``highs`` columns of ``table``."""
        bounds = (
            table[name].combine_chunks().flatten().to_numpy() for name in cls._fields
        )
        shape = (table.num_rows, len(space.lows))
        return cls(
            *(bound.reshape(shape).astype(space.exact_type()) for bound in bounds)
        )

    def score_ranges(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum possible inner product for each (zone, vector) pair."""
        positive = np.maximum(vectors, 0).T
        negative = np.minimum(vectors, 0).T
        min_scores = self.lows @ positive + self.highs @ negative
        return min_scores, self.highs @ positive + self.lows @ negative


class VectorBlocks(NamedTuple):
    """A vector index: the ``blocks``, the per-shard ``zones``, and the packed vector ``rows``."""

    space: VectorSpace
    rows: DataFrame
    blocks: DataFrame
    zones: DataFrame
    shards: int


def store_blocks(
    rows: DataFrame, workspace: Workspace, block_rows: int = 256
) -> VectorBlocks:
    """Store rows of ``vec_id``, ``label`` and an integer ``vector`` in blocks of ``block_rows``.

    All three columns must be non-null. Rows are deduplicated by id, and vectors are zero-padded to
    the longest length. Extra columns are preserved in the packed ``rows``. Identical vectors are
    ordered by id, so any number of copies can be spread across shards.
    """
    spark = rows.sparkSession
    space = _compute_vector_space(rows)
    if space.reach() >= MAX_SCORE:
        raise ValueError(
            "These vectors are too long for their inner products to fit in 64 bits"
        )
    null_binary = lit(None).cast("binary")
    schema = (
        rows.drop("vector")
        .withColumns({"vector": null_binary, "curve": null_binary})
        .schema
    )
    packed_df = rows.mapInArrow(partial(_pack_vectors, space=space), schema)
    packed_df = workspace.table(packed_df.dropDuplicates(["vec_id"]))

    n_rows = packed_df.count()
    row_bytes = 16 + len(space.lows) * space.stored_type().itemsize
    min_shards = min(get_shuffle_partitions(spark), n_rows // block_rows)
    n_shards = max(min_shards, n_rows * row_bytes // SHARD_BYTES + 1)
    sorted_df = packed_df.select("vec_id", "label", "vector", "curve")
    sorted_df = sorted_df.repartitionByRange(n_shards, "curve", "vec_id")
    sorted_df = sorted_df.sortWithinPartitions("curve", "vec_id").drop("curve")
    build_blocks = partial(_split_into_blocks, space=space, block_rows=block_rows)
    path = workspace.new_path()
    schema = from_arrow_schema(BLOCK)
    blocks_df = sorted_df.withColumn("shard", spark_partition_id()).mapInArrow(
        build_blocks, schema
    )
    blocks_df.write.partitionBy("shard").parquet(path)
    blocks_df = spark.read.schema(schema).parquet(path)
    zones_df = workspace.table(_compute_shard_zones(blocks_df))
    last_shard = zones_df.agg(coalesce(F.max("shard"), lit(-1))).first()[0]
    return VectorBlocks(
        space, packed_df.drop("curve"), blocks_df, zones_df, last_shard + 1
    )


def _to_matrix(vectors: pa.ListArray, min_dimensions: int = 0) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _compute_vector_space(rows: DataFrame) -> VectorSpace:
    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"])
            lows = matrix.min(axis=0, initial=0)
            highs = matrix.max(axis=0, initial=0)
            yield pa.record_batch(
                {"axis": np.arange(len(lows)), "low": lows, "high": highs}
            )

    batch_bounds_df = rows.select("vector").mapInArrow(
        compute_bounds, "axis long, low long, high long"
    )
    bounds = sorted(
        batch_bounds_df.groupBy("axis").agg(F.min("low"), F.max("high")).collect()
    )
    _, lows, highs = np.array(bounds or [(0, 0, 0)], np.int64).T
    return VectorSpace(lows, highs)


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return Texts(matrix.tobytes(), offsets).arrow().cast(pa.binary())


def _pack_vectors(
    batches: Iterator[pa.RecordBatch], space: VectorSpace
) -> Iterator[pa.RecordBatch]:
    spans = space.highs - space.lows + 1
    axes = np.argsort(-spans, kind="stable")[:CURVE_DIMENSIONS]
    for batch in batches:
        matrix = _to_matrix(batch["vector"], len(spans))
        quantized = (matrix[:, axes] - space.lows[axes]) * 256 // spans[axes]
        packed = batch.drop_columns(["vector"])
        packed = packed.append_column(
            "vector", _to_binary_array(matrix.astype(space.stored_type()))
        )
        yield packed.append_column("curve", _to_binary_array(hilbert_keys(quantized)))


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], space: VectorSpace, block_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = []
        for offset in range(0, len(batch), block_rows):
            rows = batch.slice(offset, block_rows)
            vectors = space.unpack(rows["vector"])
            zone = (vectors.min(axis=0).tolist(), vectors.max(axis=0).tolist())
            payload = (
                rows["vec_id"].to_numpy(),
                rows["label"].to_numpy(),
                vectors.tobytes(),
            )
            blocks.append(
                dict(zip(BLOCK.names, (rows["shard"][0].as_py(), *zone, *payload)))
            )
        yield pa.RecordBatch.from_pylist(blocks, BLOCK)


def _compute_shard_zones(blocks_df: DataFrame) -> DataFrame:
    axis_bounds = posexplode(arrays_zip("lows", "highs")).alias("axis", "side")
    extent = struct(
        "axis", F.min("side.lows").alias("low"), F.max("side.highs").alias("high")
    )
    return (
        blocks_df.select("shard", axis_bounds)
        .groupBy("shard", "axis")
        .agg(extent.alias("extent"))
        .groupBy("shard")
        .agg(sort_array(collect_list("extent")).alias("box"))
        .selectExpr("shard", "box.low AS lows", "box.high AS highs")
    )
