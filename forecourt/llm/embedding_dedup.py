"""Embedding deduplication using random-hyperplane LSH, exact cosine and connected components."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.arrays import lengths_to_offsets, iter_pair_batches, segment_sums
from forecourt.llm.clusters import find_connected_components, union_components
from forecourt.llm.runtime import (
    Workspace,
    group_offsets,
    repartition_by_group,
    rebatch_by_group,
)
from forecourt.operators.skew import join_back

# Hash bits added to log2 of the vector count, so about 1 in 16 vectors has a random collision.
_EXTRA_HASH_BITS = 4
_MAX_BITS = 48
_TILE_KEYS = ["width", "bucket", "low", "high"]
_EDGES_SCHEMA = "a long, b long, links long"
_ROUNDING_MARGIN = 1e-9
_VALUES_PER_BATCH = 1 << 21


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    tile_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked when the double-precision cosine similarity of their ``embedding`` vectors
    is at least ``threshold``. ``n_links`` is the number of directly linked rows, ``component_id``
    is the smallest id in the connected component, and ``kept`` marks the row with that id.

    Candidate pairs share an LSH bucket in at least one hash table. The number of tables is chosen
    so that a pair exactly at the threshold is found with probability ``recall``. More similar pairs
    have higher recall, and there are no false positives. Identical vectors are deduplicated before
    hashing, and large groups of near-duplicates are linked using the triangle inequality. The other
    candidates are compared in distributed tiles of about ``tile_rows`` by ``tile_rows``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and
    vectors of different lengths are never linked. Duplicate rows are linked like any other
    identical vectors. Rows with a null id are dropped, and other columns are ignored.
    """
    spark = embeddings.sparkSession
    vectors_df = embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    )
    is_valid = _is_finite_nonzero(col("embedding"))
    with Workspace(spark) as scratch:
        dedup_aggs = [F.min("vec_id").alias("node"), count("*").alias("copies")]
        distinct_df = scratch.table(
            vectors_df.filter(is_valid).groupBy("embedding").agg(*dedup_aggs)
        )
        num_bits, num_tables = choose_lsh_parameters(
            distinct_df.count(), threshold, recall
        )
        lsh_udf = arrow_udf(_make_lsh_hasher(num_bits, num_tables, seed), "array<long>")
        hashed_df = scratch.table(
            distinct_df.withColumn("buckets", lsh_udf("embedding"))
        )
        hashed_df = _with_cliques(hashed_df, threshold, tile_rows, scratch)

        tiles_df = _assign_tiles(hashed_df, tile_rows, scratch).join(hashed_df, "node")
        bucket_prefix = F.slice(
            "buckets", 1, shiftright("bucket", _MAX_BITS).cast("int") + 1
        )
        tiles_df = tiles_df.filter(size("embedding") == col("width")).withColumn(
            "buckets", bucket_prefix
        )
        verify_pairs = partial(_verify_candidate_pairs, threshold=threshold)
        edges_df = repartition_by_group(
            tiles_df, _TILE_KEYS, "chunk", "node"
        ).mapInArrow(verify_pairs, _EDGES_SCHEMA)
        edges_df = scratch.table(edges_df.unionByName(_build_clique_edges(hashed_df)))
        components_df = find_connected_components(
            edges_df.filter("a != b").select("a", "b"), scratch
        )
        link_counts_df = edges_df.groupBy(col("b").alias("node")).agg(
            F.sum("links").alias("links")
        )
        assignments_df = distinct_df.join(
            link_counts_df.join(components_df, "node"), "node", "left"
        )
        clustered_df = vectors_df.filter(is_valid).join(assignments_df, "embedding")
        clustered_df = clustered_df.select(
            "vec_id",
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            coalesce("component_id", "node").alias("component_id"),
        )
        invalid_df = vectors_df.filter(~is_valid).selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        result_df = Workspace(spark).table(clustered_df.unionByName(invalid_df))
    return result_df.withColumn("kept", col("vec_id") == col("component_id"))


def choose_lsh_parameters(
    num_vectors: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the bits per table that keep random collisions rare, and the table count for ``recall``.

    A random hyperplane separates two vectors with probability angle / pi.
    """
    num_bits = min(max(num_vectors, 1).bit_length() + _EXTRA_HASH_BITS, _MAX_BITS)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    return num_bits, (
        1
        if collision_prob >= recall
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squaring cannot overflow."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, width)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    dot = partial(np.einsum, "ij,ij->i")
    return dot(left, right) / np.sqrt(dot(left, left) * dot(right, right))


def _make_lsh_hasher(
    num_bits: int, num_tables: int, seed: int
) -> Callable[[pa.Array], pa.Array]:
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket id per table, with the table index above the sign bits."""
        widths = pc.list_value_length(vectors).to_numpy()
        bucket_ids = np.empty((len(widths), num_tables), np.int64)
        for width in np.unique(widths):
            mask = widths == width
            matrix = _to_scaled_matrix(vectors.filter(mask), width)
            rng = np.random.default_rng(seed)
            for table_id in range(num_tables):
                signs = matrix @ rng.standard_normal((width, num_bits)) > 0
                bucket_ids[mask, table_id] = (
                    signs @ (1 << np.arange(num_bits)) | table_id << _MAX_BITS
                )
        return pa.ListArray.from_arrays(
            np.arange(len(widths) + 1) * num_tables, bucket_ids.ravel()
        )

    return compute_buckets


def _explode_buckets(hashed_df: DataFrame, *columns: str) -> DataFrame:
    width = size("embedding").alias("width")
    bucket = explode("buckets").alias("bucket")
    return hashed_df.select("node", *columns, width, bucket)


def _with_cliques(
    hashed_df: DataFrame, threshold: float, crowd: int, scratch: Workspace
) -> DataFrame:
    """Add a ``clique`` id for nodes that are guaranteed to be pairwise linked, or null otherwise.

    A node's pivot is the smallest node in any of its buckets with more than ``crowd`` members. By
    the triangle inequality, nodes within half the threshold angle of the same pivot are within the
    threshold angle of each other.
    """
    min_pivot_similarity = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN

    def filter_near_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in pc.unique(batch["width"]).to_pylist():
                rows = batch.filter(pc.equal(batch["width"], width))
                similarities = _cosine_similarities(
                    _to_scaled_matrix(rows["embedding"], width),
                    _to_scaled_matrix(rows["pivot"], width),
                )
                yield rows.filter(similarities >= min_pivot_similarity).select(
                    ["node", "clique"]
                )

    members_df = _explode_buckets(hashed_df)
    bucket_sizes_df = members_df.groupBy("width", "bucket").agg(
        count("*").alias("size"), F.min("node")
    )
    large_buckets_df = scratch.table(
        bucket_sizes_df.toDF("width", "bucket", "size", "first").filter(
            f"size > {crowd}"
        )
    )
    pivots_df = hashed_df.selectExpr(
        "node AS clique", "size(embedding) AS width", "embedding AS pivot"
    )
    cliques_df = (
        members_df.join(large_buckets_df, ["width", "bucket"])
        .groupBy("node")
        .agg(F.min("first").alias("clique"))
        .join(
            hashed_df.selectExpr("node", "size(embedding) AS width", "embedding"),
            "node",
        )
        .join(pivots_df, ["clique", "width"])
        .mapInArrow(filter_near_pivot, "node long, clique long")
    )
    return hashed_df.join(scratch.table(cliques_df), "node", "left")


def _build_clique_edges(hashed_df: DataFrame) -> DataFrame:
    """Connect each clique member to the clique's smallest node and count its in-clique links."""
    members_df = hashed_df.filter("clique IS NOT NULL")
    totals_df = members_df.groupBy("clique").agg(
        F.min("node").alias("a"), F.sum("copies").alias("rows")
    )
    return join_back(members_df, totals_df, ["clique"]).selectExpr(
        "a", "node b", "rows - copies links"
    )


def _assign_tiles(
    hashed_df: DataFrame, tile_rows: int, scratch: Workspace
) -> DataFrame:
    """Split multi-node buckets into chunks and assign each node to the chunk pairs it is part of.

    A bucket's largest clique (``core``) occupies the last chunks, which need no comparison with
    each other. Only ids are shuffled here, so vectors are never shuffled for singleton buckets.
    Near-duplicates collide in most tables, so buckets with identical members are deduplicated:
    only the earliest one can yield new pairs.
    """
    members_df = _explode_buckets(hashed_df, "clique")
    clique_size = when(col("clique").isNotNull(), col("count"))
    core_size = zeroifnull(F.max(clique_size))
    bucket_size = F.sum("count")
    candidate_buckets_df = scratch.table(
        members_df.groupBy("width", "bucket", "clique")
        .agg(count("*"), F.min("node"), bit_xor(xxhash64("node")))
        .toDF("width", "bucket", "clique", "count", "first", "digest")
        .groupBy("width", "bucket")
        .agg(
            bucket_size.alias("size"),
            F.min("first").alias("first"),
            bit_xor("digest").alias("digest"),
            max_by("clique", clique_size).alias("core"),
            ceil(core_size / tile_rows).alias("inner"),
            ceil((bucket_size - core_size) / tile_rows).alias("outer"),
        )
        .filter("size > 1 AND outer > 0")
        .groupBy("width", "size", "first", "digest", "core", "inner", "outer")
        .agg(F.min("bucket").alias("bucket"))
        .drop("size", "first", "digest")
    )
    num_core_chunks = col("inner")
    num_outer_chunks = col("outer")
    node_hash = xxhash64("node")
    is_core = col("clique") == col("core")
    chunk = when(
        is_core, num_outer_chunks + pmod(node_hash, num_core_chunks)
    ).otherwise(pmod(node_hash, num_outer_chunks))
    num_paired_chunks = when(is_core, num_outer_chunks).otherwise(
        num_outer_chunks + num_core_chunks
    )
    return (
        members_df.join(candidate_buckets_df, ["width", "bucket"])
        .withColumn("chunk", chunk)
        .withColumn("other", explode(sequence(lit(0), num_paired_chunks - 1)))
        .withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )
        .select(*_TILE_KEYS, "chunk", "node")
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, _TILE_KEYS):
        for width in pc.unique(table["width"]).to_pylist():
            yield _compare_tiles(
                table.filter(pc.equal(table["width"], width)), width, threshold
            )


def _compare_tiles(tiles: pa.Table, width: int, threshold: float) -> pa.RecordBatch:
    """Return each linked node ``b`` with its local component root ``a`` and ``links`` row count."""
    vectors = _to_scaled_matrix(tiles["embedding"], width)
    nodes = tiles["node"].to_numpy()
    copy_counts = tiles["copies"].to_numpy()
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right in _iter_candidate_pairs(tiles, max(_VALUES_PER_BATCH // width, 1)):
        is_match = _cosine_similarities(vectors[left], vectors[right]) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        roots = union_components(roots, left, right)
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "a": nodes[roots[has_links]],
            "b": nodes[has_links],
            "links": link_counts[has_links],
        }
    )


def _iter_candidate_pairs(
    tiles: pa.Table, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's pairs that share no clique or earlier bucket, so links are counted once."""
    chunk, low, high = (tiles[name].to_numpy() for name in ("chunk", "low", "high"))
    table_ids = tiles["bucket"].to_numpy() >> _MAX_BITS
    # Each row's bucket list is truncated after the hash table that its tile belongs to.
    buckets = np.asarray(pc.list_flatten(tiles["buckets"]))
    bucket_offsets = lengths_to_offsets(table_ids + 1)
    tile_offsets = group_offsets(tiles, _TILE_KEYS)
    tile_sizes = np.diff(tile_offsets)
    tile_ends = np.repeat(tile_offsets[1:], tile_sizes)
    high_chunk_starts = np.repeat(
        tile_offsets[:-1] + segment_sums(chunk == low, tile_offsets), tile_sizes
    )
    cross_chunk_starts = np.where(chunk == low, high_chunk_starts, tile_ends)
    pair_starts = np.where(low == high, np.arange(len(chunk)) + 1, cross_chunk_starts)
    has_no_clique = tiles["clique"].is_null().to_numpy()
    clique_ids = tiles["clique"].fill_null(0).to_numpy()
    for left, right in iter_pair_batches(pair_starts, tile_ends, batch_size):
        needs_comparison = (
            has_no_clique[left]
            | has_no_clique[right]
            | (clique_ids[left] != clique_ids[right])
        )
        left = left[needs_comparison]
        right = right[needs_comparison]
        for earlier_table_id in range(table_ids[left].max(initial=0)):
            earlier_buckets = buckets.take(
                bucket_offsets + earlier_table_id, mode="clip"
            )
            is_new = (table_ids[left] <= earlier_table_id) | (
                earlier_buckets[left] != earlier_buckets[right]
            )
            left, right = left[is_new], right[is_new]
        yield left, right
