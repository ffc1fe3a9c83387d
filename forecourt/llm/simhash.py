"""Near-duplicate document detection using SimHash fingerprints and pigeonhole blocking."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from forecourt.llm.arrays import (
    lengths_to_offsets,
    iter_pair_batches,
    concat_ranges,
    segment_sums,
)
from forecourt.llm.clusters import find_connected_components, union_components
from forecourt.llm.runtime import (
    Workspace,
    group_offsets,
    repartition_by_group,
    rebatch_by_group,
)
from forecourt.llm.texts import Texts, select_id_and_text, text_blocks
from forecourt.operators.skew import join_back

SEED = 42
FINGERPRINT_BITS = 64
_LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shared_blocks: int = 3,
    max_bucket: int = 1024,
    results: Workspace | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for every document.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component; only that document is ``kept``.

    Fingerprints are split into ``max_distance + shared_blocks`` blocks, so a linked pair matches on
    at least ``shared_blocks`` of them. Every combination of that many blocks is a join key, and
    candidate pairs are verified by Hamming distance. Identical fingerprints are deduplicated first.
    Buckets larger than ``max_bucket`` are split by the same principle. Neither ``shared_blocks``
    nor ``max_bucket`` affects the result.

    Null, empty and blank texts all have fingerprint zero and form one cluster. Duplicate rows get
    the same result, rows with a null id are dropped, and other columns are ignored.
    """
    spark = docs.sparkSession
    results = results or Workspace(spark)
    fingerprints = results.table(compute_fingerprints(docs, shingle_words))
    with Workspace(spark) as scratch:
        nodes = scratch.table(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        masks = array(*map(lit, _block_masks(max_distance, shared_blocks))).cast(
            "array<long>"
        )
        members = _assign_sub_buckets(
            nodes.withColumn("bucket", lit(0).cast("long")), masks
        )
        members = _split_skewed_buckets(members, max_distance, max_bucket, scratch)
        verify = partial(_verify_candidate_pairs, max_distance=max_distance)
        edges = repartition_by_group(members, ["bucket"], "node").mapInArrow(
            verify, "a long, b long"
        )
        clusters = nodes.join(
            find_connected_components(scratch.table(edges), scratch), "node", "left"
        )
        component_id = coalesce("component_id", "node").alias("component_id")
        clusters = results.table(clusters.select("fingerprint", component_id))
    is_kept = (col("doc_id") == col("component_id")).alias("kept")
    return fingerprints.join(clusters, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", is_kept
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit SimHash ``fingerprint`` as a signed long.

    A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces; a shorter text is a
    single shingle. A bit is set if it is set in more than half of the shingles' XXH64 hashes, so a
    tie gives 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            fingerprints = _majority_bits(*_hash_shingles(texts, shingle_words))
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "fingerprint": fingerprints}
            )

    return select_id_and_text(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _hash_shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle and the number of shingles in each text."""
    words = texts.lowered().words().spaced()
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_word = concat_ranges(words.offsets[:-1], counts)
    last_word = first_word + np.repeat(np.minimum(n_words, shingle_words) - 1, counts)
    data = words.data
    bounds = zip(words.starts[first_word].tolist(), words.ends[last_word].tolist())
    return (
        np.array(
            [xxh64_intdigest(data[start:end], SEED) for start, end in bounds], np.uint64
        ),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes.

    Eight bit positions are counted at once, one per byte of a 64-bit sum. Hashes are summed in
    chunks of at most 255 so that no byte overflows.
    """
    n_chunks = -(-counts // 255)
    chunk_starts = np.repeat(
        lengths_to_offsets(counts)[:-1], n_chunks
    ) + 255 * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    chunk_offsets = np.append(chunk_starts, len(hashes))
    votes = np.empty((len(counts), FINGERPRINT_BITS), np.int64)
    for bit in range(8):
        byte_lanes = ((hashes >> bit) & _LOWEST_BIT_OF_EACH_BYTE).view(np.int64)
        chunk_votes = (
            segment_sums(byte_lanes, chunk_offsets)
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        votes[:, bit::8] = segment_sums(chunk_votes, lengths_to_offsets(n_chunks))
    return (
        np.packbits(2 * votes > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _block_masks(max_distance: int, shared_blocks: int) -> list[int]:
    """Return a bitmask, as a signed long, for every combination of ``shared_blocks`` blocks."""
    n_blocks = max_distance + shared_blocks
    blocks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, shared_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_sub_buckets(members: DataFrame, masks: Column) -> DataFrame:
    """Assign each member to one sub-bucket per mask, keyed by its masked fingerprint bits."""
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    exploded = members.withColumn("mask", explode(masks))
    return exploded.select(
        xxhash64("bucket", "mask", masked_bits).alias("bucket"), "fingerprint", "node"
    )


def _split_skewed_buckets(
    members: DataFrame, max_distance: int, max_bucket: int, scratch: Workspace
) -> DataFrame:
    """Split oversized buckets so that every near-duplicate pair still shares a bucket.

    The bits that vary within a bucket are assigned round-robin to ``max_distance + 1`` blocks, so a
    near-duplicate pair matches on at least one. Each pass leaves fewer varying bits per bucket,
    until every bucket is small enough.
    """
    n_blocks = max_distance + 1
    varying_mask = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    single_bits = expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), bit -> shiftleft(1L, bit))"
    )
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(col("varying")) != 0
    )

    def block_mask(block: int) -> Column:
        block_bits = F.filter(varying_bits, lambda _, index: index % n_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    masks = array(*map(block_mask, range(n_blocks))).alias("masks")
    completed_dfs = []
    while True:
        bucket_stats = members.groupBy("bucket").agg(
            count("*").alias("size"), varying_mask
        )
        is_oversized = col("size") > max(max_bucket, 2**max_distance)
        skewed_buckets = scratch.table(
            bucket_stats.filter(is_oversized).select("bucket", masks)
        )
        if skewed_buckets.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, members)
        completed_dfs.append(members.join(skewed_buckets, "bucket", "left_anti"))
        skewed_members = join_back(members, skewed_buckets, ["bucket"], "inner")
        members = scratch.table(_assign_sub_buckets(skewed_members, col("masks")))


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, ["bucket"]):
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        nodes = table["node"].to_numpy()
        offsets = group_offsets(table, ["bucket"])
        roots = row_indices = np.arange(len(nodes))
        for left, right in iter_pair_batches(
            row_indices + 1, np.repeat(offsets[1:], np.diff(offsets))
        ):
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            roots = union_components(roots, left[is_match], right[is_match])
        is_non_root = roots != row_indices
        yield pa.record_batch({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})
