"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Pieces of equal length are interchangeable, so the bin packing is planned on the length histogram,
whose size is bounded by the capacity. Spark then assigns pieces to the planned slots by rank.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    element_at,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from forecourt.llm.runtime import SMALL_BATCH_BYTES, Workspace, get_shuffle_partitions
from forecourt.llm.tokenizing import tokenize_into_pieces


class Placement(NamedTuple):
    """Assigns ``count`` pieces of one ``length`` to consecutive sequences from ``sequence`` on.

    Each sequence holds ``each`` of these pieces, laid out contiguously starting at ``offset``.
    """

    length: int
    count: int
    sequence: int
    each: int
    offset: int


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    with_ids: bool = True,
    results: Workspace | None = None,
) -> DataFrame:
    """Return the rows of ``tokenize_into_pieces`` with a ``sequence_id`` and ``offset`` added.

    A sequence holds at most ``capacity`` token ids, contiguous from offset 0. See ``plan_packing``
    for the algorithm. Pieces of equal length are assigned in a deterministic order based on their
    ids.

    A null or empty text is packed as just ``end_id``. Duplicate rows are all packed, rows with a
    null id are dropped, and other columns are ignored.
    """
    results = results or Workspace(docs.sparkSession)
    pieces = tokenize_into_pieces(docs, capacity, tokenizer_file, end_id, with_ids)
    pieces = results.table(pieces, SMALL_BATCH_BYTES)
    plan = plan_packing(dict(pieces.groupBy("length").count().collect()), capacity)
    ranked_df = _rank_within_length(pieces).join(
        broadcast(_group_plan_by_length(plan, pieces)), "length"
    )
    placement = element_at(
        F.filter("places", lambda entry: entry.rank <= col("rank")), -1
    )
    return ranked_df.withColumn("place", placement).selectExpr(
        *pieces.columns,
        "place.sequence + (rank - place.rank) div place.each AS sequence_id",
        "place.offset + (rank - place.rank) % place.each * length AS offset",
    )


def build_packed_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into token ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a bin-packing plan from a ``histogram`` of piece counts by length.

    A sequence holds at most two pieces longer than a third of its capacity, so these are paired
    first: the longest with the longest that still fits. The smaller pieces are then placed by
    best-fit decreasing. Sequences with identical contents are handled as a group, which keeps the
    plan within a small multiple of ``capacity`` entries for any number of pieces.
    """
    plan: list[Placement] = []
    # Sorted runs of sequences with equal free space, as (free space, first sequence id, count).
    open_bins: list[tuple[int, int, int]] = []
    remaining, n_sequences = dict(histogram), 0

    large_lengths = sorted(
        length for length in remaining if 3 * length > capacity and remaining[length]
    )
    while large_lengths:
        longest = large_lengths[-1]
        n_fitting = bisect_right(
            large_lengths,
            capacity - longest,
            hi=len(large_lengths) - (remaining[longest] == 1),
        )
        contents = [longest, *large_lengths[:n_fitting][-1:]]
        count = min(remaining[length] // contents.count(length) for length in contents)
        for length, offset in zip(contents, (0, longest)):
            plan.append(Placement(length, count, n_sequences, 1, offset))
            remaining[length] -= count
        insort(open_bins, (capacity - sum(contents), n_sequences, count))
        n_sequences += count
        large_lengths = [length for length in large_lengths if remaining[length]]

    for length in sorted(remaining, reverse=True):
        while remaining[length]:
            if not open_bins or open_bins[-1][0] < length:
                count = -(-remaining[length] // (capacity // length))
                open_bins.append((capacity, n_sequences, count))
                n_sequences += count
            free_space, first_id, count = open_bins.pop(
                bisect_left(open_bins, (length,))
            )
            per_sequence = min(free_space // length, remaining[length])
            n_filled = min(count, remaining[length] // per_sequence)
            plan.append(
                Placement(
                    length,
                    n_filled * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            remaining[length] -= n_filled * per_sequence
            insort(open_bins, (free_space - per_sequence * length, first_id, n_filled))
            if n_filled < count:
                insort(open_bins, (free_space, first_id + n_filled, count - n_filled))
    return plan


def _group_plan_by_length(plan: list[Placement], pieces: DataFrame) -> DataFrame:
    """Return one row per length, with its ordered placements and their starting ranks."""
    by_length: dict[int, list[dict[str, int]]] = {}
    for placement in plan:
        entries = by_length.setdefault(placement.length, [])
        start_rank = entries[-1]["rank"] + entries[-1]["count"] if entries else 0
        entries.append({"rank": start_rank, **placement._asdict()})
    placement_type = pa.struct(
        [(name, pa.int64()) for name in ("rank", "sequence", "each", "offset")]
    )
    schema = pa.schema([("length", pa.int64()), ("places", pa.list_(placement_type))])
    table = pa.table([list(by_length), list(by_length.values())], schema=schema)
    return pieces.sparkSession.createDataFrame(table)


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting to avoid skew on common lengths."""
    n_buckets = get_shuffle_partitions(pieces.sparkSession)
    salted_df = pieces.withColumn(
        "lane", pmod(xxhash64("doc_id", "piece"), lit(n_buckets))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    counts_df = salted_df.groupBy("length", "lane").count()
    offsets_df = counts_df.select(
        "length", "lane", (running_total - col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "doc_id", "piece", "ids_crc32"
    )
    rank = col("before") + row_number().over(bucket_window) - 1
    return salted_df.join(offsets_df, ["length", "lane"]).withColumn("rank", rank)
