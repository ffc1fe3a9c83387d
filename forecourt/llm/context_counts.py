"""Count the (context, next byte) pairs of a corpus in a table that scales with the corpus.

Counts are hash-partitioned into buckets, whose number depends on the corpus size. Predictions for
the most frequent pairs are broadcast, and each block of texts sends one lookup request per bucket
for the rest. As a result, no context is dropped, shares counts with another or becomes a hot key.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from forecourt.llm.arrays import (
    dictionary_encode,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from forecourt.llm.bit_predictors import (
    LONGEST_ORDER_INDEX,
    PAIR_COUNT_DTYPE,
    WORD_CONTEXT_INDEX,
    Stream,
    Table,
    reduce_context_order,
)
from forecourt.llm.byte_cases import Cases
from forecourt.llm.exchange import (
    argsort_by_bucket,
    repartition_and_sort,
    iter_rows,
    frequent_level,
    quantize_counts,
    packed,
    unpack_array,
)
from forecourt.llm.frequent_pairs import ENTRY_DTYPE, FrequentPairs
from forecourt.llm.runtime import (
    SMALL_BATCH_BYTES,
    Workspace,
    release_memory,
    get_shuffle_partitions,
)

StreamReader = Callable[[dict], Stream]
# Bytes of training text per bucket. Each byte produces at most four pairs.
BUCKET_BYTES = 8 << 20
_PAIRS_HELD = 2_000_000
_MERGED_AT_ONCE = 1 << 13
_EXCHANGED = "block long, part int, bucket long, data binary"


class ContextCounts(NamedTuple):
    """Bucketed pair counts. ``rows`` stores each bucket's counts, sorted by pair, in ``data``.

    Pairs whose quantized count is at least ``frequent_level`` are broadcast.
    """

    rows: DataFrame
    buckets: int
    frequent_level: int

    def frequent(self) -> FrequentPairs:
        """Collect the predictions for the frequent pairs to broadcast."""
        select_frequent = partial(_select_frequent_pairs, level=self.frequent_level)
        collected = (
            self.rows.select("data")
            .mapInArrow(select_frequent, "data binary, size long")
            .toArrow()
        )
        entries = (
            unpack_array(data.as_py(), ENTRY_DTYPE) for data in collected["data"]
        )
        return FrequentPairs.of(entries, sum(collected["size"].to_pylist()))

    def with_rare(
        self,
        parts_df: DataFrame,
        read: StreamReader,
        frequent: Broadcast,
        left_out: int = 0,
    ) -> DataFrame:
        """Union the stored ``parts_df`` with predictions for its pairs missing from ``frequent``.

        Consume the result with ``iter_parts_with_rare_predictions``. ``read`` decodes a row into a
        stream. Each pair is predicted with ``left_out`` of its own occurrences held out.
        """
        num_partitions = max(
            get_shuffle_partitions(parts_df.sparkSession), self.buckets // 2
        )
        requests_df = parts_df.mapInArrow(
            partial(_build_lookup_requests, read, frequent, self.buckets), _EXCHANGED
        )
        lookup_df = requests_df.unionByName(
            self.rows.select("bucket", "data"), allowMissingColumns=True
        )
        lookup_df = repartition_and_sort(lookup_df, num_partitions, "bucket", "block")
        responses_df = lookup_df.mapInArrow(
            partial(_process_lookup_requests, left_out=left_out), _EXCHANGED
        )
        combined_df = parts_df.unionByName(responses_df, allowMissingColumns=True)
        return repartition_and_sort(
            combined_df, num_partitions, "block", "part", "bucket"
        )


def choose_bucket_count(texts_df: DataFrame) -> int:
    """Return the number of buckets for the pair counts, based on the size of ``texts_df``."""
    total_bytes = texts_df.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    return max(
        get_shuffle_partitions(texts_df.sparkSession), total_bytes // BUCKET_BYTES
    )


def count_contexts(
    cases_df: DataFrame, buckets: int, max_broadcast_pairs: int, results: Workspace
) -> ContextCounts:
    """Count the pairs in ``build_case_rows`` output. At most ``max_broadcast_pairs`` are broadcast."""
    spark = cases_df.sparkSession
    partial_counts_df = cases_df.mapInArrow(
        partial(_count_pairs, buckets=buckets), "bucket long, data binary"
    )
    shuffled_df = repartition_and_sort(
        partial_counts_df, max(get_shuffle_partitions(spark), buckets // 2), "bucket"
    )
    counts_df = shuffled_df.mapInArrow(
        _reduce_bucket_counts, "bucket long, data binary, levels array<long>"
    )
    counts_df = results.table(counts_df, SMALL_BATCH_BYTES)
    return ContextCounts(
        counts_df, buckets, frequent_level(counts_df, max_broadcast_pairs)
    )


def iter_parts_with_rare_predictions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each part in a ``with_rare`` partition, in order, with its rare-pair predictions."""
    release_memory()
    for _, (part_row, *responses) in groupby(
        iter_rows(batches), itemgetter("block", "part")
    ):
        predictions = (
            unpack_array(response["data"], np.int64) for response in responses
        )
        yield part_row, np.concatenate([np.empty(0, np.int64), *predictions])


def in_asked_order(pairs: np.ndarray, rare: np.ndarray, buckets: int) -> np.ndarray:
    """Reorder a part's ``rare`` predictions from bucket order to match the requested ``pairs``."""
    predictions = np.empty(len(pairs), np.int64)
    predictions[argsort_by_bucket(splitmix64(pairs >> 8), buckets)[0]] = rare
    return predictions


def _partition_by_bucket(
    values: np.ndarray, pairs: np.ndarray, buckets: int
) -> dict[str, pa.Array]:
    order, spans = argsort_by_bucket(splitmix64(pairs >> 8), buckets)
    data = [packed(values.take(order[span])) for span in spans.values()]
    return {
        "bucket": pa.array(list(spans), pa.int64()),
        "data": pa.array(data, pa.binary()),
    }


def _build_pair_counts(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    run_starts = np.flatnonzero(run_start_mask(pairs))
    pair_counts = np.empty(len(run_starts), PAIR_COUNT_DTYPE)
    pair_counts["pair"] = pairs[run_starts]
    pair_counts["count"] = np.diff(
        lengths_to_offsets(counts[order])[run_starts], append=counts.sum()
    )
    return pair_counts


def _merge_pair_counts(runs: list[np.ndarray]) -> np.ndarray:
    """Merge sorted runs of pair counts, one small key range at a time to limit peak memory."""
    bounds = max(runs, key=len)["pair"][_MERGED_AT_ONCE::_MERGED_AT_ONCE]
    chunks_by_range = zip(
        *(np.split(run, np.searchsorted(run["pair"], bounds)) for run in runs)
    )
    columns_by_range = (
        [np.concatenate([c[name] for c in chunks]) for name in PAIR_COUNT_DTYPE.names]
        for chunks in chunks_by_range
    )
    return np.concatenate(
        [_build_pair_counts(*columns).view(np.int64) for columns in columns_by_range]
    ).view(PAIR_COUNT_DTYPE)


def _count_pairs(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate pair counts before the shuffle, since most pairs repeat.

    Counts for lower context orders are rolled up from higher ones.
    """

    def flush(context_index: int) -> Iterator[pa.RecordBatch]:
        pair_counts = _merge_pair_counts(buffers.pop(context_index))
        yield pa.record_batch(
            _partition_by_bucket(pair_counts, pair_counts["pair"], buckets)
        )
        for order_index in reversed(
            range(LONGEST_ORDER_INDEX if context_index == LONGEST_ORDER_INDEX else 0)
        ):
            pair_counts = _build_pair_counts(
                reduce_context_order(pair_counts["pair"], order_index),
                pair_counts["count"],
            )
            yield pa.record_batch(
                _partition_by_bucket(pair_counts, pair_counts["pair"], buckets)
            )

    buffers: dict[int, list[np.ndarray]] = {}
    for cases in map(Cases.from_row, iter_rows(batches)):
        stream = cases.stream()
        for context_index in (LONGEST_ORDER_INDEX, WORD_CONTEXT_INDEX):
            buffers.setdefault(context_index, []).append(
                _build_pair_counts(stream.pairs(context_index), cases.counts)
            )
            if sum(map(len, buffers[context_index])) > _PAIRS_HELD:
                yield from flush(context_index)
    for context_index in list(buffers):
        yield from flush(context_index)


def _reduce_bucket_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for bucket, rows in groupby(iter_rows(batches), itemgetter("bucket")):
        runs, num_buffered = [], 0
        for row in rows:
            runs.append(unpack_array(row["data"], PAIR_COUNT_DTYPE))
            if (num_buffered := num_buffered + len(runs[-1])) > _PAIRS_HELD // 2:
                runs, num_buffered = [_merge_pair_counts(runs)], 0
        pair_counts = _merge_pair_counts(runs)
        level_histogram = np.bincount(quantize_counts(pair_counts["count"]))
        yield pa.record_batch(
            {
                "bucket": [bucket],
                "data": [packed(pair_counts)],
                "levels": [level_histogram],
            }
        )


def _predict(
    pairs: np.ndarray, pair_counts: np.ndarray, left_out: int = 0
) -> np.ndarray:
    """Return predictions for sorted ``pairs``, using only the bucket's counts for their contexts."""
    contexts = pairs[run_start_mask(pairs >> 8)] >> 8
    starts, ends = np.searchsorted(pair_counts["pair"] >> 8, [contexts, contexts + 1])
    return Table.of(
        pair_counts.take(concat_ranges(starts, ends - starts)), left_out
    ).predict(pairs)


def _select_frequent_pairs(
    batches: Iterable[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        pair_counts = unpack_array(row["data"], PAIR_COUNT_DTYPE)
        levels = quantize_counts(pair_counts["count"])
        pairs = pair_counts["pair"][levels >= level]
        entries = np.empty(len(pairs), ENTRY_DTYPE)
        entries["pair"], entries["prediction"] = pairs, _predict(pairs, pair_counts)
        entries["level"] = levels[levels >= level]
        yield pa.record_batch({"data": [packed(entries)], "size": [len(entries)]})


def _build_lookup_requests(
    read: StreamReader,
    frequent: Broadcast,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each part's distinct pairs that are missing from the broadcast, grouped by bucket."""
    release_memory()
    frequent_pairs = FrequentPairs(*frequent.value).without_predictions()
    for row in iter_rows(batches):
        pairs = frequent_pairs.lacking(read(row))
        requests = _partition_by_bucket(pairs, pairs, buckets)
        num_requests = len(requests["bucket"])
        part_keys = {
            "block": np.full(num_requests, row["block"]),
            "part": np.full(num_requests, row["part"], np.int32),
        }
        yield pa.record_batch(part_keys | requests)


def _process_lookup_requests(
    batches: Iterator[pa.RecordBatch], left_out: int
) -> Iterator[pa.RecordBatch]:
    """Yield predictions in request order. Each bucket's counts row must precede its requests."""
    for _, rows in groupby(iter_rows(batches), itemgetter("bucket")):
        pair_counts = np.empty(0, PAIR_COUNT_DTYPE)
        requests = []
        num_buffered = 0
        for row in rows:
            if row["block"] is None:
                pair_counts = unpack_array(row["data"], PAIR_COUNT_DTYPE)
                continue
            requests.append(row | {"data": unpack_array(row["data"], np.int64)})
            if (
                num_buffered := num_buffered + len(requests[-1]["data"])
            ) > _PAIRS_HELD // 2:
                yield _build_lookup_response(requests, pair_counts, left_out)
                requests, num_buffered = [], 0
        if requests:
            yield _build_lookup_response(requests, pair_counts, left_out)


def _build_lookup_response(
    requests: list[dict], pair_counts: np.ndarray, left_out: int
) -> pa.RecordBatch:
    pairs, codes = dictionary_encode(np.concatenate([row["data"] for row in requests]))
    predictions = _predict(pairs, pair_counts, left_out)
    responses = np.split(
        predictions[codes], np.cumsum([len(row["data"]) for row in requests[:-1]])
    )
    key_types = {"block": pa.int64(), "part": pa.int32(), "bucket": pa.int64()}
    columns = {
        name: pa.array([row[name] for row in requests], dtype)
        for name, dtype in key_types.items()
    }
    return pa.record_batch(columns | {"data": list(map(packed, responses))})
