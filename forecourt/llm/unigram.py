"""An exact unigram word model with add-one smoothing, the baseline for language-model scores."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, zeroifnull

from forecourt.llm.arrays import lengths_to_offsets, segment_sums
from forecourt.llm.exchange import (
    argsort_by_bucket,
    repartition_and_sort,
    iter_rows,
    frequent_level,
    quantize_counts,
    pack_table,
    unpack_table,
)
from forecourt.llm.runtime import Workspace, broadcast_with_code, get_shuffle_partitions
from forecourt.llm.texts import Texts, select_id_and_text, index_in, text_blocks

# Bytes of training text per vocabulary hash bucket.
BUCKET_BYTES = 64 << 20
_BLOCK_BYTES = 4 << 20
_FREQUENT_WORD_BYTES = 32
_WORDS_HELD = 1_000_000
_COUNTS = pa.schema({"word": pa.binary(), "count": pa.int64()})
_EXCHANGED = "block long, bucket long, data binary"
# Sentinel bucket id for the row that holds a block's per-document totals.
_TEXTS = -1


def unigram_scores(
    docs: DataFrame, training: DataFrame, frequent: int = 400_000
) -> DataFrame:
    """Score ``docs`` with a unigram model fitted on ``training``.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``. A text's
    tokens are its words followed by an end-of-sequence (EOS) token. ``base_score`` is the sum of
    log10((c + 1) / (N + V + 1)) over them, where ``training`` has N tokens, V distinct tokens and c
    occurrences of the given token. At most ``frequent`` common words are broadcast, and any other
    word is looked up once per block of texts. This supports any vocabulary size and avoids skew
    from hot keys.

    A null text has only the EOS token. With no training text, every score is zero. Results are
    deduplicated by ``doc_id``, rows with a null id are dropped, and other columns are ignored.
    """
    spark = docs.sparkSession
    training = select_id_and_text(training)
    n_eos, train_bytes = training.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    buckets = max(get_shuffle_partitions(spark), train_bytes // BUCKET_BYTES)
    with Workspace(spark) as workspace:
        counts_df = workspace.table(_count_words_by_bucket(training, buckets))
        sum_exprs = (zeroifnull(F.sum(name)) for name in ("words", "different"))
        total_words, distinct_words = counts_df.agg(*sum_exprs).first()
        filter_frequent = partial(
            _filter_frequent_words, level=frequent_level(counts_df, frequent)
        )
        frequent_words = (
            counts_df.select("data")
            .mapInArrow(filter_frequent, "word binary, count long")
            .toArrow()
        )

        build_requests = partial(
            _build_lookup_requests,
            head=broadcast_with_code(spark, frequent_words.combine_chunks()),
            buckets=buckets,
        )
        blocks_df = workspace.table(
            select_id_and_text(docs).mapInArrow(build_requests, _EXCHANGED)
        )
        is_totals_row = col("bucket") == _TEXTS
        lookup_df = blocks_df.filter(~is_totals_row).unionByName(
            counts_df.select("bucket", "data"), True
        )
        responses_df = repartition_and_sort(
            lookup_df, buckets, "bucket", "block"
        ).mapInArrow(_serve_lookup_requests, _EXCHANGED)
        combined_df = repartition_and_sort(
            blocks_df.filter(is_totals_row).union(responses_df),
            buckets,
            "block",
            "bucket",
        )
        totals_df = combined_df.mapInArrow(
            _add_rare_word_totals,
            "doc_id long, n_words long, known long, weight double",
        )

        n_tokens = col("n_words") + 1
        log_denominator = math.log10(
            total_words + n_eos + distinct_words + bool(n_eos) + 1
        )
        scores_df = totals_df.dropDuplicates(["doc_id"]).select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("known") + int(bool(n_eos))).alias("n_known"),
            lit(total_words + n_eos).cast("long").alias("train_tokens"),
            (col("weight") + math.log10(n_eos + 1) - n_tokens * log_denominator).alias(
                "base_score"
            ),
        )
        return Workspace(spark).table(scores_df)


def _count_words_by_bucket(texts_df: DataFrame, buckets: int) -> DataFrame:
    """Count ASCII-lowercased words; return each bucket's totals and serialized counts (``data``)."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, block in text_blocks(batches, _BLOCK_BYTES):
            word_counts = (
                block.lowered().words().each().arrow().cast(pa.binary()).value_counts()
            )
            buffer.append(pa.table(word_counts.flatten(), schema=_COUNTS))
            if sum(map(len, buffer)) > _WORDS_HELD:
                yield pa.record_batch(
                    _serialize_by_bucket(_merge_word_counts(buffer), buckets)
                )
                buffer = []
        if buffer:
            yield pa.record_batch(
                _serialize_by_bucket(_merge_word_counts(buffer), buckets)
            )

    partial_counts_df = repartition_and_sort(
        texts_df.mapInArrow(count_words, "bucket long, data binary"), buckets, "bucket"
    )
    totals_schema = "words long, different long, levels array<long>"
    return partial_counts_df.mapInArrow(
        _sum_bucket_counts, f"bucket long, data binary, {totals_schema}"
    )


def _merge_word_counts(counts: list[pa.Table]) -> pa.Table:
    words, partial_counts = (
        column.combine_chunks() for column in pa.concat_tables(counts).columns
    )
    encoded = words.dictionary_encode()
    sums = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(sums, encoded.indices.to_numpy(), partial_counts.to_numpy())
    return pa.table([encoded.dictionary, sums], schema=_COUNTS)


def _serialize_by_bucket(words: pa.Table, buckets: int) -> dict[str, pa.Array]:
    hashes = Texts.of(words["word"].combine_chunks()).words().hashes()
    order, spans = argsort_by_bucket(hashes, buckets)
    words = words.take(order)
    data = [pack_table(words[span]) for span in spans.values()]
    return {
        "bucket": pa.array(list(spans), pa.int64()),
        "data": pa.array(data, pa.binary()),
    }


def _sum_bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, rows in groupby(iter_rows(batches), itemgetter("bucket")):
        buffer, n_pending = [], 0
        for row in rows:
            buffer.append(unpack_table(row["data"]))
            if (n_pending := n_pending + len(buffer[-1])) > _WORDS_HELD:
                buffer = [_merge_word_counts(buffer)]
                n_pending = 0
        table = _merge_word_counts(buffer)
        counts = table["count"].to_numpy()
        level_histogram = np.bincount(quantize_counts(counts))
        totals = {
            "words": [counts.sum()],
            "different": [len(counts)],
            "levels": [level_histogram],
        }
        yield pa.record_batch(
            {"bucket": [bucket], "data": [pack_table(table)], **totals}
        )


def _filter_frequent_words(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        table = unpack_table(row["data"])
        is_short = pc.binary_length(table["word"]).to_numpy() <= _FREQUENT_WORD_BYTES
        is_frequent = quantize_counts(table["count"].to_numpy()) >= level
        yield from table.filter(is_short & is_frequent).to_batches()


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], head: Broadcast, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-bucket lookup requests for each block's distinct words missing from ``head``.

    Each block also yields one totals row, which holds each document's ``weight`` from the frequent
    words and the dictionary codes of its ``rare`` words.
    """
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, (rows, texts) in enumerate(
        text_blocks(batches, _BLOCK_BYTES), first_block_id
    ):
        words = texts.lowered().words()
        vocabulary, codes = words.vocabulary()
        vocabulary = vocabulary.cast(pa.binary())
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        counts[index_in(head.value["word"], vocabulary)] = head.value[
            "count"
        ].to_numpy()
        counts = counts[:-1]
        missing_codes = np.flatnonzero(counts == 0).astype(np.int32)
        requests = _serialize_by_bucket(
            pa.table({"word": vocabulary.take(missing_codes), "code": missing_codes}),
            buckets,
        )
        yield pa.record_batch(
            {"block": np.full(len(requests["bucket"]), block_id), **requests}
        )

        rare_positions = np.flatnonzero((counts == 0).take(codes))
        totals = {
            "doc_id": rows["doc_id"],
            "n_words": np.diff(words.offsets),
            "weight": segment_sums(np.log10(counts + 1).take(codes), words.offsets),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, words.offsets), codes[rare_positions]
            ),
        }
        data = pack_table(pa.table(totals))
        yield pa.record_batch({"block": [block_id], "bucket": [_TEXTS], "data": [data]})


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``count`` of each requested ``code``. A bucket's counts row must come first."""
    for _, rows in groupby(iter_rows(batches), itemgetter("bucket")):
        counts = _COUNTS.empty_table()
        requests = []
        n_pending = 0
        for row in rows:
            table = unpack_table(row["data"])
            if row["block"] is None:
                counts = table
                continue
            requests.append(row | {"data": table})
            if (n_pending := n_pending + len(table)) > _WORDS_HELD:
                yield _build_lookup_responses(requests, counts)
                requests, n_pending = [], 0
        if requests:
            yield _build_lookup_responses(requests, counts)


def _build_lookup_responses(requests: list[dict], counts: pa.Table) -> pa.RecordBatch:
    tables = [row["data"] for row in requests]
    indices = index_in(
        pa.concat_tables(tables)["word"], counts["word"].combine_chunks()
    )
    matched_counts = np.append(counts["count"].to_numpy(), 0)[indices]
    counts_by_request = np.split(matched_counts, np.cumsum(list(map(len, tables[:-1]))))
    responses = (
        pa.table({"code": t["code"], "count": c})
        for t, c in zip(tables, counts_by_request)
    )
    rows = [
        row | {"data": pack_table(response)}
        for row, response in zip(requests, responses)
    ]
    return pa.RecordBatch.from_pylist(rows)


def _add_rare_word_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add rare words to each document's totals. A block's totals row must precede its responses."""
    for _, rows in groupby(iter_rows(batches), itemgetter("block")):
        partial_totals, *responses = (unpack_table(row["data"]) for row in rows)
        rare = partial_totals["rare"].combine_chunks()
        codes = rare.flatten().to_numpy()
        offsets = lengths_to_offsets(rare.value_lengths().to_numpy())
        counts = np.zeros(codes.max(initial=0) + 1, np.int64)
        for response in responses:
            counts[response["code"].to_numpy()] = response["count"].to_numpy()
        totals = {
            name: partial_totals[name].to_numpy() for name in ("doc_id", "n_words")
        }
        n_known = totals["n_words"] - segment_sums(counts[codes] == 0, offsets)
        weight = partial_totals["weight"].to_numpy() + segment_sums(
            np.log10(counts[codes] + 1), offsets
        )
        yield pa.record_batch(totals | {"known": n_known, "weight": weight})
    # Python workers are reused, so release Arrow's hash table memory for later tasks.
    pa.default_memory_pool().release_unused()
