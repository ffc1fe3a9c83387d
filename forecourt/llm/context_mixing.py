"""Language-model scoring by online logistic context mixing, as in Mahoney's PAQ compressors.

Several predictors estimate the odds of each bit of a text. A mixer takes a weighted sum of their
log-odds, with a gate selecting the weight set by whether the word predictor is confident. An
adaptive probability map (APM) then calibrates the result. The mixer and APM are updated online,
always after the bits they train on have been scored, and are reset for each text to an initial
state fitted on all training texts. A score therefore depends only on the model and the text, not on
how the corpus is partitioned.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, pmod, xxhash64

from forecourt.llm.bit_predictors import (
    NUM_CONTEXTS,
    MATCH_PREDICTIONS,
    NUM_PREDICTORS,
    LOGIT_SCALE,
    Stream,
    model_texts,
)
from forecourt.llm.byte_cases import Cases, build_case_rows
from forecourt.llm.context_counts import (
    ContextCounts,
    choose_bucket_count,
    count_contexts,
    in_asked_order,
    iter_parts_with_rare_predictions,
)
from forecourt.llm.frequent_pairs import FrequentPairs
from forecourt.llm.runtime import SMALL_BATCH_BYTES, Workspace, get_shuffle_partitions
from forecourt.llm.sampling import sample_labelled_docs
from forecourt.llm.text_parts import Encoder, Part, build_part_rows
from forecourt.llm.texts import Texts, select_id_and_text

# Scoring holds 40 bytes of predictions in memory for each byte of a block.
BLOCK_BYTES = 1 << 20
BYTES_PER_UPDATE = 256
GATES = 2
# The APM is piecewise linear through the origin, with knots at these log-odds and their negatives.
MAP_BENDS = (1.5, 4, 15)
_WEIGHTS = GATES * NUM_PREDICTORS
_CONFIDENT = round(2 / LOGIT_SCALE)
# Fitting starts from these weights for each gate and an identity APM.
_START = np.array(
    ([1.2 / NUM_CONTEXTS] * NUM_CONTEXTS + [0.15]) * GATES + [0, 0, 1], np.float32
)
# Strength of the L2 penalty towards _START, which dominates where training data is sparse.
_RIDGE = 100
_DAMPING = 1e-3
_MAX_PASSES = 12
# Fitting stops once a step's predicted improvement is less than this fraction of the loss.
_TOLERANCE = 1e-3
_FITTED_AT_ONCE = 1 << 11
# The loss and gradient use every bit. The Hessian only affects the steps, not the optimum, so the
# warm start subsamples it at this stride, which cycles through all bit positions of a byte.
_BEND_STRIDE = 17
_SUMS = "cell long, value double"
# A large corpus is processed in this many shards, so only one shard's rare predictions are on disk.
_WAVES = 4
# Mix only a few texts at a time so that their bits stay in the CPU cache.
_TEXTS_MIXED_AT_ONCE = 12
_CACHE_LINE = 64
_EVERY_BIT = np.ones(8 * BYTES_PER_UPDATE, np.float32)
# Number of bits per log evaluation. Each is a factor from 1 to 2, so the product cannot overflow.
_BITS_PER_LOG = 16
# A bit's features are its predictions, followed by the mixed logit clipped at each knot.
_TERMS = NUM_PREDICTORS + len(MAP_BENDS)
# Maps a state to the feature coefficients: the closed-gate weights, the delta added when the gate
# is open, and the APM gains, negated and halved.
_FACTORS = -np.eye(len(_START), dtype=np.float32) / 2
_FACTORS[:_WEIGHTS, :_WEIGHTS] = LOGIT_SCALE * np.kron(
    [[1, -1], [0, 1]], np.eye(NUM_PREDICTORS)
)
# Maps each feature's two sums (over all bits and over open-gate bits) to the negative gradient.
_SLOPES = np.zeros((GATES * _TERMS, len(_START)), np.float32)
_SLOPES[:_WEIGHTS, :NUM_PREDICTORS] = LOGIT_SCALE * np.kron(
    np.eye(NUM_PREDICTORS), [[1], [-1]]
)
_SLOPES[:_WEIGHTS, NUM_PREDICTORS:_WEIGHTS] = LOGIT_SCALE * np.kron(
    np.eye(NUM_PREDICTORS), [[0], [1]]
)
_SLOPES[_WEIGHTS:, _WEIGHTS:] = np.kron(np.eye(len(MAP_BENDS)), [[1], [0]])


class ContextMixer(NamedTuple):
    """A fitted model: context counts, broadcast frequent pairs, initial state and learning rate."""

    counts: ContextCounts
    frequent: Broadcast
    start: np.ndarray
    rate: float

    def score(self, docs: DataFrame, results: Workspace | None = None) -> DataFrame:
        """Return ``doc_id``, ``score`` (log10 probability), ``n_bytes`` and ``bits_per_byte``.

        A text is encoded as its ASCII-lowercased words, each followed by a space, plus an end
        marker, so a null or blank text is one byte. A very long text is split into parts. Contexts
        and mixer state carry over between parts; only the match model is reset. Duplicate rows get
        the same result, rows with a null id are dropped, and other columns are ignored.
        """
        return self._score(
            select_id_and_text(docs),
            model_texts,
            results or Workspace(docs.sparkSession),
        )

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of bits an arithmetic coder would need for each text."""
        spark = self.counts.rows.sparkSession
        table = pa.table(
            {"doc_id": np.arange(len(texts)), "text": pa.array(texts, pa.binary())}
        )
        non_empty_df = spark.createDataFrame(table).filter(length("text") > 0)
        bits = np.zeros(len(texts))
        with Workspace(spark) as results:
            for row in self._score(non_empty_df, _to_raw_bytes, results).collect():
                bits[row.doc_id] = -row.score / math.log10(2)
        return bits

    def _score(self, docs: DataFrame, encode: Encoder, results: Workspace) -> DataFrame:
        spark, scored_shards = docs.sparkSession, []
        score_partition = partial(
            _score_texts, self.frequent, self.counts.buckets, self.start, self.rate
        )
        with Workspace(spark) as scratch:
            parts = scratch.table(build_part_rows(docs, encode, BLOCK_BYTES))
            for shard in _split_into_shards(parts):
                joined = self.counts.with_rare(shard, _read_text_stream, self.frequent)
                losses = joined.mapInArrow(
                    score_partition, "doc_id long, nats double, n_bytes long"
                )
                scored_shards.append(results.table(losses, SMALL_BATCH_BYTES))
        return reduce(DataFrame.union, scored_shards).selectExpr(
            "doc_id",
            "-nats / ln(10) AS score",
            "n_bytes",
            "nats / ln(2) / n_bytes AS bits_per_byte",
        )


def fit_context_mixer(
    docs: DataFrame,
    row_bits: int = 22,
    rate: float = 0.05,
    max_rows: int = 2000,
    max_bytes: int = 2 << 20,
    results: Workspace | None = None,
) -> ContextMixer:
    """Count the bytes that follow each context in ``docs`` and fit the mixer's initial state.

    The counts are stored in ``results``. The most frequent predictions are broadcast, in at most
    ``2 ** row_bits`` rows of 16 or 32 bytes, and the rest are joined, so ``row_bits`` does not
    affect scores. The initial state is a logistic classifier of bits with 13 weights, fitted on
    every bit of ``docs``. Identical bytes in identical contexts are aggregated first, so the texts
    are read only once. Each iteration scans all of those aggregates, so the fit is warm-started on
    a sample of at most ``max_rows`` texts and ``max_bytes``; a worse estimate needs more iterations.
    If ``docs`` is empty, every bit has probability 0.5 until a text repeats itself.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    buckets = choose_bucket_count(docs)
    with Workspace(spark) as scratch:
        cases = scratch.table(build_case_rows(docs, buckets))
        counts = count_contexts(
            cases, buckets, 1 << row_bits, results or Workspace(spark)
        )
        warm_start = _estimate_initial_state(docs, counts, max_rows, max_bytes, scratch)
        initial_state = _fit_initial_state(cases, counts, warm_start, scratch)
    return ContextMixer(counts, counts.frequent().broadcast(spark), initial_state, rate)


def _to_raw_bytes(texts: Texts) -> list[bytes]:
    return texts.arrow().to_pylist()


def _read_text_stream(row: dict) -> Stream:
    part = Part.from_row(row)
    return Stream.of(part.texts, part.lead)


def _read_case_stream(row: dict) -> Stream:
    return Cases.from_row(row).stream()


def _split_into_shards(parts: DataFrame) -> list[DataFrame]:
    """Split materialized part or case rows into disjoint shards, keeping each block together."""
    num_shards = min(
        parts.count() // (2 * get_shuffle_partitions(parts.sparkSession)) + 1, _WAVES
    )
    return [
        parts.filter(pmod(xxhash64("block"), lit(num_shards)) == n)
        for n in range(num_shards)
    ]


def _estimate_initial_state(
    docs: DataFrame,
    counts: ContextCounts,
    max_rows: int,
    max_bytes: int,
    scratch: Workspace,
) -> np.ndarray:
    """Warm-start ``_fit_initial_state`` on a sample small enough to materialize its predictions."""
    spark, buckets = docs.sparkSession, counts.buckets
    empty_frequent = FrequentPairs.of([], 0).broadcast(spark)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _predict_leave_one_out(batches, empty_frequent, buckets):
            yield pa.record_batch({"packed": [chunk.tobytes()]})

    def compute_derivatives(
        state: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            np.frombuffer(row.as_buffer(), np.int8)
            for b in batches
            for row in b["packed"]
        )
        unit_weighted = ((chunk.reshape(NUM_PREDICTORS, -1), 1) for chunk in chunks)
        yield _sum_derivatives(unit_weighted, state, _BEND_STRIDE)

    labels = docs.select("doc_id", lit(1).alias("label"))
    sample_df = sample_labelled_docs(
        docs, labels, max_rows, max_bytes, scratch
    ).repartition(8, "doc_id")
    parts = scratch.table(build_part_rows(sample_df, model_texts, BLOCK_BYTES))
    joined = counts.with_rare(parts, _read_text_stream, empty_frequent, left_out=1)
    predictions = scratch.table(
        joined.mapInArrow(predict, "packed binary"), SMALL_BATCH_BYTES
    )
    return _descend(
        lambda state: predictions.mapInArrow(
            partial(compute_derivatives, state), _SUMS
        ),
        _START,
    )


def _fit_initial_state(
    cases: DataFrame, counts: ContextCounts, warm_start: np.ndarray, scratch: Workspace
) -> np.ndarray:
    """Fit the mixer state on all bytes aggregated in the materialized ``build_case_rows`` output.

    Predictions are several times larger than their cases, so each iteration recomputes them and
    stores only the sums. Even a frequent pair appears in few cases, so none is worth broadcasting.
    """
    empty_frequent = FrequentPairs.of([], 0).broadcast(cases.sparkSession)
    shards = _split_into_shards(cases)
    buckets = counts.buckets

    def compute_derivatives(
        state: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _sum_derivatives(_predict_cases(batches, empty_frequent, buckets), state)

    def compute_partial_sums(state: np.ndarray) -> DataFrame:
        joined = (
            counts.with_rare(shard, _read_case_stream, empty_frequent, left_out=1)
            for shard in shards
        )
        shard_sums = (
            df.mapInArrow(partial(compute_derivatives, state), _SUMS) for df in joined
        )
        return reduce(
            DataFrame.union, (scratch.table(df, SMALL_BATCH_BYTES) for df in shard_sums)
        )

    return _descend(compute_partial_sums, warm_start)


def _predict_cases(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``_predict_leave_one_out`` for cases, but also yield each bit's occurrence count."""
    frequent_pairs = FrequentPairs(*frequent.value)
    for row, rare in iter_parts_with_rare_predictions(batches):
        cases = Cases.from_row(row)
        num_cases = len(cases.counts)
        sample_weights = cases.counts.astype(np.float32)
        predictions = _predict_stream(
            cases.stream(), cases.echoes(), frequent_pairs, rare, buckets
        )
        for offset in range(0, num_cases, _FITTED_AT_ONCE):
            chunk = slice(offset, min(offset + _FITTED_AT_ONCE, num_cases))
            yield predictions[:, chunk].copy().view(np.int8), sample_weights[
                chunk
            ].repeat(8)
        # Free these before loading the next part to limit peak memory.
        del cases, predictions


def _predict_leave_one_out(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast, buckets: int
) -> Iterator[np.ndarray]:
    """Yield predictions for training texts in small chunks, indexed by predictor and bit.

    Each byte is excluded from the counts that predict it; otherwise long contexts would overfit.
    """
    frequent_pairs = FrequentPairs(*frequent.value)
    for row, rare in iter_parts_with_rare_predictions(batches):
        stream = _read_text_stream(row)
        predictions = _predict_stream(
            stream, stream.echoes(), frequent_pairs, rare, buckets
        )
        positions = np.flatnonzero(stream.inside())
        for offset in range(0, len(positions), _FITTED_AT_ONCE):
            yield predictions.take(
                positions[offset : offset + _FITTED_AT_ONCE], axis=1
            ).view(np.int8)
        # Free these before loading the next part to limit peak memory.
        del stream, predictions, positions


def _descend(
    compute_partial_sums: Callable[[np.ndarray], DataFrame], state: np.ndarray
) -> np.ndarray:
    """Minimize the loss with damped Gauss-Newton steps, starting from ``state``."""
    step, best_loss = np.zeros_like(state), math.inf
    for _ in range(_MAX_PASSES):
        loss, neg_gradient, hessian = _apply_ridge_penalty(
            compute_partial_sums(state + step), state + step
        )
        if loss > best_loss:
            step /= 2
            continue
        state, best_loss = state + step, loss
        damped_hessian = hessian + _DAMPING * np.diag(hessian.diagonal())
        step = np.linalg.solve(damped_hessian, neg_gradient).astype(np.float32)
        if step @ neg_gradient / 2 <= _TOLERANCE * loss:
            return state + step
    return state


def _apply_ridge_penalty(
    partial_sums: DataFrame, state: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Aggregate per-task sums and return the L2-regularized loss, negative gradient and Hessian."""
    dim = len(state)
    totals = np.zeros(1 + dim + dim**2)
    delta = state - _START
    for index, value in partial_sums.groupBy("cell").sum("value").collect():
        totals[index] = value
    loss = totals[0]
    neg_gradient = totals[1 : 1 + dim]
    hessian = totals[1 + dim :].reshape(dim, dim)
    return (
        loss + _RIDGE * (delta @ delta) / 2,
        neg_gradient - _RIDGE * delta,
        hessian + _RIDGE * np.eye(dim),
    )


def _sum_derivatives(
    predictions: Iterator[tuple[np.ndarray, np.ndarray | int]],
    state: np.ndarray,
    stride: int = 1,
) -> pa.RecordBatch:
    """Sum ``_derivatives`` over one task's predictions, returning one row per array element."""
    sums = np.zeros(1 + len(state) + len(state) ** 2)
    for chunk, sample_weights in predictions:
        sums += _derivatives(chunk, sample_weights, state, stride)
    return pa.record_batch({"cell": np.arange(len(sums)), "value": sums})


def _derivatives(
    predictions: np.ndarray, times: np.ndarray | int, state: np.ndarray, stride: int
) -> np.ndarray:
    """Return the loss, negative gradient and Gauss-Newton Hessian in one flat array.

    ``predictions`` is indexed by predictor and bit, and ``times`` is each bit's sample weight. The
    Hessian is estimated from bits that are ``stride`` apart.
    """
    inputs, gains = predictions.astype(np.float32), state[_WEIGHTS:]
    is_confident = np.abs(predictions[NUM_CONTEXTS - 1]) >= _CONFIDENT
    gates = np.array([~is_confident, is_confident]).view(np.int8).astype(np.float32)
    gated_logits = (
        LOGIT_SCALE * state[:_WEIGHTS].reshape(GATES, NUM_PREDICTORS) @ inputs
    )
    gated_logits *= gates
    logits, clipped_logits = np.add(*gated_logits), np.empty(
        (len(MAP_BENDS), len(is_confident)), np.float32
    )
    for clipped, knot in zip(clipped_logits, MAP_BENDS):
        logits.clip(-knot, knot, out=clipped)
    gates *= (
        LOGIT_SCALE
        * gains
        @ (clipped_logits == logits).view(np.int8).astype(np.float32)
    )
    odds_against = np.exp((-gains @ clipped_logits).clip(-80, 80))
    inverse_prob = odds_against + 1
    error = odds_against / inverse_prob
    weighted_error = error * times
    neg_gradients = (
        (gates * weighted_error) @ inputs.T
    ).ravel(), clipped_logits @ weighted_error
    loss = (np.log(inverse_prob) * times).sum()

    subsampled = (
        array[..., ::stride]
        for array in (gates, inputs, clipped_logits, error, weighted_error)
    )
    gates, inputs, clipped_logits, error, weighted_error = map(
        np.ascontiguousarray, subsampled
    )
    jacobian = np.concatenate([*(gates[:, None] * inputs), clipped_logits])
    jacobian *= np.sqrt(stride * weighted_error * (1 - error))
    return np.concatenate(([loss], *neg_gradients, (jacobian @ jacobian.T).ravel()))


def _predict_stream(
    stream: Stream,
    match_codes: np.ndarray,
    frequent: FrequentPairs,
    rare: np.ndarray,
    buckets: int,
) -> np.ndarray:
    """Return a stream's predictions by predictor and position, padded for the final update."""
    predictions = np.empty(
        (NUM_PREDICTORS, len(match_codes) + BYTES_PER_UPDATE), np.int64
    )
    frequent.predict(
        stream, partial(in_asked_order, rare=rare, buckets=buckets), predictions
    )
    MATCH_PREDICTIONS.take(
        match_codes, out=predictions[NUM_CONTEXTS, : len(match_codes)], mode="clip"
    )
    return predictions


def _score_texts(
    frequent: Broadcast,
    buckets: int,
    start: np.ndarray,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's loss and size, buffering a block's output until all its parts are read."""
    totals = {}
    frequent_pairs = FrequentPairs(*frequent.value)
    for row, rare in iter_parts_with_rare_predictions(batches):
        part = Part.from_row(row)
        if not part.lead:
            if totals:
                yield pa.record_batch(totals)
            totals = {"doc_id": part.doc_ids, "nats": 0, "n_bytes": 0}
            state = np.tile(start, (len(part.texts), 1))
            mixers = state, np.full_like(state, 100)
        stream = Stream.of(part.texts, part.lead)
        predictions = _predict_stream(
            stream, stream.echoes(), frequent_pairs, rare, buckets
        )
        totals["nats"] += _read(stream, predictions, *mixers, rate)
        totals["n_bytes"] += np.array(list(map(len, part.texts)))
        # Free these before loading the next part to limit peak memory.
        del stream, predictions
    if totals:
        yield pa.record_batch(totals)


def _read(
    stream: Stream,
    found: np.ndarray,
    state: np.ndarray,
    grad_squares: np.ndarray,
    rate: float,
) -> np.ndarray:
    """Return each text's loss in nats, scoring the texts in lockstep with one mixer each.

    Texts must be sorted longest first, and ``found`` holds their predictions. The mixers' ``state``
    and the AdaGrad accumulator ``grad_squares`` are updated in place.
    """
    sizes = (stream.ends - stream.starts).tolist()
    get_buffers = cache(_MixerBuffers)
    num_active = len(sizes)
    losses = np.empty(num_active, np.float32)
    sums = np.empty((num_active, GATES, _TERMS), np.float32)
    # Padding bits get even odds, so they add no gradient. Subtract their cost of one bit each.
    nats = -8 * math.log(2) * (np.negative(sizes) % BYTES_PER_UPDATE)
    windows = sliding_window_view(found, BYTES_PER_UPDATE, axis=1).transpose(1, 0, 2)
    for offset in range(0, sizes[0], BYTES_PER_UPDATE):
        while sizes[num_active - 1] <= offset:
            num_active -= 1
        starts = stream.starts[:num_active] + offset
        coefficients = state[:num_active] @ _FACTORS
        for group_start in range(0, num_active, _TEXTS_MIXED_AT_ONCE):
            group = slice(
                group_start, min(group_start + _TEXTS_MIXED_AT_ONCE, num_active)
            )
            inputs = windows[starts[group]]
            for text_idx, size in enumerate(sizes[group]):
                if size - offset < BYTES_PER_UPDATE:
                    inputs[text_idx, :, size - offset :] = 0
            get_buffers(len(inputs)).mix(
                inputs.view(np.int8), coefficients[group], losses[group], sums[group]
            )
        neg_gradient = sums[:num_active].mT.reshape(num_active, -1) @ _SLOPES / 2
        nats[:num_active] += losses[:num_active]
        grad_squares[:num_active] += neg_gradient * neg_gradient
        state[:num_active] += rate * neg_gradient / np.sqrt(grad_squares[:num_active])
    return nats


class _MixerBuffers:
    """Preallocated buffers for mixing a group of texts between updates, indexed by text and bit.

    They are reused for every update and aligned to a cache line, so they stay in the CPU cache.
    """

    def __init__(self, texts: int):
        shape = (_TERMS + GATES + 1, texts, 8 * BYTES_PER_UPDATE)
        buffer = np.empty(4 * math.prod(shape) + _CACHE_LINE, np.uint8)
        rows = np.ndarray(shape, np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE)
        self.terms, self.both = np.split(rows[:-1].transpose(1, 0, 2), [_TERMS], axis=1)
        self.inputs, self.pieces = np.split(self.terms, [NUM_PREDICTORS], axis=1)
        self.rows = list(rows[NUM_PREDICTORS:])

    def mix(
        self,
        predictions: np.ndarray,
        coefficients: np.ndarray,
        losses: np.ndarray,
        sums: np.ndarray,
    ) -> None:
        """Fill ``losses`` per text, and ``sums`` with each feature times twice the error, by gate.

        ``predictions`` is indexed by text, predictor and bit. The gate and APM use only magnitudes,
        so the true bit does not leak into them, and the odds of its two values are reciprocal.
        """
        # Each bit has two values, used first for its logit and then for its error: one that always
        # applies, and one that applies only where the gate is open.
        *clipped_logits, ungated, gated, gate = self.rows
        is_open = (np.abs(predictions[:, NUM_CONTEXTS - 1]) >= _CONFIDENT).view(np.int8)
        self.inputs[...], gate[...] = predictions, is_open
        np.matmul(
            coefficients[:, :_WEIGHTS].reshape(-1, GATES, NUM_PREDICTORS),
            self.inputs,
            out=self.both,
        )
        gated *= gate
        ungated += gated
        for clipped, knot in zip(clipped_logits, MAP_BENDS):
            ungated.clip(-knot, knot, out=clipped)

        np.matmul(coefficients[:, None, _WEIGHTS:], self.pieces, out=self.both[:, :1])
        # A bit's loss is that of its more likely value, plus the log-odds if it was mispredicted.
        np.vecdot(ungated.clip(0, np.inf, out=gated), _EVERY_BIT, out=losses)
        centered_error = np.tanh(ungated, out=ungated)
        twice_max_prob = np.add(np.abs(centered_error, out=gated), 1, out=gated)
        products = twice_max_prob.reshape(len(losses), _BITS_PER_LOG, -1).prod(axis=1)
        losses += losses - np.log(products / 2**_BITS_PER_LOG).sum(axis=1)
        twice_error = np.add(centered_error, 1, out=ungated)
        np.multiply(twice_error, gate, out=gated)
        np.matmul(self.terms[:, None], self.both[..., None], out=sums[..., None])
