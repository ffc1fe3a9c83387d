"""Sum fixed-size arrays across tasks without collecting them all on one machine."""

from collections.abc import Callable, Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from forecourt.llm.runtime import repartition_by_group, get_shuffle_partitions

NUM_SLICES = 128
_SLICE_SCHEMA = "slice long, data binary"


def sum_partition_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, ...],
    finalize_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Sum the arrays of ``shape`` that ``partition_fn`` yields for the partitions of ``df``.

    Each task splits its partial sum into slices along the first axis. The slices are then shuffled
    and summed in double precision. The number of map tasks is capped at the number of shuffle
    partitions, regardless of input size. ``finalize_fn`` is applied to each summed slice before it
    is collected.
    """

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrays = partition_fn(batches)
        if (total := next(arrays, None)) is not None:
            for array in arrays:
                total += array
            for slice_id, values in enumerate(np.array_split(total, NUM_SLICES)):
                yield _serialize_slice(slice_id, values)

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_id, total = None, None
        for batch in batches:
            for slice_id, data in zip(batch["slice"].to_pylist(), batch["data"]):
                if slice_id == current_id:
                    total += _deserialize_slice(data.as_py())
                    continue
                if total is not None:
                    yield _serialize_slice(current_id, finalize_fn(total))
                current_id = slice_id
                total = _deserialize_slice(data.as_py()).astype(np.float64)
        if total is not None:
            yield _serialize_slice(current_id, finalize_fn(total))

    partials_df = df.coalesce(get_shuffle_partitions(df.sparkSession)).mapInArrow(
        emit_partial_sums, _SLICE_SCHEMA
    )
    totals_df = repartition_by_group(partials_df, ["slice"]).mapInArrow(
        sum_slices, _SLICE_SCHEMA
    )
    slices = [_deserialize_slice(data) for _, data in sorted(totals_df.collect())]
    return np.concatenate(slices) if slices else finalize_fn(np.zeros(shape))


def _serialize_slice(slice_id: int, array: np.ndarray) -> pa.RecordBatch:
    np.save(buffer := BytesIO(), array)
    return pa.record_batch(
        {"slice": [slice_id], "data": [zstandard.compress(buffer.getvalue(), 1)]}
    )


def _deserialize_slice(data: bytes) -> np.ndarray:
    return np.load(BytesIO(zstandard.decompress(data)))
