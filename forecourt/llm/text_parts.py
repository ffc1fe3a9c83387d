"""Split a corpus into rows of bounded size for models that read each text sequentially.

Short texts are packed into a shared *block*. A text longer than ``PART_BYTES`` gets its own block
and is split into *parts* of that size, each of which stores the preceding bytes as left context.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.arrays import lengths_to_offsets
from forecourt.llm.texts import Texts, text_blocks

Encoder = Callable[[Texts], list[bytes]]
PART_BYTES = 1 << 20
LEAD_BYTES = 8
_ROW = pa.schema(
    {
        "block": pa.int64(),
        "part": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "data": pa.binary(),
    }
)


class Part(NamedTuple):
    """A group of ``texts``, ordered longest first.

    If ``lead`` is non-empty, the part continues a single long text and ``lead`` is its left context.
    """

    doc_ids: list[int]
    texts: list[bytes]
    lead: bytes = b""

    @classmethod
    def from_row(cls, row: dict) -> "Part":
        """Deserialize a row produced by ``build_part_rows``."""
        data = zstandard.decompress(row["data"])
        bounds = (
            lengths_to_offsets(row["sizes"]) + len(data) - sum(row["sizes"])
        ).tolist()
        texts = [data[start:end] for start, end in zip(bounds, bounds[1:])]
        return cls(row["doc_ids"], texts, data[: bounds[0]])


def iter_parts(
    batches: Iterator[pa.RecordBatch], encode: Encoder, block_bytes: int
) -> Iterator[Part]:
    """Encode texts in blocks of about ``block_bytes`` and yield each block's parts in order.

    Texts of similar length are grouped together because a block's texts are read in lockstep.
    """
    sorted_batches = (
        batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
        for batch in batches
    )
    for rows, texts in text_blocks(sorted_batches, block_bytes):
        encoded, packed_part = encode(texts), Part([], [])
        doc_ids = rows["doc_id"].to_pylist()
        for index in np.argsort([-len(text) for text in encoded], kind="stable"):
            doc_id, text = doc_ids[index], encoded[index]
            if len(text) <= PART_BYTES:
                packed_part.doc_ids.append(doc_id)
                packed_part.texts.append(text)
                continue
            for start in range(0, len(text), PART_BYTES):
                context = text[max(start - LEAD_BYTES, 0) : start]
                yield Part([doc_id], [text[start : start + PART_BYTES]], context)
        if packed_part.texts:
            yield packed_part


def build_part_rows(docs: DataFrame, encode: Encoder, block_bytes: int) -> DataFrame:
    """Return one row for each ``part`` of each ``block``.

    Materialize the result so that the block and part ids stay stable.
    """

    def serialize_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        part_id = 0
        for doc_ids, texts, context in iter_parts(batches, encode, block_bytes):
            block_id, part_id = (
                (block_id, part_id + 1) if context else (block_id + 1, 0)
            )
            data = zstandard.compress(b"".join([context, *texts]), 1)
            row = (block_id, part_id, doc_ids, list(map(len, texts)), data)
            yield pa.record_batch([[value] for value in row], _ROW)

    return docs.mapInArrow(serialize_parts, from_arrow_schema(_ROW))
