"""Documents as blocks of UTF-8 bytes, and their words, for vectorised work inside tasks."""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from forecourt.llm.arrays import lengths_to_offsets, splitmix64, slices_by_weight
from forecourt.llm.runtime import release_memory

BLOCK_BYTES = 1 << 20
SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"
# Entry n keeps the first n bytes of a little-endian 64-bit value.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_SEPARATORS = string.punctuation.encode() + bytes(range(SPACE))
_PUNCTUATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_ALPHANUMERIC_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else SPACE for code in range(256)
).lower()
# Latin-1, general and CJK punctuation and spaces.
_UNICODE_PUNCTUATION_PATTERN = re.compile(r"[\x85\xa0-\xbf\u2000-\u206f\u3000-\u3020]")
# Thai, Lao, Myanmar, Khmer, kana and Han, which are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
)
_FULL_WIDTH_PUNCTUATION_PATTERN = re.compile(r"[\uff01-\uff0f\uff1a-\uff20]")


def select_id_and_text(docs: DataFrame, *others: str | Column) -> DataFrame:
    """``doc_id``, ``text`` and ``others`` of the rows that have an id; a null text is empty."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *others,
    )


def get_escaped_columns(rows: DataFrame) -> list[Column]:
    """All columns of ``rows``, even if their names have dots or backticks."""
    return [col("`" + name.replace("`", "``") + "`") for name in rows.columns]


class Texts(NamedTuple):
    """Several texts in one buffer. Text ``i`` is ``data[offsets[i] : offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """The values of an Arrow string or binary array that has no nulls."""
        offsets, buffer = _layout(column)
        return cls(
            buffer[int(offsets[0]) : int(offsets[-1])].to_pybytes(),
            offsets - offsets[0],
        )

    def codes(self) -> np.ndarray:
        """The buffer as an array of bytes."""
        return np.frombuffer(self.data, np.uint8)

    def lowered(self) -> "Texts":
        """The texts with A to Z in lower case."""
        return Texts(self.data.lower(), self.offsets)

    def normalised(self) -> "Texts":
        """The texts in lower case in every script, with spaces for punctuation and controls."""
        texts = [
            (
                text.lower()
                if text.isascii()
                else _UNICODE_PUNCTUATION_PATTERN.sub(
                    " ", text.decode(errors="replace").lower()
                ).encode()
            )
            for text in self.arrow().to_pylist()
        ]
        return Texts(
            b"".join(texts).translate(_PUNCTUATION_TABLE),
            lengths_to_offsets(list(map(len, texts))),
        )

    def spaced_out(self) -> "Texts":
        """The texts with each character of a script that has no spaces as a word of its own."""
        wide = np.flatnonzero(self.codes() >= 0xE0)
        texts = self.arrow().to_pylist()
        for number in np.flatnonzero(np.diff(np.searchsorted(wide, self.offsets))):
            text = _FULL_WIDTH_PUNCTUATION_PATTERN.sub(
                " ", texts[number].decode(errors="replace")
            )
            texts[number] = _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text).encode()
        return Texts(b"".join(texts), lengths_to_offsets(list(map(len, texts))))

    def arrow(self) -> pa.Array:
        """The texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def words(self) -> "Words":
        """The runs of bytes other than ASCII white space (space, and tab to carriage return)."""
        inside = ~is_white_space(self.codes())
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.offsets] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def terms(self) -> "Words":
        """The runs of ASCII letters, digits and other scripts, with A to Z in lower case."""
        return Texts(self.data.translate(_ALPHANUMERIC_TABLE), self.offsets).words()


class Words(NamedTuple):
    """The words of several texts. Text ``i`` has words ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def each(self) -> Texts:
        """Every word as a text of its own."""
        return Texts(
            self.data.translate(None, WHITE_SPACE),
            lengths_to_offsets(self.ends - self.starts),
        )

    def spaced(self) -> "Words":
        """The same words in a new buffer, where exactly one space follows each."""
        bounds = lengths_to_offsets(self.ends - self.starts + 1)
        in_word = np.ones(bounds[-1], bool)
        in_word[bounds[1:] - 1] = False
        codes = np.full(bounds[-1], SPACE, np.uint8)
        codes[in_word] = self.each().codes()
        return Words(codes.tobytes(), bounds[:-1], bounds[1:] - 1, self.offsets)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The different words, and for every word its index among them."""
        encoded = self.each().arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        eights = sliding_int_view(self.data, np.uint64)
        lengths = self.ends - self.starts
        hashes = splitmix64(
            eights[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.astype(np.uint64)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = lengths[longer] - done
            part = (
                eights[self.starts[longer] + done] & LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = splitmix64(splitmix64(hashes[longer]) ^ part)
            longer = longer[left > 8]
        for word in longer:
            hashes[word] = xxhash.xxh64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes


def text_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Rows with their ``text`` column as ``Texts``, about ``size`` bytes of whole texts at once.

    A task that passes its iterator of batches first gives up the memory that earlier tasks left.
    """
    if isinstance(batches, Iterator):
        release_memory()
    for batch in batches:
        for block in slices_by_weight(_layout(batch["text"])[0], size):
            rows = batch[block]
            yield rows, Texts.of(rows["text"])


def index_in(values: pa.Array, listed: pa.Array) -> np.ndarray:
    """The index of each value in ``listed``; -1 where it is missing."""
    return pc.index_in(values, listed).fill_null(-1).to_numpy()


def is_white_space(codes: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (codes == SPACE) | (codes - np.uint8(0x09) < 5)


def sliding_int_view(data: bytes, kind: type) -> np.ndarray:
    """The little-endian integer that starts at each byte of ``data``, with zeros past the end."""
    return np.ndarray(
        len(data), np.dtype(kind).newbyteorder("<"), data + bytes(8), strides=(1,)
    )


def _layout(column: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    column = column.cast(pa.large_binary())
    _, offsets, buffer = column.buffers()
    if not len(column):
        return np.zeros(1, np.int64), pa.py_buffer(b"")
    return np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset), buffer
