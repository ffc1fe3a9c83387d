"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import re
import struct
from codecs import charmap_decode
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.arrays import lengths_to_offsets, concat_ranges
from forecourt.llm.runtime import release_memory, broadcast_with_code
from forecourt.llm.texts import Texts, select_id_and_text, is_white_space, text_blocks

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_BLOCK_BYTES = 2 << 20
_ID = np.dtype("<u4")
_REMEMBERED_FRAGMENTS = 300_000
_REMEMBERED_FRAGMENT_BYTES = 32
# The second-to-last UTF-8 byte of every non-ASCII Unicode whitespace character.
_IN_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0xA0, 0x80, 0x81])
_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
# A run of Latin, Greek or Cyrillic letters, which the byte-level pre-tokenizer does not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")
# Byte-level models map printable bytes to Latin-1 and the rest to code points starting at U+0100.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_MODEL_ALPHABET = "".join(
    chr(0x100 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte)
    for byte in range(256)
)


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and return one row per piece of token ids.

    A document is split only if it exceeds ``capacity`` tokens, and only its first piece may be
    shorter than that. The output has ``doc_id``, the zero-based ``piece`` index, ``start`` and
    ``length`` in tokens, ``ids_crc32`` (a checksum of the ids as little-endian 32-bit integers)
    and, if ``with_ids`` is set, the ``ids`` themselves.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the driver can read. It defaults to
    ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory. A null or empty text yields one piece
    containing only ``eos_id``. Duplicate rows are not deduplicated; each gets its own pieces.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    encoder_bc = broadcast_with_code(
        docs.sparkSession, CachingEncoder(Tokenizer.from_file(path))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, _BLOCK_BYTES):
            ids, offsets = encoder_bc.value.encode(texts)
            ids, doc_lengths = np.insert(ids, offsets[1:], eos_id), np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            end = (
                np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
                + piece * capacity
            )
            length = np.minimum(end, capacity)
            bounds = lengths_to_offsets(length)
            columns = {
                "doc_id": np.repeat(rows["doc_id"].to_numpy(), piece_counts),
                "piece": piece.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids_crc32": [crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(bounds, ids.astype(np.int32))
            yield pa.record_batch(columns)
        # Free unused memory: the Python worker retains its encoder while the executor sorts ids.
        release_memory()

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches, PIECES + (", ids array<int>" if with_ids else "")
    )


class CachingEncoder:
    """Tokenizer wrapper that produces identical ids but caches repeated text fragments.

    A byte-level tokenizer never merges across the start of whitespace or across punctuation after
    a letter, so texts are split there. For any other tokenizer, each text is a single fragment.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}
        self._cuts = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(_PLAIN_WORD.fullmatch(token.content) for token in added_tokens)
            and not any(
                c.isspace() or c in _PUNCTUATION
                for token in added_tokens
                for c in token.content
            )
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._cuts:
            is_boundary[2:-1] = _safe_split_mask(texts.codes())
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        fragments = Texts(texts.data, bounds).arrow().dictionary_encode()
        get_cached = self._known.get
        distinct_fragments = fragments.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            get_cached(text) or self._encode(text)
            for text in distinct_fragments.tolist()
        ]
        ids = Texts.of(pa.array(encoded, pa.large_binary()).take(fragments.indices))
        offsets = ids.offsets[np.searchsorted(bounds, texts.offsets)] // _ID.itemsize
        return np.frombuffer(ids.data, _ID), offsets

    def _encode(self, fragment: bytes) -> bytes:
        text = fragment.decode(errors="replace")
        if self._cuts and _PLAIN_WORD.fullmatch(text):
            pre_token, _ = charmap_decode(fragment, "strict", _MODEL_ALPHABET)
            token_ids = [
                token.id for token in self._tokenizer.model.tokenize(pre_token)
            ]
        else:
            token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        if (
            len(fragment) <= _REMEMBERED_FRAGMENT_BYTES
            and len(self._known) < _REMEMBERED_FRAGMENTS
        ):
            self._known[fragment] = packed_ids
        return packed_ids


def _safe_split_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask over ``codes[2:]`` of bytes that a byte-level tokenizer always splits before."""
    before_prev = codes[:-2]
    prev = codes[1:-1]
    current = codes[2:]
    after_non_space = (prev > 0x20) & ((prev < 0x80) | ~_IN_WIDE_SPACE[before_prev])
    after_letter = (prev | 0x20) - np.uint8(ord("a")) < 26
    return (
        after_non_space & is_white_space(current)
        | after_letter & _IS_PUNCTUATION[current]
    )
