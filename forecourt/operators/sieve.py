"""A semi join with a Bloom filter prefilter, so that few non-matching rows are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from forecourt.operators.folding import bit_at

# The Bloom filter has at most 2 ** _WORD_BITS rows (8 MB), regardless of the number of keys.
_WORD_BITS = 19


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``, which must hold integers."""
    return sifted(rows, keys).join(keys, keys.columns, "left_semi")


def sifted(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all ``filter_by_keys`` matches plus some false positives, without shuffling ``rows``.

    Each key sets two bits of a broadcast Bloom filter, which drops most non-matching rows in the
    scan stage. The false positive rate grows with the number of keys.
    """
    key_hash = xxhash64(*(col(name).cast("bigint") for name in keys.columns))
    word = shiftrightunsigned(key_hash, 64 - _WORD_BITS)
    bit1, bit2 = (
        bit_at(shiftright(key_hash, n).bitwiseAND(63).cast("int")) for n in (0, 6)
    )
    mask = bit1.bitwiseOR(bit2)
    bloom_filter = keys.groupBy(word.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    might_match = (word == col("sieve_word")) & (
        mask.bitwiseAND(col("sieve_bits")) == mask
    )
    return rows.join(broadcast(bloom_filter), might_match, "left_semi")
