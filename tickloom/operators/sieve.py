"""Bloom filter pre-filtering, to avoid shuffling rows that cannot match.

A key set is encoded as a Bloom filter, stored in a broadcast table of bounded size, so keys outside
the set can be ruled out map-side. The filter has no false negatives. With many millions of keys
the false positive rate rises, which increases shuffle volume but does not affect results.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 20
"""Maximum number of rows in a Bloom filter. Each row holds one 64-bit word."""

_BITS_PER_KEY = 3


def key_hash(keys: Sequence[str]) -> Column:
    """Return the ``hash`` column expected by ``split_by_bloom_filter``. Null keys count as equal."""
    return F.xxhash64(*keys).alias("hash")


def split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key_hash`` is definitely not in ``hashes`` and possible matches."""
    word_index, bit_mask = _place(F.col("hash"))
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = _place(F.xxhash64(*keys))
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    is_hit = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return joined.filter(~is_hit).drop(*bloom_filter.columns), joined.filter(
        is_hit
    ).drop(*bloom_filter.columns)


def _place(hash_value: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a hash."""
    one = F.lit(1).cast("long")
    shifts = (
        F.shiftright(hash_value, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    single_bit_masks = (F.call_function("shiftleft", one, shift) for shift in shifts)
    bit_mask = reduce(lambda left, right: left.bitwiseOR(right), single_bit_masks)
    return (
        F.shiftright(hash_value, 6 * _BITS_PER_KEY).bitwiseAND(MAX_WORDS - 1),
        bit_mask,
    )
