"""Bloom filter join for wide rows with a low match rate. Rows rejected by the filter are never shuffled.

An operator's per-document results become too large to broadcast long before they cover most documents. Their keys
still fit in a Bloom filter, and only rows that pass the filter enter the exact join. The filter never affects the
result: its size is capped, and beyond about 20 million keys it only produces more false positives.
"""

from __future__ import annotations

from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from titlekit.sources.scratch import StagedTable

# Blocked Bloom filter stored as a table of 64-bit words. Each key sets a few bits within a single word.
_MOST_WORDS = 1 << 20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


def bloom_filter_join(
    rows: DataFrame,
    other: StagedTable,
    on: str,
    how: Literal["inner", "left", "anti"] = "inner",
) -> DataFrame:
    """Join on a key that has the same type on both sides, broadcasting ``other`` if its measured size allows.

    Otherwise broadcast its Bloom filter; adaptive query execution splits skewed partitions among the rows that pass.
    """
    if other.fits_broadcast():
        return rows.join(broadcast(other.rows), on, how)
    word_index, key_mask = _bloom_word_and_mask(
        xxhash64(on), min(_MOST_WORDS, 1 + other.count // _KEYS_PER_WORD)
    )
    bloom_filter = other.rows.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_mask")
    )
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = col("_mask").bitwiseAND(key_mask).eqNullSafe(key_mask)
    joined = probed.filter(might_match).drop("_word", "_mask").join(other.rows, on, how)
    if how == "inner":
        return joined
    return joined.unionByName(
        probed.filter(~might_match).drop("_word", "_mask"), allowMissingColumns=True
    )


def _bloom_word_and_mask(key_hash: Column, words: int) -> tuple[Column, Column]:
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % words, reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
