"""Filter wide rows by an ID list that is too large to broadcast, without shuffling non-matching rows.

A size-bounded Bloom filter (Bloom, 1970) is built from the IDs and broadcast instead. It is stored as a table with one
bitmap per block. All bits for an ID fall in the same block, so testing a row takes a single lookup.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from pressgauge.operators import sizing
from pressgauge.session import stage

# bitmap_construct_agg() builds bitmaps of 2**15 bits.
_BLOCK_BITS = 15

# Caps the filter at 64 MB. The false positive rate is 1 in 200 for up to 33 million IDs, and 1 in 6 at 140 million.
MOST_BLOCKS = 1 << 14
_BITS_PER_ID = 16
_NUM_HASHES = 3


def filter_by_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` appears in the same column of ``ids``. Null keys never match."""
    distinct_ids = stage(ids.select(key).dropna().distinct(), "ids")
    candidates = (
        rows
        if sizing.is_broadcastable(distinct_ids)
        else IdBloomFilter(distinct_ids, key).split(rows, key)[0]
    )
    # Use an inner join because the optimizer would push a semi join below the Bloom filter.
    return candidates.join(sizing.broadcast_stored_if_small(distinct_ids), key).select(
        *rows.columns
    )


def flag_ids(rows: DataFrame, ids: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Return all rows with a boolean ``flag_col`` marking those that :func:`filter_by_ids` would keep."""
    distinct_ids = stage(
        ids.select(key, lit(True).alias(flag_col)).dropna().distinct(), "ids"
    )
    candidates, unmatched = (
        (rows, rows.limit(0))
        if sizing.is_broadcastable(distinct_ids)
        else IdBloomFilter(distinct_ids, key).split(rows, key)
    )
    joined = candidates.join(
        sizing.broadcast_stored_if_small(distinct_ids), key, "left"
    )
    return joined.select(*rows.columns, isnotnull(flag_col).alias(flag_col)).union(
        unmatched.withColumn(flag_col, lit(False))
    )


class IdBloomFilter:
    """A blocked Bloom filter over an integer column. Building it scans the input twice."""

    def __init__(self, ids: DataFrame, key: str):
        required_blocks = (
            ids.agg(approx_count_distinct(key)).first()[0]
            * _BITS_PER_ID
            / (1 << _BLOCK_BITS)
        )
        self._blocks = min(max(math.ceil(required_blocks), 1), MOST_BLOCKS)
        bits = ids.select(
            self._block(key).alias("_block"),
            explode(array(*self._bits(key))).alias("bit"),
        )
        # Repartition first, or each task would build and shuffle a nearly empty copy of every bitmap.
        by_block = bits.repartition("_block").groupBy("_block")
        self._bitmaps = stage(
            by_block.agg(bitmap_construct_agg("bit").alias("_bitmap")), "id-filter"
        )

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches on ``key``, without a shuffle."""
        probed = rows.join(
            broadcast(self._bitmaps), self._block(key) == col("_block"), "left"
        )
        might_contain = reduce(
            Column.__and__,
            map(_is_bit_set, self._bits(key)),
            col("_bitmap").isNotNull(),
        )
        return tuple(
            probed.filter(predicate).drop("_block", "_bitmap")
            for predicate in (might_contain, ~might_contain)
        )

    def _block(self, key: str) -> Column:
        return (
            shiftrightunsigned(_hash_key(key), _NUM_HASHES * _BLOCK_BITS) % self._blocks
        )

    @staticmethod
    def _bits(key: str) -> list[Column]:
        shifted_hashes = (
            shiftright(_hash_key(key), hash_index * _BLOCK_BITS)
            for hash_index in range(_NUM_HASHES)
        )
        return [
            shifted_hash.bitwiseAND((1 << _BLOCK_BITS) - 1)
            for shifted_hash in shifted_hashes
        ]


def _hash_key(key: str) -> Column:
    return xxhash64(col(key).cast("long"))


def _is_bit_set(bit: Column) -> Column:
    byte = substring("_bitmap", shiftright(bit, 3).cast("int") + 1, 1)
    return (
        getbit(conv(F.hex(byte), 16, 10).cast("int"), bit.bitwiseAND(7).cast("int"))
        == 1
    )
