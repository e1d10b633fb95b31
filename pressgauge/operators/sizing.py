"""Choose between broadcast and shuffle joins based on table size."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    log2,
    octet_length,
    zeroifnull,
)

from pressgauge.session import stage

# Tables up to this on-disk size, estimated from the input files, are broadcast without being measured.
SMALL_FILE_BYTES = 4 << 20

# Broadcast threshold for a table's measured, uncompressed size.
BROADCAST_BYTES = 64 << 20

_BYTES_PER_FIELD = 16
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of a table's values with a full scan."""
    return df.agg(F.sum(_row_bytes(df))).first()[0] or 0


def _row_bytes(df: DataFrame) -> Column:
    lengths = [zeroifnull(octet_length(df[name].cast("string"))) for name in df.columns]
    return sum(lengths, lit(_BYTES_PER_FIELD * len(lengths)).cast("long"))


def is_broadcastable(stored_df: DataFrame) -> bool:
    """Return whether a table read directly from storage is small enough to broadcast."""
    file_bytes = estimate_size_bytes(stored_df)
    return (
        file_bytes <= SMALL_FILE_BYTES
        or file_bytes <= BROADCAST_BYTES
        and measure_size_bytes(stored_df) <= BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Prepare the lookup side of a join, such as a word list or a table with one row per publisher.

    A table known to be small is broadcast, so the other side is not shuffled and its skew does not matter.
    A larger table uses a shuffle join. It is staged to storage first so that adaptive query execution can
    split skewed partitions, which it cannot do when one side is an aggregate on the join key.
    """
    if estimate_size_bytes(df) <= SMALL_FILE_BYTES:
        return broadcast(df)
    return broadcast_stored_if_small(stage(df, "lookup"))


def broadcast_stored_if_small(stored_df: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small` for a table read directly from storage, which needs no staging."""
    if is_broadcastable(stored_df):
        return broadcast(stored_df)
    return _prepare_shuffle_join(stored_df)


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, frequency_col: str
) -> DataFrame:
    """Left-join a lookup with one row per ``key`` to rows that are heavily skewed on that key, such as word tokens.

    The lookup's ``frequency_col`` holds a positive count for each key and is dropped from the result. The most
    frequent keys are broadcast, up to the size limit, so their rows are not shuffled. The remaining rows use a shuffle
    hash join, which needs no sort. Each task therefore holds part of the lookup in memory but only streams ``rows``.
    """
    if estimate_size_bytes(lookup) <= SMALL_FILE_BYTES:
        return rows.join(broadcast(lookup.drop(frequency_col)), key, "left")
    staged = stage(lookup, "lookup")
    frequency_bucket = floor(log2(frequency_col))
    bucket_bytes = dict(
        sorted(
            staged.groupBy(frequency_bucket)
            .agg(F.sum(_row_bytes(staged.drop(frequency_col))))
            .collect(),
            reverse=True,
        )
    )
    shuffle_buckets = [
        bucket
        for bucket, total_bytes in zip(bucket_bytes, accumulate(bucket_bytes.values()))
        if total_bytes > BROADCAST_BYTES
    ]
    if not shuffle_buckets:
        return rows.join(broadcast(staged.drop(frequency_col)), key, "left")

    hot_lookup = broadcast(staged.filter(frequency_bucket > shuffle_buckets[0]))
    cold_lookup = staged.filter(frequency_bucket <= shuffle_buckets[0])
    hot_joined = rows.join(hot_lookup, key, "left")
    is_resolved = col(frequency_col).isNotNull() | col(key).isNull()
    remaining = hot_joined.filter(~is_resolved).select(*rows.columns)
    remaining = remaining.join(
        _prepare_shuffle_join(cold_lookup.drop(frequency_col)).hint("shuffle_hash"),
        key,
        "left",
    )
    return hot_joined.filter(is_resolved).drop(frequency_col).unionByName(remaining)


def _prepare_shuffle_join(stored_df: DataFrame) -> DataFrame:
    # By default Spark skips skew join handling if it adds a shuffle. Force it unless the caller has set this config.
    if stored_df.sparkSession.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        stored_df.sparkSession.conf.set(_FORCE_SKEW_JOIN_CONF, "true")
    return stored_df
