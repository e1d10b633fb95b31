"""Approximate aggregates from fixed-size sketches, for data whose cardinality is too high for exact counts.

Every task builds its own sketches. They are merged in two stages, so that a group which occurs in every
task of a large job does not send all its sketches to one reducer.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
)

_MERGE_SHARDS = 64

# KLL with k = 1000 has a rank error under 0.3% at 99% confidence.
_KLL_K = 1000

# HyperLogLog with 2**14 registers has a standard error of 0.8%, and is nearly exact at low cardinality.
_HLL_LOG_REGISTERS = 14

# A frequent-items sketch that tracks m items overestimates a count by at most this factor times N / m.
_FREQUENT_ITEMS_ERROR = 3.5
_MAX_ITEMS_TRACKED = 1_000_000


def approx_quantiles(
    df: DataFrame, key: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Estimate an integer column's percentiles as ``percent, n, value``, per key and overall (null key).

    Each returned value occurs in its group, at a rank well within one percentage point of ``percent``.
    """
    sketches = _sketch_per_shard(
        df.dropna(subset=[key, value_col]),
        [key],
        kll_sketch_agg_bigint(value_col, _KLL_K),
    )
    merged = sketches.rollup(key).agg(
        F.sum("n").alias("n"), kll_merge_agg_bigint("sketch", _KLL_K).alias("sketch")
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percent / 100 for percent in percents])
    )
    rows = arrays_zip(lit([*percents]).alias("percent"), quantiles.alias("value"))
    return (
        merged.filter("n > 0")
        .select(key, "n", inline(rows))
        .select(key, "percent", "n", "value")
    )


def approx_distinct(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the exact count ``n`` and estimated ``n_distinct``, per key and overall (null key)."""
    sketches = _sketch_per_shard(
        df.dropna(subset=[key, value_col]),
        [key],
        hll_sketch_agg(value_col, _HLL_LOG_REGISTERS),
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.rollup(key)
        .agg(F.sum("n").alias("n"), estimate.alias("n_distinct"))
        .filter("n > 0")
    )


def frequent_items(
    df: DataFrame, item_col: str, support: float, error: float
) -> DataFrame:
    """Return the items that make up at least a fraction ``support`` of the N non-null values, with ``n_estimate``.

    Counts are never underestimated, and are overestimated by at most ``error`` * N. There are therefore no
    false negatives, and no item with a relative frequency below ``support`` - ``error`` is returned.
    """
    if not _FREQUENT_ITEMS_ERROR / _MAX_ITEMS_TRACKED <= error < support:
        raise ValueError(
            f"error must be below support and at least {_FREQUENT_ITEMS_ERROR / _MAX_ITEMS_TRACKED}"
        )
    capacity = lit(math.ceil(_FREQUENT_ITEMS_ERROR / error))
    sketch = col("sketch")
    return (
        _sketch_per_shard(
            df.dropna(subset=item_col),
            [],
            call_function("approx_top_k_accumulate", col(item_col), capacity),
        )
        # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
        .groupBy(lit("all"))
        .agg(
            F.sum("n").alias("n"),
            call_function("approx_top_k_combine", sketch, capacity).alias("sketch"),
        )
        .select("n", inline(call_function("approx_top_k_estimate", sketch, capacity)))
        .filter(col("count") / col("n") >= support)
        .select(col("item").alias(item_col), col("count").alias("n_estimate"))
    )


def _sketch_per_shard(
    df: DataFrame, keys: Sequence[str], sketch_agg: Column
) -> DataFrame:
    shard = spark_partition_id() % _MERGE_SHARDS
    return df.groupBy(*keys, shard.alias("shard")).agg(
        count("*").alias("n"), sketch_agg.alias("sketch")
    )
