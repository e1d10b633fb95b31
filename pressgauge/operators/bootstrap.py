"""Bootstrap confidence intervals for the mean of a count column."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    floor,
    lit,
    pandas_udf,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from pressgauge.operators.quantiles import histogram, weighted_sum

# Maximum number of distinct values per resampling chunk.
CHUNK_VALUES = 1024

# Sampling one row is about this many times cheaper than drawing the multinomial count for one value.
_ROWS_PER_VALUE = 8


def bootstrap_mean(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    confidence: float = 0.9,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return ``n, mean, ci_low, ci_high`` per group, using the percentile bootstrap.

    A resample of n rows is a multinomial draw over the group's histogram, so its cost depends on the number
    of distinct values and not on n. The histogram is split into chunks that are resampled in parallel. All
    chunks of a group use a shared seed to allocate the n draws among themselves, which keeps the draw exact.
    The result does not depend on partitioning.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def resample(
        values: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
        chunk: int,
        group: int,
    ) -> np.ndarray:
        group_rng = np.random.default_rng([seed, group, 0])
        draws = group_rng.multinomial(sizes.sum(), sizes / sizes.sum(), size=resamples)[
            :, chunk
        ]
        chunk_rng = np.random.default_rng([seed, group, chunk + 1])
        if sizes[chunk] > _ROWS_PER_VALUE * len(values):
            return chunk_rng.multinomial(draws, counts / sizes[chunk]) @ values
        samples = chunk_rng.choice(np.repeat(values, counts), size=draws.sum() + 1)
        return np.diff(np.cumsum(samples)[np.cumsum(draws)], prepend=samples[0])

    @pandas_udf("array<double>")
    def resampled_sums(
        values: pd.Series,
        counts: pd.Series,
        sizes: pd.Series,
        chunk: pd.Series,
        group: pd.Series,
    ) -> pd.Series:
        return pd.Series(
            map(resample, values, counts, sizes, chunk, group), dtype=object
        )

    bin_struct = struct(col(value_col).cast("double").alias("value"), "frequency")
    group_window = Window.partitionBy(*keys)
    full_window = group_window.orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunks = (
        histogram(df.dropna(subset=value_col), keys, value_col)
        .withColumn(
            "chunk",
            floor(
                (row_number().over(group_window.orderBy(value_col)) - 1) / CHUNK_VALUES
            ),
        )
        .groupBy(*keys, "chunk")
        .agg(
            sort_array(collect_list(bin_struct)).alias("bins"),
            F.sum("frequency").alias("size"),
            weighted_sum(value_col).alias("total"),
        )
        .withColumn("sizes", collect_list("size").over(full_window))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, *keys, "chunk")
    )
    group_seed = shiftrightunsigned(xxhash64(*keys), 1)
    zeros = array_repeat(lit(0.0), resamples)
    merged_sums = aggregate(
        collect_list("sums"),
        zeros,
        lambda acc, xs: zip_with(acc, xs, lambda x, y: x + y),
    )
    tail_count = min(round(resamples * (1 - confidence) / 2), (resamples - 1) // 2)
    n, sums = col("n"), col("sums")
    return (
        chunks.withColumn(
            "sums",
            resampled_sums(
                "bins.value", "bins.frequency", "sizes", "chunk", group_seed
            ),
        )
        .groupBy(*keys)
        .agg(
            F.sum("size").alias("n"),
            F.sum("total").alias("total"),
            sort_array(merged_sums).alias("sums"),
        )
        .select(
            *keys,
            n,
            (col("total") / n).alias("mean"),
            (sums[tail_count] / n).alias("ci_low"),
            (sums[resamples - 1 - tail_count] / n).alias("ci_high"),
        )
    )
