"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, greatest, lit, row_number, xxhash64

from pressgauge.operators.sizing import broadcast_if_small


def sample_per_group(
    df: DataFrame, keys: Sequence[str], unique_key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly from each group with non-null keys. Smaller groups are kept whole.

    ``weight`` is the number of input rows each sampled row represents. The rows with the lowest hashes of
    ``unique_key`` are selected, so the result is independent of partitioning. Only about twice the required
    rows are shuffled; the probability that this prefilter leaves too few is below 1e-40.
    """
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_population"))
    population = col("_population")
    uniform_hash = xxhash64(lit(seed), unique_key) / 2.0**64 + 0.5
    window = Window.partitionBy(*keys).orderBy(uniform_hash, unique_key)
    return (
        df.join(broadcast_if_small(group_sizes), [*keys])
        .filter(uniform_hash * population <= 2 * sample_size + 200)
        .withColumn("_draw", row_number().over(window))
        .filter(col("_draw") <= sample_size)
        .select(
            *df.columns, greatest(population / sample_size, lit(1.0)).alias("weight")
        )
    )
