"""Exact quantiles and box plot statistics for count data, computed from histograms.

Rows are first counted per group and value. That shuffle uses map-side aggregation and spreads a skewed
group over all tasks. Only a group's *distinct* values then go to a single task, and count data has low
cardinality: k distinct counts sum to at least k(k-1)/2, so ten trillion engagements yield fewer than five
million distinct values, regardless of the number of articles.

Quantiles interpolate linearly at sorted position 1 + (n - 1)p.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    percentile,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pressgauge.operators.sizing import broadcast_if_small

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey fences lie this many interquartile ranges below Q1 and above Q3.
WHISKER_IQR_MULTIPLIER = 1.5

# A value on a fence is not an outlier, even if rounding error from a log transform puts it just outside.
FENCE_TOLERANCE = 1e-9


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count rows per group and value as ``frequency``, along with any extra aggregates."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("frequency"), *extra_aggs)


def quantile(value_col: str, p: float | list[float]) -> Column:
    """Aggregate a histogram to the exact quantile, or array of quantiles, of its non-null values."""
    return percentile(value_col, p, col("frequency"))


def frequency_where(condition: Column) -> Column:
    """Aggregate a histogram to the number of rows that meet a condition."""
    return zeroifnull(F.sum(when(condition, col("frequency"))))


def weighted_sum(value_col: str) -> Column:
    """Aggregate a histogram to the sum of its values, as a double to avoid overflow."""
    return F.sum(col(value_col).cast("double") * col("frequency"))


def weighted_mean(value_col: str) -> Column:
    """Aggregate a histogram to the mean of its non-null values."""
    return try_divide(
        weighted_sum(value_col), frequency_where(col(value_col).isNotNull())
    )


def numeric_summary(
    df: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n, n_null, min, q1, median, mean, q3, max`` per group, or exactly one row if there are no keys."""
    value = col(value_col)
    q1, median, q3 = (
        quartile.alias(name)
        for name, quartile in _unpack_quartiles(
            quantile(value_col, [*QUARTILES.values()])
        ).items()
    )
    return (
        histogram(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            frequency_where(value.isNotNull()).alias("n"),
            frequency_where(value.isNull()).alias("n_null"),
            F.min(value_col).alias("min"),
            q1,
            median,
            weighted_mean(value_col).alias("mean"),
            q3,
            F.max(value_col).alias("max"),
        )
    )


def with_quartiles(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the group's ``q1``, ``median`` and ``q3`` to each row of a histogram."""
    quartiles = quantile(value_col, [*QUARTILES.values()]).over(
        Window.partitionBy(*keys)
    )
    return (
        histogram_df.withColumn("_quartiles", quartiles)
        .withColumns(_unpack_quartiles(col("_quartiles")))
        .drop("_quartiles")
    )


def outlier_side(value_col: str) -> Column:
    """Return ``low`` or ``high`` for a value outside the fences, else null. Requires columns ``q1`` and ``q3``."""
    value = col(value_col)
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
    return when(value < q1 - fence_offset, "low").when(
        value > q3 + fence_offset, "high"
    )


def box_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``n, n_dropped, whisker_low, q1, median, q3, whisker_high, n_outliers`` per group.

    ``n_dropped`` counts null values. Whiskers extend to the most extreme values within the fences and never
    end inside the box.
    """
    value = col(value_col)
    is_outlier = outlier_side(value_col).isNotNull()
    inlier = when(~is_outlier, value)
    return (
        with_quartiles(histogram(df, keys, value_col), keys, value_col)
        .groupBy(*keys)
        .agg(
            frequency_where(value.isNotNull()).alias("n"),
            frequency_where(value.isNull()).alias("n_dropped"),
            least(F.min(inlier), F.max("q1")).alias("whisker_low"),
            *(F.max(name).alias(name) for name in QUARTILES),
            greatest(F.max(inlier), F.max("q3")).alias("whisker_high"),
            frequency_where(is_outlier).alias("n_outliers"),
        )
    )


def box_outliers(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return rows outside their group's fences, with their ``side``. Null keys form a group. Scans ``df`` twice."""
    # Struct equality treats null fields as equal, so a struct join key keeps the null group.
    join_key = struct(*keys).alias("_group")
    quartiles = (
        histogram(df, keys, value_col)
        .groupBy(*keys)
        .agg(quantile(value_col, [0.25, 0.75]).alias("box"))
    )
    box_bounds = quartiles.select(
        join_key, col("box")[0].alias("q1"), col("box")[1].alias("q3")
    )
    joined = df.select("*", join_key).join(broadcast_if_small(box_bounds), "_group")
    return joined.select(*df.columns, outlier_side(value_col).alias("side")).dropna(
        subset="side"
    )


def _unpack_quartiles(quartiles: Column) -> dict[str, Column]:
    return {name: quartiles[index] for index, name in enumerate(QUARTILES)}
