"""Gaussian kernel density estimation, computed exactly from a histogram."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    least,
    lit,
    nullifzero,
    sequence,
    sqrt,
    struct,
    try_divide,
)

from pressgauge.functions.student_t import flush_to_zero
from pressgauge.operators.quantiles import histogram, quantile, weighted_mean
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.session import stage


def kernel_density(
    df: DataFrame,
    panel_keys: Sequence[str],
    curve_keys: Sequence[str],
    value_col: str,
    grid_size: int = 512,
) -> DataFrame:
    """Return ``grid_index, x, bandwidth, density`` for each curve in each panel.

    Curves in a panel share an evenly spaced grid over the panel's range of values. The bandwidth follows
    Silverman's rule of thumb. Null values are ignored, and curves with fewer than two distinct values
    are dropped.
    """
    if grid_size < 2:
        raise ValueError("a grid needs at least two points")
    keys = [*panel_keys, *curve_keys]
    observed = col(value_col)
    frequency = col("frequency")
    n = col("n")
    # A struct join key is null-safe, so curves with null keys are preserved.
    counts = stage(
        histogram(df.dropna(subset=value_col), keys, value_col).withColumn(
            "_curve", struct(*keys)
        ),
        "histogram",
    )
    kernels = counts.join(
        broadcast_if_small(_compute_curve_stats(counts, panel_keys, value_col)),
        "_curve",
    ).filter(frequency < n)

    bandwidth = col("bandwidth")
    x = col("lowest") + (col("highest") - col("lowest")) * (
        col("grid_index") / (grid_size - 1)
    )
    z = (col("x") - observed) / bandwidth
    amplitude = frequency / (n * bandwidth * math.sqrt(2 * math.pi))
    return (
        # Repartition explicitly: the histogram is small, but the explode multiplies its row count.
        kernels.repartition(df.sparkSession.sparkContext.defaultParallelism, value_col)
        .withColumn("grid_index", explode(sequence(lit(0), lit(grid_size - 1))))
        .withColumn("x", x)
        .groupBy(*keys, "grid_index")
        .agg(
            F.max("x").alias("x"),
            F.max(bandwidth).alias("bandwidth"),
            flush_to_zero(F.sum(amplitude * exp(z * z / -2))).alias("density"),
        )
    )


def _compute_curve_stats(
    counts: DataFrame, panel_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per curve with its ``n``, ``bandwidth`` and panel value range (``lowest``, ``highest``)."""
    means = counts.groupBy("_curve").agg(weighted_mean(value_col).alias("_mean"))
    n = F.sum("frequency")
    deviation = col(value_col) - col("_mean")
    quartiles = quantile(value_col, [0.25, 0.75])
    stddev = sqrt(try_divide(F.sum(col("frequency") * deviation * deviation), n - 1))
    bandwidth = (
        0.9
        * least(stddev, nullifzero(quartiles[1] - quartiles[0]) / 1.34)
        * F.pow(n, -0.2)
    )
    panel_window = Window.partitionBy(*panel_keys)
    return (
        counts.join(broadcast_if_small(means), "_curve")
        .groupBy("_curve", *panel_keys)
        .agg(
            n.alias("n"),
            bandwidth.alias("bandwidth"),
            F.min(value_col).alias("lowest"),
            F.max(value_col).alias("highest"),
        )
        .withColumns(
            {
                "lowest": F.min("lowest").over(panel_window),
                "highest": F.max("highest").over(panel_window),
            }
        )
        .drop(*panel_keys)
    )
