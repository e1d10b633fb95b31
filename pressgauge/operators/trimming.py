"""Iterative outlier removal using the box-plot (IQR) rule, repeated until no outliers remain."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, pandas_udf, sort_array, struct

from pressgauge.operators.quantiles import WHISKER_IQR_MULTIPLIER, histogram


def trim_outliers(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Trim outliers from a count column and return ``n, n_kept, rounds, mean_kept, max_kept`` per group.

    Nulls are ignored. ``rounds`` is the number of iterations that removed values. The input is scanned once: each
    iteration retains a contiguous range of the group's histogram, so it only has to update two indices.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def trim_histogram(
        values: np.ndarray, frequencies: np.ndarray
    ) -> tuple[int, int, int, float, int]:
        cumulative_counts = np.concatenate([[0], np.cumsum(frequencies)])
        start, stop, rounds = 0, len(values), 0
        while True:
            n = cumulative_counts[stop] - cumulative_counts[start]
            rank, remainder = np.divmod((n - 1) * np.array([1, 3]), 4)
            adjacent_ranks = cumulative_counts[start] + np.array(
                [rank, rank + (remainder > 0)]
            )
            lower, upper = values[
                np.searchsorted(cumulative_counts, adjacent_ranks, side="right") - 1
            ]
            q1, q3 = lower + (upper.astype(float) - lower) * remainder / 4
            fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
            new_start = max(
                start, np.searchsorted(values, q1 - fence_offset, side="left")
            )
            new_stop = min(
                stop, np.searchsorted(values, q3 + fence_offset, side="right")
            )
            if (new_start, new_stop) == (start, stop):
                mean = np.average(values[start:stop], weights=frequencies[start:stop])
                return cumulative_counts[-1], n, rounds, mean, values[stop - 1]
            start = new_start
            stop = new_stop
            rounds = rounds + 1

    @pandas_udf(
        "n bigint, n_kept bigint, rounds int, mean_kept double, max_kept bigint"
    )
    def trim_histogram_udf(values: pd.Series, frequencies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(trim_histogram, values, frequencies))

    bins = sort_array(collect_list(struct(col(value_col).alias("value"), "frequency")))
    return (
        histogram(df.dropna(subset=value_col), keys, value_col)
        .groupBy(*keys)
        .agg(bins.alias("bins"))
        .select(
            *keys, trim_histogram_udf("bins.value", "bins.frequency").alias("trimmed")
        )
        .select(*keys, "trimmed.*")
    )
