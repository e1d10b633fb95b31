"""Pairwise correlations between measures. Each pair is identified by ``x`` and ``y``, in input order."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    inline,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from pressgauge.functions.aggregates import has_multiple_values
from pressgauge.functions.labels import log10_positive
from pressgauge.functions.student_t import two_sided_p
from pressgauge.operators.reshape import aggregate_rows, to_struct_array
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.session import materialize

# A coefficient this close to 1 or -1 differs from it only by rounding error.
_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-14


def pearson(
    df: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return Pearson correlations as ``x, y, n, r, y_per_x`` per group and pair, over rows where both are non-null.

    ``r`` is null if either measure is constant. ``y_per_x`` is the ratio of their sums.
    """

    def build_pair_stats(x_name: str, y_name: str) -> dict[str, object]:
        x = when(col(y_name).isNotNull(), col(x_name))
        y = when(col(x_name).isNotNull(), col(y_name))
        r = _correlation_coefficient(covar_pop(x, y), var_pop(x), var_pop(y))
        return {
            "x": x_name,
            "y": y_name,
            "n": count(x),
            "r": when(has_multiple_values(x) & has_multiple_values(y), r),
            "y_per_x": try_divide(F.sum(y.cast("double")), F.sum(x.cast("double"))),
        }

    return aggregate_rows(
        df, keys, (build_pair_stats(x, y) for x, y in combinations(measures, 2))
    )


def with_p_value(correlations: DataFrame) -> DataFrame:
    """Add the two-sided ``p_value`` of each ``r``, from a t-test on ``n`` - 2 degrees of freedom."""
    r, dof = col("r"), col("n") - 2
    with_t_stat = correlations.withColumn(
        "_t", r * sqrt(try_divide(dof, (1 - r) * (1 + r)))
    )
    p_value = when((dof > 0) & (F.abs(r) == 1), 0.0).otherwise(
        two_sided_p(col("_t"), dof)
    )
    return with_t_stat.withColumn("p_value", p_value).drop("_t")


def spearman(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return Spearman correlations as ``x, y, n, rho`` per pair of count columns, over rows with no null measure.

    Input rows are never sorted. Ties get their average rank, computed from a histogram, and rows that are
    identical in all measures are ranked once, so frequent zeros do not create a hot join key.
    """
    points = materialize(
        df.dropna(subset=[*measures]).groupBy(*measures).agg(count("*").alias("weight"))
    )
    weight = col("weight")
    marginals = points.unpivot("weight", [*measures], "measure", "value").groupBy(
        "measure", "value"
    )
    rank_window = Window.partitionBy("measure").orderBy("value")
    cumulative_weight = F.sum(weight).over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_weight = F.sum(weight).over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # A value's average rank minus the overall mean rank equals (rows below - rows above) / 2.
    centred_rank = (
        (cumulative_weight - weight) - (total_weight - cumulative_weight)
    ) / 2
    ranks = broadcast_if_small(
        marginals.agg(F.sum(weight).alias("weight")).select(
            "measure", "value", centred_rank.alias("rank")
        )
    )
    for name in measures:
        lookup = (
            ranks.filter(col("measure") == name)
            .drop("measure")
            .toDF(name, f"_rank_{name}")
        )
        points = points.join(lookup, name)

    def sum_product(x: str, y: str) -> Column:
        return F.sum(weight * col(f"_rank_{x}") * col(f"_rank_{y}"))

    n = zeroifnull(F.sum(weight))
    return aggregate_rows(
        points,
        (),
        (
            {
                "x": x,
                "y": y,
                "n": n,
                "rho": _correlation_coefficient(
                    sum_product(x, y), sum_product(x, x), sum_product(y, y)
                ),
            }
            for x, y in combinations(measures, 2)
        ),
    )


def log_log_points(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and ``x, y, log_x, log_y`` for each row and each pair of its positive measures."""
    points = to_struct_array(
        {"x": x, "y": y, "log_x": log10_positive(x), "log_y": log10_positive(y)}
        for x, y in combinations(measures, 2)
    )
    return df.select(*keep, inline(points)).dropna(subset=["log_x", "log_y"])


def _correlation_coefficient(
    covariance: Column, variance_x: Column, variance_y: Column
) -> Column:
    r = try_divide(covariance, sqrt(variance_x * variance_y))
    return when(F.abs(r) > _PERFECT_CORRELATION_THRESHOLD, signum(r)).otherwise(r)
