"""Welch's unequal-variance t-test, computed from aggregates that merge across partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from pressgauge.functions.aggregates import has_multiple_values
from pressgauge.functions.student_t import critical_value, two_sided_p
from pressgauge.operators.reshape import aggregate_rows

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def compare_cohorts(
    df: DataFrame,
    metrics: Sequence[str],
    yes_condition: Column,
    no_condition: Column,
    confidence: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Run Welch's t-test on each metric between rows matching ``yes_condition`` and ``no_condition``, in one pass.

    Returns ``metric, n_yes, n_no, mean_yes, mean_no, t, df, p_value, ci_low, ci_high`` per group.
    """
    cohort_stats = aggregate_rows(
        df,
        keys,
        (
            {
                "metric": name,
                "yes": sample(when(yes_condition, col(name))),
                "no": sample(when(no_condition, col(name))),
            }
            for name in metrics
        ),
    )
    summary = cohort_stats.withColumns(
        {
            f"{stat}_{cohort}": col(f"{cohort}.{stat}")
            for stat in ("n", "mean")
            for cohort in ("yes", "no")
        }
    )
    return welch_test(summary, "yes", "no", confidence).drop("yes", "no")


def sample(value: Column) -> Column:
    """Aggregate the non-null values to a struct of ``n``, ``mean`` and sample ``variance``."""
    variance = when(has_multiple_values(value), var_samp(value)).otherwise(0.0)
    return struct(
        count(value).alias("n"), avg(value).alias("mean"), variance.alias("variance")
    )


def sample_stats_from_sums(n: Column, total: Column, sum_squares: Column) -> Column:
    """Build the same struct as :func:`sample` from the count, sum and sum of squares of integer values.

    Sums can be subtracted from those of a larger group, and zero values need no rows. The variance
    numerator uses exact decimal arithmetic, so a constant sample has a variance of exactly 0.
    """
    numerator = n.cast(_EXACT_DECIMAL_TYPE) * sum_squares.cast(
        _EXACT_DECIMAL_TYPE
    ) - total.cast(_EXACT_DECIMAL_TYPE) * total.cast(_EXACT_DECIMAL_TYPE)
    variance = try_divide(numerator.cast("double"), n * (n - 1.0))
    return struct(
        n.alias("n"), try_divide(total, n).alias("mean"), variance.alias("variance")
    )


def welch_test(
    df: DataFrame, sample_a_col: str, sample_b_col: str, confidence: float | None = None
) -> DataFrame:
    """Add ``t``, ``df`` and the two-sided ``p_value`` for the difference in means (A - B) of two sample structs.

    If ``confidence`` is given, also add the confidence interval as ``ci_low`` and ``ci_high``. All are null
    where the test is undefined: either sample has fewer than two values, or both are constant.
    """
    a, b = col(sample_a_col), col(sample_b_col)
    sq_se_a = try_divide(a["variance"], a["n"])
    sq_se_b = try_divide(b["variance"], b["n"])
    diff_variance = sq_se_a + sq_se_b
    mean_diff = a["mean"] - b["mean"]
    is_testable = (a["n"] > 1) & (b["n"] > 1) & (diff_variance > 0)
    degrees_of_freedom = try_divide(
        diff_variance * diff_variance,
        try_divide(sq_se_a * sq_se_a, a["n"] - 1)
        + try_divide(sq_se_b * sq_se_b, b["n"] - 1),
    )
    result = df.withColumns(
        {
            "t": when(is_testable, mean_diff / sqrt(diff_variance)),
            "df": when(is_testable, degrees_of_freedom),
        }
    )
    result = result.withColumn("p_value", two_sided_p(col("t"), col("df")))
    if confidence is None:
        return result
    margin = col("_margin")
    return (
        result.withColumn(
            "_margin", critical_value(confidence, col("df")) * sqrt(diff_variance)
        )
        .withColumns({"ci_low": mean_diff - margin, "ci_high": mean_diff + margin})
        .drop("_margin")
    )
