"""Student's t-distribution, implemented with the Commons Math special functions bundled with Spark.

The calls use JVM reflection, so they are intended for one row per statistical test, not one per article.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    exp,
    lit,
    log,
    log1p,
    reflect,
    sequence,
    sqrt,
    when,
)

# Probabilities and densities below this are flushed to 0, since doubles lose precision near underflow.
UNDERFLOW = 1e-300

# Above this many degrees of freedom, the beta function is less accurate than a normal approximation.
_NORMAL_APPROX_MIN_DF = 1e7

_NEWTON_STEPS = 12


def _call_special_function(qualified_name: str, *args: Column) -> Column:
    class_name, _, method = qualified_name.partition(".")
    return reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *args
    ).cast("double")


def _two_tailed_probability(t: Column, df: Column) -> Column:
    """Compute P(|T| > |t|). Each branch avoids catastrophic cancellation in its own range."""
    t_squared, half = t * t, lit(0.5)
    # The leading term of the expansion by Hill (1970).
    normal_approx = _call_special_function(
        "Erf.erfc", sqrt((df - 0.5) * log1p(t_squared / df) / 2)
    )
    small_t_p = 1 - _call_special_function(
        "Beta.regularizedBeta", t_squared / (df + t_squared), half, df / 2
    )
    large_t_p = _call_special_function(
        "Beta.regularizedBeta", df / (df + t_squared), df / 2, half
    )
    return (
        when(df > _NORMAL_APPROX_MIN_DF, normal_approx)
        .when(t_squared < 1, small_t_p)
        .otherwise(large_t_p)
    )


def two_sided_p(t: Column, df: Column) -> Column:
    """Return the two-sided p-value of ``t`` with ``df`` degrees of freedom, or null if either is null."""
    t, df = t.cast("double"), df.cast("double")
    return when(t.isNotNull() & (df > 0), flush_to_zero(_two_tailed_probability(t, df)))


def flush_to_zero(value: Column) -> Column:
    """Replace values below :data:`UNDERFLOW` with 0."""
    return when(value < UNDERFLOW, 0.0).otherwise(value)


def critical_value(confidence: float, df: Column) -> Column:
    """Return the two-sided critical value ``t`` such that P(-t < T < t) equals ``confidence``.

    The log tail probability is concave in log t, so Newton's method on that scale converges from any
    initial guess. Starting from the Gaussian tail bound, it takes fewer than ten iterations.
    """
    if not 0 < confidence < 1:
        raise ValueError(
            f"confidence must lie strictly between 0 and 1, not {confidence}"
        )
    df = df.cast("double")
    log_target = math.log1p(-confidence)
    log_norm = _call_special_function("Beta.logBeta", df / 2, lit(0.5)) + log(df) / 2

    def newton_step(t: Column, _step: Column) -> Column:
        tail_prob = _two_tailed_probability(t, df)
        density = exp(-log_norm - (df + 1) / 2 * log1p(t * t / df))
        return t * exp((log(tail_prob) - log_target) * tail_prob / (2 * t * density))

    steps = sequence(lit(1), lit(_NEWTON_STEPS))
    return when(df > 0, aggregate(steps, lit(math.sqrt(-2 * log_target)), newton_step))
