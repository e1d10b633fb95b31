"""Fixed-effects regression: ordinary least squares with one intercept per group."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    greatest,
    inline,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from pressgauge.functions.aggregates import has_multiple_values
from pressgauge.operators.reshape import to_struct_array

# Terms are treated as collinear when one explains all but this fraction of the other's within-group variance.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_within_groups(
    df: DataFrame, keys: Sequence[str], target: str, terms: tuple[str, str]
) -> DataFrame:
    """Regress ``target`` on two terms and return ``term, n, coefficient, std_error``.

    Centring on the group means absorbs the intercepts (the Frisch-Waugh-Lovell theorem), so the fit takes
    one pass and needs no dummy variables. Rows with a null target or term are ignored. The estimates are
    null if the fit is not unique or has no residual degrees of freedom.
    """
    columns = {"a": terms[0], "b": terms[1], "y": target}

    def sum_centred_products(u: str, v: str) -> Column:
        return when(
            has_multiple_values(u) & has_multiple_values(v),
            covar_pop(u, v) * count("*"),
        ).otherwise(0.0)

    products = {
        u + v: sum_centred_products(columns[u], columns[v])
        for u, v in combinations_with_replacement(columns, 2)
    }
    sums = (
        df.dropna(subset=[*columns.values()])
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            *(product.alias(name) for name, product in products.items()),
        )
        .agg(
            zeroifnull(F.sum("n")).alias("n"),
            (F.sum("n") - count("*") - len(terms)).alias("freedom"),
            *(F.sum(name).alias(name) for name in products),
        )
    )

    aa, ab, ay, bb, by, yy = (col(name) for name in products)
    degrees_of_freedom = col("freedom")
    is_solvable = (aa * bb - ab * ab > _COLLINEARITY_TOLERANCE * aa * bb) & (
        degrees_of_freedom > 0
    )
    determinant = when(is_solvable, aa * bb - ab * ab)
    slope_a = (bb * ay - ab * by) / determinant
    slope_b = (aa * by - ab * ay) / determinant
    residual_variance = try_divide(
        greatest(yy - slope_a * ay - slope_b * by, lit(0.0)), degrees_of_freedom
    )
    estimates = to_struct_array(
        {
            "term": term,
            "n": col("n"),
            "coefficient": slope,
            "std_error": sqrt(residual_variance * other_sum_squares / determinant),
        }
        for term, slope, other_sum_squares in (
            (terms[0], slope_a, bb),
            (terms[1], slope_b, aa),
        )
    )
    return sums.select(inline(estimates))
