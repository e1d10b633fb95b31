"""Null-aware expressions for labelling, filtering and scaling."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, log10, when

YES = "Yes"
NO = "No"


def recode(column: str, labels: Mapping[object, object]) -> Column:
    """Map codes to their labels. Unmapped codes become null."""
    (first_code, first_label), *rest = labels.items()
    code = col(column)
    result = when(code == first_code, first_label)
    for value, label in rest:
        result = result.when(code == value, label)
    return result


def threshold_label(column: str, threshold: Column | float) -> Column:
    """Return ``Yes`` above the threshold, ``No`` at or below it, and null for null input."""
    is_above = col(column) > threshold
    return when(is_above, YES).when(~is_above, NO)


def log10_positive(column: str) -> Column:
    """Return the base-10 logarithm of positive values, and null otherwise."""
    return when(col(column) > 0, log10(column))


def all_null(columns: Sequence[str]) -> Column:
    """Return whether all the given columns are null. The columns must have the same type."""
    return coalesce(*columns).isNull()


def not_listed(column: str, values: Collection[object]) -> Column:
    """Return whether a value is absent from a short list. Unlike ``NOT IN``, this is true for null."""
    value = col(column)
    return value.isNull() | ~value.isin(*values)
