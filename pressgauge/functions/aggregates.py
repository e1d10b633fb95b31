"""Aggregate functions with explicit null handling.

Spark aggregates ignore nulls, which would hide a publisher's missing counters. These aggregates take
a null policy instead: ``propagate`` returns null if any input is null, ``zero`` treats nulls as 0, and
``skip`` ignores them.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    octet_length,
    sha2,
    unhex,
    when,
    zeroifnull,
)

NullPolicy = Literal["propagate", "zero", "skip"]

_DIGEST_LENGTH = 32


def mean(
    column: str, nulls: NullPolicy = "propagate", where: Column | None = None
) -> Column:
    """Return the mean over the rows matching ``where``, or over all rows if it is omitted."""
    return _aggregate_with_null_policy(avg, col(column), nulls, where)


def maximum(
    column: str, nulls: NullPolicy = "propagate", where: Column | None = None
) -> Column:
    """Return the maximum over the rows matching ``where``, or over all rows if it is omitted."""
    return _aggregate_with_null_policy(F.max, col(column), nulls, where)


def _aggregate_with_null_policy(
    agg_func: Callable[[Column], Column],
    value: Column,
    nulls: NullPolicy,
    where: Column | None,
) -> Column:
    def apply_filter(column: Column) -> Column:
        return column if where is None else when(where, column)

    if nulls == "skip":
        return agg_func(apply_filter(value))
    if nulls == "zero":
        return agg_func(apply_filter(zeroifnull(value)))
    if nulls == "propagate":
        return when(
            ~bool_or(apply_filter(value.isNull())), agg_func(apply_filter(value))
        )
    raise ValueError(f"nulls must be 'propagate', 'zero' or 'skip', not {nulls!r}")


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has multiple distinct values. Exact, unlike comparing a floating-point variance to 0."""
    return F.min(value) < F.max(value)


def null_count(value: Column) -> Column:
    """Count the null values."""
    return count("*") - count(value)


def distinct_count(value: Column) -> Column:
    """Count the distinct non-null values.

    Long strings are compared by their SHA-256 digest to avoid shuffling full article texts.
    """
    encoded = value.cast("string").cast("binary")
    is_short = octet_length(encoded) < _DIGEST_LENGTH
    return count_distinct(when(is_short, encoded).otherwise(unhex(sha2(encoded, 256))))
