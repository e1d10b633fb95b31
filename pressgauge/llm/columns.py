"""Column expressions and row helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"

_MAX_ID = (1 << 63) - 1


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    # Splitting on a single literal character bypasses the regex engine, which is twice as fast.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Used directly in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key. Documents without an id sort last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_ID))


def text_tiebreaker() -> Column:
    """Return a hash of the text to break ties between documents with duplicate or null ids."""
    return xxhash64(text_or_empty())


def is_unique_key(df: DataFrame, *columns: str) -> bool:
    """Return whether the columns form a unique, non-null key, in which case no tie-breaking is needed."""
    n_rows, n_keys = df.agg(count("*"), count_distinct(*columns)).first()
    return n_rows == n_keys


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("row"), *_alias_columns(columns))


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Undo :func:`wrap_rows` and add result columns, which replace any of the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in columns
    ]
    return df.select(
        *_alias_columns({name: col("row")[name] for name in names}),
        *_alias_columns(columns)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
