"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from pressgauge.queries import (
    article_details,
    engagement,
    incremental,
    ingestion,
    models,
    preparation,
    publishers,
    sentiment,
    text_details,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    preparation,
    publishers,
    engagement,
    words,
    sentiment,
    models,
    incremental,
    article_details,
    text_details,
)
_SQL_DIR = files("pressgauge.queries") / "sql"


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by function name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that computes a query's expected result from the input tables, or None if it has none.

    The SQL is written for readability rather than scale. Tests compare the query's output against it.
    """
    sql_file = _SQL_DIR / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_views_sql = (_SQL_DIR / "_shared_views.sql").read_text(encoding="utf-8")
    return (
        f"{shared_views_sql}\nSELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
    )
