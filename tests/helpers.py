"""Helpers for building small test tables and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pressgauge.queries.catalog import load_reference_sql
from pressgauge.session import get_shared_dir
from pressgauge.sources.schema import (
    ARTICLE_SCHEMA,
    COUNTERS,
    SNAPSHOT_SCHEMA,
    TABLE_SCHEMAS,
)
from pressgauge.sources.word_lists import WordLists


def make_article(news_id, counts=(1, 0, 0, 0), **overrides):
    """Build a raw article row. ``counts`` holds its reaction, comment, share and plugin comment counts."""
    defaults = {
        "source_name": "Daily",
        "top_article": 0,
        "published_at": datetime(2024, 3, 4, 12),
    }
    return {
        **dict.fromkeys(ARTICLE_SCHEMA.names),
        "news_id": news_id,
        **defaults,
        **dict(zip(COUNTERS, counts)),
        **overrides,
    }


def to_arrow_table(rows, schema=ARTICLE_SCHEMA):
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_articles_df(spark, rows):
    return spark.createDataFrame(to_arrow_table(rows), ARTICLE_SCHEMA)


def make_snapshots_df(spark, rows):
    return spark.createDataFrame(to_arrow_table(rows, SNAPSHOT_SCHEMA), SNAPSHOT_SCHEMA)


def frame(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    struct = spark._parse_ddl(schema)
    return spark.createDataFrame(
        to_arrow_table([dict(zip(struct.names, row)) for row in rows], struct), struct
    )


def word_lists(spark, stop=(), emotions=(), polarities=()):
    lexicon_schema = "word string, sentiment string"
    stop_words = frame(spark, [(word,) for word in stop], "word string")
    return WordLists(
        stop_words,
        frame(spark, emotions, lexicon_schema),
        frame(spark, polarities, lexicon_schema),
    )


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def run_sql(sql, data_dir):
    """Run SQL in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected, relative=1e-9, absolute=1e-12):
    """Assert that the rows match in any order, within a float tolerance. ``actual`` may be a DataFrame."""
    actual = _sort_rows(actual if isinstance(actual, list) else collect_rows(actual))
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            _close(a, b, relative, absolute) for a, b in zip(actual_row, expected_row)
        )
        assert matches, f"found {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _close(a, b, relative, absolute):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=relative, abs_tol=absolute)
    return a == b


def _sort_rows(rows):
    """Sort by non-float columns first, so that rounding errors cannot change which rows are compared."""
    rows = [tuple(row) for row in rows]
    float_columns = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        column_order = sorted(range(len(row)), key=float_columns.__contains__)
        return [(row[index] is not None, row[index]) for index in column_order]

    return sorted(rows, key=sort_key)


def read_input_rows(data_dir, table):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_reference_sql(query, data_dir):
    """Run a query's reference SQL and return the expected rows as a list of dictionaries."""
    columns, rows = run_sql(load_reference_sql(query), data_dir)
    return [dict(zip(columns, row)) for row in rows]


def measure_shuffle_bytes(spark, action):
    """Return the shuffle bytes written by a local session while ``action`` runs."""
    source = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    counter = source.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = counter.getCount()
    action()
    return counter.getCount() - bytes_before


def list_scratch_tables(spark):
    """Return the paths of the scratch tables and checkpoints in the shared directory."""
    return {
        path
        for path in Path(get_shared_dir(spark)).glob("*/*")
        if not path.name.startswith("code-")
    }


def get_physical_plan(df):
    """Return the physical plan as a string. This is the final adaptive plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
