"""Tests that apply to every query in the catalog."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest

from pressgauge.queries import engagement, models, publishers
from pressgauge.queries.catalog import all_queries, load_reference_sql
from tests import awkward_data
from tests.helpers import (
    to_arrow_table,
    make_article,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)

QUERIES = all_queries()
# The columns and types that users of the main queries rely on.
SCHEMAS = json.loads(Path(__file__).with_name("result_schemas.json").read_text())
COUNTER_SUMMING_MODULES = (publishers.__name__, engagement.__name__, models.__name__)

# Expected row counts on empty input for queries with fixed-size output. All other queries return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "cleaning_tally": 1,
    "column_reducer_profile": 26,
    "counter_correlation": 6,
    "emotion_radar_table": 8,
    "emotion_radar_with_fallback": 8,
    "engagement_correlation": 9,
    "engagement_rank_correlation": 3,
    "engagement_regression": 2,
    "engagement_report": 15 + 9,
    "explain_chosen_articles": 1,
    "labelled_nulls": 13,
    "missing_value_audit": 15,
    "missing_values_by_table": 31,
    "polarity_range": 1,
    "report_with_settings": 15 + 15 + 6,
    "text_column_profile": 8,
    "top_article_significance": 3,
    "total_engagement_significance": 1,
    "total_engagement_summary": 1,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables = {name: table.slice(0, 0) for name, table in awkward_data.tables().items()}
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="module")
def overflowing_dir(tmp_path_factory):
    # Synthetic corrupt counters at the bigint limits.
    counts = [
        (2**63 - 1,) * 4,
        (2**63 - 1, 0, 0, 0),
        (-(2**63), 0, 0, 0),
        (1, 2, 3, 4),
        (2**63 - 1, 0, 0, 0),
    ]
    rows = [
        make_article(n, values, top_article=n % 2)
        for n, values in enumerate(counts * 3)
    ]
    tables = {**awkward_data.tables(), "news_articles": to_arrow_table(rows)}
    return awkward_data.write_tables(tmp_path_factory.mktemp("overflowing"), tables)


class QueryResult(NamedTuple):
    columns: list[str]
    schema: str
    plan: str
    rows: list


@pytest.fixture(scope="module")
def outcome(request, spark):
    """Yield a function that returns the query result for the current test case.

    Planning dominates the runtime on tables this small, so the first case of a parametrized test submits
    the queries for all its selected cases to a thread pool.
    """

    def run_query(name, input_dir):
        result_df = QUERIES[name](spark, input_dir)
        schema = ", ".join(f"{column} {dtype}" for column, dtype in result_df.dtypes)
        return QueryResult(
            result_df.columns, schema, get_physical_plan(result_df), result_df.collect()
        )

    def get_result(test, input_dir):
        for case in request.session.items:
            if (
                case.originalname == test.originalname
                and (key := (case.callspec.params["name"], input_dir)) not in futures
            ):
                futures[key] = pool.submit(run_query, *key)
        return futures[test.callspec.params["name"], input_dir].result()

    futures, pool = {}, ThreadPoolExecutor(5)
    yield get_result
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if load_reference_sql(query)]
)
def test_query_matches_reference_sql(request, outcome, data_dir, name):
    result = outcome(request.node, data_dir)
    assert "CartesianProduct" not in result.plan and "NestedLoopJoin" not in result.plan
    expected_columns, expected_rows = run_sql(
        load_reference_sql(QUERIES[name]), data_dir
    )
    assert result.columns == expected_columns
    assert expected_rows
    assert_same_rows(result.rows, expected_rows)


@pytest.mark.parametrize("name", QUERIES)
def test_query_preserves_schema_on_empty_input(request, outcome, empty_dir, name):
    result = outcome(request.node, empty_dir)
    assert len(result.rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    if name in SCHEMAS:
        assert result.schema == SCHEMAS[name]


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__ in COUNTER_SUMMING_MODULES
    ],
)
def test_query_tolerates_counter_overflow(request, outcome, overflowing_dir, name):
    outcome(request.node, overflowing_dir)


def test_interest_split_counts_articles_with_overflowing_totals(spark, overflowing_dir):
    assert_same_rows(
        engagement.interest_split(spark, overflowing_dir), [("Yes", 12), ("No", 3)]
    )


def test_every_expected_schema_belongs_to_a_query():
    assert set(SCHEMAS) <= set(QUERIES)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
