"""Tests for null policies, cleaning rules, reshaping and profiling on small DataFrames."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pressgauge.functions.aggregates import distinct_count, maximum, mean
from pressgauge.operators import profiling, reshape
from pressgauge.plans import articles, publishers, top_articles
from pressgauge.queries import preparation
from pressgauge.sources.schema import ARTICLE_SCHEMA
from tests.helpers import (
    make_article,
    make_articles_df,
    assert_same_rows,
    frame,
    collect_rows,
    read_input_rows,
)


def clean(spark, *rows):
    return articles.clean_articles(make_articles_df(spark, list(rows)))


@pytest.mark.parametrize(
    ("nulls", "expected"),
    [("propagate", (None, None)), ("zero", (2, 4)), ("skip", (3, 4))],
)
def test_null_policies(spark, nulls, expected):
    df = frame(spark, [(2,), (None,), (4,)], "x int")
    assert collect_rows(df.agg(mean("x", nulls), maximum("x", nulls))) == [expected]


def test_unknown_null_policy_raises(spark):
    with pytest.raises(ValueError, match="nulls must be"):
        mean("x", "drop")


def test_article_with_some_null_counts_is_kept_with_null_total(spark):
    clean_df = clean(
        spark,
        make_article(1, (None, 1, 1, 1)),
        make_article(2, (None,) * 4),
        make_article(3, (0, 0, 0, 0)),
    )
    labelled_df = articles.labelled_articles(clean_df).select(
        "news_id", articles.TOTAL, "interested"
    )
    assert_same_rows(labelled_df, [(1, None, None), (3, 0, "No")])


def test_junk_sources_and_threshold_are_configurable(spark):
    raw_df = make_articles_df(
        spark,
        [
            make_article(1, (13, 0, 0, 0), source_name="460.0"),
            make_article(2, source_name="Spam"),
        ],
    )
    labelled_df = articles.labelled_articles(
        articles.clean_articles(raw_df, junk_sources=["Spam"]), threshold=13
    )
    assert collect_rows(labelled_df.select("news_id", "interested")) == [(1, "No")]
    assert articles.valid_articles(raw_df, junk_sources=[]).count() == 2


def test_most_reacted_articles_uses_max_across_all_publishers(spark):
    clean_df = clean(
        spark,
        make_article(1, (5, 0, 0, 0), source_name="A"),
        make_article(2, (9, 0, 0, 0), source_name="B"),
    )
    assert publishers.most_reacted_articles(clean_df, ["A"]).count() == 0
    assert [
        row.news_id
        for row in publishers.most_reacted_articles(clean_df, ["A", "B"]).collect()
    ] == [2]


def test_gap_is_null_for_publisher_with_only_top_articles(spark):
    gaps_df = top_articles.best_article_gap(
        clean(spark, make_article(1, (5, 1, 2, 3), top_article=1))
    )
    expected = [
        ("Daily", metric, max_count, None, None)
        for metric, max_count in (("Reaction", 5), ("Share", 2), ("Comment", 4))
    ]
    assert_same_rows(gaps_df, expected)


def test_select_by_position_keeps_or_drops_columns(spark):
    df = frame(spark, [], "a int, b int, c int, d int")
    assert reshape.select_by_position(df, 4, range(1, 3)).columns == ["d", "a", "b"]
    assert reshape.select_by_position(df, -2).columns == ["a", "c", "d"]
    for positions in ([0], [5], [1, -2]):
        with pytest.raises(ValueError, match="positions"):
            reshape.select_by_position(df, *positions)


def test_unpivot_and_pivot_round_trip(spark):
    wide_df = frame(
        spark, [(1, 2, None), (2, None, None), (None, 5, 6)], "id int, x int, y int"
    )
    long_df = wide_df.unpivot("id", ["x", "y"], "name", "value")
    assert_same_rows(
        reshape.pivot_wide(long_df, ["id"], "name", "value", ["x", "y"]),
        collect_rows(wide_df),
    )


def test_stack_segments_skips_nulls(spark):
    segments_df = frame(
        spark,
        [("p", 1.0, None, 0.0, 2.0)],
        "id string, a double, b double, c double, d double",
    )
    expected = [("p", "a", 0, 1), ("p", "c", 1, 1), ("p", "d", 1, 3)]
    assert_same_rows(
        reshape.stack_segments(segments_df, ["id"], ["a", "b", "c", "d"]), expected
    )


def test_batches_contain_each_row_exactly_once(spark):
    rows = [(key,) for key in [*range(40), None, None, 3]]
    batches = [
        collect_rows(batch_df)
        for batch_df in reshape.split_into_batches(
            frame(spark, rows, "key int"), "key", 3
        )
    ]
    assert all(batches)
    assert_same_rows(sum(batches, []), rows)


def test_aggregate_columns_uses_original_column_types(spark):
    df = frame(
        spark,
        [(10, "10", [1]), (9, "9", None)],
        "number int, text string, list array<int>",
    )
    aggregated_df = profiling.aggregate_columns(
        df, {"highest": lambda column: F.max(column).cast("string")}
    )
    assert_same_rows(
        aggregated_df,
        [
            ("number", "highest", "10"),
            ("text", "highest", "9"),
            ("list", "highest", "[1]"),
        ],
    )


def test_distinct_count_distinguishes_long_strings_with_common_prefix(spark):
    texts = [
        "x" * 500 + "a",
        "x" * 500 + "a",
        "x" * 500 + "A",
        "",
        " ",
        None,
        "x" * 31,
        "x" * 32,
    ]
    df = frame(spark, [(text,) for text in texts], "text string")
    assert collect_rows(df.agg(distinct_count(col("text")))) == [(6,)]


def test_table_profile_returns_first_six_rows_by_id_as_strings(spark, data_dir):
    rows = sorted(
        read_input_rows(data_dir, "news_articles"), key=lambda row: row["news_id"]
    )
    for row in rows:
        row["published_at"] = row["published_at"] and row["published_at"].replace(
            microsecond=0
        )
    expected = [
        (
            column_number,
            field.name,
            field.dataType.simpleString(),
            len(rows),
            row_number,
            None if value is None else str(value),
        )
        for row_number, row in enumerate(rows[:6], start=1)
        for column_number, (field, value) in enumerate(
            zip(ARTICLE_SCHEMA, row.values()), start=1
        )
    ]
    assert_same_rows(preparation.table_profile(spark, data_dir), expected)
