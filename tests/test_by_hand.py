"""Query tests on small synthetic datasets with manually calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from pressgauge.queries.catalog import all_queries
from pressgauge.sources.schema import SNAPSHOT_SCHEMA
from tests import awkward_data
from tests.helpers import to_arrow_table, make_article, assert_same_rows, collect_rows

MONDAY = datetime(2024, 3, 4, 12)
MAX_LONG = 2**63 - 1


def total(reactions):
    return (reactions, 0, 0, 0)


def day(offset):
    return MONDAY + timedelta(days=offset)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows. In the test lexicons, "good" is positive and "bad" and "grim" are negative."""

    def run_named_query(name, articles=(), snapshots=()):
        input_tables = {
            "news_articles": to_arrow_table(articles),
            "article_refreshes": to_arrow_table(snapshots, SNAPSHOT_SCHEMA),
        }
        return all_queries()[name](
            spark,
            awkward_data.write_tables(
                tmp_path, awkward_data.tables() | input_tables, files=2
            ),
        )

    return run_named_query


def test_articles_are_sorted_by_engagement_descending(run):
    rows = [
        make_article(n, counts)
        for n, counts in enumerate(
            [total(2), (None, 9, 9, 9), total(7), total(0), total(5)]
        )
    ]
    assert [row.news_id for row in run("articles_by_engagement", rows).collect()] == [
        2,
        4,
        0,
        3,
        1,
    ]


def test_label_uses_exact_sum_despite_long_overflow(run):
    counts = [
        (MAX_LONG, 1, 0, 0),
        (MAX_LONG, 1, -1, 0),
        (-MAX_LONG, -9, 0, 0),
        (MAX_LONG, None, 1, 1),
    ]
    labelled_df = run(
        "labelled_articles",
        [make_article(n, values) for n, values in enumerate(counts)],
    )
    expected = [
        (0, None, "Yes"),
        (1, MAX_LONG, "Yes"),
        (2, None, "No"),
        (3, None, None),
    ]
    assert_same_rows(
        labelled_df.select("news_id", "total_engagements", "interested"), expected
    )


def test_rolling_window_spans_seven_calendar_days(run):
    days_and_totals = [(0, 2), (0, 4), (6, 9), (7, 1)]
    rows = [
        make_article(n, total(value), published_at=day(offset))
        for n, (offset, value) in enumerate(days_and_totals)
    ]
    expected = [(4, 2, 3.0, 2, 3.0), (10, 1, 9.0, 3, 5.0), (11, 1, 1.0, 2, 5.0)]
    daily_df = run(
        "daily_source_engagement", [*rows, make_article(9, published_at=None)]
    )
    assert_same_rows(
        daily_df,
        [
            ("Daily", date(2024, 3, day_of_month), *rest)
            for day_of_month, *rest in expected
        ],
    )


def test_rising_bigrams_are_compared_with_previous_calendar_week(run):
    titles = [(0, "a b"), (6, "a the b"), (7, "a b"), (7, "c d c d"), (21, "c d")]
    rows = [
        make_article(n, title=title, published_at=day(offset))
        for n, (offset, title) in enumerate(titles)
    ]
    expected = [
        (4, "a b", 2, 0, 2),
        (11, "c d", 2, 0, 2),
        (11, "d c", 1, 0, 1),
        (25, "c d", 1, 0, 1),
    ]
    rising_df = run(
        "weekly_rising_bigrams",
        [*rows, make_article(9, total(0), title="nobody cared")],
    )
    assert_same_rows(
        rising_df,
        [(date(2024, 3, day_of_month), *rest) for day_of_month, *rest in expected],
    )


def test_author_engagement_is_relative_to_all_publisher_articles(run):
    rows = [
        make_article(0, total(6), author="Ann", top_article=1),
        make_article(1, total(0), author="Ann"),
    ]
    rows += [
        make_article(2, total(12)),
        make_article(3, total(0), author="", source_name="Quiet"),
    ]
    expected = [("Daily", "Ann", 2, 1, 1, 3.0, 0.5), ("Quiet", "", 1, 0, 0, 0.0, None)]
    assert_same_rows(run("author_engagement", rows), expected)


def test_overlooked_article_strictly_exceeds_top_article_maximum(run):
    rows = [
        make_article(0, (5, 1, 3, 1), top_article=1),
        make_article(1, (6, 2, 3, 1)),
        make_article(2, (5, None, 0, 9)),
    ]
    overlooked_df = run(
        "overlooked_articles",
        [*rows, make_article(3, total(99), source_name="No tops")],
    )
    expected = [(1, "engagement_reaction_count", 6, 5), (1, "comment_count", 3, 2)]
    assert_same_rows(
        overlooked_df.select("news_id", "metric", "value", "best_top"), expected
    )


def test_best_articles_rank_ties_equally_and_exclude_zero_engagement(run):
    best_df = run(
        "source_best_articles",
        [make_article(n, total(value)) for n, value in enumerate([4, 4, 2, 0])],
    )
    expected = [(0, 1, 0.4), (1, 1, 0.4), (2, 3, 0.2)]
    assert_same_rows(
        best_df.select("news_id", "article_rank", "share_of_source"), expected
    )


def test_category_levels_are_indexed_by_name_and_by_median(run):
    authors = [
        ("b", total(1)),
        ("b", total(4)),
        ("a", total(9)),
        ("Z", (None, 1, 1, 1)),
        (None, total(20)),
    ]
    expected = [
        ("author", "Z", 1, 1, None, 3),
        ("author", "a", 1, 2, 9.0, 2),
        ("author", "b", 2, 3, 2.5, 1),
    ]
    levels_df = run(
        "category_levels",
        [
            make_article(n, counts, author=name)
            for n, (name, counts) in enumerate(authors)
        ],
    )
    assert_same_rows(levels_df, [*expected, ("source_name", "Daily", 5, 1, 6.5, 1)])


def test_coverage_counts_token_once_despite_multiple_lexicon_entries(run):
    rows = [
        make_article(n, content=text)
        for n, text in enumerate(["the good, good news", "grim mixed", "awe", "", None])
    ]
    expected = [
        ("Daily", "emotion", 5, 4, 6, 3, 2),
        ("Daily", "polarity", 5, 4, 6, 4, 2),
    ]
    assert_same_rows(run("lexicon_coverage", rows), expected)


def test_boilerplate_bigram_counts_once_per_title_and_matches_whole_words(run):
    titles = ["Old Hall - The Old Hall", "old the hall", "bold hallway", "other", None]
    rows = [
        make_article(n, title=title, source_name="The Old Hall")
        for n, title in enumerate(titles)
    ]
    boilerplate_df = run(
        "title_boilerplate_bigrams", [*rows, make_article(9, title="old hall")]
    )
    assert collect_rows(boilerplate_df) == [("The Old Hall", "old hall", 2, 0.5)]


def test_content_and_description_polarity_are_cross_tabulated(run):
    texts = [
        ("good", "good"),
        ("good good bad", "good"),
        ("good", "grim"),
        ("good", "news"),
        ("mixed", "good bad"),
    ]
    rows = [
        make_article(n, content=content, description=description)
        for n, (content, description) in enumerate(texts)
    ]
    expected = [
        ("positive", "positive", 2, 0.5),
        ("positive", "negative", 1, 0.25),
        ("positive", "unscored", 1, 0.25),
    ]
    crosstab_df = run(
        "description_polarity_check", [*rows, make_article(9, content="good")]
    )
    assert_same_rows(crosstab_df, [*expected, ("balanced", "balanced", 1, 1.0)])


def test_growth_curve_includes_article_at_ages_between_its_snapshots(run):
    def make_refresh_record(news_id, age_days, engagement, **fields):
        return {
            **make_article(news_id, total(engagement), **fields),
            "collected_at": day(age_days),
        }

    snapshots = [
        make_refresh_record(1, 0.5, 10),
        make_refresh_record(1, 1, 20),
        make_refresh_record(1, 1, 20),
        make_refresh_record(1, 7, 100, source_name="Renamed"),
    ]
    snapshots += [
        make_refresh_record(2, 2.0001, 5),
        make_refresh_record(2, 6.5, 25),
        make_refresh_record(3, 1, 999),
        make_refresh_record(2, -1, 0),
    ]
    expected = [("Daily", "No", 1, 1, 20.0, 0.2), ("Daily", "No", 3, 2, 12.5, 0.2)]
    assert_same_rows(run("engagement_growth_curve", snapshots=snapshots), expected)


def test_lexicon_disagreement_counts_articles_whose_polarity_depends_on_word(run):
    texts = ["grim", "grim grim good", "grim bad", "good mixed awe"]
    disagreement_df = run(
        "lexicon_disagreement",
        [make_article(n, content=text) for n, text in enumerate(texts)],
    )
    assert collect_rows(disagreement_df) == [("grim", -1, 0, 4, 3, 4, 2)]
