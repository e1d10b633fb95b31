"""Story coverage and proposals for the polarity lexicon, on cases that are worked by hand."""

import math
from datetime import datetime

import pytest

from pressgauge.jobs.sentiment import propose_entries
from pressgauge.plans import articles, lexicon, stories
from tests.helpers import (
    make_article,
    make_articles_df,
    assert_same_rows,
    frame,
    collect_rows,
    word_lists,
)

POLARITIES = [
    ("good", "positive"),
    ("GOOD", "Positive"),
    ("bad", "negative"),
    ("Plain", "neutral"),
    ("open", None),
]


@pytest.fixture(params=["inline", "joined"])
def either_plan(request):
    if request.param == "joined":
        request.getfixturevalue("nothing_is_small")


def labelled(spark, rows):
    return articles.labelled_articles(
        articles.clean_articles(make_articles_df(spark, rows))
    )


def make_articles_with_content(spark, contents):
    return labelled(
        spark,
        [
            make_article(news_id, content=content)
            for news_id, content in enumerate(contents)
        ],
    )


def test_coverage_compares_publishers_per_story(spark, either_plan):
    # DST starts on this night in the session time zone. The largest counts are synthetic and overflow a sum.
    night = datetime(2024, 3, 10, 1)
    morning = datetime(2024, 3, 10, 8, 30)
    max_long = 2**63 - 1
    rows = [
        make_article(
            1,
            (4, 0, 0, 0),
            title="Red fox, the red fox",
            content="good good",
            published_at=night,
            top_article=1,
        ),
        make_article(
            2, (0, 0, 0, 0), title="red the fox runs", content="bad", published_at=None
        ),
        make_article(
            3,
            (max_long, 0, 0, 0),
            title="red fox",
            content="none",
            published_at=morning,
            source_name="Wire",
        ),
        make_article(
            4,
            (max_long, 0, 0, 0),
            title="red fox",
            published_at=morning,
            source_name="Wire",
        ),
        make_article(
            5,
            (None, 1, 0, 0),
            title="red fox",
            content="good bad",
            published_at=None,
            source_name="wire ",
        ),
        make_article(6, title="fox red", content="good"),
        make_article(7, content="good"),
    ]
    top_bigrams_df = frame(
        spark,
        [("red fox",), ("red fox",), ("fox runs",), ("no title",), (None,)],
        "ngram string",
    )
    expected = [
        ("red fox", "Daily", 2, 1, night, 0.0, 2.0, 0.5, float(max_long), 0.0),
        ("red fox", "Wire", 2, 0, morning, 7.5, float(max_long), None, 2.0, 1 / 3),
        ("red fox", "wire ", 1, 0, None, None, None, 0.0, max_long / 2, 0.5),
        ("fox runs", "Daily", 1, 0, None, None, 0.0, -1.0, None, None),
    ]
    lexicons = word_lists(spark, stop=["the"], polarities=POLARITIES)
    assert_same_rows(
        stories.coverage_by_source(labelled(spark, rows), top_bigrams_df, lexicons),
        expected,
    )


def test_proposes_lexicon_entries_from_article_polarity(spark, store, either_plan):
    contents = (
        ["good sun sun news"] * 6
        + ["bad rain news the plain 2024"] * 4
        + ["good bad sun", "sun open 3.5", None]
    )
    lexicons = word_lists(spark, stop=["the"], polarities=POLARITIES)
    expected = [
        ("sun", 8, 6, 0, 1, math.sqrt(10), "positive"),
        ("rain", 4, 0, 4, 0, -math.sqrt(10), "negative"),
        ("news", 10, 6, 4, 0, None, None),
        ("open", 1, 0, 0, 1, None, None),
        ("3.5", 1, 0, 0, 1, None, None),
    ]
    assert_same_rows(
        propose_entries(make_articles_with_content(spark, contents), lexicons, store),
        expected,
    )
    assert_same_rows(
        store.read("proposed_entries"), [("sun", "positive"), ("rain", "negative")]
    )


def test_proposals_depend_on_labels_and_confidence_and_require_both_polarities(spark):
    def score_candidate(polarities, confidence):
        candidates_df = lexicon.candidate_words(
            articles_df, word_lists(spark, polarities=polarities), confidence
        )
        return collect_rows(
            candidates_df.filter("word = 'sun'").select("z", "sentiment")
        )

    articles_df = make_articles_with_content(spark, ["good sun", "bad"] * 2)
    assert score_candidate(POLARITIES, 0.99) == [(2.0, None)]
    assert score_candidate([("good", "negative"), ("bad", "positive")], 0.95) == [
        (-2.0, "negative")
    ]
    assert score_candidate(POLARITIES[:1], 0.5) == [(None, None)]
