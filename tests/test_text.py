import random
from itertools import product

import pytest

from pressgauge.functions.text import words
from pressgauge.operators import tokens
from pressgauge.plans import articles, emotions, polarity, titles
from pressgauge.queries import sentiment, text_details
from pressgauge.sources.word_lists import WordLists
from tests import awkward_data, brute_force
from tests.helpers import (
    to_arrow_table,
    make_article,
    make_articles_df,
    assert_same_rows,
    run_reference_sql,
    frame,
    collect_rows,
    word_lists,
)


def split(spark, texts):
    return dict(
        collect_rows(
            frame(spark, [(text,) for text in texts], "text string").select(
                "text", words("text")
            )
        )
    )


def labelled(spark, rows):
    return articles.labelled_articles(
        articles.clean_articles(make_articles_df(spark, rows))
    )


def tokenize_contents(spark, contents):
    rows = [
        make_article(news_id, content=content, top_article=1)
        for news_id, content in enumerate(contents)
    ]
    return tokens.word_tokens(articles.corpus(labelled(spark, rows)), "text")


def test_words_keeps_word_internal_punctuation_and_strips_surrounding(spark):
    text = "England's 9/11 U.S. no-deal $100,000 3.5% Café"
    assert split(spark, [text])[text] == [
        "england's",
        "9",
        "11",
        "u.s",
        "no",
        "deal",
        "100,000",
        "3.5",
        "café",
    ]


def test_words_matches_reference_on_exhaustive_short_and_random_texts(spark):
    alphabet = "aÉ1_'.,\u0301 "
    rng = random.Random(0)
    texts = ["".join(chars) for chars in product(alphabet, repeat=5)]
    texts += [
        "".join(rng.choices(alphabet + "’٣½岚ßİΣ𝒜🔥\u200b-\n", k=30))
        for _ in range(5000)
    ]
    assert split(spark, texts) == {text: brute_force.words(text) for text in texts}


@pytest.mark.parametrize("unit", ["a", "é", "a.", "a1", "1,", "e\u0301", "a𝒜"])
def test_very_long_word_is_single_token(spark, unit):
    text = unit * 50_000
    assert split(spark, [text])[text] == [text.rstrip(".,")]


@pytest.mark.parametrize(
    "inline_limit", [tokens.INLINE_WORDS, 1], ids=["inline", "joined"]
)
def test_bigrams_skip_stop_words_and_are_null_for_short_texts(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(tokens, "INLINE_WORDS", inline_limit)
    texts = ["Hall of the Old Hall", "The Vote", "", "go go go", "go go go", None, "of"]
    df = frame(spark, list(enumerate(texts, start=1)), "id int, title string")
    bigrams_df = tokens.ngram_tokens(
        df, "title", word_lists(spark, ["OF", "the"]).stop_words
    )
    repeated_rows = [(key, pos, "go go") for key in (4, 5) for pos in (0, 1)]
    null_rows = [(key, None, None) for key in (2, 3, 6, 7)]
    assert_same_rows(
        bigrams_df, [(1, 0, "hall old"), (1, 1, "old hall"), *repeated_rows, *null_rows]
    )


def test_top_bigrams_with_blocklist_keeps_null_bigram_and_ties_at_cutoff(spark):
    counts = {f"a{n} b": 14 + n for n in range(44)} | {
        "top pair": 107,
        "blocked pair": 200,
        "rare pair": 12,
    }
    counts |= {f"tied{n} b": 13 for n in range(12)} | {"short": 13}
    rows = [
        make_article(n, title=title)
        for n, title in enumerate(
            t for t, count in counts.items() for _ in range(count)
        )
    ]
    top_df = titles.top_bigrams(
        labelled(spark, rows), word_lists(spark).stop_words, blocked=["blocked pair"]
    )
    weights = {row.ngram: row.weight for row in top_df.collect()}
    assert len(weights) == 58
    assert weights["top pair"] == 180
    assert weights[None] == pytest.approx(13 * 180 / 107)


def test_emotion_means_divide_by_matched_article_count(spark):
    lexicons = word_lists(spark, emotions=[("dread", "fear"), ("glee", "joy")])
    tags_df = emotions.emotion_tags(
        tokenize_contents(spark, ["dread dread", "glee", "table"]), lexicons
    )
    means_df = emotions.cohort_means(
        emotions.tag_counts(tags_df, ["top_article"]), "top_article"
    )
    assert_same_rows(means_df, [("fear", 1.0, None), ("joy", 0.5, None)])


def test_custom_emotion_categories_count_toward_tags_and_matched_articles(spark):
    lexicons = word_lists(
        spark,
        emotions=[
            ("dread", "fear"),
            ("dread", "awe"),
            ("vast", "awe"),
            ("glee", "joy"),
        ],
    )
    tags_df = emotions.emotion_tags(
        tokenize_contents(spark, ["dread dread", "vast", "table"]), lexicons
    )
    assert_same_rows(
        emotions.tag_counts(tags_df, []), [(None, 2), ("fear", 2), ("awe", 3)]
    )


def test_article_without_polarity_words_has_no_score(spark):
    lexicons = word_lists(
        spark,
        ["well"],
        polarities=[("good", "positive"), ("bad", "negative"), ("well", "positive")],
    )
    tags_df = polarity.polarity_tags(
        tokenize_contents(spark, ["good bad", "bad bad", "table", "well"]), lexicons
    )
    assert_same_rows(polarity.aggregate_scores(tags_df), [(0, 1, 1, 0), (1, 2, 0, -2)])


def test_polarity_explanation_sums_to_min_score(spark, data_dir):
    signs_by_article = brute_force.group_by_key(
        (row.news_id, 1 if row.sentiment == "positive" else -1)
        for row in sentiment.polarity_explanation(spark, data_dir).collect()
    )
    min_score = min(
        row["diff"] for row in run_reference_sql(sentiment.article_polarity, data_dir)
    )
    assert {sum(signs) for signs in signs_by_article.values()} == {min_score}


def test_fallback_matches_filling_content_from_description(
    spark, awkward_dir, tmp_path
):
    filled_rows = brute_force.fill_content_from_description(awkward_data.articles())
    filled_dir = awkward_data.write_tables(
        tmp_path,
        {**awkward_data.tables(), "news_articles": to_arrow_table(filled_rows)},
    )
    expected = [
        row.values()
        for row in run_reference_sql(sentiment.emotion_radar_table, filled_dir)
    ]
    assert_same_rows(
        text_details.emotion_radar_with_fallback(spark, awkward_dir), expected
    )


def test_missing_lexicon_raises_with_lexicon_name(spark):
    lexicons = WordLists(frame(spark, [], "word string"))
    with pytest.raises(ValueError, match="polarity lexicon"):
        polarity.polarity_tags(tokenize_contents(spark, ["good"]), lexicons)
