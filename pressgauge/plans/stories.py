"""Publisher coverage of ongoing news stories, each identified by a title bigram."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from pressgauge.functions.labels import YES
from pressgauge.functions.text import words
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.operators.tokens import remove_stop_words_from_array
from pressgauge.plans.articles import TOTAL
from pressgauge.plans.polarity import with_polarity_scores
from pressgauge.session import stage
from pressgauge.sources.word_lists import WordLists

_MEASURES = {"total": TOTAL, "diff": "diff"}


def coverage_by_source(
    labelled: DataFrame, stories: DataFrame, word_lists: WordLists
) -> DataFrame:
    """Return one row per ``ngram`` in ``stories`` and publisher with an article whose title contains it.

    ``n_articles`` counts those articles and ``n_top`` the top articles among them. ``first_at`` is their earliest
    publication time, and ``hours_behind`` its lag behind the story's first article. ``mean_total`` and ``mean_diff``
    are their mean engagement and polarity; ``others_mean_total`` and ``others_mean_diff`` are the same for all other
    publishers' articles on the story. Null timestamps, totals and scores are ignored.

    Only the content of matching articles is scored. The other publishers' sums are the story's sums minus the
    publisher's own, which avoids a pairwise join of publishers.
    """
    scored = with_polarity_scores(
        _match_articles_to_stories(labelled, stories, word_lists).withColumn(
            "words", words("content")
        ),
        "words",
        word_lists,
    )
    agg_exprs = {}
    for name, column in _MEASURES.items():
        agg_exprs |= {
            f"sum_{name}": F.sum(zeroifnull(column).cast("decimal(20)")),
            f"n_{name}": count(column),
        }
    source_stats = scored.groupBy("ngram", "source_name").agg(
        count("*").alias("n_articles"),
        count_if(col("top_article") == YES).alias("n_top"),
        F.min("published_at").alias("first_at"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    source_stats = stage(source_stats, "coverage")
    story_stats = struct(
        F.min("first_at").alias("first_at"),
        *(F.sum(name).alias(name) for name in agg_exprs),
    )
    joined = source_stats.join(
        broadcast_if_small(
            source_stats.groupBy("ngram").agg(story_stats.alias("story"))
        ),
        "ngram",
    )

    def mean(name: str, get_column: Callable[[str], Column]) -> Column:
        return try_divide(
            get_column(f"sum_{name}").cast("double"), get_column(f"n_{name}")
        )

    def sum_other_sources(name: str) -> Column:
        return col("story")[name] - col(name)

    lag_seconds = (col("first_at") - col("story.first_at")).cast("decimal(20, 6)")
    return joined.select(
        *source_stats.drop(*agg_exprs).columns,
        (lag_seconds.cast("double") / 3600).alias("hours_behind"),
        *(mean(name, col).alias(f"mean_{name}") for name in _MEASURES),
        *(
            mean(name, sum_other_sources).alias(f"others_mean_{name}")
            for name in _MEASURES
        ),
    )


def _match_articles_to_stories(
    labelled: DataFrame, stories: DataFrame, word_lists: WordLists
) -> DataFrame:
    """Return one row per article and story bigram in its title, replacing ``news_id`` with a composite key."""
    tokenized = remove_stop_words_from_array(
        labelled, words("title"), word_lists.stop_words, into="title"
    )
    bigrams = transform(
        "title", lambda word, i: concat(word, lit(" "), get("title", i + 1))
    )
    exploded = tokenized.withColumn("ngram", explode(array_distinct(bigrams)))
    matched = exploded.join(
        broadcast_if_small(stories.select("ngram").distinct()), "ngram"
    )
    return matched.withColumn("news_id", struct("news_id", "ngram"))
