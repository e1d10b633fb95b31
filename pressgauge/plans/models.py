"""Engagement models: regression, classification, clustering and topic modelling."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    log,
    log10,
    posexplode_outer,
    signum,
    size,
    when,
    zeroifnull,
)

from pressgauge.defaults import (
    INTEREST_WORD_PENALTY,
    TEST_FROM,
    TOP_ARTICLE_WORD_PENALTY,
)
from pressgauge.functions.labels import NO, YES, recode
from pressgauge.functions.text import words
from pressgauge.operators.classification import fit_and_score
from pressgauge.operators.clustering import DECIMALS, Point, k_means, nearest_centre
from pressgauge.operators.ordering import add_exclusive_prefix_sum
from pressgauge.operators.quantiles import histogram, quantile
from pressgauge.operators.regression import fit_within_groups
from pressgauge.operators.tokens import remove_stop_words_from_array, word_tokens
from pressgauge.operators.topics import top_words_per_topic, with_topics
from pressgauge.plans.articles import (
    TOTAL,
    filter_known_totals,
    total_comments,
    total_engagements,
)
from pressgauge.plans.polarity import group_scorecard, score_all_articles
from pressgauge.session import stage
from pressgauge.sources.schema import COMMENTS, COUNTERS, METRICS, REACTIONS, SHARES
from pressgauge.sources.word_lists import WordLists

CENTRE_COLUMNS = {
    REACTIONS: "centre_reactions",
    SHARES: "centre_shares",
    COMMENTS: "centre_comments",
}


def engagement_effects(clean: DataFrame, word_lists: WordLists) -> DataFrame:
    """Regress log10(1 + total) on the top flag and the polarity sign, with publisher fixed effects."""
    articles = (
        _filter_non_negative(clean)
        .dropna(subset="top_article")
        .withColumn(TOTAL, total_engagements())
    )
    tokens = word_tokens(articles, "content", keep_empty=True)
    observations = score_all_articles(
        tokens, word_lists, "source_name", "top_article", TOTAL
    ).withColumns(
        {
            "top_article": recode("top_article", {YES: 1, NO: 0}),
            "tone": zeroifnull(signum("diff")),
            "log_total": _log_count(TOTAL),
        }
    )
    return fit_within_groups(
        observations, ["source_name"], "log_total", ("top_article", "tone")
    )


def interest_scores(
    labelled: DataFrame,
    stop_words: DataFrame,
    test_from: str = TEST_FROM,
    penalty: float = INTEREST_WORD_PENALTY,
) -> DataFrame:
    """Predict ``interested`` from the title, publisher and top flag, as ``news_id, split, label, probability``."""
    articles = filter_known_totals(labelled).withColumn(
        "label", recode("interested", {YES: 1, NO: 0})
    )
    return _fit_with_temporal_split(
        articles,
        ["title"],
        ["source_name", "top_article"],
        stop_words,
        test_from,
        penalty,
    )


def top_article_scores(
    valid: DataFrame,
    stop_words: DataFrame,
    test_from: str = TEST_FROM,
    penalty: float = TOP_ARTICLE_WORD_PENALTY,
) -> DataFrame:
    """Predict ``top_article`` from the text and publisher, as ``news_id, split, label, probability``."""
    articles = valid.filter("top_article IN (0, 1)").withColumnRenamed(
        "top_article", "label"
    )
    return _fit_with_temporal_split(
        articles, ["title", "content"], ["source_name"], stop_words, test_from, penalty
    )


def tune_word_penalty(
    classifier: Callable[[DataFrame, DataFrame, str, float], DataFrame],
    articles: DataFrame,
    stop_words: DataFrame,
    candidates: Sequence[float] = (0.5, 1, 2, 5, 20),
    test_from: str = TEST_FROM,
) -> float:
    """Return the penalty with the lowest log loss, using the last week of training data as the validation set.

    Articles from ``test_from`` onwards are held out entirely, so the test set remains unbiased.
    """
    training = articles.filter(
        col("published_at") < lit(test_from).cast("timestamp_ntz")
    )
    validation_from = (date.fromisoformat(test_from) - timedelta(weeks=1)).isoformat()

    def log_loss(penalty: float) -> float:
        scored = classifier(training, stop_words, validation_from, penalty).filter(
            "split = 'test'"
        )
        return (
            scored.agg(
                -F.sum(log(F.abs(1 - col("label") - col("probability"))))
            ).first()[0]
            or 0.0
        )

    return min(candidates, key=log_loss)


def _fit_with_temporal_split(
    articles: DataFrame,
    text_cols: Sequence[str],
    categorical_cols: Sequence[str],
    stop_words: DataFrame,
    test_from: str,
    penalty: float,
) -> DataFrame:
    """Fit and score a classifier, splitting by time so that ongoing stories cannot leak from train to test."""
    split = when(
        col("published_at") < lit(test_from).cast("timestamp_ntz"), "train"
    ).otherwise("test")
    examples = remove_stop_words_from_array(
        articles, words(concat_ws(" ", *text_cols)), stop_words, into="words"
    )
    examples = examples.select(
        "news_id", split.alias("split"), "label", *categorical_cols, "words"
    )
    return fit_and_score(
        examples, "news_id", "words", categorical_cols, col("split") == "train", penalty
    )


def engagement_segments(
    clean: DataFrame, k: int = 5, tolerance: float = 0.015
) -> DataFrame:
    """Cluster articles by k-means on log10(1 + count) and return each article's ``segment`` and its centre.

    Segments are numbered in ascending order of engagement. Centres are initialised from ``k`` equal-frequency bins
    of total engagement, so the fit is always at least as good as that baseline.
    """
    # Cast to double to avoid overflow, so an article with a corrupt counter still gets a segment.
    counts = _filter_non_negative(clean).withColumns(
        {name: col(name).cast("double") for name in COUNTERS}
    )
    sums = {COMMENTS: total_comments(), TOTAL: total_engagements()}
    articles = counts.withColumns(sums).select("news_id", *METRICS, TOTAL)
    log_counts = {metric: _log_count(metric) for metric in METRICS}
    points = stage(articles.groupBy(*METRICS).count().withColumns(log_counts), "points")
    centres = k_means(
        points, METRICS, "count", _quantile_bin_means(articles, k), k, tolerance
    )
    sorted_centres = sorted(centres, key=sum)
    nearest = col("nearest")
    return (
        articles.withColumns(log_counts)
        .withColumn("nearest", nearest_centre(METRICS, centres))
        .select(
            "news_id",
            lit([sorted_centres.index(centre) for centre in centres])
            .cast("array<int>")[nearest]
            .alias("segment"),
            *(
                lit([centre[axis] for centre in centres])
                .cast("array<double>")[nearest]
                .alias(CENTRE_COLUMNS[metric])
                for axis, metric in enumerate(METRICS)
            ),
        )
    )


def _quantile_bin_means(articles: DataFrame, num_bins: int) -> list[Point]:
    """Return the mean log counts of equal-frequency bins of articles, ordered by total and then ID."""
    frequency = col("frequency")
    n = articles.count()
    bin_size, remainder = divmod(n, num_bins)
    bin_starts = [
        index * bin_size + min(index, remainder) for index in range(min(num_bins, n))
    ]
    if not bin_starts:
        return []
    edge_quantiles = quantile(TOTAL, [start / max(n - 1, 1) for start in bin_starts])
    edge_totals = {
        round(total, 0)
        for total in histogram(articles, [], TOTAL).agg(edge_quantiles).first()[0]
    }

    # Break ties by ID only for totals on a bin edge. A total of 0 needs no tie-break, as its points are identical.
    tie_break = when(col(TOTAL).isin(edge_totals - {0}), col("news_id")).alias(
        "news_id"
    )
    partial_sums = articles.groupBy(TOTAL, tie_break).agg(
        count("*").alias("frequency"),
        *(F.sum(_log_count(metric)).alias(metric) for metric in METRICS),
    )
    bin_id = size(F.filter(lit(bin_starts), lambda start: start <= col("before")))
    means = (F.round(F.sum(metric) / F.sum(frequency), DECIMALS) for metric in METRICS)
    by_bin = add_exclusive_prefix_sum(
        partial_sums, [TOTAL, "news_id"], frequency, "before"
    ).groupBy(bin_id.alias("band"))
    return [tuple(mean) for _, *mean in sorted(by_bin.agg(*means).collect())]


def article_topics(
    labelled: DataFrame, word_lists: WordLists, k: int = 12, num_top_words: int = 10
) -> DataFrame:
    """Fit topics on title and content, and return each topic's top words, volume, engagement and mean polarity.

    Articles with no words left after stop word removal are reported under a null topic.
    """
    passthrough_cols = ["topic", "top_article", "interested", TOTAL]
    articles = filter_known_totals(labelled).select(
        "news_id", "title", "content", *passthrough_cols[1:]
    )
    for column in ("title", "content"):
        articles = remove_stop_words_from_array(
            articles.fillna("", [column]),
            words(column),
            word_lists.stop_words,
            into=column,
        )
    articles = articles.withColumns(
        {"words": concat("title", "content"), "title_length": size("title")}
    )
    articles = with_topics(articles.drop("title", "content"), "words", k)

    content = F.slice("words", col("title_length") + 1, size("words"))
    tokens = articles.select(
        "news_id", *passthrough_cols, posexplode_outer(content).alias("pos", "word")
    )
    scorecard = group_scorecard(
        score_all_articles(tokens, word_lists, *passthrough_cols), "topic"
    ).drop("sum_total")
    topic_summary = scorecard.join(
        top_words_per_topic(articles, "words", num_top_words), "topic", "left"
    )
    return topic_summary.select("topic", "top_words", *scorecard.columns[1:])


def _filter_non_negative(clean: DataFrame) -> DataFrame:
    return clean.filter(" AND ".join(f"{counter} >= 0" for counter in COUNTERS))


def _log_count(column: str) -> Column:
    return log10(col(column) + 1.0)
