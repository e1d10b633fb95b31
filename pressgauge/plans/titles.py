"""Word and bigram frequencies in the titles of articles that readers engage with."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    date_sub,
    explode,
    lag,
    lit,
    trunc,
    try_divide,
    when,
)

from pressgauge.defaults import BLOCKED_BIGRAMS, CLOUD_SCALE, TITLE_BIGRAMS, TITLE_WORDS
from pressgauge.functions.labels import YES, not_listed
from pressgauge.functions.text import has_non_digit, words
from pressgauge.operators.ordering import top_per_group, top_with_ties
from pressgauge.operators.quantiles import histogram, quantile, weighted_mean
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.operators.tokens import (
    ngram_tokens,
    remove_stop_words_from_array,
    remove_stop_words,
    word_tokens,
)
from pressgauge.plans.articles import TOTAL, filter_known_totals
from pressgauge.session import stage


def engaged_titles(labelled: DataFrame) -> DataFrame:
    """Filter to the articles that have a title and are labelled ``interested``."""
    return labelled.filter(col("title").isNotNull() & (col("interested") == YES))


def extract_keywords(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokenize titles into one row per ``word``, excluding stop words and digit-only tokens."""
    return _filter_keywords(word_tokens(titles, "title"), stop_words)


def extract_bigrams(
    titles: DataFrame,
    stop_words: DataFrame,
    blocked: Collection[str] = BLOCKED_BIGRAMS,
    *,
    keep_empty: bool = True
) -> DataFrame:
    """Return one row per title ``ngram`` not in ``blocked``. Numbers are kept, as they are often part of a name.

    With ``keep_empty``, a title too short for a bigram yields a null one, so rankings show the count of such titles.
    """
    return ngram_tokens(titles, "title", stop_words, keep_empty=keep_empty).filter(
        not_listed("ngram", blocked)
    )


def top_words(
    labelled: DataFrame, stop_words: DataFrame, k: int = TITLE_WORDS
) -> DataFrame:
    """Return ``word, n, weight`` for the ``k`` most frequent words in engaged titles, including ties."""
    return word_cloud_terms(
        extract_keywords(engaged_titles(labelled), stop_words), "word", k
    )


def top_bigrams(
    labelled: DataFrame,
    stop_words: DataFrame,
    k: int = TITLE_BIGRAMS,
    blocked: Collection[str] = BLOCKED_BIGRAMS,
) -> DataFrame:
    """Return ``ngram, n, weight`` for the ``k`` most frequent bigrams in engaged titles, including ties."""
    return word_cloud_terms(
        extract_bigrams(engaged_titles(labelled), stop_words, blocked), "ngram", k
    )


def word_cloud_terms(
    tokens: DataFrame, term_col: str, k: int, scale: float = CLOUD_SCALE
) -> DataFrame:
    """Count the ``k`` most frequent terms, including ties, with ``weight`` normalized to a maximum of ``scale``."""
    counts = tokens.groupBy(term_col).agg(count("*").alias("n"))
    return top_with_ties(counts, "n", k).withColumn(
        "weight", scale * col("n") / counts.agg(F.max("n")).scalar()
    )


def top_words_per_source(
    labelled: DataFrame, stop_words: DataFrame, k: int = 20
) -> DataFrame:
    """Return each publisher's ``k`` most frequent words in engaged titles, with its share of their occurrences."""
    tokens = extract_keywords(engaged_titles(labelled), stop_words)
    counts = stage(
        tokens.groupBy("source_name", "word").agg(count("*").alias("n")), "word-counts"
    )
    word_totals = counts.groupBy("word").agg(F.sum("n").alias("overall"))
    return (
        top_per_group(counts, ["source_name"], "n", k, rank="word_rank")
        .join(broadcast_if_small(word_totals), "word")
        .select(
            "source_name",
            "word",
            "n",
            "word_rank",
            (col("n") / col("overall")).alias("share_of_word"),
        )
    )


def word_engagement(labelled: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Summarize engagement per word, over the articles whose title contains it.

    ``lift`` is the share of those articles labelled ``interested``, divided by that share among all titled articles.
    """
    articles = filter_known_totals(labelled).filter(col("title").isNotNull())
    engaged_count = count_if(col("interested") == YES)
    baseline = articles.agg(try_divide(engaged_count, count("*"))).scalar()
    distinct_words = articles.withColumn(
        "word", explode(array_distinct(words("title")))
    )
    return (
        histogram(
            _filter_keywords(distinct_words, stop_words),
            ["word"],
            TOTAL,
            engaged_count.alias("engaged"),
        )
        .groupBy("word")
        .agg(
            F.sum("frequency").alias("n_articles"),
            F.sum("engaged").alias("n_interested"),
            weighted_mean(TOTAL).alias("mean_total"),
            quantile(TOTAL, 0.5).alias("median_total"),
        )
        .withColumn(
            "lift", try_divide(col("n_interested") / col("n_articles"), baseline)
        )
    )


def boilerplate_bigrams(cleaned: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Find blocklist candidates: bigrams from each publisher's name that occur in its own titles.

    ``n_titles`` counts those titles, and ``title_share`` is their share of all the publisher's titles.
    """
    titles = cleaned.filter(col("title").isNotNull()).select("source_name", "title")
    publishers = titles.groupBy("source_name").agg(count("*").alias("all_titles"))
    name_bigrams = (
        ngram_tokens(
            publishers.withColumn("name", col("source_name")),
            "name",
            stop_words,
            keep_empty=False,
        )
        .groupBy("source_name", "all_titles")
        .agg(collect_set("ngram").alias("name_pairs"))
    )
    joined = titles.join(broadcast_if_small(name_bigrams), "source_name")
    joined = remove_stop_words_from_array(
        joined, words("title"), stop_words, into="title"
    )

    def pad_with_spaces(column: str) -> Column:
        return concat_ws(" ", lit(""), column, lit(""))

    return (
        joined.withColumn("title", pad_with_spaces("title"))
        .withColumn("ngram", explode("name_pairs"))
        .filter(col("title").contains(pad_with_spaces("ngram")))
        .groupBy("source_name", "ngram")
        .agg(
            count("*").alias("n_titles"),
            (count("*") / F.max("all_titles")).alias("title_share"),
        )
    )


def trending_bigrams(
    labelled: DataFrame,
    stop_words: DataFrame,
    k: int = 20,
    blocked: Collection[str] = BLOCKED_BIGRAMS,
) -> DataFrame:
    """Return each week's ``k`` bigrams with the largest week-over-week count increase in engaged titles."""
    dated_titles = engaged_titles(labelled).filter(col("published_at").isNotNull())
    weekly_titles = dated_titles.select(
        trunc(col("published_at").cast("date"), "week").alias("week_start"), "title"
    )
    ngram_window = Window.partitionBy("ngram").orderBy("week_start")
    seen_last_week = lag("week_start").over(ngram_window) == date_sub("week_start", 7)
    weekly_changes = (
        extract_bigrams(weekly_titles, stop_words, blocked, keep_empty=False)
        .groupBy("week_start", "ngram")
        .agg(count("*").alias("n"))
        .withColumn(
            "n_previous", when(seen_last_week, lag("n").over(ngram_window)).otherwise(0)
        )
        .withColumn("rise", col("n") - col("n_previous"))
    )
    return top_per_group(
        weekly_changes.filter("rise > 0"), ["week_start"], "rise", k
    ).drop("rank")


def _filter_keywords(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    return remove_stop_words(tokens, stop_words).filter(has_non_digit("word"))
