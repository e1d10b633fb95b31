"""Incremental title and sentiment analysis over a stream of articles. Late-arriving articles are never dropped.

Each article arrives as a single record, so per-article aggregates complete within one micro-batch and need no state.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit
from pyspark.sql.streaming import StreamingQuery

from pressgauge.defaults import BLOCKED_BIGRAMS, JUNK_SOURCES
from pressgauge.operators.ordering import top_with_ties
from pressgauge.operators.sizing import broadcast_stored_if_small
from pressgauge.operators.tokens import word_tokens
from pressgauge.plans import emotions, polarity, titles
from pressgauge.plans.articles import clean_articles, labelled_articles
from pressgauge.session import ScratchTable
from pressgauge.sources.store import Release, TableStore
from pressgauge.sources.word_lists import WordLists
from pressgauge.streaming.runner import start


def track_polarity(
    raw: DataFrame,
    lists: WordLists,
    store: TableStore,
    every: str | None = None,
    junk_sources: Collection[str] = JUNK_SOURCES,
) -> StreamingQuery:
    """Append a score to ``article_polarity`` for each article containing a positive or negative word."""

    def write_batch(batch_df: DataFrame, txn: Release) -> None:
        tags = polarity.polarity_tags(word_tokens(batch_df, "content"), lists)
        scores = polarity.aggregate_scores(tags, "source_name", "published_at")
        txn.append(
            "article_polarity",
            scores.select(*batch_df.columns[:-1], "positive", "negative", "diff"),
        )

    content_df = clean_articles(raw, junk_sources).select(
        "news_id", "source_name", "published_at", "content"
    )
    return start(content_df, store, write_batch, every=every)


def track_daily_emotions(
    raw: DataFrame,
    lists: WordLists,
    store: TableStore,
    every: str | None = None,
    junk_sources: Collection[str] = JUNK_SOURCES,
) -> StreamingQuery:
    """Maintain running counts of tags and tagged articles per day and category in ``daily_emotions``."""

    def write_batch(batch_df: DataFrame, txn: Release) -> None:
        tags = emotions.emotion_tags(word_tokens(batch_df, "content"), lists)
        counts = tags.groupBy("day", col("sentiment").alias("category")).agg(
            count("*").alias("n_tags"), count_distinct("news_id").alias("n_articles")
        )
        totals = (
            _union_with_stored(counts, store, "daily_emotions")
            .groupBy("day", "category")
            .sum("n_tags", "n_articles")
        )
        txn.replace("daily_emotions", totals.toDF(*counts.columns))

    dated_df = clean_articles(raw, junk_sources).filter(col("published_at").isNotNull())
    content_df = dated_df.select(
        "news_id", col("published_at").cast("date").alias("day"), "content"
    )
    return start(content_df, store, write_batch, every=every)


def track_top_bigrams(
    raw: DataFrame,
    stop_words: DataFrame,
    store: TableStore,
    k: int = 50,
    blocked_bigrams: Collection[str] = BLOCKED_BIGRAMS,
    every: str | None = None,
    junk_sources: Collection[str] = JUNK_SOURCES,
    interest_threshold: float = 0,
) -> StreamingQuery:
    """Maintain ``top_bigrams``: the ``k`` most frequent bigrams in titles of engaged articles, including ties.

    Each batch appends its partial counts to ``bigram_counts``. Counts never decrease, so a bigram can enter the
    top ``k`` only in a batch that contains it. Each batch therefore recomputes totals only for its own bigrams
    and ranks them against the previous top ``k``.
    """

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("ngram").agg(F.sum("n").alias("n"))

    def write_batch(batch_df: DataFrame, txn: Release) -> None:
        bigrams = titles.extract_bigrams(
            batch_df, stop_words, blocked_bigrams
        ).withColumn("n", lit(1))
        batch_counts = txn.append(
            "bigram_counts", sum_counts(bigrams), combine=sum_counts
        )
        changed_keys = broadcast_stored_if_small(batch_counts).select(
            col("ngram").alias("changed")
        )
        stored_counts = store.read("bigram_counts", batch_counts.schema)
        totals = sum_counts(
            stored_counts.join(
                changed_keys, expr("ngram <=> changed"), "left_semi"
            ).union(batch_counts)
        )
        latest_totals = (
            _union_with_stored(totals, store, "top_bigrams")
            .groupBy("ngram")
            .agg(F.max("n").alias("n"))
        )
        candidates = ScratchTable(latest_totals, "contenders")
        txn.replace("top_bigrams", top_with_ties(candidates.rows, "n", k))
        candidates.remove()

    engaged_df = titles.engaged_titles(
        labelled_articles(clean_articles(raw, junk_sources), interest_threshold)
    )
    return start(engaged_df.select("title"), store, write_batch, every=every)


def _union_with_stored(df: DataFrame, store: TableStore, table: str) -> DataFrame:
    return df.unionByName(store.read(table)) if store.parts(table) else df
