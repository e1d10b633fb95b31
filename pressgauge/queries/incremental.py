"""Queries that build their results incrementally, from batches of article refreshes or from a stream."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.jobs import history, refresh
from pressgauge.operators.reshape import split_into_batches
from pressgauge.plans.articles import TOTAL
from pressgauge.queries.inputs import Inputs, create_store
from pressgauge.session import new_scratch_path
from pressgauge.sources.csv_export import (
    LANDING_LINE_SEPARATOR,
    write_landing_files,
    stream_export,
)
from pressgauge.sources.tables import read_table, stream_table
from pressgauge.streaming import engagement, ingest, text

# Number of batches to split a backlog into. Each batch is committed before the next one starts.
NUM_BATCHES = 3


def article_refresh_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert refreshes into the stored articles and return the latest state of each article."""
    store = create_store(spark, "articles")
    refresh.store_articles(Inputs(spark, data_dir).raw, store)
    for batch_df in _load_refresh_batches(spark, data_dir):
        refresh.upsert_readings(batch_df, store)
    return refresh.current_articles(store)


def source_engagement_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored mean engagement per publisher as refreshes replace article records."""
    store = create_store(spark, "source-means")
    refresh.store_source_means(Inputs(spark, data_dir).raw, store)
    for batch_df in _load_refresh_batches(spark, data_dir):
        refresh.refresh_source_means(batch_df, store)
    return refresh.source_means(store)


def article_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a history table of changes to each article's publisher, title, text or top flag, with engagement gains."""
    store = create_store(spark, "history")
    for batch_df in _load_refresh_batches(spark, data_dir):
        history.record_readings(batch_df, store)
    return history.article_versions(store)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files in batches, routing each record to the clean or the quarantine table."""
    landing_dir = new_scratch_path(spark, "inbox")
    store = create_store(spark, "routed")
    batches = split_into_batches(
        read_table(spark, data_dir, "article_csv"), "file_name", NUM_BATCHES
    )
    for batch_index, batch_df in enumerate(batches):
        write_landing_files(batch_df, f"{landing_dir}/delivery-{batch_index}")
        ingest.route_articles(
            stream_export(spark, landing_dir, LANDING_LINE_SEPARATOR), store
        ).awaitTermination()
    return ingest.read_routed_articles(store).select(
        "news_id", "source_name", "title", TOTAL, "status"
    )


def stream_source_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each publisher's running mean reactions, comments and shares from the article stream."""
    store = create_store(spark, "source-means")
    engagement.track_source_means(
        stream_table(spark, data_dir, "news_articles"), store
    ).awaitTermination()
    return engagement.source_means(store)


def stream_latest_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each article's latest engagement and growth, handling late and duplicate refreshes."""
    store = create_store(spark, "growth")
    engagement.track_growth(
        stream_table(spark, data_dir, "article_refreshes"), store
    ).awaitTermination()
    return engagement.article_growth(store)


def stream_article_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the polarity of articles as they arrive, and append the scores to a table."""
    store = create_store(spark, "polarity")
    word_lists = Inputs(spark, data_dir).polarity_lists
    text.track_polarity(
        stream_table(spark, data_dir, "news_articles"), word_lists, store
    ).awaitTermination()
    return store.read("article_polarity")


def stream_daily_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily emotion word counts from the article stream, updating earlier days for late-arriving data."""
    store = create_store(spark, "emotions")
    word_lists = Inputs(spark, data_dir).emotion_lists
    text.track_daily_emotions(
        stream_table(spark, data_dir, "news_articles"), word_lists, store
    ).awaitTermination()
    return store.read("daily_emotions")


def stream_top_title_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 50 most frequent title bigrams across streamed articles with engagement."""
    store = create_store(spark, "bigrams")
    stop_words_df = Inputs(spark, data_dir).stop_words
    text.track_top_bigrams(
        stream_table(spark, data_dir, "news_articles"), stop_words_df, store
    ).awaitTermination()
    return store.read("top_bigrams")


def _load_refresh_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_batches(
        read_table(spark, data_dir, "article_refreshes"), "collected_at", NUM_BATCHES
    )
