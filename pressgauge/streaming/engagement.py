"""Streaming engagement aggregations over articles and article snapshots.

Late data must still be counted, so there is no watermark and state is never evicted. State consists of a few values
per publisher, article or snapshot; the recommended RocksDB state store keeps it off the heap.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, try_subtract
from pyspark.sql.streaming import StreamingQuery

from pressgauge.defaults import JUNK_SOURCES
from pressgauge.plans.articles import clean_articles, total_engagements, valid_articles
from pressgauge.plans.publishers import mean_engagement
from pressgauge.sources.store import TableStore
from pressgauge.streaming.runner import read_upserts, start_upserts


def track_source_means(
    raw_df: DataFrame,
    store: TableStore,
    every: str | None = None,
    excluded_sources: Collection[str] = JUNK_SOURCES,
) -> StreamingQuery:
    """Start a streaming query that upserts each publisher's mean reactions, comments and shares."""
    means = mean_engagement(clean_articles(raw_df, excluded_sources))
    return start_upserts(means, store, "source_means", ["source_name"], every)


def source_means(store: TableStore) -> DataFrame:
    """Read the current result of :func:`track_source_means`."""
    return read_upserts(store, "source_means", ["source_name"])


def track_growth(
    snapshots: DataFrame,
    store: TableStore,
    every: str | None = None,
    excluded_sources: Collection[str] = JUNK_SOURCES,
) -> StreamingQuery:
    """Start a streaming query that upserts each article's latest total and ``gain`` since its first snapshot.

    Snapshots may arrive out of order and are deduplicated by ``news_id`` and ``collected_at``.
    """
    latest_total = max_by("total", "collected_at")
    growth = (
        valid_articles(snapshots, excluded_sources)
        .select("news_id", "collected_at", total_engagements().alias("total"))
        .filter("total IS NOT NULL")
        .dropDuplicates(["news_id", "collected_at"])
        .groupBy("news_id")
        .agg(
            count("*").alias("n_readings"),
            F.min("collected_at").alias("first_at"),
            F.max("collected_at").alias("last_at"),
            latest_total.alias("latest_total"),
            try_subtract(latest_total, min_by("total", "collected_at")).alias("gain"),
        )
    )
    return start_upserts(growth, store, "article_growth", ["news_id"], every)


def article_growth(store: TableStore) -> DataFrame:
    """Read the current result of :func:`track_growth`."""
    return read_upserts(store, "article_growth", ["news_id"])
