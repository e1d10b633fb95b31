"""Incrementally update stored articles and per-publisher means as new snapshots (``readings``) arrive.

A batch of snapshots is tiny compared with the article table, so merge-on-read is used to avoid a full rewrite.
Newer snapshots are appended to the ``updates`` table, which takes precedence over ``articles`` on read. Updates
are compacted into ``articles`` once they grow large, so each row is rewritten only a few times.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from pressgauge.operators.ordering import latest_per_key
from pressgauge.operators.sizing import broadcast_if_small, estimate_size_bytes
from pressgauge.plans.articles import clean_articles
from pressgauge.plans.publishers import AVERAGE_COLUMNS
from pressgauge.sources.schema import COUNTERS
from pressgauge.sources.store import MOST_APPENDS, Release, TableStore

# Compact when the size of the updates exceeds this fraction of the article table's size.
MERGE_AT_SHARE = 0.5

_SOURCE_MEANS_COLUMNS = ("source_name", "top_article", *COUNTERS)


def store_articles(articles: DataFrame, store: TableStore) -> None:
    """Create or overwrite the stored article table. ``news_id`` must be unique."""
    with store.release() as txn:
        _replace_articles(txn, _with_null_collected_at(articles))


def current_articles(store: TableStore) -> DataFrame:
    """Return the latest state of each article. ``collected_at`` is null for articles with no snapshot."""
    articles = store.read("articles")
    return _merge_updates(articles, store.read("updates", articles.schema))


def upsert_readings(readings: DataFrame, store: TableStore) -> None:
    """Update existing articles and insert new ones. Stale or already applied snapshots are ignored."""
    newer_snapshots = _filter_newer_readings(readings, _load_states(store))
    with store.release() as txn:
        txn.append("updates", newer_snapshots.drop("replaced"))


def store_source_means(articles: DataFrame, store: TableStore) -> None:
    """Initialize a store of mean engagement per publisher, keeping only the article columns the means require."""
    with store.release() as txn:
        stored = _replace_articles(
            txn,
            _with_null_collected_at(articles.select("news_id", *_SOURCE_MEANS_COLUMNS)),
        )
        txn.replace(
            "source_means",
            _sum_deltas(_aggregate_deltas(stored.withColumn("sign", lit(1)))),
        )


def source_means(store: TableStore) -> DataFrame:
    """Return the count ``n`` and the mean reactions, comments and shares of each publisher's current articles."""
    return store.read("source_means").select(
        "source_name", "n", *AVERAGE_COLUMNS.values()
    )


def refresh_source_means(readings: DataFrame, store: TableStore) -> None:
    """Update the means incrementally by subtracting each replaced state from the sums and adding the new snapshot.

    The sums are integers, so no rounding error accumulates. They are committed in the same transaction as the articles.
    """
    newer_snapshots = _filter_newer_readings(
        readings, _load_states(store), _SOURCE_MEANS_COLUMNS
    )
    with store.release() as txn:
        appended = txn.append("updates", newer_snapshots)
        additions = appended.selectExpr(*_SOURCE_MEANS_COLUMNS, "1 AS sign")
        retractions = appended.select("replaced.*").selectExpr(
            *_SOURCE_MEANS_COLUMNS, "-1 AS sign"
        )
        deltas = _aggregate_deltas(additions.union(retractions))
        txn.replace(
            "source_means",
            _sum_deltas(store.read("source_means", deltas.schema).union(deltas)),
        )


def needs_compaction(
    store: TableStore, table: str, updates: str, schema: StructType | str
) -> bool:
    """Return whether the ``updates`` table has too many appends or is too large relative to the base ``table``."""
    n_appends = store.appends(updates)
    sizes = [estimate_size_bytes(store.read(name, schema)) for name in (table, updates)]
    return (
        n_appends >= MOST_APPENDS
        or n_appends > 0
        and sizes[1] > MERGE_AT_SHARE * sizes[0]
    )


def _with_null_collected_at(articles: DataFrame) -> DataFrame:
    return articles.withColumn("collected_at", lit(None).cast("timestamp_ntz"))


def _replace_articles(txn: Release, articles: DataFrame) -> DataFrame:
    return txn.replace_all(
        {"articles": lambda: articles, "updates": lambda: articles.limit(0)}
    )["articles"]


def _load_states(store: TableStore) -> DataFrame:
    """Return the union of the stored articles and their updates, compacting them first if needed."""
    articles = store.read("articles")
    updates = store.read("updates", articles.schema)
    if not needs_compaction(store, "articles", "updates", articles.schema):
        return articles.union(updates)
    with store.release("merge") as txn:
        return _replace_articles(txn, _merge_updates(articles, updates))


def _merge_updates(articles: DataFrame, updates: DataFrame) -> DataFrame:
    unchanged = articles.join(
        broadcast_if_small(updates.select("news_id")), "news_id", "left_anti"
    )
    return latest_per_key(updates, ["news_id"], "collected_at").unionByName(unchanged)


def _filter_newer_readings(
    readings: DataFrame, states: DataFrame, previous_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the batch's latest snapshot per article, unless the stored state is at least as recent.

    The ``replaced`` struct holds the ``previous_columns`` of the superseded state; it is null for a new article.
    """
    ids = readings.select("news_id")
    # Snapshots cover recent articles, whose ids are clustered, so a range filter skips most of the stored data.
    states_in_range = states.filter(
        col("news_id").between(*ids.agg(F.min("news_id"), F.max("news_id")).first())
    )
    affected_states = states_in_range.join(
        broadcast_if_small(ids.distinct()), "news_id", "left_semi"
    )
    replaced = struct("collected_at", *previous_columns).alias("replaced")
    previous_states = latest_per_key(
        affected_states, ["news_id"], "collected_at"
    ).select("news_id", replaced)
    return (
        latest_per_key(readings.select(states.columns), ["news_id"], "collected_at")
        # Use a sort-merge join, since both sides are already partitioned and sorted by the join key.
        .join(previous_states.hint("merge"), "news_id", "left").filter(
            "replaced.collected_at IS NULL OR collected_at > replaced.collected_at"
        )
    )


def _aggregate_deltas(states: DataFrame) -> DataFrame:
    """Return each article state's delta to its publisher's counts and sums. A ``sign`` of -1 retracts the state."""
    return clean_articles(states).selectExpr(
        "source_name",
        "bigint(sign) AS n",
        *(
            f"sign * CAST(coalesce({metric}, 0) AS decimal(38, 0)) AS sum_{metric}"
            for metric in AVERAGE_COLUMNS
        ),
        *(
            f"sign * bigint({metric} IS NULL) AS nulls_{metric}"
            for metric in AVERAGE_COLUMNS
        ),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy("source_name").sum().toDF(*deltas.columns)
    means = (
        f"if(nulls_{metric} = 0, double(sum_{metric}) / n, NULL) AS {name}"
        for metric, name in AVERAGE_COLUMNS.items()
    )
    return sums.filter("n > 0").selectExpr("*", *means)
