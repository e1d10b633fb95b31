"""Route incoming articles to the clean or quarantine table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pressgauge.defaults import JUNK_SOURCES
from pressgauge.plans.articles import CLEAN, TOTAL, cleaning_status, total_engagements
from pressgauge.sources.schema import ARTICLE_SCHEMA
from pressgauge.sources.store import Release, TableStore
from pressgauge.streaming.runner import start

ROUTED_SCHEMA = StructType(
    [
        *ARTICLE_SCHEMA,
        StructField(TOTAL, LongType()),
        StructField("status", StringType()),
    ]
)


def route_articles(
    raw: DataFrame,
    store: TableStore,
    every: str | None = None,
    junk_sources: Collection[str] = JUNK_SOURCES,
) -> StreamingQuery:
    """Add total engagements and ``status`` to each article and append it to ``clean`` or ``quarantine``."""

    def write_batch(batch_df: DataFrame, txn: Release) -> None:
        batch_df.persist()
        try:
            txn.append("clean", batch_df.filter(col("status") == CLEAN))
            txn.append("quarantine", batch_df.filter(col("status") != CLEAN))
        finally:
            batch_df.unpersist()

    validated_df = raw.withColumns(
        {TOTAL: total_engagements(), "status": cleaning_status(junk_sources)}
    )
    return start(validated_df, store, write_batch, every=every)


def read_routed_articles(store: TableStore) -> DataFrame:
    """Return the union of the ``clean`` and ``quarantine`` tables."""
    return store.read("clean", ROUTED_SCHEMA).union(
        store.read("quarantine", ROUTED_SCHEMA)
    )
