"""Input table schemas, declared explicitly to avoid a schema inference job per table."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

REACTIONS = "engagement_reaction_count"
SITE_COMMENTS = "engagement_comment_count"
SHARES = "engagement_share_count"
PLUGIN_COMMENTS = "engagement_comment_plugin_count"
COMMENTS = "comment_count"

# Raw engagement counters, and the analysis metrics, in which site and plugin comments are summed.
COUNTERS = (REACTIONS, SITE_COMMENTS, SHARES, PLUGIN_COMMENTS)
METRICS = (REACTIONS, SHARES, COMMENTS)

ARTICLE_SCHEMA = StructType(
    [
        StructField("news_id", LongType()),
        StructField("source_id", StringType()),
        StructField("source_name", StringType()),
        StructField("author", StringType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("url", StringType()),
        StructField("url_to_image", StringType()),
        StructField("published_at", TimestampNTZType()),
        StructField("content", StringType()),
        StructField("top_article", IntegerType()),
        *(StructField(name, LongType()) for name in COUNTERS),
    ]
)

# An article refresh: a full snapshot of the article at collection time.
SNAPSHOT_SCHEMA = StructType(
    [*ARTICLE_SCHEMA, StructField("collected_at", TimestampNTZType())]
)

TABLE_SCHEMAS = {
    "news_articles": ARTICLE_SCHEMA,
    "article_refreshes": SNAPSHOT_SCHEMA,
    "article_csv": "record_id bigint, file_name string, record_text string",
    "stop_words": "word string",
    "emotion_lexicon": "word string, sentiment string",
    "polarity_lexicon": "word string, sentiment string",
}
