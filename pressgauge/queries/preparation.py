"""Queries that profile, clean and label the articles and the word lists."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.functions.aggregates import distinct_count, null_count
from pressgauge.jobs import preparation
from pressgauge.operators import profiling
from pressgauge.operators.ordering import renumber_ids
from pressgauge.plans import articles
from pressgauge.plans.articles import TOTAL
from pressgauge.queries.inputs import Inputs, create_store


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, schema and first six rows of the raw article table."""
    return profiling.preview_table(Inputs(spark, data_dir).raw, "news_id")


def articles_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw articles per publisher, in descending order, to help identify invalid publishers."""
    return articles.articles_per_source(Inputs(spark, data_dir).raw)


def malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the articles with an invalid or missing publisher."""
    return preparation.quarantine_malformed(
        Inputs(spark, data_dir).raw, create_store(spark, "validated")
    )


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column and report whether the four counters are null in the same rows."""
    return articles.missing_values(Inputs(spark, data_dir).valid)


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the valid articles that have at least one non-null counter, with comment counts summed."""
    return preparation.store_clean(
        Inputs(spark, data_dir).raw, create_store(spark, "clean")
    )


def labelled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean articles with their total engagement and interest label."""
    return preparation.store_labelled(
        Inputs(spark, data_dir).clean, create_store(spark, "labelled")
    )


def column_reducer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values in every column of the labelled articles."""
    aggregations = {"n_null": null_count, "n_distinct": distinct_count}
    return profiling.aggregate_columns(Inputs(spark, data_dir).labelled, aggregations)


def article_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive 1-based row IDs to the labelled articles, keeping the columns needed for text analysis."""
    columns = [
        "news_id",
        "source_name",
        "author",
        "title",
        "description",
        "content",
        "top_article",
        TOTAL,
    ]
    return renumber_ids(
        Inputs(spark, data_dir).labelled.select(columns), "news_id", "row_id"
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct publishers and authors, indexed in sorted order and by median engagement."""
    levels_df = profiling.category_levels(
        Inputs(spark, data_dir).labelled, ["source_name", "author"], TOTAL
    )
    return levels_df.withColumnRenamed("median", "median_total")


def corpus_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the text to score for each article, falling back to the description when content is missing."""
    return articles.corpus(Inputs(spark, data_dir).labelled, fall_back=True)


def word_lists_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prepared stop words and lexicons, flagging lexicon entries that are also stop words."""
    return Inputs(spark, data_dir).all_lists.inventory()
