"""Engagement comparisons between editor-selected top articles and non-top articles."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, try_subtract

from pressgauge.defaults import ALWAYS_TOP_SOURCES, CONFIDENCE
from pressgauge.functions.aggregates import maximum
from pressgauge.functions.labels import NO, YES, not_listed, threshold_label
from pressgauge.operators.quantiles import histogram, quantile
from pressgauge.operators.reshape import aggregate_rows, to_struct_array
from pressgauge.operators.significance import compare_cohorts
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.plans.articles import TOTAL, filter_known_totals
from pressgauge.sources.schema import COMMENTS, COUNTERS, METRICS, REACTIONS, SHARES

SHORT_NAMES = {REACTIONS: "Reaction", SHARES: "Share", COMMENTS: "Comment"}


def zero_engagement_top_articles(valid_articles: DataFrame) -> DataFrame:
    """Return the top articles whose four engagement counters are all 0."""
    return valid_articles.filter(
        " AND ".join(["top_article = 1", *(f"{counter} = 0" for counter in COUNTERS)])
    )


def zero_engagement_per_source(valid_articles: DataFrame) -> DataFrame:
    """Count the top articles with zero engagement per publisher, omitting publishers that have none."""
    count = F.count("*").alias("number_of_top_articles_without_engagements")
    return (
        zero_engagement_top_articles(valid_articles).groupBy("source_name").agg(count)
    )


def engagement_significance(
    cleaned: DataFrame, confidence: float = CONFIDENCE, keys: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's t-test of top minus non-top articles on each raw metric, overall or grouped by ``keys``."""
    top_flag = col("top_article")
    return compare_cohorts(
        cleaned, METRICS, top_flag == YES, top_flag == NO, confidence, keys
    )


def best_article_gap(
    cleaned: DataFrame, excluded_sources: Collection[str] = ALWAYS_TOP_SOURCES
) -> DataFrame:
    """Compute the maximum for top and non-top articles, and their ``difference``, per publisher and metric.

    A cohort's maximum is null if it is empty or has a null count, since the missing value could be the maximum.
    """
    is_top = col("top_article") == YES
    is_non_top = col("top_article") == NO
    maxima = aggregate_rows(
        cleaned.filter(not_listed("source_name", excluded_sources)),
        ["source_name"],
        (
            {
                "category": name,
                "max_yes": maximum(metric, where=is_top),
                "max_no": maximum(metric, where=is_non_top),
            }
            for metric, name in SHORT_NAMES.items()
        ),
    )
    return maxima.withColumn("difference", try_subtract("max_yes", "max_no"))


def outperforming_non_top_articles(cleaned: DataFrame) -> DataFrame:
    """Return one row per non-top article and metric on which it exceeds its publisher's best top article."""
    top_flag = col("top_article")
    top_maxima = (
        cleaned.filter(top_flag == YES)
        .groupBy("source_name")
        .agg(*(F.max(m).alias(f"best_{m}") for m in METRICS))
    )
    comparisons = to_struct_array(
        {"metric": m, "value": col(m), "best_top": col(f"best_{m}")} for m in METRICS
    )
    return (
        cleaned.filter(top_flag == NO)
        .join(broadcast_if_small(top_maxima), "source_name")
        .select("news_id", "source_name", "title", "url", inline(comparisons))
        .filter("value > best_top")
        .select("news_id", "metric", "source_name", "title", "url", "value", "best_top")
    )


def median_split(labelled: DataFrame) -> DataFrame:
    """Cross-tabulate ``top_article`` and ``interested``, using the median total instead of a fixed threshold."""
    counts = histogram(filter_known_totals(labelled), ["top_article"], TOTAL)
    return (
        counts.withColumn("threshold", counts.agg(quantile(TOTAL, 0.5)).scalar())
        .groupBy(
            "top_article",
            threshold_label(TOTAL, col("threshold")).alias("interested"),
            "threshold",
        )
        .agg(F.sum("frequency").alias("n"))
    )
