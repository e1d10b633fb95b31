"""Queries on engagement by publisher and author."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.operators.bootstrap import bootstrap_mean
from pressgauge.operators.correlation import pearson
from pressgauge.operators.sketches import approx_quantiles
from pressgauge.operators.trimming import trim_outliers
from pressgauge.plans import publishers
from pressgauge.plans.articles import TOTAL
from pressgauge.queries.inputs import Inputs
from pressgauge.sources.schema import METRICS


def source_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publishers by their mean reactions, comments and shares per article."""
    return publishers.ranked_engagement(Inputs(spark, data_dir).clean)


def source_engagement_null_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's mean engagement, treating null reactions as zero."""
    means_df = publishers.mean_engagement(
        Inputs(spark, data_dir).clean, reaction_nulls="zero"
    )
    return publishers.with_total_average(means_df)


def source_stacked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stacked-bar segments of mean engagement for each publisher."""
    return publishers.stacked_engagement(Inputs(spark, data_dir).clean)


def most_reacted_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article with the most reactions overall, if it belongs to the target publisher."""
    return publishers.most_reacted_articles(Inputs(spark, data_dir).clean)


def source_best_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each publisher's 20 most engaging articles and their share of its engagement."""
    return publishers.most_engaging_per_source(Inputs(spark, data_dir).labelled)


def author_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each author's mean engagement with their publisher's mean."""
    return publishers.author_engagement(Inputs(spark, data_dir).labelled)


def daily_source_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's article count and mean engagement per day and over a trailing 7-day window."""
    return publishers.daily_engagement(Inputs(spark, data_dir).labelled)


def source_engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-publisher Pearson correlations between metrics to identify share-heavy or zero-engagement publishers."""
    return pearson(Inputs(spark, data_dir).clean, METRICS, ["source_name"])


def source_mean_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each publisher's mean, which is sensitive to viral outliers."""
    intervals_df = bootstrap_mean(
        Inputs(spark, data_dir).labelled, ["source_name"], TOTAL
    )
    return intervals_df.withColumnRenamed("mean", "mean_total")


def source_engagement_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's baseline engagement by iteratively removing outliers until none remain."""
    trimmed_df = trim_outliers(Inputs(spark, data_dir).labelled, ["source_name"], TOTAL)
    return trimmed_df.withColumnRenamed("n", "n_articles")


def approx_engagement_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of total engagement per publisher and overall, in bounded memory."""
    return approx_quantiles(
        Inputs(spark, data_dir).labelled, "source_name", TOTAL, [25, 50, 75]
    )
