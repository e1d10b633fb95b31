"""Queries on the distribution of engagement and the differences between top and non-top articles."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.operators.correlation import log_log_points, spearman
from pressgauge.operators.profiling import frequency_table
from pressgauge.operators.quantiles import numeric_summary
from pressgauge.plans import distributions, growth, top_articles
from pressgauge.plans.articles import TOTAL
from pressgauge.queries.inputs import Inputs
from pressgauge.sources.schema import METRICS
from pressgauge.sources.tables import read_table


def total_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, exact quartiles and mean of total engagement across articles."""
    return numeric_summary(Inputs(spark, data_dir).labelled, TOTAL)


def interest_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles with and without engagement."""
    return frequency_table(Inputs(spark, data_dir).labelled, "interested")


def median_interest_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the top flag against whether an article's engagement is above the median."""
    return top_articles.median_split(Inputs(spark, data_dir).labelled)


def top_without_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each publisher's top articles with zero engagement."""
    return top_articles.zero_engagement_per_source(Inputs(spark, data_dir).valid)


def top_article_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test at 99% confidence whether top articles get more reactions, shares and comments."""
    return top_articles.engagement_significance(Inputs(spark, data_dir).clean)


def source_top_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per publisher whether top articles get more engagement than non-top articles."""
    return top_articles.engagement_significance(
        Inputs(spark, data_dir).clean, keys=["source_name"]
    )


def max_engagement_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metric's maximum between top and non-top articles, per publisher."""
    return top_articles.best_article_gap(Inputs(spark, data_dir).clean)


def overlooked_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-top articles that outperform their publisher's best-performing top article."""
    return top_articles.outperforming_non_top_articles(Inputs(spark, data_dir).clean)


def engagement_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot engagement to one row per article and metric, with raw and log values."""
    return distributions.unpivot_metrics(Inputs(spark, data_dir).clean)


def engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of log engagement for top and non-top articles."""
    return distributions.log_box_stats(Inputs(spark, data_dir).clean)


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the articles whose log engagement falls outside their cohort's box-plot whiskers."""
    return distributions.log_outliers(Inputs(spark, data_dir).clean)


def engagement_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of log engagement for top and non-top articles."""
    return distributions.log_density(Inputs(spark, data_dir).clean)


def engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between reactions, shares and comments for all, top and non-top articles."""
    return distributions.correlations(Inputs(spark, data_dir).clean)


def engagement_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman rank correlations between metrics, so viral outliers do not dominate the result."""
    return spearman(Inputs(spark, data_dir).clean, METRICS)


def engagement_scatter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-log scatter points for each article and pair of metrics."""
    return log_log_points(
        Inputs(spark, data_dir).clean, METRICS, keep=["news_id", "top_article"]
    )


def engagement_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 top and 1,000 non-top articles for a scatter plot."""
    return distributions.scatter_sample(Inputs(spark, data_dir).clean)


def engagement_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement growth by article age per publisher and top flag, to show when counts plateau."""
    return growth.growth_curve(read_table(spark, data_dir, "article_refreshes"))
