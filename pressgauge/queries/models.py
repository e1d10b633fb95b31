"""Queries that fit a model to the articles."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.plans import models
from pressgauge.queries.inputs import ContentQueryInputs, Inputs


def engagement_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression to estimate the effects of the top flag and positive sentiment on log engagement."""
    inputs = ContentQueryInputs(spark, data_dir)
    return models.engagement_effects(inputs.clean, inputs.polarity_lists)


def engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles into five segments, ranging from no engagement to viral."""
    return models.engagement_segments(Inputs(spark, data_dir).clean)


def interest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on titles and publishers to predict the interest label, and score every article."""
    inputs = Inputs(spark, data_dir)
    return models.interest_scores(inputs.labelled, inputs.stop_words)


def top_article_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on article text and publishers to predict the top flag, and score every article."""
    inputs = ContentQueryInputs(spark, data_dir)
    return models.top_article_scores(inputs.valid, inputs.stop_words)


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 12-topic model to titles and content, and compare engagement and polarity across topics."""
    inputs = ContentQueryInputs(spark, data_dir)
    return models.article_topics(inputs.labelled, inputs.polarity_lists)
