"""Distributions and correlations of reactions, shares and comments, used for box plots and pair plots.

Counts span six orders of magnitude, so distributions are computed on a log scale, which excludes zeros.
Correlations use the raw counts, including zeros.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, log10

from pressgauge.functions.labels import NO, YES, log10_positive
from pressgauge.operators.correlation import pearson, with_p_value
from pressgauge.operators.density import kernel_density
from pressgauge.operators.quantiles import box_outliers, box_stats
from pressgauge.operators.sampling import sample_per_group
from pressgauge.sources.schema import COMMENTS, METRICS, REACTIONS, SHARES

ALL = "All"


def unpivot_metrics(clean: DataFrame) -> DataFrame:
    """Unpivot to one ``news_id, top_article, category, value, log10_value`` row per article and metric.

    Null values are kept.
    """
    unpivoted = clean.unpivot(
        ["news_id", "top_article"], [*METRICS], "category", "value"
    )
    return unpivoted.withColumn("log10_value", log10_positive("value"))


def log_box_stats(clean: DataFrame) -> DataFrame:
    """Compute box-plot statistics of the log counts per metric and top flag."""
    return box_stats(unpivot_metrics(clean), ["category", "top_article"], "log10_value")


def log_outliers(clean: DataFrame) -> DataFrame:
    """Return the article metrics that fall outside the whiskers of :func:`log_box_stats`."""
    outliers = box_outliers(
        unpivot_metrics(clean), ["category", "top_article"], "log10_value"
    )
    return outliers.select(
        "news_id", "category", "top_article", "value", "log10_value", "side"
    )


def log_density(clean: DataFrame, grid_size: int = 512) -> DataFrame:
    """Estimate the density of the log counts for top and non-top articles, on one shared grid per metric."""
    values = unpivot_metrics(clean.dropna(subset="top_article")).withColumnRenamed(
        "category", "metric"
    )
    return kernel_density(values, ["metric"], ["top_article"], "log10_value", grid_size)


def correlations(clean: DataFrame) -> DataFrame:
    """Return ``cohort, x, y, n, r, p_value`` for each pair of metrics across all, top and non-top articles."""
    cohort_rows = clean.select(
        explode(array(lit(ALL), "top_article")).alias("cohort"), *METRICS
    )
    # Placeholder rows have null metrics, so they keep empty cohorts in the result without affecting any pair.
    placeholders = clean.sparkSession.sql(
        f"SELECT * FROM VALUES '{ALL}', '{YES}', '{NO}' AS cohorts(cohort)"
    )
    cohort_rows = cohort_rows.dropna(subset="cohort").unionByName(
        placeholders, allowMissingColumns=True
    )
    return with_p_value(pearson(cohort_rows, METRICS, ["cohort"]).drop("y_per_x"))


def scatter_sample(
    clean: DataFrame, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample, stratified by top flag, of articles whose three counts are all positive."""
    log_cols = {
        "log_reactions": REACTIONS,
        "log_shares": SHARES,
        "log_comments": COMMENTS,
    }
    plottable = clean.filter(" AND ".join(f"{metric} > 0" for metric in METRICS))
    points = plottable.select(
        "news_id",
        "top_article",
        *(log10(m).alias(name) for name, m in log_cols.items()),
    )
    return sample_per_group(points, ["top_article"], "news_id", sample_size, seed)
