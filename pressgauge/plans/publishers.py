"""Engagement metrics and rankings by publisher, author and article."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    try_divide,
    unix_date,
    zeroifnull,
)

from pressgauge.defaults import RECORD_SOURCES
from pressgauge.functions.aggregates import NullPolicy, mean
from pressgauge.functions.labels import YES
from pressgauge.operators.ordering import add_row_number, rows_at_maximum
from pressgauge.operators.quantiles import histogram, weighted_sum
from pressgauge.operators.reshape import stack_segments
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.plans.articles import TOTAL, filter_known_totals
from pressgauge.sources.schema import COMMENTS, REACTIONS, SHARES

AVERAGE_COLUMNS = {
    REACTIONS: "average_reaction_count",
    COMMENTS: "average_comment_count",
    SHARES: "average_share_count",
}

# Segment order in a stacked bar, starting from 0.
STACK_ORDER = (
    AVERAGE_COLUMNS[SHARES],
    AVERAGE_COLUMNS[REACTIONS],
    AVERAGE_COLUMNS[COMMENTS],
)


def mean_engagement(
    cleaned: DataFrame, reaction_nulls: NullPolicy = "propagate"
) -> DataFrame:
    """Compute ``n`` and the mean reactions, comments and shares per publisher. Supports streaming DataFrames.

    Uses means rather than sums because publishers vary widely in size. A mean is null if any article's
    count is null, unless ``reaction_nulls`` overrides this for reactions.
    """
    means = (
        mean(metric, reaction_nulls if metric == REACTIONS else "propagate").alias(name)
        for metric, name in AVERAGE_COLUMNS.items()
    )
    return cleaned.groupBy("source_name").agg(count("*").alias("n"), *means)


def with_total_average(means: DataFrame) -> DataFrame:
    """Add ``total_average``, the sum of the three means."""
    reactions, comments, shares = map(col, AVERAGE_COLUMNS.values())
    return means.withColumn("total_average", reactions + comments + shares)


def ranked_engagement(cleaned: DataFrame) -> DataFrame:
    """Return ``source_name, category, average, total_average, level_order``, with three rows per publisher.

    ``level_order`` ranks publishers by ascending engagement. Totals are rounded to six decimals for comparison,
    so ties are broken by name rather than by floating-point error.
    """
    order = [F.round("total_average", 6).asc_nulls_last(), "source_name"]
    ranked = add_row_number(
        with_total_average(mean_engagement(cleaned)), order, "level_order"
    )
    unpivoted = ranked.unpivot(
        ["source_name", "total_average", "level_order"],
        [*AVERAGE_COLUMNS.values()],
        "category",
        "average",
    )
    return unpivoted.select(
        "source_name", "category", "average", "total_average", "level_order"
    )


def stacked_engagement(cleaned: DataFrame) -> DataFrame:
    """Compute the stacked-bar segment bounds for each publisher's mean shares, reactions and comments."""
    return stack_segments(mean_engagement(cleaned), ["source_name"], STACK_ORDER)


def most_reacted_articles(
    cleaned: DataFrame, sources: Collection[str] = RECORD_SOURCES
) -> DataFrame:
    """Find the articles with the most reactions across all publishers, then filter them to ``sources``."""
    most_reacted = rows_at_maximum(cleaned, REACTIONS)
    return most_reacted.filter(col("source_name").isin(*sources)).select(
        "news_id", "description", "url"
    )


def most_engaging_per_source(labelled: DataFrame, k: int = 20) -> DataFrame:
    """Return each publisher's ``k`` most engaging articles, including ties, and their share of its engagement.

    Ranks are computed on the histogram of totals and joined back, to avoid sorting or shuffling the articles.
    """
    articles = filter_known_totals(labelled).withColumnRenamed(TOTAL, "total")
    total = col("total")
    frequency = col("frequency")
    rank_window = Window.partitionBy("source_name").orderBy(total.desc())
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    top_totals = (
        histogram(articles, ["source_name"], "total")
        .select(
            "source_name",
            total,
            (zeroifnull(F.sum(frequency).over(preceding_window)) + 1).alias(
                "article_rank"
            ),
            try_divide(total, weighted_sum("total").over(unbounded_window)).alias(
                "share_of_source"
            ),
        )
        .filter((col("article_rank") <= k) & (total > 0))
        .withColumn("article_rank", col("article_rank").cast("int"))
    )
    return articles.join(
        broadcast_if_small(top_totals), ["source_name", "total"]
    ).select(
        "news_id",
        "source_name",
        "title",
        "url",
        "top_article",
        "total",
        "article_rank",
        "share_of_source",
    )


def author_engagement(labelled: DataFrame) -> DataFrame:
    """Compute article count and mean engagement per publisher and author, with the ratio to the publisher's mean."""
    articles = filter_known_totals(labelled)
    source_means = articles.groupBy("source_name").agg(avg(TOTAL).alias("source_mean"))
    return (
        articles.filter(col("author").isNotNull())
        .groupBy("source_name", "author")
        .agg(count("*").alias("n"), *cohort_sizes(), avg(TOTAL).alias("mean_total"))
        .join(broadcast_if_small(source_means), "source_name")
        .withColumn("ratio_to_source", try_divide("mean_total", "source_mean"))
        .drop("source_mean")
    )


def daily_engagement(labelled: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day article counts and mean engagement per publisher, by publication date."""
    daily_totals = (
        filter_known_totals(labelled)
        .filter(col("published_at").isNotNull())
        .groupBy("source_name", col("published_at").cast("date").alias("day"))
        .agg(count("*").alias("n"), F.sum(col(TOTAL).cast("double")).alias("total"))
    )
    rolling_window = (
        Window.partitionBy("source_name").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    rolling_count = F.sum("n").over(rolling_window)
    return daily_totals.select(
        "source_name",
        "day",
        "n",
        (col("total") / col("n")).alias("mean_total"),
        rolling_count.alias("n_7d"),
        (F.sum("total").over(rolling_window) / rolling_count).alias("mean_total_7d"),
    )


def cohort_sizes() -> list[Column]:
    """Return the ``n_top`` and ``n_interested`` aggregate expressions for labelled articles."""
    return [
        count_if(col("top_article") == YES).alias("n_top"),
        count_if(col("interested") == YES).alias("n_interested"),
    ]
