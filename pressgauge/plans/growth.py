"""Engagement growth by article age, computed from successive snapshots of each article's counters."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_set,
    explode,
    inline,
    lead,
    sort_array,
    struct,
    try_divide,
)

from pressgauge.defaults import JUNK_SOURCES
from pressgauge.functions.labels import recode
from pressgauge.operators.reshape import to_struct_array
from pressgauge.plans.articles import TOP_LABELS, exact_total, valid_articles
from pressgauge.session import stage

_SECONDS_PER_DAY = 86_400
_COHORT_KEYS = ["source_name", "top_article"]


def growth_curve(
    snapshots: DataFrame, junk_sources: Collection[str] = JUNK_SOURCES
) -> DataFrame:
    """Return ``n, mean_total, share_of_final`` per publisher, top flag and ``age_days`` observed in any snapshot.

    An article is included at an age only if it has a snapshot at or before that age and another after it, so its
    final total is never compared with itself. To avoid exploding each article to every age, its total is added to a
    running sum at the snapshot's age and subtracted at the next snapshot's age.
    """
    by_age = stage(_latest_per_age(snapshots, junk_sources), "ages")
    article_window = Window.partitionBy("news_id")
    age_window = article_window.orderBy("age_days")
    intervals = by_age.select(
        F.min("earliest").over(article_window).alias("earliest"),
        F.max("latest").over(age_window)["total"].alias("total"),
        F.max("latest").over(article_window)["total"].alias("final"),
        col("age_days").alias("since"),
        lead("age_days").over(age_window).alias("until"),
    ).dropna(subset="until")

    endpoints = to_struct_array(
        [{"age": col("since"), "sign": 1}, {"age": col("until"), "sign": -1}]
    )
    sign = col("sign")
    deltas = (
        intervals.select("earliest.*", "total", "final", inline(endpoints))
        .groupBy(*_COHORT_KEYS, "age")
        .agg(
            F.sum(sign).alias("n"),
            *(F.sum(sign * col(name)).alias(name) for name in ("total", "final")),
        )
    )
    cohort_window = Window.partitionBy(*_COHORT_KEYS).orderBy("age")
    running_sums = {
        name: F.sum(name).over(cohort_window) for name in ("n", "total", "final")
    }
    cumulative = deltas.withColumns(
        {**running_sums, "until": lead("age").over(cohort_window)}
    ).filter("n > 0")

    # The number of distinct ages is bounded by the date range, so they fit in a single array.
    cumulative = cumulative.withColumn(
        "ages", by_age.agg(sort_array(collect_set("age_days"))).scalar()
    )
    start_pos, end_pos = (
        array_position("ages", col(name)).cast("int") for name in ("age", "until")
    )
    total = col("total").cast("double")
    return cumulative.select(
        *_COHORT_KEYS,
        explode(F.slice("ages", start_pos, end_pos - start_pos)).alias("age_days"),
        "n",
        (total / col("n")).alias("mean_total"),
        try_divide(total, col("final").cast("double")).alias("share_of_final"),
    )


def _latest_per_age(snapshots: DataFrame, junk_sources: Collection[str]) -> DataFrame:
    """Aggregate snapshots to one row per article and age. Duplicate snapshots do not affect the result."""
    age_seconds = (col("collected_at") - col("published_at")).cast("decimal(20, 6)")
    valid = valid_articles(snapshots, junk_sources).withColumn("total", exact_total())
    cohort = struct(
        "collected_at",
        "source_name",
        recode("top_article", TOP_LABELS).alias("top_article"),
    )
    return (
        valid.filter("total IS NOT NULL AND collected_at >= published_at")
        .groupBy(
            "news_id",
            ceil(age_seconds / _SECONDS_PER_DAY).cast("int").alias("age_days"),
        )
        .agg(
            F.min(cohort).alias("earliest"),
            F.max(struct("collected_at", "total")).alias("latest"),
        )
    )
