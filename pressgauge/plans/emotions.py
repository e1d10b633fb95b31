"""Lexicon-based emotion scores for articles, and comparisons between groups of articles.

These analyses take ``tokens``, a tokenised corpus, so that they can share a single pass over the text.
An article is *matched* if it contains a word from the emotion lexicon. Means are computed over matched articles:
a missing category counts as 0, and unmatched articles are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from pressgauge.defaults import EMOTIONS, RADAR_MAX, RADAR_MIN
from pressgauge.functions.labels import NO, YES, recode
from pressgauge.operators.reshape import to_struct_array
from pressgauge.operators.significance import sample_stats_from_sums, welch_test
from pressgauge.operators.tokens import tag_words
from pressgauge.session import materialize
from pressgauge.sources.word_lists import WordLists

# Maps each cohort column to its two levels, in display order.
COHORTS = {"top_article": (YES, NO), "interested": (NO, YES)}


def emotion_tags(tokens: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return one row per token and matching ``sentiment`` in the emotion lexicon."""
    return tag_words(tokens, word_lists.emotions)


def emotion_matrix(
    tokens: DataFrame, word_lists: WordLists, categories: Sequence[str] = EMOTIONS
) -> DataFrame:
    """Count tags per article, with one column per category. Articles with no tags in ``categories`` are omitted."""
    # Pivot the lexicon rather than the tags to keep one row per token.
    flags = (count_if(col("sentiment") == name).alias(name) for name in categories)
    wide_lexicon = (
        word_lists.emotions.filter(col("sentiment").isin(*categories))
        .groupBy("word")
        .agg(*flags)
    )
    tagged = tag_words(tokens.select("news_id", "word"), wide_lexicon)
    return tagged.groupBy("news_id").agg(
        *(F.sum(name).alias(name) for name in categories)
    )


def tag_counts(tags: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count tags as ``n`` per group and ``category``. Rows with a null category hold the matched article count.

    Both counts are computed in one pass. The result is materialized and can be rolled up to any coarser grouping.
    """
    counts = tags.groupingSets(
        [[*keys, "sentiment"], [*keys, "news_id"]], *keys, "sentiment", "news_id"
    ).count()
    n = when(col("sentiment").isNull(), 1).otherwise(col("count"))
    return materialize(
        counts.groupBy(*keys, col("sentiment").alias("category")).agg(
            F.sum(n).alias("n")
        )
    )


def cohort_means(counts: DataFrame, cohort: str) -> DataFrame:
    """Compute mean tags per matched article by ``category`` for both cohort levels, from :func:`tag_counts`."""
    totals = {
        f"mean_{level.lower()}": F.sum(when(col(cohort) == level, col("n")))
        for level in COHORTS[cohort]
    }
    article_counts = counts.filter("category IS NULL")
    n_matched = article_counts.agg(
        struct(*(total.alias(name) for name, total in totals.items()))
    ).scalar()
    return (
        counts.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(*(zeroifnull(total).alias(name) for name, total in totals.items()))
        .withColumns({name: col(name) / n_matched[name] for name in totals})
    )


def group_profiles(counts: DataFrame, key: str) -> DataFrame:
    """Return ``category, n_matched, n_tags, mean_score`` per group, from :func:`tag_counts` grouped by ``key`` only.

    Categories that occur only in other groups are filled with zeros.
    """
    category, n = col("category"), col("n")
    groups = counts.groupBy(key).agg(
        F.sum(when(category.isNull(), n)).alias("n_matched"),
        map_from_entries(
            collect_list(when(category.isNotNull(), struct(category, n)))
        ).alias("tags"),
    )
    n_tags = zeroifnull(col("tags")[category])
    return (
        groups.withColumn("categories", counts.agg(collect_set(category)).scalar())
        .withColumn("category", explode("categories"))
        .select(
            key,
            category,
            "n_matched",
            n_tags.alias("n_tags"),
            (n_tags / col("n_matched")).alias("mean_score"),
        )
    )


def radar_table(
    counts: DataFrame,
    categories: Sequence[str] = EMOTIONS,
    axis_max: float = RADAR_MAX,
    axis_min: float = RADAR_MIN,
) -> DataFrame:
    """Build radar chart data for each cohort column, from :func:`tag_counts` grouped by both cohort columns.

    Each ``chart`` has one column per category and four ``series``: the two axis limits, then the two cohort means.
    """
    series = [
        {"chart": chart, "row_order": position, "series": name}
        for chart, levels in COHORTS.items()
        for position, name in enumerate(("max", "min", *levels), start=1)
    ]
    layout = counts.sparkSession.range(1, numPartitions=1).select(
        inline(to_struct_array(series))
    )
    by_series = counts.unpivot(["category", "n"], [*COHORTS], "chart", "series")
    category, n = col("category"), col("n")
    axis_limit = recode("series", {"max": float(axis_max), "min": float(axis_min)})
    n_matched = F.sum(when(category.isNull(), n))
    axes = (
        coalesce(axis_limit, F.sum(when(category == name, n).otherwise(0)) / n_matched)
        for name in categories
    )
    return (
        layout.unionByName(by_series, allowMissingColumns=True)
        .dropna(subset="series")
        .groupBy("chart", "series")
        .agg(
            F.max("row_order").alias("row_order"),
            *(axis.alias(name) for axis, name in zip(axes, categories)),
        )
        .select("chart", "row_order", "series", *categories)
    )


def top_article_significance(tags: DataFrame) -> DataFrame:
    """Run Welch's t-test on tags per matched article for each category (top minus non-top articles)."""
    keys = ["news_id", "top_article"]
    # The rollup adds one null-category row per article, which is used to count matched articles.
    grouped = tags.dropna(subset="top_article").groupingSets(
        [[*keys, "sentiment"], keys], *keys, "sentiment"
    )
    cohorts = {"yes": YES, "no": NO}
    scores = {
        cohort: when(col("top_article") == level, col("count"))
        for cohort, level in cohorts.items()
    }
    sums = materialize(
        grouped.count()
        .groupBy(col("sentiment").alias("category"))
        .agg(
            *(count(scores[cohort]).alias(f"n_{cohort}") for cohort in cohorts),
            *(
                zeroifnull(F.sum(scores[cohort])).alias(f"sum_{cohort}")
                for cohort in cohorts
            ),
            *(
                zeroifnull(F.sum(scores[cohort] * scores[cohort])).alias(
                    f"squares_{cohort}"
                )
                for cohort in cohorts
            ),
        )
    )
    n_matched = sums.filter("category IS NULL").select(struct("n_yes", "n_no")).scalar()
    sample_stats = (
        sums.filter("category IS NOT NULL")
        .withColumns({f"n_{cohort}": n_matched[f"n_{cohort}"] for cohort in cohorts})
        .withColumns(
            {
                cohort: sample_stats_from_sums(
                    *(col(f"{stat}_{cohort}") for stat in ("n", "sum", "squares"))
                )
                for cohort in cohorts
            }
        )
    )
    return welch_test(sample_stats, "yes", "no").select(
        "category", "n_yes", "n_no", "t", "df", "p_value"
    )
