"""Drill-down queries that expose the rows and intermediate tables behind the engagement results for manual inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    lit,
    octet_length,
    trim,
    try_divide,
    try_subtract,
)

from pressgauge.defaults import CONFIDENCE, JUNK_SOURCES
from pressgauge.functions.aggregates import maximum, mean
from pressgauge.functions.labels import (
    NO,
    YES,
    all_null,
    log10_positive,
    recode,
    threshold_label,
)
from pressgauge.operators.correlation import log_log_points, pearson, with_p_value
from pressgauge.operators.density import kernel_density
from pressgauge.operators.ordering import (
    add_row_number,
    rows_at_maximum,
    top_per_group,
    top_with_ties,
)
from pressgauge.operators.profiling import (
    frequency_table,
    null_profile,
    aggregate_columns,
)
from pressgauge.operators.quantiles import box_outliers, box_stats, numeric_summary
from pressgauge.operators.reshape import select_by_position, stack_segments, pivot_wide
from pressgauge.operators.significance import compare_cohorts
from pressgauge.plans import articles, publishers, top_articles
from pressgauge.plans.articles import TOTAL
from pressgauge.queries.inputs import Inputs
from pressgauge.sources.schema import (
    COUNTERS,
    METRICS,
    PLUGIN_COMMENTS,
    REACTIONS,
    SHARES,
    SITE_COMMENTS,
)
from pressgauge.sources.tables import read_table

_CITATION_COLUMNS = ("news_id", "source_name", "title", "url")


def publisher_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the publisher and three metrics of each clean article, the input to the publisher means."""
    return Inputs(spark, data_dir).clean.select("source_name", *METRICS)


def cohort_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top flag and three metrics of each clean article by column position."""
    return select_by_position(Inputs(spark, data_dir).clean, range(11, 13), 14, 16)


def article_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's metrics and total engagement."""
    return Inputs(spark, data_dir).clean.select(
        "news_id", *METRICS, articles.total_engagements().alias(TOTAL)
    )


def share_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference and ratio between shares and reactions to identify share-heavy articles."""
    surplus = try_subtract(SHARES, REACTIONS).alias("share_surplus")
    ratio = try_divide(SHARES, REACTIONS).alias("shares_per_reaction")
    return Inputs(spark, data_dir).clean.select("news_id", surplus, ratio)


def log_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log10 of total engagement for articles with a positive total."""
    log_totals_df = Inputs(spark, data_dir).labelled.select(
        "news_id", log10_positive(TOTAL).alias("log10_total")
    )
    return log_totals_df.dropna(subset="log10_total")


def popularity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each article by whether its total engagement exceeds 100, rather than the default threshold of zero."""
    return Inputs(spark, data_dir).labelled.select(
        "news_id", TOTAL, threshold_label(TOTAL, 100).alias("popular")
    )


def top_flag_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid article's top flag to its label; unrecognised codes map to null."""
    label = recode("top_article", articles.TOP_LABELS).alias("label")
    return Inputs(spark, data_dir).valid.select("news_id", "top_article", label)


def junk_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records whose publisher is in JUNK_SOURCES, for diagnosing malformed rows."""
    return Inputs(spark, data_dir).raw.filter(col("source_name").isin(*JUNK_SOURCES))


def valid_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles with a valid publisher, unchanged."""
    return Inputs(spark, data_dir).valid


def articles_without_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid articles dropped during cleaning because all four counters are null."""
    return (
        Inputs(spark, data_dir)
        .valid.filter(all_null(COUNTERS))
        .select(*_CITATION_COLUMNS)
    )


def ignored_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top articles with zero engagement."""
    return top_articles.zero_engagement_top_articles(
        Inputs(spark, data_dir).valid
    ).select(*_CITATION_COLUMNS)


def most_shared_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article with the highest share count, including ties."""
    return rows_at_maximum(Inputs(spark, data_dir).clean, SHARES).select(
        *_CITATION_COLUMNS, SHARES
    )


def articles_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort articles by total engagement in descending order, nulls last."""
    return (
        Inputs(spark, data_dir)
        .labelled.select("news_id", "source_name", TOTAL)
        .orderBy(desc(TOTAL), "news_id")
    )


def most_engaging_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 50 articles with the highest total engagement, including ties."""
    return top_with_ties(Inputs(spark, data_dir).labelled, TOTAL, 50).select(
        *_CITATION_COLUMNS, TOTAL
    )


def daily_best_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three articles with the highest total engagement per publication date, including ties."""
    engaged_df = Inputs(spark, data_dir).labelled.filter(
        (col(TOTAL) > 0) & col("published_at").isNotNull()
    )
    dated_df = engaged_df.select(
        col("published_at").cast("date").alias("day"), "news_id", TOTAL
    )
    return top_per_group(dated_df, ["day"], TOTAL, 3)


def publication_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to clean articles in publication order, which differs from collection order."""
    timestamps_df = Inputs(spark, data_dir).clean.select("news_id", "published_at")
    return add_row_number(
        timestamps_df, [asc_nulls_last("published_at"), "news_id"], "position"
    )


def counter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the initial and refreshed counter snapshots; initial snapshots have a null collected_at."""
    initial_df = Inputs(spark, data_dir).raw.select("news_id", *COUNTERS)
    refreshes_df = read_table(spark, data_dir, "article_refreshes").select(
        "news_id", "collected_at", *COUNTERS
    )
    return refreshes_df.unionByName(initial_df, allowMissingColumns=True)


def cleaning_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw articles, those dropped by each cleaning rule, and those retained."""
    status_counts = (
        count_if(articles.cleaning_status() == status).alias(f"n_{status}")
        for status in articles.STATUSES
    )
    return Inputs(spark, data_dir).raw.agg(count("*").alias("n_raw"), *status_counts)


def articles_per_source_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw articles per source_id. Null IDs form a single group."""
    return Inputs(spark, data_dir).raw.groupBy("source_id").agg(count("*").alias("n"))


def articles_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by publisher, top flag and interest label."""
    cohorts = Inputs(spark, data_dir).labelled.groupBy(
        "source_name", "top_article", "interested"
    )
    return cohorts.agg(count("*").alias("n"))


def top_flag_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid articles per top flag value to detect unexpected codes."""
    return frequency_table(Inputs(spark, data_dir).valid, "top_article")


def labelled_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls remaining in each column after cleaning and labelling."""
    return null_profile(Inputs(spark, data_dir).labelled)


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text column's maximum byte length and count of blank values, which a null audit misses."""
    aggregations = {
        "n_blank": lambda column: count_if(trim(column) == ""),
        "max_bytes": lambda column: F.max(octet_length(column)),
    }
    return aggregate_columns(
        Inputs(spark, data_dir).valid.select(
            "author", "title", "description", "content"
        ),
        aggregations,
    )


def missing_values_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same null audit on the news_articles and article_refreshes tables."""
    article_nulls_df, refresh_nulls_df = (
        read_table(spark, data_dir, table_name)
        .transform(articles.valid_articles)
        .transform(articles.missing_values)
        .select(lit(table_name).alias("table_name"), "column_name", "n_null")
        for table_name in ("news_articles", "article_refreshes")
    )
    return article_nulls_df.union(refresh_nulls_df)


def source_code_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the distinct non-null source IDs in sorted order."""
    source_ids_df = (
        Inputs(spark, data_dir).clean.select("source_id").dropna().distinct()
    )
    return add_row_number(source_ids_df, ["source_id"], "level_index")


def sources_by_median_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publishers by ascending median reaction count, which is robust to viral outliers."""
    medians_df = numeric_summary(
        Inputs(spark, data_dir).clean, REACTIONS, ["source_name"]
    ).select("source_name", "median")
    return add_row_number(
        medians_df, [asc_nulls_last("median"), "source_name"], "level_order"
    )


def source_cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean total engagement by publisher and top flag; null if any total in the group is null."""
    cohorts = Inputs(spark, data_dir).labelled.groupBy("source_name", "top_article")
    return cohorts.agg(mean(TOTAL).alias("mean_total"))


def cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each metric for top and non-top articles, treating nulls as zero."""
    mean_exprs = (
        mean(metric, nulls="zero").alias(output_col)
        for metric, output_col in publishers.AVERAGE_COLUMNS.items()
    )
    return Inputs(spark, data_dir).clean.groupBy("top_article").agg(*mean_exprs)


def cohort_stacked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stacked-bar segments of mean engagement for top and non-top articles."""
    return stack_segments(
        cohort_means(spark, data_dir), ["top_article"], publishers.STACK_ORDER
    )


def source_mean_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per publisher with the three metric means and their sum."""
    return publishers.with_total_average(
        publishers.mean_engagement(Inputs(spark, data_dir).clean)
    )


def best_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's maximum by publisher and top flag; null if any value in the group is null."""
    max_exprs = (maximum(metric).alias(metric) for metric in METRICS)
    return (
        Inputs(spark, data_dir)
        .clean.groupBy("source_name", "top_article")
        .agg(*max_exprs)
    )


def best_counts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the maximum counts to one row per publisher, top flag and metric."""
    return best_counts(spark, data_dir).unpivot(
        ["source_name", "top_article"], [*METRICS], "category", "max_count"
    )


def best_reactions_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each publisher's maximum reaction counts into top and non-top columns."""
    return pivot_wide(
        best_counts(spark, data_dir),
        ["source_name"],
        "top_article",
        REACTIONS,
        [YES, NO],
    )


def source_interest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each publisher's article counts into one column per interest label."""
    counts_df = (
        Inputs(spark, data_dir).labelled.groupBy("source_name", "interested").count()
    )
    return pivot_wide(
        counts_df, ["source_name"], "interested", "count", [NO, YES], fill=0
    )


def source_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, exact quartiles and mean of total engagement per publisher."""
    return numeric_summary(Inputs(spark, data_dir).labelled, TOTAL, ["source_name"])


def source_engagement_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of total engagement per publisher, on a linear scale."""
    return box_stats(Inputs(spark, data_dir).labelled, ["source_name"], TOTAL)


def source_engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the articles whose total engagement falls outside their publisher's box-plot whiskers."""
    totals_df = Inputs(spark, data_dir).labelled.select("news_id", "source_name", TOTAL)
    return box_outliers(totals_df, ["source_name"], TOTAL)


def total_engagement_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test at 99% confidence whether top articles have higher total engagement."""
    top_flag = col("top_article")
    return compare_cohorts(
        Inputs(spark, data_dir).labelled,
        [TOTAL],
        top_flag == YES,
        top_flag == NO,
        CONFIDENCE,
    )


def counter_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations of the four raw counters to check whether site and plugin comments agree."""
    return (
        pearson(Inputs(spark, data_dir).clean, COUNTERS)
        .drop("y_per_x")
        .transform(with_p_value)
    )


def total_engagement_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of log total engagement for top and non-top articles."""
    flagged_df = Inputs(spark, data_dir).labelled.dropna(subset="top_article")
    log_totals_df = flagged_df.select(
        lit(TOTAL).alias("metric"),
        "top_article",
        log10_positive(TOTAL).alias("log10_total"),
    )
    return kernel_density(log_totals_df, ["metric"], ["top_article"], "log10_total")


def comment_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-log scatter points for articles with both site and plugin comments."""
    return log_log_points(
        Inputs(spark, data_dir).clean,
        [SITE_COMMENTS, PLUGIN_COMMENTS],
        keep=["news_id"],
    )
