"""Transform raw articles into the input tables for the analyses.

``raw`` -> ``valid`` (valid publisher) -> ``clean`` (at least one counter) -> ``labelled`` (total and interest label)
-> ``corpus`` (text to score). Names are matched exactly, and repeated stories are not deduplicated.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    try_add,
    when,
)

from pressgauge.defaults import JUNK_SOURCES
from pressgauge.functions.labels import NO, YES, all_null, recode
from pressgauge.operators.ordering import add_row_number
from pressgauge.operators.profiling import null_profile
from pressgauge.sources.schema import COMMENTS, COUNTERS, PLUGIN_COMMENTS, SITE_COMMENTS

TOTAL = "total_engagements"
TOP_LABELS = {1: YES, 0: NO}

BAD_SOURCE, NO_COUNTERS, CLEAN = STATUSES = ("bad_source", "no_counters", "clean")


def has_valid_source(junk_sources: Collection[str] = JUNK_SOURCES) -> Column:
    """Return whether the publisher is present and not in ``junk_sources``. The result is never null."""
    source = col("source_name")
    return source.isNotNull() & ~source.isin(*junk_sources)


def cleaning_status(junk_sources: Collection[str] = JUNK_SOURCES) -> Column:
    """Return ``clean``, or the first cleaning rule that a raw article fails: ``bad_source`` or ``no_counters``."""
    failure_reason = when(~has_valid_source(junk_sources), BAD_SOURCE).when(
        all_null(COUNTERS), NO_COUNTERS
    )
    return failure_reason.otherwise(CLEAN)


def total_comments() -> Column:
    """Sum the two comment counters, returning null if either is null or the sum overflows."""
    return try_add(SITE_COMMENTS, PLUGIN_COMMENTS)


def exact_total() -> Column:
    """Sum the four counters as decimals to avoid overflow, returning null if any is null."""
    return expr(" + ".join(f"CAST({counter} AS decimal(20))" for counter in COUNTERS))


def total_engagements() -> Column:
    """Sum the four counters, returning null if any is null or the sum does not fit in a bigint."""
    return coalesce(_fast_path_total(), exact_total().try_cast("long"))


def _fast_path_total() -> Column:
    """Sum the counters, returning null if a partial sum overflows. Avoids decimal arithmetic for nearly all rows."""
    return expr(reduce(lambda acc, counter: f"try_add({acc}, {counter})", COUNTERS))


def valid_articles(
    raw: DataFrame, junk_sources: Collection[str] = JUNK_SOURCES
) -> DataFrame:
    """Filter to articles with a valid publisher."""
    return raw.filter(has_valid_source(junk_sources))


def malformed_articles(
    raw: DataFrame, junk_sources: Collection[str] = JUNK_SOURCES
) -> DataFrame:
    """Return articles without a valid publisher, with a ``reason`` of ``missing_source`` or ``junk_source``."""
    reason = when(col("source_name").isNull(), "missing_source").otherwise(
        "junk_source"
    )
    return raw.filter(~has_valid_source(junk_sources)).withColumn("reason", reason)


def clean_articles(
    raw: DataFrame, junk_sources: Collection[str] = JUNK_SOURCES
) -> DataFrame:
    """Keep valid articles with at least one counter, add ``comment_count`` and recode the top flag to Yes or No."""
    return (
        valid_articles(raw, junk_sources)
        .filter(~all_null(COUNTERS))
        .withColumns(
            {
                "top_article": recode("top_article", TOP_LABELS),
                COMMENTS: total_comments(),
            }
        )
    )


def labelled_articles(clean: DataFrame, threshold: float = 0) -> DataFrame:
    """Replace the counters with ``total_engagements`` and ``interested`` (Yes if their sum exceeds ``threshold``).

    The label is set even if the sum overflows ``total_engagements``.
    """
    exceeds_threshold = coalesce(
        _fast_path_total() > threshold, exact_total() > threshold
    )
    labels = {
        TOTAL: total_engagements(),
        "interested": when(exceeds_threshold, YES).when(~exceeds_threshold, NO),
    }
    return clean.withColumns(labels).drop(*COUNTERS, COMMENTS)


def filter_known_totals(labelled: DataFrame) -> DataFrame:
    """Filter to labelled articles with a non-null total."""
    return labelled.filter(col(TOTAL).isNotNull())


def corpus(labelled: DataFrame, *, fall_back: bool = False) -> DataFrame:
    """Select each article's publisher, cohorts and content (as ``text``), dropping rows with null text.

    With ``fall_back``, null content falls back to the description, and ``text_origin`` records which was used.
    Descriptions are short, so their scores are not on the same scale as content scores.
    """
    text = coalesce("content", "description") if fall_back else col("content")
    columns = [
        "news_id",
        "source_name",
        "top_article",
        "interested",
        text.alias("text"),
    ]
    if fall_back:
        columns.append(
            when(col("content").isNull(), "description")
            .otherwise("content")
            .alias("text_origin")
        )
    return labelled.filter(text.isNotNull()).select(*columns)


def articles_per_source(raw: DataFrame) -> DataFrame:
    """Return ``source_name, n, sort_position`` by descending count. Run before cleaning to spot junk publishers."""
    counts = raw.groupBy("source_name").agg(count("*").alias("n"))
    return add_row_number(
        counts, [desc("n"), asc_nulls_last("source_name")], "sort_position"
    )


def missing_values(valid: DataFrame) -> DataFrame:
    """Count nulls per column, and rows where all counters are null, to show whether the nulls occur together."""
    return null_profile(valid, n_all_counters_null=count_if(all_null(COUNTERS)))
