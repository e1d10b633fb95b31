"""How positive or negative articles are, by counting words of the polarity lexicon.

An article's ``diff`` is its positive minus its negative word occurrences. A word listed as both counts as
both. Negation and length are ignored, so :func:`explain_scores` is there to check surprising scores. An
article without polar words has no score, which is not the same as a score of 0.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    row_number,
    signum,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pressgauge.defaults import JUNK_SOURCES, SENTIMENT_WORDS
from pressgauge.functions.labels import recode
from pressgauge.functions.text import words
from pressgauge.operators.ordering import top_per_group
from pressgauge.operators.quantiles import (
    box_outliers,
    box_stats,
    histogram,
    quantile,
    weighted_mean,
    weighted_sum,
)
from pressgauge.operators.reshape import to_struct_array
from pressgauge.operators.significance import sample_stats_from_sums, welch_test
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.operators.tokens import build_inline_predicates, tag_words, word_tokens
from pressgauge.plans.articles import CLEAN, TOTAL, filter_known_totals, cleaning_status
from pressgauge.plans.publishers import cohort_sizes
from pressgauge.session import materialize, stage
from pressgauge.sources.word_lists import NEGATIVE, POSITIVE, WordLists


def polarity_tags(tokens: DataFrame, word_lists: WordLists) -> DataFrame:
    """One row per word occurrence and each ``sentiment`` that the polarity lexicon gives the word."""
    return tag_words(tokens, word_lists.polarities)


def top_words(tags: DataFrame, k: int = SENTIMENT_WORDS) -> DataFrame:
    """Return the ``k`` most frequent words per sentiment, with ties; ``level_order`` starts at the least frequent."""
    counts = tags.groupBy("sentiment", "word").agg(count("*").alias("n"))
    frequency_window = Window.partitionBy("sentiment").orderBy("n", "word")
    top_counts = top_per_group(counts, ["sentiment"], "n", k).drop("rank")
    return top_counts.withColumn("level_order", row_number().over(frequency_window))


def aggregate_scores(tags: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Aggregate tags to ``news_id, negative, positive, diff`` per article, keeping ``passthrough_cols``.

    An article's tags are adjacent, so partial aggregation reduces them to one narrow row before the shuffle.
    ``diff`` is null for an article whose rows have no sentiment.
    """
    counts = (
        count_if(col("sentiment") == name).alias(name) for name in (NEGATIVE, POSITIVE)
    )
    return (
        tags.groupBy("news_id", *passthrough_cols)
        .agg(*counts)
        .withColumn("diff", polarity_diff())
    )


def polarity_diff() -> Column:
    """Return ``positive`` minus ``negative``, or null if both columns are 0."""
    positive = col(POSITIVE)
    negative = col(NEGATIVE)
    return when(positive + negative > 0, positive - negative)


def score_all_articles(
    tokens: DataFrame, word_lists: WordLists, *passthrough_cols: str
) -> DataFrame:
    """Score every article in ``tokens`` with :func:`aggregate_scores`; diff is null if it has no sentiment words."""
    tags = tag_words(tokens, word_lists.polarities, keep_unlisted=True)
    # Keep the first row of each text so that every article is retained without a join back to the articles.
    return aggregate_scores(
        tags.filter("sentiment IS NOT NULL OR pos = 0 OR pos IS NULL"),
        *passthrough_cols,
    )


def tone(diff: Column | str) -> Column:
    """Label a diff ``positive``, ``negative`` or ``balanced`` by its sign, or ``unscored`` if null."""
    sign = signum(diff)
    return (
        when(sign > 0, POSITIVE)
        .when(sign < 0, NEGATIVE)
        .when(sign == 0, "balanced")
        .otherwise("unscored")
    )


def score_texts(texts: DataFrame, text_col: str, word_lists: WordLists) -> DataFrame:
    """Return ``news_id, negative, positive, diff`` and the other columns of articles with a sentiment word.

    Words in ``text_col`` are counted within each row, so the texts are scanned once and never shuffled. A lexicon
    too large to inline in the query plan falls back to a join, with the same result.
    """
    scored = with_polarity_scores(
        texts.withColumn("_words", words(text_col)), "_words", word_lists
    )
    return scored.dropna(subset="diff").select(
        "news_id", NEGATIVE, POSITIVE, "diff", *texts.drop("news_id").columns
    )


def with_polarity_scores(
    articles: DataFrame, words_col: str, word_lists: WordLists
) -> DataFrame:
    """Add ``negative, positive, diff`` from the array column ``words_col``, counted as in :func:`score_texts`.

    Articles without sentiment words are kept, with a null diff.
    """
    labels = (NEGATIVE, POSITIVE)
    sentiment = col("sentiment")
    predicates = build_inline_predicates(
        word_lists.polarities, *(sentiment == label for label in labels)
    )
    if predicates is None:
        tags = polarity_tags(
            articles.select("news_id", explode(words_col).alias("word")), word_lists
        )
        return articles.join(
            broadcast_if_small(aggregate_scores(tags)), "news_id", "left"
        )
    counts = (
        f"bigint(size(filter(`{words_col}`, w -> {predicate}))) AS {label}"
        for label, predicate in zip(labels, predicates)
    )
    # Use a generator so the counts are evaluated once; a plain column would be re-evaluated in a filter.
    return articles.select(
        "*", expr(f"inline(array(struct({', '.join(counts)})))")
    ).withColumn("diff", polarity_diff())


def source_box_stats(source_scores: DataFrame) -> DataFrame:
    """Compute box-plot statistics of ``diff`` per publisher, from scores that include ``source_name``."""
    return box_stats(source_scores, ["source_name"], "diff").drop("n_dropped")


def source_outliers(source_scores: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the articles beyond the whiskers of their publisher's box plot, with their URLs."""
    staged = stage(source_scores.select("news_id", "source_name", "diff"), "scores")
    outliers = box_outliers(staged, ["source_name"], "diff")
    return with_links(outliers.drop("source_name"), articles).select(
        "news_id", "source_name", "url", "diff", "side"
    )


def extreme_scores(article_scores: DataFrame) -> DataFrame:
    """Return ``extreme, diff, news_id`` for all articles with the highest (``max``) or lowest (``min``) diff."""
    staged = stage(article_scores.select("news_id", "diff"), "scores")
    extremes = to_struct_array(
        [
            {"extreme": "max", "at": F.max("diff")},
            {"extreme": "min", "at": F.min("diff")},
        ]
    )
    with_extremes = staged.withColumn("ends", staged.agg(extremes).scalar()).select(
        "*", inline("ends")
    )
    return with_extremes.filter(col("diff") == col("at")).select(
        "extreme", "diff", "news_id"
    )


def with_links(selected: DataFrame, articles: DataFrame) -> DataFrame:
    """Add ``source_name`` and ``url`` by joining to ``articles`` on ``news_id``."""
    joined = articles.select("news_id", "source_name", "url").join(
        broadcast_if_small(selected), "news_id"
    )
    return joined.select(*selected.columns, "source_name", "url")


def explain_scores(
    corpus: DataFrame, selected: DataFrame, word_lists: WordLists
) -> DataFrame:
    """Return ``news_id, pos, word, sentiment`` for the sentiment words of articles whose ids are in ``selected``."""
    texts = corpus.select("news_id", "text").join(
        broadcast_if_small(selected.select("news_id")), "news_id", "left_semi"
    )
    return polarity_tags(word_tokens(texts, "text"), word_lists)


def explain_articles(
    raw: DataFrame,
    ids: DataFrame,
    word_lists: WordLists,
    junk_sources: Collection[str] = JUNK_SOURCES,
) -> DataFrame:
    """Return the ``diff`` and sentiment words for each ``news_id`` in ``ids``, one row per word.

    An id without a score gets a single row whose ``status`` gives the reason: ``unknown``, ``dropped`` (during
    cleaning), ``no_content`` or ``no_polar_words``.
    """
    requested_ids = ids.select(col("news_id").cast("long")).distinct()
    matched = raw.join(broadcast_if_small(requested_ids), "news_id", "left_semi")
    skip_reason = when(cleaning_status(junk_sources) != CLEAN, "dropped").when(
        col("content").isNull(), "no_content"
    )
    text = when(skip_reason.isNull(), col("content")).alias("text")
    reason = coalesce(skip_reason, lit("no_polar_words")).alias("reason")
    tokens = word_tokens(
        matched.select("news_id", "source_name", "url", reason, text),
        "text",
        keep_empty=True,
    )
    has_sentiment = col("sentiment").isNotNull()
    diff = col("diff")
    explained = (
        tag_words(tokens, word_lists.polarities, keep_unlisted=True)
        .filter(has_sentiment | (zeroifnull("pos") == 0))
        .withColumn(
            "diff", F.sum(_sentiment_value()).over(Window.partitionBy("news_id"))
        )
        .filter(has_sentiment | diff.isNull())
    )
    return requested_ids.join(explained, "news_id", "left").select(
        "news_id",
        coalesce(when(has_sentiment, "scored"), "reason", lit("unknown")).alias(
            "status"
        ),
        "source_name",
        "url",
        diff,
        *(
            when(has_sentiment, col(name)).alias(name)
            for name in ("pos", "word", "sentiment")
        ),
    )


def lexicon_disagreement(tokens: DataFrame, word_lists: WordLists) -> DataFrame:
    """Find the corpus words whose value (1, -1 or 0) differs between the polarity and emotion lexicons.

    ``gap`` is the change in the corpus-wide diff, and ``n_tipped`` the number of articles whose diff would change
    sign, if only this word were scored with its emotion value.
    """
    value_cols = ["polarity_value", "emotion_value"]
    polarity_values, emotion_values = (
        lexicon.select("word", _sentiment_value().alias(name)).dropna()
        for name, lexicon in zip(
            value_cols, (word_lists.polarities, word_lists.emotions)
        )
    )
    combined = polarity_values.unionByName(emotion_values, allowMissingColumns=True)
    values = combined.groupBy("word").agg(
        *(zeroifnull(F.sum(name)).cast("int").alias(name) for name in value_cols)
    )
    word_counts = (
        tag_words(tokens.select("news_id", "word"), values)
        .groupBy("news_id", "word", *value_cols)
        .count()
    )
    diff = col("diff")
    delta = col("count") * (col("emotion_value") - col("polarity_value"))
    return (
        word_counts.withColumn(
            "diff",
            F.sum(col("count") * col("polarity_value")).over(
                Window.partitionBy("news_id")
            ),
        )
        .filter(delta != 0)
        .groupBy("word", *value_cols)
        .agg(
            F.sum("count").alias("n"),
            count("*").alias("n_articles"),
            F.sum(delta).alias("gap"),
            count_if(signum(diff) != signum(diff + delta)).alias("n_tipped"),
        )
    )


def _sentiment_value() -> Column:
    return recode("sentiment", {POSITIVE: 1, NEGATIVE: -1})


def source_significance(source_scores: DataFrame) -> DataFrame:
    """Run Welch's t-test of each publisher's mean diff against that of all other publishers.

    The other publishers' sums are the overall sums minus the publisher's own, which avoids a cross join.
    """
    diff = col("diff")
    sum_cols = ("n", "total", "squares")
    sums = source_scores.groupBy("source_name").agg(
        count("*"), F.sum(diff), F.sum(diff * diff)
    )
    sums = materialize(sums.toDF("source_name", *sum_cols))
    overall = sums.agg(struct(*(F.sum(name).alias(name) for name in sum_cols))).scalar()
    sample_stats = sums.withColumn("overall", overall).withColumns(
        {
            "own": sample_stats_from_sums(*map(col, sum_cols)),
            "others": sample_stats_from_sums(
                *(col("overall")[name] - col(name) for name in sum_cols)
            ),
        }
    )
    means = col("own.mean").alias("mean_diff"), col("others.mean").alias("mean_others")
    return welch_test(sample_stats, "own", "others").select(
        "source_name", "n", *means, "t", "df", "p_value"
    )


def group_scorecard(scored: DataFrame, group_col: str) -> DataFrame:
    """Summarize volume, cohorts, engagement and polarity per group of labelled articles with a ``diff`` column."""
    totals_histogram = histogram(
        scored,
        [group_col],
        TOTAL,
        *cohort_sizes(),
        count("diff").alias("n_scored"),
        F.sum("diff").alias("diff"),
    )
    return totals_histogram.groupBy(group_col).agg(
        F.sum("frequency").alias("n_articles"),
        F.sum("n_top").alias("n_top"),
        F.sum("n_interested").alias("n_interested"),
        weighted_sum(TOTAL).alias("sum_total"),
        weighted_mean(TOTAL).alias("mean_total"),
        quantile(TOTAL, 0.5).alias("median_total"),
        F.sum("n_scored").alias("n_scored"),
        try_divide(F.sum("diff"), F.sum("n_scored")).alias("mean_diff"),
    )


def engagement_by_tone(labelled: DataFrame, word_lists: WordLists) -> DataFrame:
    """Summarize engagement for positive, negative, balanced and unscored articles."""
    tokens = word_tokens(filter_known_totals(labelled), "content", keep_empty=True)
    scored = score_all_articles(tokens, word_lists, "top_article", "interested", TOTAL)
    return group_scorecard(scored.withColumn("tone", tone("diff")), "tone").select(
        "tone",
        col("n_articles").alias("n"),
        "n_interested",
        "n_top",
        "mean_total",
        "median_total",
    )


def publisher_scorecard(labelled: DataFrame, word_lists: WordLists) -> DataFrame:
    """Summarize each publisher's volume, top articles, share of total engagement and polarity."""
    articles = filter_known_totals(labelled)
    tokens = word_tokens(articles, "content", keep_empty=True)
    scored = score_all_articles(
        tokens, word_lists, "source_name", "top_article", "interested", TOTAL
    )
    grand_total = articles.agg(F.sum(col(TOTAL).cast("double"))).scalar()
    share = try_divide("sum_total", grand_total).alias("engagement_share")
    return group_scorecard(scored, "source_name").select(
        "source_name",
        "n_articles",
        "n_top",
        "n_interested",
        "median_total",
        share,
        "n_scored",
        "mean_diff",
    )


def description_agreement(articles: DataFrame, word_lists: WordLists) -> DataFrame:
    """Cross-tabulate content tone and description tone, to show whether one is a proxy for the other.

    ``share`` is a combination's fraction of all articles with that ``content_tone``.
    """
    fields = ["content", "description"]
    texts = articles.dropna(subset=fields).unpivot("news_id", fields, "field", "text")
    tones = (
        tone(F.max(when(col("field") == name, col("diff")))).alias(f"{name}_tone")
        for name in fields
    )
    return (
        score_all_articles(
            word_tokens(texts, "text", keep_empty=True), word_lists, "field"
        )
        .groupBy("news_id")
        .agg(*tones)
        .groupBy("content_tone", "description_tone")
        .agg(count("*").alias("n"))
        .withColumn(
            "share", col("n") / F.sum("n").over(Window.partitionBy("content_tone"))
        )
    )
