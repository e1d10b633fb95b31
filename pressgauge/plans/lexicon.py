"""Words that the polarity lexicon may be missing, judged by the company they keep.

Each article takes the tone that the lexicon gives it. A word is proposed if the share of positive articles that use it
differs from that of negative ones by a two-proportion z-test. Every word is tested, so at 99% confidence about one
neutral word in a hundred is proposed too: the proposals are for review.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    try_divide,
    when,
)

from pressgauge.defaults import CONFIDENCE
from pressgauge.functions.text import has_non_digit, words
from pressgauge.operators.tokens import remove_stop_words
from pressgauge.plans.polarity import with_polarity_scores
from pressgauge.session import stage
from pressgauge.sources.word_lists import NEGATIVE, POSITIVE, WordLists

# Never occurs as a real token. Appended to every article to count articles per polarity in the same pass as words.
_ALL_ARTICLES_SENTINEL = ""


def candidate_words(
    labelled: DataFrame, word_lists: WordLists, confidence: float = CONFIDENCE
) -> DataFrame:
    """One row for each word of the contents that is not a stop word, a plain number or in the polarity lexicon.

    ``n_articles`` counts the articles that use it, and ``n_positive``, ``n_negative`` and ``n_unscored`` those of
    each tone; the last would get a score if the word were listed. ``z`` is above 0 if it leans positive, and null if
    there is nothing to compare. ``sentiment`` is the proposed label, or null.
    """
    scored = with_polarity_scores(
        labelled.select("news_id", words("content").alias("words")), "words", word_lists
    )
    distinct_words = array_append(array_distinct("words"), _ALL_ARTICLES_SENTINEL)
    diff = col("diff")
    by_word = scored.select(diff, explode(distinct_words).alias("word")).groupBy("word")
    polarity_conditions = {
        "n_positive": diff > 0,
        "n_negative": diff < 0,
        "n_unscored": diff.isNull(),
    }
    counts = (
        count_if(condition).alias(name)
        for name, condition in polarity_conditions.items()
    )
    doc_freqs = stage(
        by_word.agg(count("*").alias("n_articles"), *counts), "word-tones"
    )

    n_positive = col("n_positive")
    n_negative = col("n_negative")
    z = col("z")
    totals = doc_freqs.filter(col("word") == _ALL_ARTICLES_SENTINEL).select(
        n_positive, n_negative
    ).first() or (0, 0)
    total_positive, total_negative = map(lit, totals)
    p_pooled = try_divide(n_positive + n_negative, total_positive + total_negative)
    variance = (
        p_pooled
        * (1 - p_pooled)
        * (try_divide(lit(1), total_positive) + try_divide(lit(1), total_negative))
    )
    proportion_diff = try_divide(n_positive, total_positive) - try_divide(
        n_negative, total_negative
    )
    # Round to four decimal places to match standard normal tables.
    z_critical = round(NormalDist().inv_cdf((1 + confidence) / 2), 4)
    return (
        remove_stop_words(
            doc_freqs.filter(has_non_digit("word")),
            word_lists.stop_words.union(word_lists.judged_words),
        )
        .withColumn("z", try_divide(proportion_diff, sqrt(variance)))
        .withColumn(
            "sentiment", when(z > z_critical, POSITIVE).when(z < -z_critical, NEGATIVE)
        )
    )
