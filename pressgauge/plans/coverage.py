"""Lexicon coverage of the article text. Articles with no matches are excluded from all sentiment results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit

from pressgauge.operators.reshape import aggregate_rows
from pressgauge.operators.tokens import tag_words, word_tokens
from pressgauge.sources.word_lists import WordLists

LEXICONS = ("emotion", "polarity")


def lexicon_coverage(clean: DataFrame, word_lists: WordLists) -> DataFrame:
    """Count total and matched articles and non-stop words per publisher and lexicon."""
    list_name = col("list_name")
    membership = word_lists.entries.groupBy("word").agg(
        *(bool_or(list_name == name).alias(name) for name in ("stop", *LEXICONS))
    )
    texts = clean.select(
        "news_id",
        "source_name",
        col("content").isNotNull().alias("has_content"),
        "content",
    )
    is_non_stop = col("word").isNotNull() & ~coalesce("stop", lit(False))
    article_counts = (
        tag_words(
            word_tokens(texts, "content", keep_empty=True),
            membership,
            keep_unlisted=True,
        )
        .groupBy("news_id", "source_name", "has_content")
        .agg(
            count_if(is_non_stop).alias("n_words"),
            *(count_if(is_non_stop & col(name)).alias(name) for name in LEXICONS)
        )
    )
    return aggregate_rows(
        article_counts,
        ["source_name"],
        (
            {
                "lexicon": name,
                "n_articles": count("*"),
                "n_with_content": count_if("has_content"),
                "n_words": F.sum("n_words"),
                "n_listed_words": F.sum(name),
                "n_matched_articles": count_if(col(name) > 0),
            }
            for name in LEXICONS
        ),
    )
