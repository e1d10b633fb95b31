"""Jobs that write lexicon matches and candidate entries, for drill-down analysis and lexicon maintenance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode_outer, size, zeroifnull

from pressgauge.defaults import CONFIDENCE
from pressgauge.functions.text import words
from pressgauge.operators.tokens import remove_stop_words_from_array, tag_words
from pressgauge.plans.emotions import emotion_tags
from pressgauge.plans.lexicon import candidate_words
from pressgauge.plans.polarity import polarity_diff, polarity_tags
from pressgauge.session import stage, temporary_tables
from pressgauge.sources.store import TableStore
from pressgauge.sources.word_lists import NEGATIVE, POSITIVE, WordLists


def store_sentiment_tables(
    corpus: DataFrame, word_lists: WordLists, store: TableStore
) -> DataFrame:
    """Write ``corpus``, ``emotion_words``, ``polarity_words`` and ``article_scores``, and return the scores.

    Every article in the corpus is scored: ``n_words`` is its word count excluding stop words, and the other
    counts are its row counts in the two word tables.
    """
    metadata_cols = corpus.drop("text").columns
    matches = stage(_matches(corpus, word_lists), "matches")
    tokens = matches.select("news_id", "pos", "word")
    agg_exprs = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("n_emotion_tags", POSITIVE, NEGATIVE)
    )
    scores = matches.groupBy(*metadata_cols, "n_words").agg(*agg_exprs)
    with store.release() as txn:
        tables = txn.replace_all(
            {
                "corpus": lambda: corpus,
                "emotion_words": lambda: emotion_tags(tokens, word_lists),
                "polarity_words": lambda: polarity_tags(tokens, word_lists),
                "article_scores": lambda: scores.withColumn("diff", polarity_diff()),
            }
        )
    return tables["article_scores"]


def propose_entries(
    labelled: DataFrame,
    word_lists: WordLists,
    store: TableStore,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Write and return the ``candidate_words`` for the polarity lexicon, with the evidence on each.

    Those that get a label are also written as ``proposed_entries``, whose columns are the lexicon's own.
    """
    with temporary_tables(store.spark), store.release() as txn:
        candidates = txn.replace(
            "candidate_words", candidate_words(labelled, word_lists, confidence)
        )
        txn.replace("proposed_entries", candidates.select("word", "sentiment").dropna())
    return candidates


def _matches(corpus: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return the tokens found in either lexicon, plus each article's first row to retain articles with no match."""
    tokenized = corpus.withColumn("text", words("text"))
    with_counts = remove_stop_words_from_array(
        tokenized, col("text"), word_lists.stop_words, into="n_words"
    )
    with_counts = with_counts.withColumn("n_words", size("n_words").cast("long"))
    tokens = with_counts.select(
        "*", posexplode_outer("text").alias("pos", "word")
    ).drop("text")
    tagged = tag_words(tokens, word_lists.listed_words, keep_unlisted=True)
    return tagged.filter("n_emotion_tags IS NOT NULL OR pos = 0 OR pos IS NULL")
