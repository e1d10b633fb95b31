"""Co-occurrence graph of title words, with edges between adjacent words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, greatest, inline, least, size

from pressgauge.functions.text import words
from pressgauge.operators.graph import connected_components, page_rank
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.operators.tokens import remove_stop_words_from_array
from pressgauge.plans.titles import engaged_titles
from pressgauge.session import stage


def rank_keywords(labelled: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Run TextRank on engaged titles, returning ``word, strength, score`` for each word that has a neighbour.

    A word scores high when it is adjacent to many distinct words, not merely when it is frequent.
    """
    pairs = _count_adjacent_words(labelled, stop_words).filter("word <> next_word")
    return page_rank(_to_undirected_edges(pairs)).withColumnRenamed("node", "word")


def phrase_groups(
    labelled: DataFrame,
    stop_words: DataFrame,
    min_cooccurrences: int = 2,
    max_count_ratio: int = 10,
) -> DataFrame:
    """Cluster strongly associated title words into ongoing stories, returning ``word, n, group_word, group_size``.

    Two words share an edge if they are adjacent at least ``min_cooccurrences`` times, and neither word's count
    exceeds ``max_count_ratio`` times the pair's count. Each group is a connected component, named after its
    lexicographically smallest word.
    """
    pair_counts = stage(_count_adjacent_words(labelled, stop_words), "neighbours")
    word_counts = broadcast_if_small(
        pair_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    edges = (
        _to_undirected_edges(pair_counts.filter("word <> next_word"))
        .filter(col("weight") >= min_cooccurrences)
        .join(word_counts.toDF("a", "n_a"), "a")
        .join(word_counts.toDF("b", "n_b"), "b")
        .filter(col("weight") * max_count_ratio >= greatest("n_a", "n_b"))
    )
    members = stage(
        connected_components(edges)
        .withColumnRenamed("node", "word")
        .join(word_counts, "word"),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("word").alias("group_word"), count("*").alias("group_size")
    )
    return members.join(broadcast_if_small(groups), "component").select(
        "word", "n", "group_word", "group_size"
    )


def _count_adjacent_words(labelled: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count each ``word, next_word`` pair. ``next_word`` is null at the end of a title."""
    titles = remove_stop_words_from_array(
        engaged_titles(labelled), words("title"), stop_words, into="word"
    )
    next_words = F.slice("word", 2, size("word")).alias("next_word")
    pairs = titles.select(inline(arrays_zip("word", next_words)))
    return pairs.groupBy("word", "next_word").agg(count("*").alias("n"))


def _to_undirected_edges(pairs: DataFrame) -> DataFrame:
    endpoints = least("word", "next_word").alias("a"), greatest(
        "word", "next_word"
    ).alias("b")
    return pairs.groupBy(*endpoints).agg(F.sum("n").alias("weight"))
