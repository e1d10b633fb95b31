"""Drill-down queries exposing the tokens and intermediate tables behind the title and sentiment results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pressgauge.defaults import EMOTIONS
from pressgauge.operators.reshape import densify, transpose
from pressgauge.operators.tokens import (
    count_occurrences,
    ngram_tokens,
    remove_stop_words,
    word_tokens,
)
from pressgauge.plans import articles, emotions, polarity, titles
from pressgauge.queries.inputs import ContentQueryInputs, Inputs


def stop_word_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the content tokens removed by each normalized stop word."""
    inputs = ContentQueryInputs(spark, data_dir)
    return count_occurrences(inputs.stop_words.distinct(), inputs.tokens)


def emotion_entry_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per emotion lexicon entry, excluding stop words, to identify unused entries."""
    inputs = ContentQueryInputs(spark, data_dir)
    return count_occurrences(inputs.emotion_lists.emotions, inputs.tokens)


def polarity_entry_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per polarity lexicon entry, excluding stop words, to identify unused entries."""
    inputs = ContentQueryInputs(spark, data_dir)
    return count_occurrences(inputs.polarity_lists.polarities, inputs.tokens)


def content_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment analysis corpus: each article's content, where present."""
    return Inputs(spark, data_dir).corpus


def text_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count texts by publisher and origin (article content or description fallback)."""
    corpus_df = articles.corpus(Inputs(spark, data_dir).labelled, fall_back=True)
    return corpus_df.groupBy("source_name", "text_origin").agg(count("*").alias("n"))


def engaged_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles of articles with engagement, which are the input to the title analyses."""
    return titles.engaged_titles(Inputs(spark, data_dir).labelled).select(
        "news_id", "title"
    )


def title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of engaged titles, excluding stop words and plain numbers."""
    keywords = titles.extract_keywords(
        engaged_titles(spark, data_dir), Inputs(spark, data_dir).stop_words
    )
    return keywords.select("news_id", "pos", "word")


def title_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all non-blocklisted bigrams in engaged titles, with no minimum frequency."""
    bigrams = titles.extract_bigrams(
        engaged_titles(spark, data_dir), Inputs(spark, data_dir).stop_words
    )
    return bigrams.groupBy("ngram").agg(count("*").alias("n"))


def title_trigram_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize engaged titles into trigrams, to capture names that bigrams truncate."""
    stop_words = Inputs(spark, data_dir).stop_words
    return ngram_tokens(
        engaged_titles(spark, data_dir), "title", stop_words, n=3, keep_empty=False
    )


def content_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's content tokens, excluding stop words."""
    inputs = ContentQueryInputs(spark, data_dir)
    return remove_stop_words(inputs.tokens, inputs.stop_words).select(
        "news_id", "pos", "word"
    )


def top_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent content keywords, weighted for a word cloud."""
    return titles.word_cloud_terms(content_keywords(spark, data_dir), "word", 200)


def title_emotion_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the tokens of engaged titles with their emotion categories."""
    tokens = word_tokens(engaged_titles(spark, data_dir), "title")
    return emotions.emotion_tags(tokens, Inputs(spark, data_dir).emotion_lists)


def first_emotion_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six emotion tags in text order, as a sanity check for a new lexicon."""
    tags = ContentQueryInputs(spark, data_dir).emotion_tags.select(
        "news_id", "pos", "word", "sentiment"
    )
    return tags.orderBy("news_id", "pos", "sentiment").limit(6)


def article_emotion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a score per matched article and emotion category, filling missing categories with 0."""
    tags = ContentQueryInputs(spark, data_dir).emotion_tags
    counts = tags.groupBy("news_id", col("sentiment").alias("category")).agg(
        count("*").alias("score")
    )
    return densify(counts, ["news_id"], "category", "score", EMOTIONS)


def emotion_by_top_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean emotion word counts for top and other articles as two rows, with a column per category."""
    counts = emotions.tag_counts(
        ContentQueryInputs(spark, data_dir).emotion_tags, ["top_article"]
    )
    means = emotions.cohort_means(counts, "top_article")
    return transpose(means, "category", EMOTIONS, ["mean_yes", "mean_no"], "series")


def emotion_radar_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data for both emotion radar charts, falling back to descriptions where content is missing."""
    inputs = ContentQueryInputs(spark, data_dir)
    tokens = word_tokens(articles.corpus(inputs.labelled, fall_back=True), "text")
    tags = emotions.emotion_tags(tokens, inputs.emotion_lists)
    return emotions.radar_table(emotions.tag_counts(tags, [*emotions.COHORTS]))


def polarity_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each content token that matches the polarity lexicon as positive or negative."""
    return ContentQueryInputs(spark, data_dir).polarity_tags.select(
        "news_id", "pos", "word", "sentiment"
    )


def polarity_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum polarity scores across articles."""
    scores = polarity.aggregate_scores(
        ContentQueryInputs(spark, data_dir).polarity_tags
    )
    return scores.agg(F.min("diff").alias("min_diff"), F.max("diff").alias("max_diff"))


def title_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engaged titles with their polarity scores (positive minus negative word count)."""
    return polarity.score_texts(
        engaged_titles(spark, data_dir), "title", Inputs(spark, data_dir).polarity_lists
    )


def strongly_polar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links to articles with an absolute polarity score of at least 8, for manual review."""
    scores = polarity.aggregate_scores(
        ContentQueryInputs(spark, data_dir).polarity_tags
    )
    return polarity.with_links(
        scores.filter("abs(diff) >= 8").select("news_id", "diff"),
        Inputs(spark, data_dir).raw,
    )
