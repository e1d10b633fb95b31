"""Word and bigram queries over article titles and content."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.operators.sketches import approx_distinct, frequent_items
from pressgauge.operators.tokens import ngram_tokens, remove_stop_words
from pressgauge.plans import title_network, titles
from pressgauge.queries.inputs import ContentQueryInputs, Inputs


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize article content into one row per lowercase word, with its position."""
    return ContentQueryInputs(spark, data_dir).tokens.select(
        "news_id", "source_name", "pos", "word"
    )


def title_bigram_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every title into bigrams after removing stop words."""
    inputs = Inputs(spark, data_dir)
    return ngram_tokens(
        inputs.clean.filter("title IS NOT NULL").select("news_id", "title"),
        "title",
        inputs.stop_words,
    )


def top_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent words in engaged titles, weighted for a word cloud."""
    inputs = Inputs(spark, data_dir)
    return titles.top_words(inputs.labelled, inputs.stop_words)


def top_title_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent bigrams in engaged titles, weighted for a word cloud."""
    inputs = Inputs(spark, data_dir)
    return titles.top_bigrams(inputs.labelled, inputs.stop_words)


def source_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's 20 most frequent words in engaged titles, with its share of their occurrences."""
    inputs = Inputs(spark, data_dir)
    return titles.top_words_per_source(inputs.labelled, inputs.stop_words)


def title_word_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by title word."""
    inputs = Inputs(spark, data_dir)
    return titles.word_engagement(inputs.labelled, inputs.stop_words)


def title_boilerplate_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title bigrams that only repeat the publisher's name, for blocklist maintenance."""
    inputs = Inputs(spark, data_dir)
    return titles.boilerplate_bigrams(inputs.clean, inputs.stop_words)


def weekly_rising_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 trending bigrams in engaged titles."""
    inputs = Inputs(spark, data_dir)
    return titles.trending_bigrams(inputs.labelled, inputs.stop_words)


def title_keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the words of engaged titles by centrality in the title bigram graph."""
    inputs = Inputs(spark, data_dir)
    return title_network.rank_keywords(inputs.labelled, inputs.stop_words)


def title_phrase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster strongly associated words in engaged titles to identify ongoing stories."""
    inputs = Inputs(spark, data_dir)
    return title_network.phrase_groups(inputs.labelled, inputs.stop_words)


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent bigrams in engaged titles using bounded memory (0.02% support, 0.01% error)."""
    inputs = Inputs(spark, data_dir)
    bigrams = titles.extract_bigrams(
        titles.engaged_titles(inputs.labelled), inputs.stop_words, keep_empty=False
    )
    return frequent_items(bigrams, "ngram", support=0.0002, error=0.0001)


def approx_source_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per publisher and overall."""
    inputs = ContentQueryInputs(spark, data_dir)
    vocab_sizes = approx_distinct(
        remove_stop_words(inputs.tokens, inputs.stop_words), "source_name", "word"
    )
    return vocab_sizes.withColumnsRenamed({"n": "n_words", "n_distinct": "vocabulary"})
