"""Input tables from a data directory at each preparation stage, built with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.operators.tokens import word_tokens
from pressgauge.plans import articles, emotions, polarity
from pressgauge.session import new_scratch_path
from pressgauge.sources.store import TableStore
from pressgauge.sources.tables import read_table, use_every_core
from pressgauge.sources.word_lists import WordLists, read_word_lists


class Inputs:
    """Lazy views over the tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    @property
    def raw(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "news_articles")

    @property
    def valid(self) -> DataFrame:
        return articles.valid_articles(self.raw)

    @property
    def clean(self) -> DataFrame:
        return articles.clean_articles(self.raw)

    @property
    def labelled(self) -> DataFrame:
        return articles.labelled_articles(self.clean)

    @property
    def corpus(self) -> DataFrame:
        return articles.corpus(self.labelled)

    @property
    def tokens(self) -> DataFrame:
        return word_tokens(self.corpus, "text")

    @property
    def emotion_tags(self) -> DataFrame:
        return emotions.emotion_tags(self.tokens, self.emotion_lists)

    @property
    def polarity_tags(self) -> DataFrame:
        return polarity.polarity_tags(self.tokens, self.polarity_lists)

    @property
    def stop_words(self) -> DataFrame:
        return read_word_lists(
            self._spark, self._data_dir, emotion=False, polarity=False
        ).stop_words

    @property
    def emotion_lists(self) -> WordLists:
        return read_word_lists(self._spark, self._data_dir, polarity=False)

    @property
    def polarity_lists(self) -> WordLists:
        return read_word_lists(self._spark, self._data_dir, emotion=False)

    @property
    def all_lists(self) -> WordLists:
        return read_word_lists(self._spark, self._data_dir)


class ContentQueryInputs(Inputs):
    """Inputs for queries that tokenise full article content, which is costly enough to justify repartitioning a small table."""

    @property
    def raw(self) -> DataFrame:
        return use_every_core(super().raw, "news_id")


def create_store(spark: SparkSession, name: str) -> TableStore:
    """Create an empty table store in the shared scratch directory."""
    return TableStore(spark, new_scratch_path(spark, name))
