"""The user's stop words, emotion lexicon and polarity lexicon."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, lower

from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.operators.tokens import remove_stop_words
from pressgauge.sources.tables import read_table

POSITIVE = "positive"
NEGATIVE = "negative"


class WordLists:
    """Manually curated word lists, treated as lowercase sets without nulls. Entries are not trimmed.

    ``stop_words`` requires a ``word`` column; the lexicons require ``word`` and ``sentiment``. A word may have
    multiple sentiments, including conflicting ones. A lexicon may be omitted if no analysis uses it.
    """

    def __init__(
        self,
        stop_words: DataFrame,
        emotion_lexicon: DataFrame | None = None,
        polarity_lexicon: DataFrame | None = None,
    ):
        self._stop_words = stop_words
        self._lexicons = {"emotion": emotion_lexicon, "polarity": polarity_lexicon}

    @cached_property
    def stop_words(self) -> DataFrame:
        """Lowercase, non-null stop words."""
        return self._stop_words.select(lower("word").alias("word")).dropna()

    @cached_property
    def emotions(self) -> DataFrame:
        """Emotion entries, excluding stop words. Filtering here avoids a stop word lookup per token."""
        return remove_stop_words(self._lexicon("emotion"), self.stop_words)

    @cached_property
    def polarities(self) -> DataFrame:
        """Positive and negative polarity entries, excluding stop words."""
        return remove_stop_words(self._lexicon("polarity"), self.stop_words)

    @cached_property
    def judged_words(self) -> DataFrame:
        """The words to which the polarity lexicon gives any label, even one such as neutral that scores nothing."""
        return self._all_entries("polarity").select("word")

    @cached_property
    def listed_words(self) -> DataFrame:
        """Tag counts (``n_emotion_tags``, ``positive``, ``negative``) per lexicon ``word``, excluding stop words."""
        emotions = self.emotions.withColumnRenamed("sentiment", "emotion")
        combined_df = emotions.unionByName(self.polarities, allowMissingColumns=True)
        polarity_counts = (
            count_if(col("sentiment") == label).alias(label)
            for label in (POSITIVE, NEGATIVE)
        )
        return combined_df.groupBy("word").agg(
            count("emotion").alias("n_emotion_tags"), *polarity_counts
        )

    @cached_property
    def entries(self) -> DataFrame:
        """The union of the ``stop``, ``emotion`` and ``polarity`` lists as ``list_name, word, sentiment`` rows."""
        entries = self.stop_words.distinct().withColumn("list_name", lit("stop"))
        for name in self._lexicons:
            lexicon = self._lexicon(name).withColumn("list_name", lit(name))
            entries = entries.unionByName(lexicon, allowMissingColumns=True)
        return entries.select("list_name", "word", "sentiment")

    def inventory(self) -> DataFrame:
        """Return all entries with an ``is_stop_word`` flag identifying lexicon entries that can never match."""
        stop_words = self.stop_words.distinct().withColumn("stopped", lit(True))
        joined_df = self.entries.join(broadcast_if_small(stop_words), "word", "left")
        return joined_df.select(
            *self.entries.columns, col("stopped").isNotNull().alias("is_stop_word")
        )

    def _lexicon(self, name: str) -> DataFrame:
        entries = self._all_entries(name)
        if name == "polarity":
            entries = entries.filter(col("sentiment").isin(POSITIVE, NEGATIVE))
        return entries.distinct()

    def _all_entries(self, name: str) -> DataFrame:
        lexicon = self._lexicons[name]
        if lexicon is None:
            raise ValueError(f"this analysis needs the {name} lexicon")
        return lexicon.select(
            lower("word").alias("word"), lower("sentiment").alias("sentiment")
        ).dropna()


def read_word_lists(
    spark: SparkSession, data_dir: str, *, emotion: bool = True, polarity: bool = True
) -> WordLists:
    """Read the stop words and the requested lexicons from a data directory."""
    return WordLists(
        read_table(spark, data_dir, "stop_words"),
        read_table(spark, data_dir, "emotion_lexicon") if emotion else None,
        read_table(spark, data_dir, "polarity_lexicon") if polarity else None,
    )
