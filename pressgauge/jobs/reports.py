"""End-to-end report jobs. Each reads a folder of CSV exports and writes its tables in a single transaction.

Each report writes one table per section. It also writes and returns ``figures``, the key metrics of those tables
in long format (``section, item, measure, value``), so that runs can be compared row by row.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, monotonically_increasing_id

from pressgauge import defaults
from pressgauge.operators.ordering import add_row_number
from pressgauge.operators.profiling import frequency_table
from pressgauge.operators.quantiles import numeric_summary
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.operators.tokens import tag_words, word_tokens
from pressgauge.plans import (
    articles,
    distributions,
    emotions,
    polarity,
    publishers,
    titles,
    top_articles,
)
from pressgauge.session import stage
from pressgauge.sources.csv_export import MAX_FIELDS, read_export
from pressgauge.sources.store import Release, TableStore
from pressgauge.sources.word_lists import WordLists


@dataclass(frozen=True)
class Settings:
    """Report configuration: CSV parsing options and analysis parameters."""

    junk_sources: Collection[str] = defaults.JUNK_SOURCES
    excluded_sources: Collection[str] = defaults.ALWAYS_TOP_SOURCES
    record_sources: Collection[str] = defaults.RECORD_SOURCES
    blocked_bigrams: Collection[str] = defaults.BLOCKED_BIGRAMS
    interest_threshold: float = 0
    confidence: float = defaults.CONFIDENCE
    line_break: str | None = None
    max_fields: int = MAX_FIELDS
    title_words: int = defaults.TITLE_WORDS
    title_bigrams: int = defaults.TITLE_BIGRAMS
    sentiment_words: int = defaults.SENTIMENT_WORDS

    def __post_init__(self):
        if not 0 < self.confidence < 1:
            raise ValueError(
                f"the confidence must lie between 0 and 1, not {self.confidence}"
            )
        if min(self.title_words, self.title_bigrams, self.sentiment_words) < 1:
            raise ValueError("each ranking needs at least one place")


@dataclass(frozen=True)
class Section:
    """An output table of a report. ``item`` is its row label column and ``measures`` its metric columns, if any.

    A long-format table has a single metric column, and the ``named_by`` column holds each row's measure name.
    """

    build: Callable[[], DataFrame]
    item: str | None = None
    measures: Sequence[str] = ()
    named_by: str | None = None

    def figures(self, df: DataFrame) -> DataFrame:
        """Return the stored table's metrics as ``item, measure, value`` rows."""
        cast_df = df.withColumns(
            {name: col(name).cast("double") for name in self.measures}
        )
        if self.named_by:
            return cast_df.select(self.item, self.named_by, *self.measures).toDF(
                "item", "measure", "value"
            )
        item_col = col(self.item) if self.item else lit(None).cast("string")
        return cast_df.withColumn("item", item_col).unpivot(
            "item", [*self.measures], "measure", "value"
        )


def engagement_report(
    csv_folder: str,
    lists: WordLists,
    store: TableStore,
    settings: Settings = Settings(),
    *,
    detailed: bool = False,
) -> DataFrame:
    """Analyse publishers, top articles, titles, emotions and polarity, with no fallback for missing content.

    The export's row index may be null or duplicated, so each record gets a surrogate ``news_id`` and keeps the
    index as ``row_index``. ``detailed`` adds confidence intervals and the total engagement summary to ``figures``.
    """
    with store.release() as txn:
        raw = txn.replace(
            "articles", _read_with_generated_ids(store, csv_folder, settings)
        )
        valid = articles.valid_articles(raw, settings.junk_sources)
        clean = articles.clean_articles(raw, settings.junk_sources)
        labelled = articles.labelled_articles(clean, settings.interest_threshold)
        corpus = articles.corpus(labelled)
        tokens = _lexicon_tokens(corpus, lists)
        emotion_counts = _emotion_counts(tokens, lists)
        scores = stage(
            polarity.aggregate_scores(
                polarity.polarity_tags(tokens, lists), "source_name"
            ),
            "scores",
        )
        sections = {
            "clean": Section(lambda: clean),
            "labelled": Section(lambda: labelled),
            "quarantine": Section(
                lambda: articles.malformed_articles(raw, settings.junk_sources)
            ),
            "articles_per_source": Section(
                lambda: articles.articles_per_source(raw), "source_name", ["n"]
            ),
            "missing_value_audit": Section(
                lambda: articles.missing_values(_restore_export_ids(valid)),
                "column_name",
                ["n_null"],
            ),
            "source_engagement": Section(
                lambda: publishers.ranked_engagement(clean),
                "source_name",
                ["average"],
                named_by="category",
            ),
            "top_without_engagement": Section(
                lambda: top_articles.zero_engagement_per_source(valid),
                "source_name",
                ["number_of_top_articles_without_engagements"],
            ),
            "top_article_significance": Section(
                lambda: top_articles.engagement_significance(
                    clean, settings.confidence
                ),
                "metric",
                ["t", "df", "p_value", *(["ci_low", "ci_high"] if detailed else [])],
            ),
            "max_engagement_gap": Section(
                lambda: top_articles.best_article_gap(clean, settings.excluded_sources),
                "source_name",
                ["difference"],
                named_by="category",
            ),
            "most_reacted_article": Section(
                lambda: publishers.most_reacted_articles(clean, settings.record_sources)
            ),
            "total_engagement_summary": Section(
                lambda: numeric_summary(labelled, articles.TOTAL),
                measures=(
                    ["min", "q1", "median", "mean", "q3", "max"] if detailed else []
                ),
            ),
            "engagement_distribution": Section(
                lambda: distributions.log_box_stats(clean)
            ),
            "engagement_correlation": Section(
                lambda: distributions.correlations(clean)
            ),
            "top_title_bigrams": Section(
                lambda: _top_bigrams(labelled, lists, settings), "ngram", ["n"]
            ),
            "emotion_radar_table": Section(
                lambda: emotions.radar_table(emotion_counts)
            ),
            "article_polarity": Section(
                lambda: polarity.score_texts(corpus, "text", lists)
            ),
            "source_polarity": Section(
                lambda: polarity.source_box_stats(scores),
                "source_name",
                ["q1", "median", "q3"],
            ),
            "polarity_extremes": Section(
                lambda: polarity.with_links(polarity.extreme_scores(scores), labelled)
            ),
            **_shared_sections(labelled, tokens, emotion_counts, lists, settings),
        }
        return _write_sections(txn, sections)


def title_and_text_report(
    csv_folder: str,
    lists: WordLists,
    store: TableStore,
    settings: Settings = Settings(),
) -> DataFrame:
    """Analyse title words and sentiment, falling back to the description when content is missing.

    Labelled articles get consecutive ids starting at 1, ordered by the export's ``row_index``.
    """
    with store.release() as txn:
        raw = _read_with_generated_ids(store, csv_folder, settings)
        clean = stage(articles.clean_articles(raw, settings.junk_sources), "clean")
        labelled = articles.labelled_articles(clean, settings.interest_threshold)
        tokens = _lexicon_tokens(articles.corpus(labelled, fall_back=True), lists)
        sections = {
            "labelled": Section(lambda: _renumber_articles(labelled)),
            "source_engagement_null_as_zero": Section(
                lambda: publishers.with_total_average(
                    publishers.mean_engagement(clean, reaction_nulls="zero")
                ),
                "source_name",
                [*publishers.AVERAGE_COLUMNS.values()],
            ),
            "top_title_words": Section(
                lambda: titles.top_words(
                    labelled, lists.stop_words, settings.title_words
                ),
                "word",
                ["n", "weight"],
            ),
            "top_title_bigrams": Section(
                lambda: _top_bigrams(labelled, lists, settings),
                "ngram",
                ["n", "weight"],
            ),
            **_shared_sections(
                labelled, tokens, _emotion_counts(tokens, lists), lists, settings
            ),
        }
        return _write_sections(txn, sections)


def _top_bigrams(
    labelled: DataFrame, lists: WordLists, settings: Settings
) -> DataFrame:
    return titles.top_bigrams(
        labelled, lists.stop_words, settings.title_bigrams, settings.blocked_bigrams
    )


def _emotion_counts(tokens: DataFrame, lists: WordLists) -> DataFrame:
    return emotions.tag_counts(
        emotions.emotion_tags(tokens, lists), [*emotions.COHORTS]
    )


def _shared_sections(
    labelled: DataFrame,
    tokens: DataFrame,
    counts: DataFrame,
    lists: WordLists,
    settings: Settings,
) -> dict[str, Section]:
    mean_cols = ["mean_yes", "mean_no"]
    k = settings.sentiment_words
    return {
        "interest_split": Section(
            lambda: frequency_table(labelled, "interested"), "interested", ["n"]
        ),
        "emotion_by_top": Section(
            lambda: emotions.cohort_means(counts, "top_article"), "category", mean_cols
        ),
        "emotion_by_interest": Section(
            lambda: emotions.cohort_means(counts, "interested"), "category", mean_cols
        ),
        "top_sentiment_words": Section(
            lambda: polarity.top_words(polarity.polarity_tags(tokens, lists), k),
            "word",
            ["n"],
            named_by="sentiment",
        ),
    }


def _read_with_generated_ids(
    store: TableStore, csv_folder: str, settings: Settings
) -> DataFrame:
    """Read the export with surrogate ids. They depend on partitioning, so materialise the result before using them."""
    records = read_export(
        store.spark, csv_folder, settings.line_break, settings.max_fields
    )
    indexed = records.withColumnRenamed("news_id", "row_index")
    return indexed.select(monotonically_increasing_id().alias("news_id"), "*")


def _restore_export_ids(df: DataFrame) -> DataFrame:
    return df.drop("news_id").withColumnRenamed("row_index", "news_id")


def _renumber_articles(labelled: DataFrame) -> DataFrame:
    """Assign consecutive ids by sorting only the two id columns and joining the row numbers back to the articles."""
    id_map = add_row_number(
        labelled.select("news_id", "row_index"),
        [asc_nulls_last("row_index"), "news_id"],
        "number",
    )
    numbered = labelled.join(broadcast_if_small(id_map.drop("row_index")), "news_id")
    return numbered.withColumn("news_id", col("number")).drop("number")


def _lexicon_tokens(corpus: DataFrame, lists: WordLists) -> DataFrame:
    """Tokenize the corpus once for all sections, keeping only the words that appear in a lexicon."""
    return stage(
        tag_words(word_tokens(corpus, "text"), lists.listed_words.select("word")).drop(
            "pos"
        ),
        "tokens",
    )


def _write_sections(txn: Release, sections: Mapping[str, Section]) -> DataFrame:
    tables = txn.replace_all(
        {name: section.build for name, section in sections.items()}
    )
    metric_dfs = (
        section.figures(tables[name]).select(lit(name).alias("section"), "*")
        for name, section in sections.items()
        if section.measures
    )
    return txn.replace("figures", reduce(DataFrame.union, metric_dfs))
