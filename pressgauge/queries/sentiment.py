"""Queries on emotion and sentiment polarity in article content."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.defaults import EXAMPLE_ARTICLE
from pressgauge.jobs.sentiment import propose_entries, store_sentiment_tables
from pressgauge.plans import coverage, emotions, polarity, stories, titles
from pressgauge.queries.inputs import ContentQueryInputs, Inputs, create_store
from pressgauge.sources.tables import read_table


def emotion_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag content tokens with their emotion categories, keeping the article's cohort columns."""
    return ContentQueryInputs(spark, data_dir).emotion_tags.drop("source_name")


def article_emotion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each article on the ten emotion categories, with one column per category."""
    inputs = ContentQueryInputs(spark, data_dir)
    return emotions.emotion_matrix(inputs.tokens, inputs.emotion_lists)


def emotion_by_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean emotion word counts between top and non-top articles."""
    counts_df = emotions.tag_counts(
        ContentQueryInputs(spark, data_dir).emotion_tags, ["top_article"]
    )
    return emotions.cohort_means(counts_df, "top_article")


def emotion_by_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean emotion word counts between articles with and without engagement."""
    counts_df = emotions.tag_counts(
        ContentQueryInputs(spark, data_dir).emotion_tags, ["interested"]
    )
    return emotions.cohort_means(counts_df, "interested")


def emotion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean word count per article for each publisher and emotion category."""
    counts_df = emotions.tag_counts(
        ContentQueryInputs(spark, data_dir).emotion_tags, ["source_name"]
    )
    return emotions.group_profiles(counts_df, "source_name")


def emotion_radar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return radar chart data, including axis limits, for both cohort comparisons of emotion word counts."""
    return emotions.radar_table(
        emotions.tag_counts(
            ContentQueryInputs(spark, data_dir).emotion_tags, [*emotions.COHORTS]
        )
    )


def emotion_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each emotion category for a significant difference between top and non-top articles."""
    return emotions.top_article_significance(
        ContentQueryInputs(spark, data_dir).emotion_tags
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon's word and article coverage per publisher."""
    inputs = ContentQueryInputs(spark, data_dir)
    return coverage.lexicon_coverage(inputs.clean, inputs.all_lists)


def top_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 most frequent positive and 20 most frequent negative words."""
    return polarity.top_words(ContentQueryInputs(spark, data_dir).polarity_tags)


def article_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's polarity score (positive minus negative word count) with its cohort columns and text."""
    inputs = ContentQueryInputs(spark, data_dir)
    return polarity.score_texts(inputs.corpus, "text", inputs.polarity_lists)


def source_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of article polarity for each publisher."""
    return polarity.source_box_stats(
        polarity.aggregate_scores(
            ContentQueryInputs(spark, data_dir).polarity_tags, "source_name"
        )
    )


def source_polarity_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each publisher's mean polarity differs from that of all other publishers."""
    return polarity.source_significance(
        polarity.aggregate_scores(
            ContentQueryInputs(spark, data_dir).polarity_tags, "source_name"
        )
    )


def polarity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the articles whose polarity score is an outlier for their publisher."""
    scores_df = polarity.aggregate_scores(
        ContentQueryInputs(spark, data_dir).polarity_tags, "source_name"
    )
    return polarity.source_outliers(scores_df, Inputs(spark, data_dir).raw)


def polarity_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most positive and most negative articles, with their URLs."""
    extremes_df = polarity.extreme_scores(
        polarity.aggregate_scores(ContentQueryInputs(spark, data_dir).polarity_tags)
    )
    return polarity.with_links(extremes_df, Inputs(spark, data_dir).raw)


def polarity_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the scores of the most negative articles by listing their sentiment words and positions."""
    inputs = Inputs(spark, data_dir)
    min_scores_df = polarity.extreme_scores(
        polarity.aggregate_scores(ContentQueryInputs(spark, data_dir).polarity_tags)
    ).filter("extreme = 'min'")
    return polarity.explain_scores(inputs.corpus, min_scores_df, inputs.polarity_lists)


def explain_chosen_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the polarity score, or why it is missing, for EXAMPLE_ARTICLE and every refreshed article."""
    example_id_df = spark.range(EXAMPLE_ARTICLE, EXAMPLE_ARTICLE + 1, numPartitions=1)
    refreshed_ids_df = read_table(spark, data_dir, "article_refreshes").select(
        "news_id"
    )
    inputs = Inputs(spark, data_dir)
    return polarity.explain_articles(
        inputs.raw, refreshed_ids_df.union(example_id_df), inputs.polarity_lists
    )


def lexicon_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with conflicting polarity in the two lexicons, and count the articles whose sentiment each one changes."""
    inputs = ContentQueryInputs(spark, data_dir)
    return polarity.lexicon_disagreement(inputs.tokens, inputs.all_lists)


def polarity_lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new lexicon words associated with positive or negative articles, and count the unscored articles they cover."""
    inputs = ContentQueryInputs(spark, data_dir)
    return propose_entries(
        inputs.labelled, inputs.polarity_lists, create_store(spark, "proposals")
    )


def story_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare publishers on each leading story by first publication, volume, sentiment and engagement."""
    inputs = ContentQueryInputs(spark, data_dir)
    top_bigrams_df = titles.top_bigrams(
        Inputs(spark, data_dir).labelled, inputs.stop_words
    )
    return stories.coverage_by_source(
        inputs.labelled, top_bigrams_df, inputs.polarity_lists
    )


def engagement_by_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the engagement of positive, negative, balanced and unscored articles."""
    inputs = ContentQueryInputs(spark, data_dir)
    return polarity.engagement_by_tone(inputs.labelled, inputs.polarity_lists)


def description_polarity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate content and description sentiment to check whether one is a usable proxy for the other."""
    inputs = ContentQueryInputs(spark, data_dir)
    return polarity.description_agreement(inputs.clean, inputs.polarity_lists)


def publisher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each publisher's article volume, top articles, engagement and polarity."""
    inputs = ContentQueryInputs(spark, data_dir)
    return polarity.publisher_scorecard(inputs.labelled, inputs.polarity_lists)


def sentiment_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus, tagged tokens and scores for later drill-downs, and return the scores."""
    inputs = ContentQueryInputs(spark, data_dir)
    return store_sentiment_tables(
        inputs.corpus, inputs.all_lists, create_store(spark, "sentiment")
    )
