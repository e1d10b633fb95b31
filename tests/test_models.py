import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from pressgauge.functions.text import words
from pressgauge.operators.tokens import remove_stop_words_from_array
from pressgauge.operators.topics import top_words_per_topic, with_topics
from pressgauge.plans import articles
from pressgauge.plans import models as model_plans
from pressgauge.queries import models, preparation, sentiment
from pressgauge.queries.inputs import Inputs
from pressgauge.session import ScratchTable
from pressgauge.sources.schema import COUNTERS, METRICS
from tests.brute_force import area_under_curve, group_by_key
from tests.helpers import (
    make_article,
    make_articles_df,
    assert_same_rows,
    run_reference_sql,
    frame,
    collect_rows,
    list_scratch_tables,
    measure_shuffle_bytes,
    word_lists,
)

LATER = datetime(2024, 4, 22)


def assert_good_segments(result, clean_rows):
    rows = [
        row
        for row in clean_rows
        if all(row[name] is not None and row[name] >= 0 for name in COUNTERS)
    ]
    rows.sort(key=lambda row: (sum(row[name] for name in COUNTERS), row["news_id"]))
    assert sorted(row[0] for row in result) == sorted(row["news_id"] for row in rows)
    segment_by_id = {row[0]: row[1] for row in result}
    segments = np.array([segment_by_id[row["news_id"]] for row in rows])
    points = np.log10([[1 + row[name] for name in METRICS] for row in rows])
    segment_ids, *coordinates = zip(*sorted({row[1:] for row in result}))
    centroids = np.transpose(coordinates)

    assert list(segment_ids) == list(range(min(5, len(np.unique(points, axis=0)))))
    sq_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), segments]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).all()
    assert all(
        np.linalg.norm(points[segments == n].mean(axis=0) - centroids[n]) <= 0.02
        for n in segment_ids
    )
    quintiles = [quintile for quintile in np.array_split(points, 5) if len(quintile)]
    assert (
        assigned_sq_distances.sum()
        <= sum(
            ((quintile - quintile.mean(axis=0)) ** 2).sum() for quintile in quintiles
        )
        + 1e-12
    )


def test_segments_are_a_k_means_solution(spark, data_dir):
    result = collect_rows(models.engagement_segments(spark, data_dir))
    assert_good_segments(
        result, run_reference_sql(preparation.clean_articles, data_dir)
    )


@pytest.mark.parametrize(
    "counts",
    [
        [(0, 0, 0, 0)] * 40
        + [(1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (2, 0, 0, 0), (900, 5, 5, 5)],
        [(3, 0, 0, 0), (0, 3, 0, 0), (0, 1, 0, 2)] * 4,
        [(7, 7, 7, 7)],
    ],
    ids=["mostly ignored", "two points with one total", "one article"],
)
def test_segments_of_degenerate_inputs_do_not_depend_on_partitioning(spark, counts):
    clean_df = articles.clean_articles(
        make_articles_df(
            spark, [make_article(n, values) for n, values in enumerate(counts)]
        )
    )
    first, second = (
        sorted(collect_rows(model_plans.engagement_segments(clean_df.repartition(n))))
        for n in (1, 4)
    )
    assert first == second
    assert_good_segments(first, [row.asDict() for row in clean_df.collect()])


@pytest.mark.parametrize(
    ("query", "least_area"),
    [(models.interest_classifier, 0.78), (models.top_article_classifier, 0.77)],
)
def test_classifiers_meet_auc_and_calibration_thresholds_on_test_split(
    spark, data_root, query, least_area
):
    predictions = query(spark, str(data_root / "sf0.1")).toPandas()
    assert predictions.news_id.is_unique and predictions.probability.between(0, 1).all()
    test_split = predictions[predictions.split == "test"]
    assert area_under_curve(test_split.label, test_split.probability) >= least_area
    for _, quintile in test_split.groupby(
        test_split.probability.rank(pct=True).mul(5).clip(upper=4.5).astype(int)
    ):
        assert quintile.probability.mean() == pytest.approx(
            quintile.label.mean(), abs=0.05
        )


def test_model_uses_only_training_labels_and_declared_features(spark):
    def predict_probabilities(test_counts):
        train_rows = [
            make_article(n, (n % 2, 0, 0, 0), title=["dull news", "hot news"][n % 2])
            for n in range(60)
        ]
        titles = ["hot news", "The NEWS, hot hot", "dull news", None, "unheard of"]
        test_rows = [
            make_article(100 + n, test_counts, title=title, published_at=LATER)
            for n, title in enumerate(titles)
        ]
        test_rows.append(
            make_article(
                200, test_counts, source_name="New", top_article=None, published_at=None
            )
        )
        labelled_df = articles.labelled_articles(
            articles.clean_articles(make_articles_df(spark, train_rows + test_rows))
        )
        predictions = model_plans.interest_scores(
            labelled_df, word_lists(spark, ["the"]).stop_words
        ).collect()
        assert Counter(row.split for row in predictions) == {"train": 60, "test": 6}
        return {row.news_id: row.probability for row in predictions}

    probabilities = predict_probabilities((0, 0, 0, 0))
    assert probabilities == pytest.approx(predict_probabilities((9, 9, 9, 9)))
    assert (
        probabilities[1]
        == probabilities[100]
        == probabilities[101]
        > probabilities[103]
        == probabilities[104]
        > probabilities[102]
    )
    assert 0 < probabilities[200] < 1


@pytest.mark.parametrize(
    "published_at", [datetime(2024, 3, 4), LATER], ids=["one class", "no training rows"]
)
def test_model_predicts_base_rate_for_degenerate_training_data(spark, published_at):
    valid_df = make_articles_df(
        spark,
        [
            make_article(n, (None,) * 4, title="news", published_at=published_at)
            for n in range(8)
        ],
    )
    predictions = model_plans.top_article_scores(
        valid_df, word_lists(spark).stop_words
    ).collect()
    assert len(predictions) == 8 and all(
        0 < row.probability <= 0.5 for row in predictions
    )


def test_vocabulary_too_large_to_broadcast_shuffles_only_rare_words(
    spark, monkeypatch, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("pressgauge.operators.sizing.SMALL_FILE_BYTES", -1)
    rng = random.Random(0)
    dates = [datetime(2024, 3, 4), datetime(2024, 4, 1), LATER]
    rows = [make_article(-1), make_article(-2, published_at=LATER)]
    for n in range(1500):
        text = " ".join(
            [
                f"rare{n % 1000}",
                *(f"common{k + n % 2 * 20}" for k in rng.sample(range(150), 80)),
            ]
        )
        rows.append(
            make_article(n, content=text, top_article=n % 2, published_at=dates[n % 3])
        )
    valid_df = make_articles_df(spark, rows)
    stop_words = word_lists(spark).stop_words
    results = []

    def score_articles():
        results.append(
            collect_rows(model_plans.top_article_scores(valid_df, stop_words))
        )

    baseline_shuffle_bytes = measure_shuffle_bytes(spark, score_articles)
    monkeypatch.setattr("pressgauge.operators.sizing.BROADCAST_BYTES", 30_000)
    assert measure_shuffle_bytes(spark, score_articles) < 4 * baseline_shuffle_bytes
    assert_same_rows(*results)


def test_penalty_tuning_validates_only_on_last_training_week(spark):
    dates = [datetime(2024, 4, 1), datetime(2024, 4, 15), LATER]
    rows = [
        make_article(
            n,
            title=["dull", "hot"][n % 2],
            top_article=n % 2,
            published_at=dates[n % 3],
        )
        for n in range(90)
    ]
    observed_splits = set()

    def spy_classifier(*args):
        predictions_df = model_plans.top_article_scores(*args)
        observed_splits.update(
            (dates[row.news_id % 3], row.split) for row in predictions_df.collect()
        )
        return predictions_df

    valid_df = make_articles_df(spark, rows)
    stop_words = word_lists(spark).stop_words
    assert (
        model_plans.tune_word_penalty(
            spy_classifier, valid_df, stop_words, candidates=(1e6, 1)
        )
        == 1
    )
    assert observed_splits == {(dates[0], "train"), (dates[1], "test")}


def test_calibration_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr("pressgauge.operators.classification._MOST_NEWTON_STEPS", 1)
    valid_df = make_articles_df(
        spark,
        [
            make_article(n, title=["dull", "hot"][n % 2], top_article=n % 2)
            for n in range(60)
        ],
    )
    with pytest.raises(ArithmeticError):
        model_plans.top_article_scores(valid_df, word_lists(spark).stop_words)


def test_topics_match_url_sections_and_are_distinct(spark, data_root, monkeypatch):
    monkeypatch.setattr("pressgauge.operators.topics.WORDS_PER_BLOCK", 200_000)
    inputs = Inputs(spark, str(data_root / "sf0.1"))
    documents_df = inputs.clean.selectExpr(
        "split_part(url, '/', 4) AS section", "concat_ws(' ', title, content) AS text"
    )
    assignments_df = with_topics(
        remove_stop_words_from_array(
            documents_df, words("text"), inputs.stop_words, into="text"
        ),
        "text",
        12,
    )
    sections_by_topic = group_by_key(
        collect_rows(assignments_df.dropna().select("topic", "section"))
    )
    dominant_sections = [
        Counter(sections).most_common(1)[0] for sections in sections_by_topic.values()
    ]
    assert len(dict(dominant_sections)) == 12
    assert sum(n for _, n in dominant_sections) > 0.95 * sum(
        map(len, sections_by_topic.values())
    )
    top_word_sets = [
        set(row.top_words.split())
        for row in top_words_per_topic(assignments_df, "text", 10).collect()
    ]
    assert max(len(left & right) for left, right in combinations(top_word_sets, 2)) <= 2


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(0)
    vocab_by_subject = {
        name: [f"{name}{n}" for n in range(25)] for name in ("sport", "money", "storm")
    }
    filler_words = [f"filler{n}" for n in range(60)]
    rows = [
        (name, rng.sample(vocab, 6) + rng.sample(filler_words, 8))
        for name, vocab in vocab_by_subject.items()
        for _ in range(150)
    ]
    documents_df = frame(
        spark,
        [*rows, ("empty", []), ("empty", None)],
        "subject string, words array<string>",
    )
    assignments_df = with_topics(documents_df, "words", 3)
    topics_by_subject = {
        subject: set(topic_ids)
        for subject, topic_ids in group_by_key(
            collect_rows(assignments_df.select("subject", "topic"))
        ).items()
    }
    assert topics_by_subject.pop("empty") == {None}
    assert sorted(map(list, topics_by_subject.values())) == [[0], [1], [2]]
    top_words = dict(collect_rows(top_words_per_topic(assignments_df, "words", 5)))
    for subject, (topic,) in topics_by_subject.items():
        assert [word[:5] for word in top_words[topic].split()] == [subject] * 5


def test_topic_iteration_shuffles_model_but_not_documents(spark, monkeypatch):
    shuffle_bytes_per_iteration = []

    class MeasuredTable(ScratchTable):
        def __init__(self, df, purpose):
            shuffle_bytes = measure_shuffle_bytes(
                spark, lambda: ScratchTable.__init__(self, df, purpose)
            )
            shuffle_bytes_per_iteration.extend(
                [shuffle_bytes] if purpose == "topic-model" else []
            )

    monkeypatch.setattr("pressgauge.operators.topics.ScratchTable", MeasuredTable)
    monkeypatch.setattr("pressgauge.operators.topics.WORDS_PER_BLOCK", 100_000)
    rng = random.Random(1)
    # Synthetic subjects whose words sort differently in UTF-8 and UTF-16, plus one word missing from most blocks.
    rows = [
        (name, [f"{name}{n}" for n in rng.sample(range(30), 10)])
        for name in "zａ😀"
        for _ in range(12_000)
    ]
    documents_df = frame(
        spark,
        [*rows, ("z", ["z1", "z2", "rare"])],
        "subject string, words array<string>",
    )
    scratch_tables_before = list_scratch_tables(spark)
    assignments = collect_rows(
        with_topics(documents_df, "words", 3).select("subject", "topic").distinct()
    )
    assert sorted(topic for _, topic in assignments) == [0, 1, 2]
    assert 0 < max(shuffle_bytes_per_iteration) < 2 * len(rows)
    assert len(
        list_scratch_tables(spark) - scratch_tables_before
    ) == 2 and not spark.catalog.listTables(pattern="pressgauge_buckets*")


def test_topic_counts_and_polarity_reconcile_with_publisher_scorecard(spark, data_dir):
    topics = models.article_topics(spark, data_dir).collect()
    publishers = run_reference_sql(sentiment.publisher_scorecard, data_dir)
    for column in ("n_articles", "n_top", "n_interested", "n_scored"):
        assert sum(row[column] for row in topics) == sum(
            row[column] for row in publishers
        )
    actual, expected = (
        sum((row["mean_diff"] or 0) * row["n_scored"] for row in rows)
        for rows in (topics, publishers)
    )
    assert actual == pytest.approx(expected)
