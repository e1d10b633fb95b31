import math
import string
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from pressgauge.llm import chain_crf, quality_classifier
from pressgauge.llm.chain_crf import ChainCrf
from tests.helpers import assert_same_rows, frame
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_low_quality_text,
    make_prose,
)


def labelled(spark, seeds, extra_rows=()):
    rows = [(make_prose(seed), 1) for seed in seeds] + [
        (make_low_quality_text(seed), 0) for seed in seeds
    ]
    return frame(spark, [*rows, *extra_rows], "text string, label int")


def reference_features(line):
    line = line.strip(string.whitespace)
    line_bytes = line.encode()
    bigrams = list(pairwise(line.encode().split()))
    char_classes = [
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
        ".,;:",
        "!?",
        "#*$%&",
        "|<>{}[]^~\\",
        "_+@/=",
    ]
    ratios = [
        sum(map(line.count, char_class)) / max(len(line_bytes), 1)
        for char_class in char_classes
    ]
    ratios += [
        count / (len(bigrams) + 1)
        for count in (sum(a == b for a, b in bigrams), len(bigrams) - len(set(bigrams)))
    ]
    sqrt_ratios = np.sqrt(ratios)
    log_length = math.log(1 + len(line_bytes)) / 5
    return np.array(
        [
            *sqrt_ratios,
            *sqrt_ratios * log_length,
            log_length,
            line[:1].isupper(),
            line.endswith(tuple('.!?"')),
            1,
        ]
    )


def reference_marginals(text, model):
    """Compute per-line marginals with a sequential forward-backward pass."""
    features = [reference_features(line) for line in text.split("\n")]
    padded = [0 * features[0], *features, 0 * features[0]]
    transitions = np.exp(model.transitions)
    emissions = [
        np.exp([0, np.concatenate(context) @ model.weights])
        for context in zip(features, padded, padded[2:])
    ]
    forward, backward = [emissions[0]], [np.ones(2)]
    for forward_emission, backward_emission in zip(emissions[1:], emissions[:0:-1]):
        forward.append(forward[-1] / forward[-1].sum() @ transitions * forward_emission)
        backward.append(
            transitions @ (backward_emission * backward[-1] / backward[-1].sum())
        )
    return [
        alpha[1] * beta[1] / (alpha @ beta)
        for alpha, beta in zip(forward, backward[::-1])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return quality_classifier.fit(
        labelled(spark, range(60), [(None, 0), ("unknown", None), ("stray", 7)])
    )


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(11, 3))
    is_chain_start = np.isin(np.arange(11), [0, 1, 7, 9])
    label_sequences = np.array(list(product((0, 1), repeat=11)))
    transition_scores = (
        crf.transitions[np.roll(label_sequences, 1, axis=1), label_sequences]
        @ ~is_chain_start
    )
    weights = np.exp(label_sequences @ features @ crf.weights + transition_scores)
    assert crf.marginals(features @ crf.weights, is_chain_start) == pytest.approx(
        weights @ label_sequences / weights.sum()
    )
    assert crf.forward_backward(features, is_chain_start)[1] == pytest.approx(
        np.log(weights.sum())
    )


def test_fitted_crf_matches_empirical_feature_counts():
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.integers(2, size=200), 5)
    features = np.column_stack([labels + rng.normal(size=1000), np.ones(1000)])
    is_chain_start = np.arange(1000) % 50 == 0
    crf = ChainCrf.fit(features, is_chain_start, labels, penalty=1e-6)
    marginals = crf.marginals(features @ crf.weights, is_chain_start)
    assert marginals @ features == pytest.approx(labels @ features, rel=1e-3)
    assert (
        np.mean((marginals > 0.5) == labels)
        > np.mean((features[:, 0] > 0.5) == labels) + 0.05
    )


@pytest.mark.parametrize(
    "elements, size", [(1, 1), (3, 200), (7, 90), (1 << 15, 1 << 20)]
)
def test_marginals_match_reference_across_chunk_sizes(monkeypatch, elements, size):
    monkeypatch.setattr(chain_crf, "ELEMENTS_PER_CHUNK", elements)
    monkeypatch.setattr(quality_classifier, "_BYTES_PER_STEP", size)
    model = ChainCrf(
        np.random.default_rng(2).normal(size=72) / 2,
        np.array([[2.0, -1.0], [-2.5, 1.5]]),
    )
    texts = [
        make_prose(1, 200),
        "",
        make_low_quality_text(2),
        "\n\n",
        ' a a a b a a \r\n"Élan, 12% <b>x_y</b>?"\n',
        "One",
        make_low_quality_text(3, 150),
    ]
    for text, scores in zip(
        texts, quality_classifier.score_texts(pa.array(texts), model).to_pylist()
    ):
        assert scores["lines"] == pytest.approx(
            reference_marginals(text, model), abs=1e-6
        )


def test_scores_millions_of_lines_in_bounded_memory(model):
    texts = pa.array(["a\n" * 2_499_999 + "a"])
    default_pool = pa.default_memory_pool()
    proxy_pool = pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(proxy_pool)
    tracemalloc.start()
    try:
        marginals = (
            quality_classifier.score_texts(texts, model)
            .field("lines")
            .flatten()
            .to_numpy()
            .copy()
        )
        peak_bytes = tracemalloc.get_traced_memory()[1] + proxy_pool.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)
    assert len(marginals) == 2_500_000 and peak_bytes < 200 << 20
    short_text_marginals = reference_marginals("a\n" * 1999 + "a", model)
    assert np.ptp(marginals[1000:-1000]) < 1e-6
    assert [*marginals[:1000], *marginals[-1000:]] == pytest.approx(
        short_text_marginals, abs=1e-6
    )


def test_sample_contains_only_documents_with_valid_labels(spark):
    docs_df = make_documents_df(
        spark,
        [(doc_id, f"text {doc_id}") for doc_id in range(50)]
        + [(1, "text 1"), (None, "no id")],
    )
    dirty_labels_df = frame(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, 7), (4, None), (None, 1), (99, 0)],
        "doc_id long, label int",
    )
    assert_same_rows(
        quality_classifier.labelled_sample(docs_df, dirty_labels_df),
        [("text 1", 1), ("text 2", 0)],
    )
    labels_df = spark.range(50).selectExpr("id AS doc_id", "id % 2 AS label")
    sample = quality_classifier.labelled_sample(
        docs_df, labels_df, max_documents=9
    ).collect()
    assert len(sample) == 9 and all(
        int(text.split()[1]) % 2 == label for text, label in sample
    )


def test_classifies_unseen_documents(spark, model):
    assert (
        quality_classifier.score(labelled(spark, range(100, 160)), model)
        .filter("predicted <> label")
        .isEmpty()
    )


def test_document_score_is_byte_weighted_mean_of_line_scores(spark, model):
    high_quality_text = make_prose(200, 3000)
    low_quality_text = make_low_quality_text(201, 400)
    [row] = quality_classifier.score(
        make_documents_df(spark, [(1, f"{high_quality_text}\n{low_quality_text}")]),
        model,
    ).collect()
    labels = [1] * len(high_quality_text.split("\n")) + [0] * len(
        low_quality_text.split("\n")
    )
    assert [round(marginal) for marginal in row.line_scores] == labels
    lengths = [len(line.encode()) + 1 for line in row.text.split("\n")]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_scores_edge_case_and_long_texts(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "\n" * 50_000),
        (2, "### " * 600_000),
        (3, make_prose(3, 50_000)),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"score": lit("mine"), "found": lit("mine")}
    )
    scored_rows = quality_classifier.score(docs_df, model).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[9001] == scores[9002] and scores[2] < 0.5 < scores[3]
    assert quality_classifier.score(docs_df.limit(0), model).collect() == []


def test_score_is_neutral_when_all_training_documents_exceed_max_lines(spark):
    model = quality_classifier.fit(labelled(spark, [], [("a\nb\nc", 1)]), max_lines=2)
    assert (
        quality_classifier.score(make_documents_df(spark, [(1, "some\ntext")]), model)
        .first()
        .score
        == 0.5
    )
