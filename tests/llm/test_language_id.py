import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pressgauge.llm import language_id
from pressgauge.llm.language_families import (
    MAX_FAMILY_MEMBERS,
    languages_of,
    learn_families,
    walk_families,
)
from tests.helpers import assert_same_rows, frame, collect_rows, list_scratch_tables
from tests.llm.samples import EDGE_CASE_ROWS, SYLLABLES, make_documents_df, make_prose

TRAINING_ROWS = [
    (make_prose(seed, 40, language), language)
    for language in SYLLABLES
    for seed in range(30)
]


def labelled(spark, rows):
    return frame(spark, rows, "text string, lang string")


def make_dialect_text(family, language, seed):
    """Generate synthetic text from a family's shared syllables and a few language-specific ones."""

    def make_syllables(syllable_seed, count):
        syllable_rng = random.Random(syllable_seed)
        return [
            "".join(syllable_rng.choices("abcdefghijklmnopqrstuvwxyzäñø", k=3))
            for _ in range(count)
        ]

    syllables = make_syllables(family, 14) + make_syllables(f"{family} {language}", 6)
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(60))


def reference_features(text, bits):
    data = b" " + re.sub(rb"[^a-z\x80-\xff]", b" ", text.lower().encode()) + b"   "
    ngrams = [
        data[start : start + size]
        for start in range(len(data) - 3)
        if data[start : start + 2] != b"  "
        for size in (2, 3, 4)
    ]
    counts = Counter(
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 32 - bits
        for ngram in ngrams
    )
    return np.array(
        [math.sqrt(counts[bucket] / len(ngrams)) for bucket in range(1 << bits)]
    )


def fit_reference_svm(rows, positive_class, negative_class, bits, cost=10):
    """Minimize the squared hinge loss exactly, using Newton steps on the examples within the margin."""
    labels = dict.fromkeys(languages_of(positive_class), 1) | dict.fromkeys(
        languages_of(negative_class), -1
    )
    signed_features = np.array(
        [
            labels[lang] * reference_features(text, bits)
            for text, lang in rows
            if lang in labels
        ]
    )
    weights = np.zeros(1 << bits)
    for _ in range(30):
        active_set = signed_features[signed_features @ weights < 1]
        weights = active_set.T @ np.linalg.solve(
            active_set @ active_set.T + np.eye(len(active_set)) / (2 * cost),
            np.ones(len(active_set)),
        )
    return weights


def reference_one_vs_one(family, margin_fn):
    """Return the language and score from hierarchical one-vs-one voting on ``margin_fn(family, first, second)``.

    Positive margins and ties favour the earlier member.
    """
    if isinstance(family, str):
        return family, 1.0
    pair_margins = {(a, b): margin_fn(family, a, b) for a, b in combinations(family, 2)}
    pair_margins |= {(b, a): -margin for (a, b), margin in pair_margins.items()}
    member_margins = {
        member: [pair_margins[member, other] for other in family if other != member]
        for member in family
    }
    winner = max(
        family,
        key=lambda member: (
            sum(margin > 0 for margin in member_margins[member]),
            min(member_margins[member], default=0),
        ),
    )
    language, score = reference_one_vs_one(winner, margin_fn)
    return language, score / (
        1 + math.exp(-4 * min(member_margins[winner], default=math.inf))
    )


@pytest.fixture(scope="module")
def model(spark):
    return language_id.fit(labelled(spark, TRAINING_ROWS), rows_per_language=20)


def test_model_classifies_by_family_then_by_language(model):
    assert model.families == (("de", "nl"), ("es", "pt"))
    assert {
        family: len(weights) for family, weights in model.machines.items()
    } == dict.fromkeys([model.families, *model.families], 1)


def test_predictions_match_reference_svms(spark):
    model = language_id.fit(labelled(spark, TRAINING_ROWS))
    svm_weights = {
        family: fit_reference_svm(TRAINING_ROWS, *family, model.feature_bits)
        for family in model.machines
    }
    mixed_texts = [
        f"{make_prose(1, 30, primary)} {make_prose(2, 10, secondary)}"
        for primary in SYLLABLES
        for secondary in SYLLABLES
    ]
    for row in language_id.predict(
        make_documents_df(spark, list(enumerate(mixed_texts))), model
    ).collect():
        features = reference_features(row.text, model.feature_bits)
        language, score = reference_one_vs_one(
            model.families, lambda family, *_: svm_weights[family] @ features
        )
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=0.02))


def test_one_vs_one_voting_matches_reference_with_cycles_and_ties(spark):
    families = (("a", "d", "e"), ("b",), (("c", "f"), ("g", "h", "i", "j")))
    rng = np.random.default_rng(0)
    docs_df = make_documents_df(spark, [(1, "word")])
    features = reference_features("word", 1)
    for max_margin in (0, 1, 1, 1, 1, 2, 2):
        margins = {
            family: {
                pair: rng.integers(-max_margin, max_margin + 1)
                for pair in combinations(family, 2)
            }
            for family in walk_families(families)
        }
        svm_weights = {
            family: np.outer(list(pair_margins.values()), features)
            for family, pair_margins in margins.items()
        }
        expected = reference_one_vs_one(
            families, lambda family, *pair: margins[family][pair]
        )
        predictions_df = language_id.predict(
            docs_df, language_id.LanguageModel(families, svm_weights, feature_bits=1)
        )
        assert_same_rows(
            predictions_df.select("lang_pred", "score"), [expected], relative=1e-5
        )
        assert max_margin or expected == ("a", 0.25)


@pytest.mark.parametrize("model_bytes, bits", [(64 << 20, 13), (4 << 20, 10)])
def test_fit_scales_to_200_languages_including_single_example_classes(
    spark, model_bytes, bits
):
    class_sizes = {
        (family, language): 1 if language < 2 else 6
        for family in range(25)
        for language in range(8)
    }
    rows = [
        (make_dialect_text(*label, f"{label} {seed}"), str(label))
        for label, size in class_sizes.items()
        for seed in range(size)
    ]
    tables_before = list_scratch_tables(spark)
    model = language_id.fit(labelled(spark, rows), model_bytes=model_bytes)
    assert (
        sorted(languages_of(model.families)) == sorted(map(str, class_sizes))
        and list_scratch_tables(spark) <= tables_before
    )
    assert (
        model.feature_bits == bits
        and sum(weights.nbytes for weights in model.machines.values()) <= model_bytes
    )
    holdout_rows = [
        (make_dialect_text(*label, f"unseen {label}"), str(label))
        for label, size in class_sizes.items()
        if size > 1
    ]
    assert language_id.predict(labelled(spark, holdout_rows), model).filter(
        "lang = lang_pred"
    ).count() >= 0.98 * len(holdout_rows)


def test_learns_distinct_language_from_one_example_and_tolerates_a_mislabelled_row(
    spark,
):
    rows = [
        *TRAINING_ROWS,
        (make_dialect_text(0, 0, "seen"), "rare"),
        (make_prose(99, 40, "de"), "stray"),
    ]
    holdout_rows = [
        (make_dialect_text(0, 0, "unseen"), "rare"),
        *((make_prose(seed, 40, "de"), "de") for seed in range(100, 150)),
    ]
    model = language_id.fit(labelled(spark, rows))
    assert (
        language_id.predict(labelled(spark, holdout_rows), model)
        .filter("lang <> lang_pred")
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "profiles",
    [np.ones((500, 3)), np.diag(1.1 ** np.arange(500))],
    ids=["equal", "outlying"],
)
def test_family_size_and_depth_are_bounded_for_any_profiles(profiles):
    def get_depth(member):
        return 0 if isinstance(member, str) else 1 + max(map(get_depth, member))

    families = learn_families({str(i): profile for i, profile in enumerate(profiles)})
    sizes = [len(family) for family in walk_families(families)]
    assert len(set(languages_of(families))) == len(languages_of(families)) == 500
    assert (
        max(sizes) <= MAX_FAMILY_MEMBERS
        and sum(math.comb(size, 2) for size in sizes) <= 4 * 500
    )
    assert get_depth(families) <= 1 + math.log(500 / MAX_FAMILY_MEMBERS, 4 / 3)


def test_predicts_correct_language_for_unseen_texts(spark, model):
    rows = [
        (make_prose(seed, 20, language), language)
        for language in SYLLABLES
        for seed in range(100, 150)
    ]
    rows.append((make_prose(0, 300, "de") + make_prose(0, 100_000, "pt"), "pt"))
    predictions = language_id.predict(labelled(spark, rows), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_fit_is_unaffected_by_invalid_rows_duplicates_and_partitioning(spark, model):
    noise_rows = [
        (None, "xx"),
        ("123", "yy"),
        ("no label", None),
        *TRAINING_ROWS[:1] * 50,
    ]
    refitted_model = language_id.fit(
        labelled(spark, noise_rows + TRAINING_ROWS[::-1]).repartition(5),
        rows_per_language=20,
    )
    assert refitted_model.families == model.families
    assert all(
        np.array_equal(refitted_model.machines[family], weights)
        for family, weights in model.machines.items()
    )


def test_handles_edge_case_rows(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        {"score": lit("mine"), "found": lit("mine")}
    )
    predictions = language_id.predict(docs_df, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        if any(char.isalpha() for char in row.text or ""):
            assert (
                row.lang_pred in SYLLABLES
                and 0 < row.score <= 1
                and row.found == "mine"
            )
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert language_id.predict(docs_df.limit(0), model).collect() == []


def test_filters_out_texts_with_unidentified_language(spark, model):
    rows = [
        (1, make_prose(500, 30, "nl")),
        (2, "это совсем другой язык и другое письмо"),
        (3, "1 2 3"),
        (4, None),
    ]
    docs_df = make_documents_df(spark, rows).withColumn("score", lit("mine"))
    assert_same_rows(language_id.keep_identified(docs_df, model), [(*rows[0], "mine")])


@pytest.mark.parametrize("names", [("DE", "NL", "ES", "PT"), ("x1", "x3", "x2", "x4")])
def test_hierarchy_is_independent_of_label_names(spark, names):
    rows = [
        (text, dict(zip(SYLLABLES, names))[language])
        for text, language in TRAINING_ROWS
    ]
    model = language_id.fit(labelled(spark, rows))
    assert model.families == (names[:2], names[2:])
    assert (
        language_id.predict(labelled(spark, rows), model)
        .filter("lang <> lang_pred")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("hello", "en")], ("en", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = language_id.fit(labelled(spark, rows))
    docs_df = make_documents_df(spark, [(1, "word")])
    assert collect_rows(language_id.predict(docs_df, model)) == [(1, "word", *expected)]
    assert collect_rows(language_id.keep_identified(docs_df, model)) == [(1, "word")]
