import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pressgauge.llm.quality_rules import (
    fit_log_ratios,
    evaluate_quality,
    filter_by_quality,
)
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_low_quality_text,
    make_prose,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for pos in range(start, start + 8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def get_ngram_buckets(spark, texts, n_buckets):
    """Yield the hash buckets of each text's word unigrams and bigrams."""
    words_df = make_documents_df(
        spark, [(0, word) for text in texts for word in split_words(text)]
    )
    hash_by_word = dict(words_df.select("text", F.hash("text")).collect())
    for text in texts:
        unigrams = [hash_by_word[word] for word in split_words(text)]
        yield [
            ngram % n_buckets
            for ngram in unigrams
            + [left << 1 ^ right for left, right in zip(unigrams, unigrams[1:])]
        ]


def make_numbered_words(count, start=0):
    return " ".join(f"w{number}" for number in range(start, start + count))


def test_base_metrics_match_reference(spark):
    text_at_threshold = f"{make_numbered_words(9)} {make_numbered_words(42, 100)} {make_numbered_words(9)}"
    texts = [
        make_numbered_words(19),
        make_numbered_words(20),
        text_at_threshold,
        text_at_threshold.replace(" w100", ""),
        "a " * 8,
        "a " * 9,
    ]
    texts += [
        "x\n\n \n \nx\nx\r\n<b>#*$%&|</b>",
        f"{make_numbered_words(7)} | {make_numbered_words(7)}",
        make_prose(1, 30_000) + make_prose(1, 500),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"n_words": lit("mine"), "row": lit(1)}
    )
    expected = [
        (doc_id, *reference_base_metrics(text), not reference_base_metrics(text)[-1])
        for doc_id, text in rows
    ]
    assert [row[-1] for row in expected[:4]] == [False, True, True, False]
    assert_same_rows(
        evaluate_quality(docs_df, [0]).select("doc_id", *BASE_COLUMNS, "kept"), expected
    )


def test_score_is_mean_ngram_log_likelihood_ratio(spark):
    texts = [make_prose(seed, 40) for seed in range(6)] + [
        make_low_quality_text(0, 40),
        "word",
        None,
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    ngram_buckets = list(get_ngram_buckets(spark, texts, 64))
    trusted_counts = Counter(sum(ngram_buckets[:3], []))
    raw_counts = Counter(sum(ngram_buckets, []))
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    scored_rows = evaluate_quality(
        docs_df, fit_log_ratios(docs_df, col("doc_id") < 3, bucket_bits=6, prior=2)
    ).collect()
    for row in scored_rows:
        log_ratios = [
            math.log(
                (trusted_counts[bucket] + 2)
                / (trusted_fraction * raw_counts[bucket] + 2)
            )
            for bucket in ngram_buckets[row.doc_id]
        ]
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / max(len(log_ratios), 1), abs=1e-4
        )


def test_log_ratio_filter_drops_low_quality_text_and_keeps_untrusted_prose(spark):
    rows = [(seed, make_prose(seed, 150)) for seed in range(200)] + [
        (seed, make_low_quality_text(seed, 150)) for seed in range(200, 245)
    ]
    docs_df = make_documents_df(spark, rows).withColumn("kept", lit("mine"))
    filtered_df = filter_by_quality(
        docs_df, fit_log_ratios(docs_df, col("doc_id") < 100)
    )
    assert not any(reference_base_metrics(text)[-1] for _, text in rows)
    assert_same_rows(filtered_df, [(*row, "mine") for row in rows[:200]])


def test_scoring_plan_has_no_python_udfs_or_shuffles(spark, data_root):
    plan = get_physical_plan(
        filter_by_quality(
            spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")), [0]
        )
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_only_base_rules_apply_without_trusted_texts(spark):
    empty_df = make_documents_df(spark, [])
    assert set(
        fit_log_ratios(
            make_documents_df(spark, [(1, make_low_quality_text(1))]), lit(False)
        )
    ) == {0}
    assert (
        evaluate_quality(empty_df, fit_log_ratios(empty_df, lit(True))).collect() == []
    )
