"""Quality filtering with heuristic rules and a hashed n-gram likelihood ratio, using only Spark SQL functions.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted to trusted texts and one
to the raw corpus (Xie et al., 2023). A text's score is its mean log-likelihood ratio per n-gram: about zero or
higher if it resembles the trusted texts, and negative if its n-grams are typical only of the rest of the corpus.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from pressgauge.llm.columns import (
    WORD,
    let,
    text_or_empty,
    unwrap_rows,
    words,
    wrap_rows,
)

_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 8

# Fixed-point scale in nats. Log ratios are stored as integer multiples of it so that their sums are exact.
_UNIT = 1e-4


def fit_log_ratios(
    docs: DataFrame, is_trusted: Column, bucket_bits: int = 16, prior: float = 20.0
) -> list[int]:
    """Return each bucket's log probability ratio between the ``text`` of ``is_trusted`` rows and that of all rows.

    Every n-gram is counted. For additive smoothing, ``prior`` is added to a bucket's trusted count and to the count
    expected from the raw corpus. Sparse buckets get a ratio near one, and with no trusted text it is exactly one.
    """
    n_buckets = 1 << bucket_bits
    texts = docs.select(
        words(text_or_empty()).alias("words"), is_trusted.alias("trusted")
    )
    # Explode first so that hashing uses codegen; higher-order array functions are interpreted.
    tokens = texts.select("*", posexplode_outer("words").alias("at", "word")).filter(
        col("word").isNotNull()
    )
    unigram = F.hash("word")
    next_word = get("words", col("at") + 1)
    bigram = when(next_word.isNotNull(), _pair_hash(unigram, F.hash(next_word)))
    ngrams = tokens.select(
        "trusted", unigram.alias("single"), bigram.alias("pair")
    ).unpivot("trusted", None, "n", "gram")
    by_bucket = ngrams.groupBy(col("gram").bitwiseAND(n_buckets - 1)).agg(
        count_if("trusted"), F.count("*")
    )
    counts = [row for row in by_bucket.collect() if row[0] is not None]
    trusted_fraction = sum(row[1] for row in counts) / max(
        sum(row[2] for row in counts), 1
    )
    log_ratios = [0] * n_buckets
    for bucket, trusted_count, raw_count in counts:
        log_ratios[bucket] = round(
            math.log((trusted_count + prior) / (trusted_fraction * raw_count + prior))
            / _UNIT
        )
    return log_ratios


def evaluate_quality(
    docs: DataFrame,
    log_ratios: list[int],
    min_score: float = -0.1,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each ``text``, replacing any columns with the same names.

    - ``n_words``, ``word_chars``: the number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``: the number of ``# * $ % & | < >`` characters.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once in the text.
    - ``base_failed``: the text has fewer than ``min_words`` words, or over ``max_repeat_percent`` of them are repeats.
    - ``log_ratio``: the score in nats per n-gram, using ``log_ratios`` from :func:`fit_log_ratios`.
    - ``kept``: the base rules pass and the score is at least ``min_score``.

    Each row is evaluated independently on its full text, so ids, duplicate rows and other columns have no effect.
    A null or empty text gets zero for every metric and fails. Empty input returns an empty DataFrame.
    """
    # A single string literal reaches the JVM in one call, and the optimizer constant-folds it into an array.
    ratio_lookup = split(lit(",".join(map(str, log_ratios))), ",").cast("array<long>")

    def build_metrics_struct(
        tokens: Column, unigrams: Column, bigrams: Column
    ) -> Column:
        def add_ratio(acc: Column, ngram: Column) -> Column:
            return acc + ratio_lookup[ngram.bitwiseAND(len(log_ratios) - 1)]

        ratio_sum = aggregate(
            bigrams, aggregate(unigrams, lit(0).cast("long"), add_ratio), add_ratio
        )
        return struct(
            size(tokens).cast("long").alias("n_words"),
            length(array_join(tokens, "")).cast("long").alias("word_chars"),
            _count_repeated_words(tokens, bigrams).cast("long").alias("n_repeat_words"),
            (
                ratio_sum * _UNIT / greatest(size(unigrams) + size(bigrams), lit(1))
            ).alias("log_ratio"),
        )

    def compute_metrics(tokens: Column) -> Column:
        return let(
            transform(tokens, lambda word: F.hash(word)),
            lambda unigrams: let(
                _combine_hashes(unigrams, 1, _pair_hash),
                lambda bigrams: build_metrics_struct(tokens, unigrams, bigrams),
            ),
        )

    text = col("text")
    # Use a generator so the metrics are computed once per row, however many filters and columns reference them.
    metrics = wrap_rows(docs, text=text_or_empty()).select(
        "*", inline(array(let(words(text), compute_metrics)))
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    return unwrap_rows(
        metrics,
        n_words=col("n_words"),
        word_chars=col("word_chars"),
        n_symbols=regexp_count(text, lit(_SYMBOL)).cast("long"),
        n_dup_lines=let(lines, _count_duplicates).cast("long"),
        n_repeat_words=col("n_repeat_words"),
        base_failed=failed,
        kept=~failed & (col("log_ratio") >= min_score),
        log_ratio=col("log_ratio"),
    )


def filter_by_quality(
    docs: DataFrame, log_ratios: list[int], **thresholds: float
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns unchanged."""
    return unwrap_rows(
        evaluate_quality(
            wrap_rows(docs, text=col("text")), log_ratios, **thresholds
        ).filter("kept")
    )


def _pair_hash(first: Column, second: Column) -> Column:
    return shiftleft(first, 1).bitwiseXOR(second)


def _combine_hashes(
    hashes: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each hash with the one ``offset`` positions later, if there is one."""
    count = greatest(size(hashes) - offset, lit(0))
    return zip_with(
        F.slice(hashes, 1, count), F.slice(hashes, offset + 1, count), combine
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(tokens: Column, bigrams: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once.

    Identical windows share their first and last bigrams, so full windows are compared only if such a pair repeats.
    """

    def build_window(start: Column) -> Column:
        content = concat_ws(
            " ", *(tokens[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return struct(content.alias("content"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            before = get(sorted_windows, i - 1)
            after = get(sorted_windows, i + 1)
            return window["content"].eqNullSafe(before["content"]) | window[
                "content"
            ].eqNullSafe(after["content"])

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    windows = sort_array(
        transform(sequence(lit(0), size(tokens) - _WINDOW_WORDS), build_window)
    )
    boundary_hashes = _combine_hashes(
        bigrams,
        _WINDOW_WORDS - 2,
        lambda first, last: shiftleft(first, 2).bitwiseXOR(last),
    )
    return when(
        _count_duplicates(boundary_hashes) > 0,
        let(let(windows, find_duplicate_starts), count_covered_words),
    ).otherwise(0)
