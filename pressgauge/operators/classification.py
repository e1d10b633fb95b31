"""Binary logistic regression on categorical and word features, fitted stagewise with aggregations.

1. Compute the smoothed positive rate for each combination of categories.
2. Fit each word's weight with one regularised Newton step on the residuals of those rates.
3. Sum each document's word weights. Words on the same topic are correlated, so the sum is scaled by a
   calibration factor. That factor is fitted on leave-one-out scores of the training rows.

The words are scanned twice, where gradient descent would need dozens of passes. The model is a table keyed
by each word's 64-bit hash, so the vocabulary needs no cap. If it is too large to broadcast, only frequent words
are broadcast, and a third scan handles the rare ones with a shuffle join.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    exp,
    explode_outer,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from pressgauge.functions.text import length_weight
from pressgauge.operators.sizing import broadcast_if_small, join_skewed_lookup
from pressgauge.session import stage

# Pseudo-count for smoothing each category's rate towards the global rate.
_CATEGORY_PRIOR = 10

# Weights are summed as integer multiples of this, so identical documents score the same in any summation order.
_WEIGHT_UNIT = 1e-9

_MOST_NEWTON_STEPS = 100
_NEWTON_TOLERANCE = 0.02


def fit_and_score(
    df: DataFrame,
    unique_key: str,
    words_col: str,
    categories: Sequence[str],
    is_training: Column,
    word_penalty: float,
) -> DataFrame:
    """Fit the model to ``label`` on the training rows and predict the positive-class ``probability`` for every row.

    ``word_penalty`` is the precision of the Gaussian prior on a word's weight. Unseen words have zero weight, and
    unseen categories fall back to the global rate. The feature columns are dropped from the result.
    """
    passthrough_cols = [
        unique_key,
        *df.drop(unique_key, words_col, *categories).columns,
    ]
    with_rates = _with_category_rate(df, categories, is_training)
    word_hashes = array_distinct(transform(words_col, lambda word: xxhash64(word)))
    examples = stage(
        with_rates.select(*passthrough_cols, "rate", word_hashes.alias("words")),
        "examples",
    )

    rate, length_norm = col("rate"), col("share")
    postings = examples.withColumn("share", length_weight("words")).withColumn(
        "word", explode_outer("words")
    )
    gradient = length_norm * (col("label") - rate)
    hessian = length_norm * rate * (1 - rate)
    aggregates = (
        F.sum(gradient).alias("pull"),
        F.sum(hessian).alias("firmness"),
        count("*").alias("uses"),
    )
    word_stats = postings.filter(is_training).groupBy("word").agg(*aggregates)

    def sum_word_weights(word_gradient: Column, word_hessian: Column) -> Column:
        quantized_weight = (
            word_gradient / (word_hessian + word_penalty) / _WEIGHT_UNIT
        ).cast("long")
        return zeroifnull(F.sum(quantized_weight)) * _WEIGHT_UNIT * length_norm

    raw_scores = stage(
        join_skewed_lookup(postings, word_stats, "word", "uses")
        .groupBy(*passthrough_cols, rate, length_norm)
        .agg(
            sum_word_weights(col("pull"), col("firmness")).alias("evidence"),
            sum_word_weights(col("pull") - gradient, col("firmness") - hessian).alias(
                "held_out"
            ),
        ),
        "evidence",
    )
    intercept, slope = _calibrate(raw_scores.filter(is_training))
    return raw_scores.select(
        *passthrough_cols,
        _probability("evidence", intercept, slope).alias("probability"),
    )


def _with_category_rate(
    df: DataFrame, categories: Sequence[str], is_training: Column
) -> DataFrame:
    # A struct join key is null-safe, so null is treated as a category of its own.
    keyed = df.withColumn("_category", struct(*categories))
    train_df = keyed.filter(is_training)
    global_rate = train_df.agg(
        (count_if(col("label") == 1) + 1) / (count("*") + 2)
    ).first()[0]
    smoothed_rate = (F.sum("label") + _CATEGORY_PRIOR * global_rate) / (
        count("*") + _CATEGORY_PRIOR
    )
    rates = train_df.groupBy("_category").agg(smoothed_rate.alias("rate"))
    return keyed.join(broadcast_if_small(rates), "_category", "left").fillna(
        {"rate": global_rate}
    )


def _probability(score_col: str, intercept: float, slope: float) -> Column:
    rate = col("rate")
    return rate / (rate + (1 - rate) * exp(-(intercept + slope * col(score_col))))


def _calibrate(train_df: DataFrame) -> tuple[float, float]:
    """Fit the intercept and slope of the log odds by Newton's method, under a standard Gaussian prior."""
    params = np.zeros(2)
    for _ in range(_MOST_NEWTON_STEPS):
        scored = train_df.withColumns(
            {"x": col("held_out"), "p": _probability("held_out", *params.tolist())}
        )
        terms = (
            "label - p",
            "(label - p) * x",
            "p * (1 - p)",
            "p * (1 - p) * x",
            "p * (1 - p) * x * x",
        )
        *gradient, h00, h01, h11 = scored.selectExpr(
            *(f"coalesce(sum({term}), 0)" for term in terms)
        ).first()
        step = np.linalg.solve([[h00 + 1, h01], [h01, h11 + 1]], gradient - params)
        # Cap the step size, since Newton's method can overshoot far from the optimum.
        params += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _NEWTON_TOLERANCE:
            intercept, slope = params.tolist()
            return intercept, slope
    raise ArithmeticError(
        f"the calibration did not converge in {_MOST_NEWTON_STEPS} steps"
    )
