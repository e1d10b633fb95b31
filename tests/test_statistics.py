import math
import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pressgauge.functions.labels import log10_positive
from pressgauge.functions.student_t import critical_value, two_sided_p
from pressgauge.operators import correlation, quantiles
from pressgauge.operators.density import kernel_density
from pressgauge.operators.regression import fit_within_groups
from pressgauge.operators.significance import compare_cohorts
from pressgauge.operators.trimming import trim_outliers
from pressgauge.queries import (
    article_details,
    engagement,
    models,
    preparation,
    publishers,
    sentiment,
)
from pressgauge.sources.schema import COUNTERS, METRICS
from tests import brute_force
from tests.brute_force import group_by_key, mean, welch_t_test
from tests.helpers import assert_same_rows, run_reference_sql, frame, collect_rows


def make_single_group_df(spark, values):
    return frame(spark, [("g", value) for value in values], "key string, value bigint")


def expected_welch_row(rows, metric):
    top, non_top = (
        [
            row[metric]
            for row in rows
            if row["top_article"] == cohort and row[metric] is not None
        ]
        for cohort in ("Yes", "No")
    )
    return (
        metric,
        len(top),
        len(non_top),
        mean(top),
        mean(non_top),
        *welch_t_test(top, non_top),
    )


def test_p_values_match_numerical_integration_from_centre_to_tail(spark):
    cases = list(
        product(
            [0.0, 1e-6, -0.5, 1.0, 2.5, -8.0, 36.0, 1e4],
            [1.0, 1.3, 2.0, 7.5, 1195.8, 1e6],
        )
    )
    result_df = frame(spark, cases, "t double, df double").select(
        "*", two_sided_p(col("t"), col("df"))
    )
    assert_same_rows(
        result_df,
        [(*case, brute_force.t_two_sided_p_value(*case)) for case in cases],
        relative=1e-8,
        absolute=0,
    )


@pytest.mark.parametrize("confidence", [0.01, 0.5, 0.95, 0.99, 0.99999])
def test_critical_values_match_bisection(spark, confidence):
    degrees_of_freedom = [1.0, 1.01, 2.0, 5.5, 100.0, 1e5]
    input_df = frame(spark, [(dof,) for dof in degrees_of_freedom], "df double")
    expected = [
        (dof, brute_force.t_critical(confidence, dof)) for dof in degrees_of_freedom
    ]
    assert_same_rows(
        input_df.select("df", critical_value(confidence, col("df"))),
        expected,
        relative=1e-7,
    )


@pytest.mark.parametrize("df", [1e9, 1e12, 1e15])
def test_t_distribution_converges_to_normal_for_large_samples(spark, df):
    p, critical = (
        spark.range(1)
        .select(two_sided_p(lit(2.5), lit(df)), critical_value(0.99, lit(df)))
        .first()
    )
    assert (p, critical) == pytest.approx(
        (math.erfc(2.5 / math.sqrt(2)), 2.5758293035489), rel=1e-6
    )


@pytest.mark.parametrize(
    ("difference", "t", "df", "p", "interval"),
    # Welch's t-test results at 99% confidence, as reported by a statistics package.
    [
        (311.2073 - 100.3862, 3.5356, 1195.8, 0.0004225, (56.98244, 364.65967)),
        (815.3929 - 326.5356, 3.0275, 1359.4, 0.002512, (72.34738, 905.36718)),
        (622.2478 - 142.3861, 7.4985, 1192.1, 1.256e-13, (314.7582, 644.9653)),
    ],
)
def test_reproduces_known_welch_results_from_rounded_inputs(
    spark, difference, t, df, p, interval
):
    actual_p, critical = (
        spark.range(1)
        .select(two_sided_p(lit(t), lit(df)), critical_value(0.99, lit(df)))
        .first()
    )
    margin = critical * difference / t
    assert (actual_p, difference - margin, difference + margin) == pytest.approx(
        (p, *interval), rel=1e-3, abs=0
    )


def test_swapping_cohorts_negates_t_statistic(spark):
    input_df = frame(
        spark,
        [*product([True], [1, 2, 3, 4]), *product([False], [2, 4, 6, 8, 10])],
        "top boolean, x int",
    )
    top = col("top")
    original, swapped = (
        compare_cohorts(input_df, ["x"], *cohorts, 0.99).first()
        for cohorts in ((top, ~top), (~top, top))
    )
    assert (original.t, original.df) == pytest.approx((-2.2514, 5.5208), abs=1e-4)
    assert (swapped.t, swapped.ci_low) == pytest.approx(
        (-original.t, -original.ci_high)
    )


def test_top_article_significance_matches_reference(spark, data_dir):
    clean_rows = run_reference_sql(preparation.clean_articles, data_dir)
    expected = [expected_welch_row(clean_rows, metric) for metric in METRICS]
    assert_same_rows(
        engagement.top_article_significance(spark, data_dir), expected, relative=1e-7
    )

    by_source = group_by_key((row["source_name"], row) for row in clean_rows)
    expected = [
        (source, *expected_welch_row(rows, metric))
        for source, rows in by_source.items()
        for metric in METRICS
    ]
    assert_same_rows(
        engagement.source_top_significance(spark, data_dir), expected, relative=1e-7
    )

    expected = [
        expected_welch_row(
            run_reference_sql(preparation.labelled_articles, data_dir),
            "total_engagements",
        )
    ]
    assert_same_rows(
        article_details.total_engagement_significance(spark, data_dir),
        expected,
        relative=1e-7,
    )


def test_emotion_significance_matches_reference(spark, data_dir):
    emotion_rows = [
        row
        for row in run_reference_sql(sentiment.emotion_words, data_dir)
        if row["top_article"]
    ]
    by_article = group_by_key(
        ((row["news_id"], row["top_article"]), row["sentiment"]) for row in emotion_rows
    )
    expected = []
    for category in {row["sentiment"] for row in emotion_rows}:
        scores = group_by_key(
            (cohort, emotions.count(category))
            for (_, cohort), emotions in by_article.items()
        )
        expected.append(
            (
                category,
                len(scores["Yes"]),
                len(scores["No"]),
                *welch_t_test(scores["Yes"], scores["No"])[:3],
            )
        )
    assert_same_rows(
        sentiment.emotion_significance(spark, data_dir), expected, relative=1e-7
    )


def test_source_polarity_significance_matches_reference(spark, data_dir):
    scores = [
        (row["source_name"], row["diff"])
        for row in run_reference_sql(sentiment.article_polarity, data_dir)
    ]
    expected = []
    for source, diffs in group_by_key(scores).items():
        other_diffs = [diff for other_source, diff in scores if other_source != source]
        expected.append(
            (
                source,
                len(diffs),
                mean(diffs),
                mean(other_diffs),
                *welch_t_test(diffs, other_diffs)[:3],
            )
        )
    assert_same_rows(
        sentiment.source_polarity_significance(spark, data_dir), expected, relative=1e-7
    )


def test_correlations_match_reference(spark, data_dir):
    rows = run_reference_sql(preparation.clean_articles, data_dir)

    def reference_corr(x, y, cohort="All"):
        return brute_force.correlation_test(
            (row[x], row[y]) for row in rows if cohort in ("All", row["top_article"])
        )

    expected = [
        (c, x, y, *reference_corr(x, y, c))
        for c in ("All", "Yes", "No")
        for x, y in combinations(METRICS, 2)
    ]
    assert_same_rows(
        engagement.engagement_correlation(spark, data_dir),
        expected,
        relative=1e-7,
        absolute=0,
    )
    expected = [(x, y, *reference_corr(x, y)) for x, y in combinations(COUNTERS, 2)]
    assert_same_rows(
        article_details.counter_correlation(spark, data_dir),
        expected,
        relative=1e-7,
        absolute=0,
    )


def test_pearson_handles_constant_and_perfectly_correlated_columns(spark):
    input_df = frame(
        spark, [(7, n, 10 - 3 * n) for n in (1, 2, 50)], "flat int, up int, down int"
    ).repartition(5)
    result_df = correlation.with_p_value(
        correlation.pearson(input_df, input_df.columns)
    ).select("x", "y", "r", "p_value")
    assert collect_rows(result_df) == [
        ("flat", "up", None, None),
        ("flat", "down", None, None),
        ("up", "down", -1, 0),
    ]


def test_spearman_is_invariant_under_increasing_transformations(spark):
    rng = random.Random(0)
    pairs = [(rng.randrange(5), rng.randrange(9)) for _ in range(200)]
    input_df = frame(
        spark, [(a, a + b, (a + b) ** 5) for a, b in pairs], "a int, b int, c int"
    )
    rho = {
        (row.x, row.y): row.rho
        for row in correlation.spearman(input_df, input_df.columns).collect()
    }
    assert rho["b", "c"] == 1
    assert rho["a", "b"] == pytest.approx(rho["a", "c"])


def test_quartiles_are_interpolated(spark):
    summary_df = quantiles.numeric_summary(
        make_single_group_df(spark, [1, 2, 4, 10, None]), "value"
    )
    assert collect_rows(summary_df) == [(4, 1, 1, 1.75, 3, 4.25, 5.5, 10)]


def test_whiskers_end_at_last_value_within_iqr_fences(spark):
    input_df = make_single_group_df(spark, [1, 2, 3, 4, 100])
    assert collect_rows(quantiles.box_stats(input_df, ["key"], "value")) == [
        ("g", 5, 0, 1, 2, 3, 4, 4, 1)
    ]
    assert collect_rows(quantiles.box_outliers(input_df, ["key"], "value")) == [
        ("g", 100, "high")
    ]
    assert (
        quantiles.box_outliers(
            make_single_group_df(spark, [-1, 2, 3, 4, 7]), ["key"], "value"
        ).count()
        == 0
    )


def test_log_scale_excludes_zeros_from_quartiles(spark):
    log_df = make_single_group_df(spark, [0, 1, 10, 100, 1000]).withColumn(
        "value", log10_positive("value")
    )
    assert collect_rows(quantiles.box_stats(log_df, ["key"], "value")) == [
        ("g", 4, 1, 0, 0.75, 1.5, 2.25, 3, 0)
    ]


def test_density_uses_stddev_when_iqr_is_zero_and_skips_constant_groups(spark):
    values = [1.0] * 8 + [3.0]
    rows = [("p", "peaked", value) for value in values] + [("p", "constant", 5.0)] * 3
    kde_df = kernel_density(
        frame(spark, rows, "panel string, curve string, v double"),
        ["panel"],
        ["curve"],
        "v",
        3,
    )
    assert_same_rows(
        kde_df,
        [
            ("p", "peaked", *point)
            for point in brute_force.density(values, [1.0, 3.0, 5.0])
        ],
    )


def test_total_engagement_density_matches_reference_kde(spark, data_dir):
    labelled_rows = run_reference_sql(preparation.labelled_articles, data_dir)
    engaged_rows = [
        row
        for row in labelled_rows
        if row["top_article"] and row["interested"] == "Yes"
    ]
    log_totals = group_by_key(
        (row["top_article"], math.log10(row["total_engagements"]))
        for row in engaged_rows
    )
    grid = np.linspace(
        min(map(min, log_totals.values())), max(map(max, log_totals.values())), 512
    )
    expected = [
        ("total_engagements", cohort, *point)
        for cohort in log_totals
        for point in brute_force.density(log_totals[cohort], grid)
    ]
    assert_same_rows(
        article_details.total_engagement_density(spark, data_dir), expected
    )


def test_trim_outliers_matches_iterative_filtering(spark):
    rng = random.Random(0)
    groups = {
        key: [int(rng.paretovariate(0.7)) * rng.choice([1, 1, -1]) for _ in range(key)]
        for key in range(1, 80)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    expected = []
    for key, values in groups.items():
        inliers, passes = brute_force.remove_outliers(values)
        expected.append(
            (key, len(values), len(inliers), passes, mean(inliers), max(inliers))
        )
    assert_same_rows(
        trim_outliers(frame(spark, rows, "key int, value bigint"), ["key"], "value"),
        expected,
    )


def test_source_engagement_without_outliers_matches_reference(spark, data_dir):
    labelled_rows = run_reference_sql(preparation.labelled_articles, data_dir)
    totals = [
        (row["source_name"], row["total_engagements"])
        for row in labelled_rows
        if row["interested"]
    ]
    expected = []
    for source, values in group_by_key(totals).items():
        inliers, passes = brute_force.remove_outliers(values)
        expected.append(
            (source, len(values), len(inliers), passes, mean(inliers), max(inliers))
        )
    assert_same_rows(
        publishers.source_engagement_without_outliers(spark, data_dir), expected
    )


def test_regression_matches_ols_with_publisher_dummies(spark, data_dir):
    diffs = {
        row["news_id"]: row["diff"]
        for row in run_reference_sql(sentiment.article_polarity, data_dir)
    }
    rows = [
        row
        for row in run_reference_sql(preparation.clean_articles, data_dir)
        if row["top_article"]
        and all(row[name] is not None and row[name] >= 0 for name in COUNTERS)
    ]
    sources = sorted({row["source_name"] for row in rows})
    terms = [
        [row["top_article"] == "Yes", np.sign(diffs.get(row["news_id"], 0))]
        for row in rows
    ]
    design = np.hstack(
        [terms, [[row["source_name"] == source for source in sources] for row in rows]]
    ).astype(float)
    target = np.log10([1 + sum(row[name] for name in COUNTERS) for row in rows])
    coefficients, (rss,), _, _ = np.linalg.lstsq(design, target)
    std_errors = np.sqrt(
        rss / (len(rows) - design.shape[1]) * np.diag(np.linalg.inv(design.T @ design))
    )
    expected = [
        (term, len(rows), coefficients[i], std_errors[i])
        for i, term in enumerate(["top_article", "tone"])
    ]
    assert_same_rows(models.engagement_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [(n % 2, n % 3, 1 - 2 * (n % 3), n * n) for n in range(12)],
        [(n % 2, n % 2, n % 3, n * n) for n in range(12)],
        [(0, 0, 0, 1), (0, 1, 0, 2), (0, 0, 1, 5)],
    ],
    ids=["collinear", "constant within groups", "no freedom"],
)
def test_degenerate_regression_returns_nulls(spark, rows):
    fit_df = fit_within_groups(
        frame(spark, rows, "key int, a int, b int, y int"), ["key"], "y", ("a", "b")
    )
    assert collect_rows(fit_df) == [
        ("a", len(rows), None, None),
        ("b", len(rows), None, None),
    ]
