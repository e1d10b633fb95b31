"""Test that physical plans scale and that the code paths for large inputs return the same rows."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, repeat, when

from pressgauge.operators import graph, sizing
from pressgauge.queries.catalog import all_queries, load_reference_sql
from pressgauge.session import get_shared_dir
from tests.helpers import assert_same_rows, frame, get_physical_plan, run_sql

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name",
    [
        "article_polarity",
        "article_refresh_upsert",
        "article_row_ids",
        "category_levels",
        "engagement_outliers",
        "engagement_rank_correlation",
        "lexicon_coverage",
        "polarity_explanation",
        "source_best_articles",
        "title_boilerplate_bigrams",
        "top_title_bigrams",
    ],
)
def test_results_match_reference_without_broadcast(
    spark, awkward_dir, nothing_is_small, name
):
    result_df = QUERIES[name](spark, awkward_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df, run_sql(load_reference_sql(QUERIES[name]), awkward_dir)[1]
    )


def test_lookup_from_large_input_is_broadcast_only_if_small(
    spark, monkeypatch, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizing, "SMALL_FILE_BYTES", 100)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 10_000)
    keys_df = spark.range(2_000_000).select((col("id") % 20).alias("id")).distinct()
    for width, expect_broadcast in ((1, True), (1000, False)):
        lookup_df = sizing.broadcast_if_small(
            keys_df.withColumn("text", repeat(lit("x"), width))
        )
        assert (
            "Broadcast" in get_physical_plan(spark.range(9).join(lookup_df, "id"))
        ) == expect_broadcast


@pytest.mark.parametrize(
    "limit", [0, 500, 10**6], ids=["no key fits", "common keys fit", "all keys fit"]
)
def test_skewed_lookup_join_preserves_rows_without_sorting(
    spark, nothing_is_small, monkeypatch, limit
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", limit)
    values = {key: -key if key % 5 else None for key in range(40)}
    lookup_rows = [
        (None, 7, 50),
        *((key, value, 100 // (key + 1)) for key, value in values.items()),
    ]
    lookup_df = frame(spark, lookup_rows, "key long, value long, uses long")
    keys = [None, *range(50)] * 2
    joined_df = sizing.join_skewed_lookup(
        frame(spark, zip(keys), "key long"), lookup_df, "key", "uses"
    )
    assert_same_rows(joined_df, [(key, values.get(key)) for key in keys])
    assert "Sort" not in get_physical_plan(joined_df)


def test_skew_join_applies_when_lookup_is_too_large_to_broadcast(
    spark, nothing_is_small, set_conf
):
    set_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(90_000, numPartitions=8).select(
        skewed_key.alias("key"), expr("md5(string(id)) AS text")
    )
    joined_df = df.join(sizing.broadcast_if_small(df.groupBy("key").count()), "key")
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "article_emotion_matrix",
        "description_polarity_check",
        "lexicon_coverage",
        "publisher_scorecard",
        "source_polarity",
        "title_word_engagement",
        "weekly_rising_bigrams",
    ],
)
def test_text_is_tokenized_once_without_python_udfs(spark, awkward_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["word_tokens", "title_bigram_tokens", "csv_parse_problems", "engagement_long"],
)
def test_row_level_queries_do_not_shuffle(spark, awkward_dir, name):
    assert "Exchange" not in get_physical_plan(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize(
    "name", ["max_engagement_gap", "engagement_distribution", "daily_source_engagement"]
)
def test_engagement_queries_prune_text_columns_and_push_down_filters(
    spark, awkward_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert not re.search("title|description|content|url", scanned_columns)
    assert re.search(r"PushedFilters: \[IsNotNull", plan)


@pytest.mark.parametrize(
    "name", ["top_sentiment_words", "source_title_words", "weekly_rising_bigrams"]
)
def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES[name](spark, awkward_dir)),
    )


def test_csv_validation_parses_each_record_once(spark, awkward_dir):
    assert (
        get_physical_plan(QUERIES["csv_parse_problems"](spark, awkward_dir)).count(
            "from_csv"
        )
        == 1
    )


@pytest.mark.parametrize("name", ["top_title_words", "top_title_bigrams"])
def test_ranking_subqueries_reuse_count_exchange(spark, awkward_dir, name):
    result_df = QUERIES[name](spark, awkward_dir)
    result_df.collect()
    # One subquery computes the threshold and one the maximum count; each appears twice in the plan.
    assert (
        len(
            set(
                re.findall(
                    r"ReusedExchange \[(?:word|ngram)#\d+, count#",
                    get_physical_plan(result_df),
                )
            )
        )
        == 2
    )


@pytest.mark.parametrize("name", ["article_polarity", "title_polarity"])
def test_polarity_scoring_scans_large_input_once_without_shuffle(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(sizing, "SMALL_FILE_BYTES", -1)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert plan.count("FileScan") == plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", ["engagement_density", "total_engagement_density"])
def test_density_does_not_shuffle_histogram_to_single_partition(
    spark, awkward_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert "SinglePartition" not in plan
    assert not re.search("Window .*frequency", plan)


def test_skew_join_applies_before_aggregation_in_default_session(
    spark, nothing_is_small
):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    for size_conf in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{size_conf}", "10k")
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = session.range(90_000, numPartitions=8).select(
        skewed_key.alias("key"), expr("md5(string(id)) AS text")
    )
    joined_df = df.join(sizing.broadcast_if_small(df.groupBy("key").count()), "key")
    aggregated_df = joined_df.groupBy("key").agg(F.sum(F.hash("text", "count")))
    assert len(aggregated_df.collect()) == 1000
    assert "skew=true" in get_physical_plan(aggregated_df)


@pytest.mark.parametrize("iteration", [graph.connected_components, graph.page_rank])
def test_iterative_algorithms_clean_up_intermediate_results(spark, iteration):
    def list_shared_paths():
        return set(Path(get_shared_dir(spark)).glob("*/*"))

    paths_before = list_shared_paths()
    result_df = iteration(
        spark.range(40, numPartitions=1).selectExpr(
            "id AS a", "id + 1 AS b", "id + 1 AS weight"
        )
    )
    assert len(list_shared_paths() - paths_before) == 1
    assert result_df.count() == 41
