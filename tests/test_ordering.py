import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from pressgauge.operators import ordering
from tests.helpers import assert_same_rows, frame


@pytest.fixture(autouse=True)
def many_ranges(set_conf):
    """Disable AQE partition coalescing so that small inputs still exercise the offsets between range partitions."""
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_row_numbers_are_consecutive_across_partitions_with_skewed_values(spark):
    rng = random.Random(0)
    rows = [(key, rng.choice([7, rng.randrange(100), None])) for key in range(2000)]
    df = frame(spark, rows, "key int, value int").repartition(5)
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    expected = [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert_same_rows(
        ordering.add_row_number(df, [desc("value"), "key"], "number"), expected
    )


def test_tied_rows_get_unique_row_numbers(spark):
    numbered_df = ordering.add_row_number(
        frame(spark, [(1,)] * 50, "key int"), ["key"], "number"
    )
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 51))


def test_prefix_sum_accumulates_across_partitions(spark):
    weights = [key * key % 11 for key in range(500)]
    df = frame(spark, list(enumerate(weights)), "key int, weight int")
    expected = zip(range(500), weights, accumulate(weights, initial=0))
    assert_same_rows(
        ordering.add_exclusive_prefix_sum(df, ["key"], col("weight"), "before"),
        expected,
    )


def test_sparse_ids_are_renumbered_consecutively(spark):
    rng = random.Random(0)
    ids = {
        *range(-130, 200),
        -(2**63),
        2**63 - 1,
        *(rng.randrange(2**50) for _ in range(300)),
    } - {0, 63, 64}
    df = frame(
        spark, [(key, str(key)) for key in ids], "id bigint, payload string"
    ).repartition(4)
    expected = [
        (new_id, key, str(key)) for new_id, key in enumerate(sorted(ids), start=1)
    ]
    assert_same_rows(ordering.renumber_ids(df, "id", "number"), expected)


@pytest.mark.parametrize(("k", "kept"), [(1, 1), (2, 4), (4, 4), (5, 5), (9, 5)])
def test_top_k_includes_ties_at_cutoff(spark, k, kept):
    df = frame(spark, [("g", n) for n in (5, 4, 4, 4, 1)], "key string, n int")
    assert ordering.top_with_ties(df, "n", k).count() == kept
    assert ordering.top_per_group(df, ["key"], "n", k).count() == kept


def test_latest_per_key_keeps_highest_version_and_treats_null_as_oldest(spark):
    rows = [
        (1, None, "first"),
        (1, 2, None),
        (1, 2, None),
        (1, 1, "old"),
        (2, None, "only"),
    ]
    latest_df = ordering.latest_per_key(
        frame(spark, rows, "key int, version int, value string"), ["key"], "version"
    )
    assert_same_rows(latest_df, [(1, 2, None), (2, None, "only")])
