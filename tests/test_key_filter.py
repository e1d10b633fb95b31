import pytest
from pyspark.sql.functions import concat, lit, sha2

from pressgauge.operators import key_filter
from pressgauge.operators.key_filter import IdBloomFilter, flag_ids, filter_by_ids
from tests.helpers import assert_same_rows, frame, collect_rows, measure_shuffle_bytes


def make_range_df(spark, end, step=1):
    return spark.range(0, end, step, numPartitions=4)


@pytest.mark.parametrize("is_large", [False, True], ids=["broadcast", "filtered"])
def test_filter_and_flag_ignore_duplicates_and_nulls_in_id_list(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    df = frame(
        spark,
        [("a", 1), ("a", 1), ("b", -2), ("c", None), ("d", 3)],
        "text string, id int",
    )
    ids_df = frame(spark, [(1,), (1,), (-2,), (None,), (1 << 40,)], "id long")
    assert_same_rows(filter_by_ids(df, ids_df, "id"), [("a", 1), ("a", 1), ("b", -2)])
    assert collect_rows(filter_by_ids(df, ids_df.limit(0), "id")) == []
    assert_same_rows(
        flag_ids(df, ids_df, "id", "listed"),
        [(*row, row[0] < "c") for row in collect_rows(df)],
    )


def test_unmatched_rows_are_filtered_before_shuffle(spark, nothing_is_small):
    payload = concat(*(sha2(concat("id", lit(f" {salt}")), 512) for salt in range(8)))
    df = make_range_df(spark, 20_000).withColumn("text", payload)
    filtered_df = filter_by_ids(df, make_range_df(spark, 20_000, 10), "id")
    assert filtered_df.count() == 2000
    assert measure_shuffle_bytes(spark, filtered_df.collect) == pytest.approx(
        2000 * 1024, rel=0.15
    )


@pytest.mark.parametrize(
    "most_blocks, most_strays", [(key_filter.MOST_BLOCKS, 600), (1, 60_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_blocks, most_strays
):
    monkeypatch.setattr(key_filter, "MOST_BLOCKS", most_blocks)
    candidates_df, rejected_df = IdBloomFilter(
        make_range_df(spark, 90_000, 3), "id"
    ).split(make_range_df(spark, 90_000), "id")
    assert rejected_df.filter("id % 3 = 0").isEmpty()
    assert candidates_df.count() == 90_000 - rejected_df.count() < 30_000 + most_strays
