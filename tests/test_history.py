"""Tests for the persisted article version history."""

from datetime import datetime
from itertools import groupby

import pytest

from pressgauge.jobs import history, refresh
from pressgauge.operators.runs import find_runs
from pressgauge.sources.store import Release
from tests.helpers import (
    make_article,
    assert_same_rows,
    frame,
    get_physical_plan,
    make_snapshots_df,
    collect_rows,
    list_scratch_tables,
)


def at(hour):
    return datetime(2024, 3, 10, hour)


def make_snapshot(hour, title, reactions, news_id=1, shares=0):
    return make_article(
        news_id, (reactions, 0, shares, 0), title=title, collected_at=at(hour)
    )


def versions(store):
    return history.article_versions(store).drop("source_name", "content", "top_article")


@pytest.mark.parametrize("merge_share", [0, 1e9], ids=["merging", "appending"])
def test_late_arriving_snapshot_splits_version_and_writes_only_changes(
    spark, store, monkeypatch, merge_share
):
    monkeypatch.setattr(refresh, "MERGE_AT_SHARE", merge_share)
    first_batch = [
        make_snapshot(0, "Draft", 0),
        make_snapshot(1, "A", 10),
        make_snapshot(3, "A", 30),
        make_snapshot(4, "B", 45),
    ]
    first_batch.append(make_snapshot(1, "Z", 7, news_id=2))
    scratch_tables_before = list_scratch_tables(spark)
    for batch in (
        first_batch,
        [make_snapshot(5, "B", 44)],
        [make_snapshot(2, "A ", 12), *first_batch],
    ):
        history.record_readings(make_snapshots_df(spark, batch), store)
    expected = [
        (1, 1, "Draft", 1, at(0), at(1), 10),
        (1, 2, "A", 1, at(1), at(2), 2),
        (1, 3, "A ", 1, at(2), at(3), 18),
        (1, 4, "A", 1, at(3), at(4), 15),
        (1, 5, "B", 2, at(4), None, -1),
        (2, 1, "Z", 1, at(1), None, 0),
    ]
    assert list_scratch_tables(spark) <= scratch_tables_before
    assert_same_rows(versions(store), expected)
    latest_parts = {
        table: spark.read.parquet(store.parts(table)[-1])
        for table in ("revisions", "states", "readings")
    }
    assert {table: df.count() for table, df in latest_parts.items()} == {
        "revisions": 4,
        "states": 1,
        "readings": 1,
    }


def test_batch_writes_are_atomic_and_idempotent(spark, store, monkeypatch):
    def fail_on_revisions_append(transaction, table, df):
        if table == "revisions":
            raise InterruptedError
        return original_append(transaction, table, df)

    # Synthetic corrupt counters: the total can overflow a bigint while the delta does not, and vice versa.
    max_long = 2**63 - 1
    rows = [
        make_snapshot(1, None, max_long, shares=5),
        make_snapshot(2, "", max_long, shares=9),
        make_snapshot(3, None, -max_long),
    ]
    batch_df = make_snapshots_df(spark, [*rows, make_snapshot(4, None, None), *rows])
    original_append = Release.append
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "append", fail_on_revisions_append)
        history.record_readings(batch_df, store)
    assert collect_rows(versions(store)) == []

    for _ in range(2):
        history.record_readings(batch_df, store)
        assert len(store.parts("readings")) == 1
    expected = [
        (1, None, 1, at(1), at(2), 4),
        (2, "", 1, at(2), at(3), None),
        (3, None, 2, at(3), None, None),
    ]
    assert_same_rows(versions(store).drop("news_id"), expected)


def test_find_runs_handles_hot_key_across_partitions(spark, nothing_is_small):
    rows = [
        (7, time, [None, "a", "a", "b"][time**2 // 900 % 4]) for time in range(300)
    ] + [(3, 0, "a"), (9, 0, "a")]
    runs_df = find_runs(
        frame(spark, rows[::-1], "id long, time long, row string"), "id", "time", "row"
    )
    expected = []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        key_runs = [list(run) for _, run in groupby(key_rows, lambda row: row[2])]
        for run_number, (run, next_run) in enumerate(
            zip(key_runs, [*key_runs[1:], [None]]), 1
        ):
            expected.append((key, run_number, len(run), run[0], run[-1], next_run[0]))
    assert_same_rows(runs_df, expected)
    assert "Window" not in get_physical_plan(runs_df)
