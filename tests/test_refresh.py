"""Test that stored state is independent of snapshot ordering, batching and duplication."""

import pytest

from pressgauge.jobs import refresh
from pressgauge.queries import incremental
from pressgauge.queries.inputs import Inputs
from pressgauge.sources.store import Release
from tests import awkward_data
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    make_snapshots_df,
    collect_rows,
)


def make_out_of_order_batches_with_duplicate(spark):
    snapshots = sorted(
        awkward_data.make_snapshots(), key=lambda row: row["collected_at"]
    )
    early, middle, late = (
        make_snapshots_df(spark, rows)
        for rows in (snapshots[:60], snapshots[60:120], snapshots[120:])
    )
    return [middle, late, early, middle]


@pytest.fixture(params=[1e9, 0], ids=["appending", "merging"])
def merge_share(request, monkeypatch):
    monkeypatch.setattr(refresh, "MERGE_AT_SHARE", request.param)
    return request.param


def test_upsert_keeps_latest_snapshot_per_article(
    spark, awkward_dir, store, merge_share
):
    refresh.store_articles(Inputs(spark, awkward_dir).raw, store)
    for batch_df in make_out_of_order_batches_with_duplicate(spark):
        refresh.upsert_readings(batch_df, store)
    expected = [
        row.values()
        for row in run_reference_sql(incremental.article_refresh_upsert, awkward_dir)
    ]
    assert_same_rows(refresh.current_articles(store), expected)
    assert store.has_release("merge") == (merge_share == 0)
    assert spark.read.parquet(store.parts("updates")[-1]).count() == 0


def test_source_means_reflect_latest_snapshots(spark, awkward_dir, store, merge_share):
    refresh.store_source_means(Inputs(spark, awkward_dir).raw, store)
    for batch_df in make_out_of_order_batches_with_duplicate(spark):
        refresh.refresh_source_means(batch_df, store)
    expected = [
        row.values()
        for row in run_reference_sql(incremental.source_engagement_refresh, awkward_dir)
    ]
    assert_same_rows(refresh.source_means(store), expected)


def test_refresh_is_atomic_on_failure_between_writes(
    spark, awkward_dir, store, monkeypatch
):
    def fail_write(*_args):
        raise InterruptedError

    snapshots_df = make_snapshots_df(spark, awkward_data.make_snapshots())
    refresh.store_source_means(Inputs(spark, awkward_dir).raw, store)
    means_before = collect_rows(refresh.source_means(store))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "replace", fail_write)
        refresh.refresh_source_means(snapshots_df, store)
    assert_same_rows(refresh.source_means(store), means_before)

    refresh.refresh_source_means(snapshots_df, store)
    expected = [
        row.values()
        for row in run_reference_sql(incremental.source_engagement_refresh, awkward_dir)
    ]
    assert_same_rows(refresh.source_means(store), expected)
