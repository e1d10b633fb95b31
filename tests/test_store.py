from pathlib import Path
from types import SimpleNamespace

import pytest

from pressgauge.session import materialize, new_scratch_path, get_shared_dir
from pressgauge.sources import store as store_module
from pressgauge.sources.store import TableStore
from tests.helpers import collect_rows


def ids(df):
    return sorted(key for (key,) in collect_rows(df))


def test_read_returns_last_replace_plus_later_appends(spark, store):
    for method, start in (("append", 0), ("replace", 1), ("append", 2), ("append", 3)):
        with store.release() as txn:
            getattr(txn, method)("numbers", spark.range(start, start + 1))
    assert ids(store.read("numbers")) == [1, 2, 3]


def test_failed_transaction_is_not_visible(spark, store):
    with store.release("first") as txn:
        txn.replace("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.release("second") as txn:
        txn.replace_all({"a": lambda: spark.range(5), "b": lambda: spark.range(1 // 0)})
    assert ids(store.read("a")) == [0]
    assert store.has_release("first") and not store.has_release("second")

    with store.release("second") as txn:
        txn.replace("a", spark.range(2))
    assert ids(store.read("a")) == [0, 1]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    with store.release() as txn:
        original_df = txn.replace("a", spark.range(2))
    with store.release() as txn:
        txn.replace("a", original_df.filter("id > 0"))
    assert (ids(original_df), ids(store.read("a"))) == ([0, 1], [1])


def test_only_unreferenced_transactions_are_obsolete(spark, store):
    def commit_write(method, table_name):
        with store.release() as txn:
            getattr(txn, method)(table_name, spark.range(1))
        return txn.folder

    def abort_write():
        with pytest.raises(InterruptedError), store.release() as txn:
            txn.replace("a", spark.range(1))
            raise InterruptedError
        return txn.folder

    superseded_dirs = [commit_write("replace", "a"), commit_write("append", "a")]
    commit_write("append", "b")
    aborted_dir = abort_write()
    commit_write("replace", "a")
    commit_write("append", "b")
    abort_write()
    assert store.obsolete_releases() == [*superseded_dirs, aborted_dir]


def test_batch_and_read_costs_stay_bounded_as_commits_accumulate(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 3)
    monkeypatch.delattr(TableStore, "_list")
    probes = []
    is_published = TableStore._is_published
    monkeypatch.setattr(
        TableStore,
        "_is_published",
        lambda *args: probes.append(1) or is_published(*args),
    )
    batch_costs = []
    for batch_id in range(28):
        probes.clear()
        assert not store.has_release(f"batch-{batch_id}")
        with store.release(f"batch-{batch_id}") as txn:
            txn.append("numbers", spark.range(batch_id, batch_id + 1, numPartitions=1))
        batch_costs.append((len(store.parts("numbers")), len(probes)))
    assert len({probe_count for _, probe_count in batch_costs}) == 1
    assert (
        max(part_count for part_count, _ in batch_costs) == 6
        and batch_costs[-1][0] == 2
    )
    numbers_df = TableStore(spark, store.folder).read("numbers")
    assert ids(numbers_df) == list(range(28)) and len(numbers_df.inputFiles()) == 2
    assert store.appends("numbers") == 28


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.release() as slow_txn:
        slow_txn.replace("a", spark.range(1))
        with TableStore(spark, store.folder).release() as fast_txn:
            fast_txn.replace("a", spark.range(2))
    assert ids(store.read("a")) == [0, 1]


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="no table 'absent'"):
        store.read("absent")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert ids(materialized_df) == [0, 1, 2]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_rename_and_drop_are_metadata_only(spark, store):
    with store.release() as draft_txn:
        draft_txn.replace("draft", spark.range(1))
    with store.release() as txn:
        written_dfs = txn.replace_all(
            {"draft": lambda: spark.range(2), "aside": lambda: spark.range(3)}
        )
    with store.release("final") as txn:
        txn.rename("draft", "result")
        txn.drop("aside")
    assert (
        store.obsolete_releases() == [draft_txn.folder]
        and store.newest_label() == "final"
    )
    draft_txn.remove()
    assert (
        store.obsolete_releases() == store.parts("draft") == store.parts("aside") == []
    )
    assert (store.read("result").count(), written_dfs["aside"].count()) == (2, 3)
