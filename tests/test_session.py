from pathlib import Path

import pytest

from pressgauge.session import materialize, stage, stage_with_cleanup, temporary_tables
from tests.helpers import list_scratch_tables


def test_stage_with_cleanup_removes_intermediate_tables(spark):
    def build():
        inner_df = stage_with_cleanup(
            spark, lambda: stage(spark.range(5), "step"), "inner"
        )
        return materialize(inner_df).union(stage(spark.range(2), "step"))

    existing_df = stage(spark.range(1), "earlier")
    tables_before = list_scratch_tables(spark)
    assert stage_with_cleanup(spark, build, "outer").count() == 7
    assert [
        path.name.partition("-")[0]
        for path in list_scratch_tables(spark) - tables_before
    ] == ["outer"]
    assert existing_df.count() == 1


def test_temporary_tables_cleans_up_and_restores_conf_on_failure(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    tables_before = list_scratch_tables(spark)
    original_value = spark.conf.get(conf_key)
    with pytest.raises(InterruptedError), temporary_tables(spark):
        stage(spark.range(3), "step")
        raise InterruptedError
    assert (
        list_scratch_tables(spark) <= tables_before
        and spark.conf.get(conf_key) == original_value
    )


def test_temporary_tables_does_not_accumulate_shuffle_files(spark):
    local_dirs = [
        Path(jdir.getPath())
        for jdir in spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ]

    def list_shuffle_ids():
        return {
            path.name.split("_")[1]
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    ids_before = list_shuffle_ids()
    with temporary_tables(spark):
        for _ in range(5):
            stage(spark.range(100).repartition(3), "step")
        # Spark deletes shuffle files asynchronously, so the most recent ones may still exist.
        assert len(list_shuffle_ids() - ids_before) <= 2
