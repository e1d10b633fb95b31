import os
from pathlib import Path

import pytest

from pressgauge.operators import sizing, tokens
from pressgauge.session import build_session
from pressgauge.sources.store import TableStore
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # The test tables are tiny, so zeroing large memory pages would dominate task time.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so use one with a DST transition in the data's date range.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(monkeypatch, set_conf):
    monkeypatch.setattr(sizing, "SMALL_FILE_BYTES", -1)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(tokens, "INLINE_WORDS", 0)
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables(), files=3
    )


@pytest.fixture(scope="session", params=["usual", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    """Parametrize a test over the standard and edge-case datasets."""
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")
