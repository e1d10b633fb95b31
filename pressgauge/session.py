"""Spark session setup and shared scratch storage for intermediate results."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from contextvars import ContextVar
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Performance tuning for large runs; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Publishers per task exceed the default of 128 keys, which would force sort-based aggregation of sketches.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A report or iteration generates more classes than the default cache size of 100, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped_app_ids: set[str] = set()
_ship_package_lock = threading.Lock()

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_callbacks: ContextVar[list[Callable[[], None]]] = ContextVar("removals")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, which ``settings`` may override."""
    builder = SparkSession.builder.appName("pressgauge")
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="pressgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, namespaced by application ID."""
    return f"{get_shared_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables and checkpoints that this thread created inside the block.

    Results needed after the block must be written elsewhere. While the block runs, Spark also deletes each
    completed query's shuffle files, which would otherwise fill executor disks until garbage collection.
    """
    callbacks = []
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    token = _cleanup_callbacks.set(callbacks)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        _cleanup_callbacks.reset(token)
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        for callback in callbacks:
            callback()


def stage_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Stage the result of ``build_df`` as :func:`stage` does, then delete its intermediate scratch tables."""
    scratch_dir = ScratchDirectory(spark, prefix)
    with temporary_tables(spark):
        return scratch_dir.write(build_df())


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and checkpoint it to the shared directory so it survives executor loss."""
    return Checkpoint(df).rows


class Checkpoint:
    """A checkpointed DataFrame that the caller can delete once ``rows`` is no longer needed."""

    def __init__(self, df: DataFrame):
        get_shared_dir(df.sparkSession)
        self.rows = df.checkpoint()
        _cleanup_callbacks.get([]).append(self.remove)

    def remove(self) -> None:
        """Delete the checkpoint files without waiting for garbage collection."""
        spark = self.rows.sparkSession
        rdd = self.rows._jdf.queryExecution().logical().rdd()
        spark._jvm.org.apache.spark.rdd.ReliableRDDCheckpointData.cleanCheckpoint(
            spark._jsc.sc(), rdd.id()
        )


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once and write it to a Parquet table in the shared directory.

    This has more fixed overhead than :func:`materialize`, but allows column pruning and gives the optimizer
    accurate size statistics, so it suits article-level and token-level tables.
    """
    return ScratchTable(df, prefix).rows


class ScratchDirectory:
    """A unique ``path`` in the shared directory that the caller can delete once it is no longer needed."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.path = new_scratch_path(spark, prefix)
        _cleanup_callbacks.get([]).append(self.remove)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet(self.path)
        return self._spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        """Recursively delete the scratch directory."""
        fs, path = resolve_hadoop_path(self._spark, self.path)
        fs.delete(path, True)


class ScratchTable(ScratchDirectory):
    """A staged table that the caller can delete once ``rows`` is no longer needed."""

    def __init__(self, df: DataFrame, prefix: str):
        super().__init__(df.sparkSession, prefix)
        self.rows = self.write(df)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was loaded from an archive they already have."""
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        fs, path = resolve_hadoop_path(
            spark, f"{new_scratch_path(spark, 'code')}/{_PACKAGE_DIR.name}-tasks.zip"
        )
        with closing(fs.create(path)) as stream:
            stream.write(buffer.getvalue())
        sc.addPyFile(fs.makeQualified(path).toString())
        _shipped_app_ids.add(sc.applicationId)
