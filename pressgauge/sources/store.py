"""A Parquet table store with atomic multi-table commits.

Overwriting in place leaves a mix of old, new and missing tables if a job fails midway. Instead, each transaction
writes to a new directory (a *release*) and commits by publishing a manifest listing the parts of every table::

    000000001-run-5f3a9c1e/clean/          full table
    000000002-run-07b2d4aa/clean.added/    appended rows
    manifests/000000001.json
    manifests/000000002.json

Readers need only the latest manifest, which they locate without a directory listing. Appended parts are compacted
as they accumulate to keep the part count low. Nothing is deleted unless a job explicitly removes a release that it
wrote and later superseded. A store supports one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pressgauge.session import resolve_hadoop_path

# An upsert table should be fully compacted after this many appends.
MOST_APPENDS = 64

# Compact this many parts with equal append counts into one. A million appends leave under 50 parts, each rewritten 6 times.
PARTS_PER_MERGE = 8

_TRANSACTION_NAME_PATTERN = re.compile(r"\d{9}-")
_MAX_RETAINED_LABELS = 16
_MAX_CONCURRENT_WRITES = 6

# Maps each table to its parts, oldest first, as (path relative to the store, append count).
TableManifest = dict[str, list[tuple[str, int]]]


@dataclass(frozen=True)
class Release:
    """A set of pending table changes. Write methods return DataFrames backed by the written files."""

    spark: SparkSession
    number: int
    store_folder: str
    name: str
    tables: TableManifest

    @property
    def folder(self) -> str:
        """The output directory of this transaction."""
        return f"{self.store_folder}/{self.name}"

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace the contents of a table with ``rows``."""
        self.reserve(table)
        return self._write(table, rows)

    def reserve(self, table: str) -> str:
        """Register and return a new directory where the caller writes the full table in a custom layout."""
        self.tables[table] = [(f"{self.name}/{table}", 0)]
        return f"{self.folder}/{table}"

    def rename(self, table: str, name: str) -> None:
        """Rename a table, replacing any existing table with that name. No files are moved."""
        self.tables[name] = self.tables.pop(table)

    def drop(self, table: str) -> None:
        """Drop a table from the manifest. Its files are retained for existing readers."""
        del self.tables[table]

    def remove(self) -> None:
        """Delete this transaction's directory. Call only after later commits have superseded all its data."""
        fs, path = resolve_hadoop_path(self.spark, self.folder)
        fs.delete(path, True)

    def replace_all(
        self, tables: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, so that small stages do not leave cores idle."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            futures = {}
            for name in tables:
                # Propagate the caller's job group and tags to the worker thread.
                write_table = inheritable_thread_target(self.spark)(
                    lambda table: self.replace(table, tables[table]())
                )
                futures[name] = pool.submit(write_table, name)
            return {name: future.result() for name, future in futures.items()}

    def append(
        self,
        table: str,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append ``rows`` to a table. During compaction, ``combine`` may aggregate rows, e.g. by summing counts."""
        appended_df = self._write(f"{table}.added", rows)
        parts = [*self.tables.get(table, []), (f"{self.name}/{table}.added", 1)]
        num_to_compact, tier_size, num_peers = 1, 1, PARTS_PER_MERGE - 1
        while [
            appends
            for _, appends in parts[-num_to_compact - num_peers : -num_to_compact]
        ] == [tier_size] * num_peers:
            num_to_compact, tier_size = (
                num_to_compact + num_peers,
                tier_size * PARTS_PER_MERGE,
            )
        if num_to_compact > 1:
            paths = (
                f"{self.store_folder}/{part}" for part, _ in parts[-num_to_compact:]
            )
            merged_df = self.spark.read.schema(rows.schema).parquet(*paths)
            self._write(
                f"{table}.merged",
                combine(merged_df) if combine else merged_df.hint("rebalance"),
            )
            parts[-num_to_compact:] = [(f"{self.name}/{table}.merged", tier_size)]
        self.tables[table] = parts
        return appended_df

    def _write(self, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


class TableStore:
    """A collection of named tables in one output directory, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files, _ = resolve_hadoop_path(spark, self.folder)
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._last_seen = {"number": 0, "labels": [], "tables": {}}

    @contextmanager
    def release(self, label: str = "run") -> Iterator[Release]:
        """Open a transaction that commits a new release if the block exits without an error."""
        previous_manifest = self._newest()
        number = previous_manifest["number"] + 1
        name = f"{number:09d}-{label}-{uuid.uuid4().hex[:8]}"
        transaction = Release(
            self.spark, number, self.folder, name, dict(previous_manifest["tables"])
        )
        yield transaction
        labels = [*previous_manifest["labels"], label][-_MAX_RETAINED_LABELS:]
        temp_path = self._path(f"{self.folder}/manifests/.{name}")
        final_path = self._manifest_path(number)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(
                json.dumps(
                    {"number": number, "labels": labels, "tables": transaction.tables}
                ).encode()
            )
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"another writer has published release {number} of {self.folder}"
            )

    def has_release(self, label: str) -> bool:
        """Return whether a recently committed release has this label."""
        return label in self._newest()["labels"]

    def newest_label(self) -> str | None:
        """Return the label of the latest committed release, if any."""
        return next(reversed(self._newest()["labels"]), None)

    def parts(self, table: str) -> list[str]:
        """Return a table's data directories, oldest first: its last full write and subsequent appends."""
        return [
            f"{self.folder}/{part}"
            for part, _ in self._newest()["tables"].get(table, [])
        ]

    def appends(self, table: str) -> int:
        """Return the number of appends since the table was last replaced."""
        return sum(appends for _, appends in self._newest()["tables"].get(table, []))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the current snapshot of a table. It remains readable while later releases are written.

        If ``schema`` is provided, a missing table returns an empty DataFrame instead of raising an error.
        """
        parts = self.parts(table)
        if schema is not None:
            return self.spark.read.schema(schema).parquet(*parts)
        if not parts:
            raise LookupError(f"{self.folder} has no table {table!r}")
        return self.spark.read.parquet(*parts)

    def obsolete_releases(self) -> list[str]:
        """List superseded and aborted release directories, which a retention job may delete once no readers remain."""
        manifest = self._newest()
        referenced = {
            part.partition("/")[0]
            for parts in manifest["tables"].values()
            for part, _ in parts
        }
        unreferenced = (
            filter(
                _TRANSACTION_NAME_PATTERN.match, self._list(self.folder) - referenced
            )
            if manifest["number"]
            else []
        )
        return [
            f"{self.folder}/{name}"
            for name in sorted(unreferenced)
            if int(name[:9]) <= manifest["number"]
        ]

    def _newest(self) -> dict:
        """Find the latest manifest by exponential search, which relies on consecutive manifest numbers."""
        manifest = self._last_seen
        number, step = manifest["number"], 1
        while self._is_published(number + step):
            number, step = number + step, 2 * step
        while step := step // 2:
            if self._is_published(number + step):
                number += step
        if number > manifest["number"]:
            with closing(self._files.open(self._manifest_path(number))) as stream:
                manifest = self._last_seen = json.loads(stream.readAllBytes())
        return manifest

    def _is_published(self, number: int) -> bool:
        return self._files.exists(self._manifest_path(number))

    def _manifest_path(self, number: int):
        return self._path(f"{self.folder}/manifests/{number:09d}.json")

    def _list(self, folder: str) -> set[str]:
        # Concatenate the paths in the JVM to transfer a large listing in a single Py4J call.
        paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path(folder))
        )
        listing = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return {path.rpartition("/")[2] for path in listing.splitlines()}
