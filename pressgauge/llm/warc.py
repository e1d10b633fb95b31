"""Web archives stored as seekable Zstandard bundles, with an index mapping record ids to frames and offsets.

An archive is a directory with ``bundles/*.warc.zst`` and the Parquet table ``index``. Tasks write bundles under a
temporary name and rename them to their content hash, and readers open only bundles listed in the committed index.
This makes failed or duplicate task attempts safe.
"""

import hashlib
import uuid
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from pressgauge.llm.columns import is_unique_key, text_or_empty
from pressgauge.llm.seekable_zstd import FrameReader, FrameWriter
from pressgauge.llm.warc_records import (
    RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    format_record,
    parse_record,
)
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.session import resolve_hadoop_path, distribute_package, stage

_INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
_ARROW_INDEX_SCHEMA = pa.schema(
    {"record_id": pa.string(), "page_id": pa.int64(), "bundle": pa.string()}
    | dict.fromkeys(["frame", "offset", "length"], pa.int64())
)
_BYTES_PER_READ_TASK = 32 << 20

Frame = list[tuple[dict, bytes]]


class Archive:
    """A WARC archive stored in a directory that all executors can access."""

    def __init__(self, spark: SparkSession, directory: str):
        distribute_package(spark)
        file_system, path = resolve_hadoop_path(spark, directory)
        qualified_path = file_system.makeQualified(path)
        self._spark = spark
        self._index_path = f"{qualified_path.toString()}/index"
        self._bundles_uri = f"{qualified_path.toUri().toASCIIString()}/bundles"

    def write(
        self,
        pages: DataFrame,
        date: str,
        min_revisit_bytes: int = 1000,
        frame_bytes: int = 256 << 10,
        frames_per_bundle: int = 256,
    ) -> "Archive":
        """Write the archive, with one record per ``page_id, url, html`` row and the ISO 8601 capture ``date``.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
        the response and the rest become revisit records. A frame is flushed once it reaches ``frame_bytes``, and
        records are never split across frames.

        Null html is treated as empty, a null or empty url reads back as null, and a null id sorts lowest. Duplicate
        rows each get a record, and ties yield exactly one response. Other columns are ignored, and empty input
        produces an empty archive.
        """
        uri = self._bundles_uri

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frames = _iter_frames(batches, frame_bytes)
            for first_frame in frames:
                yield _write_bundle(
                    uri, chain([first_frame], islice(frames, frames_per_bundle - 1))
                )

        _build_records(pages, date, min_revisit_bytes).mapInArrow(
            write_bundles, _INDEX_SCHEMA
        ).write.parquet(self._index_path)
        return self

    @property
    def index(self) -> DataFrame:
        """The record index: ``record_id, page_id, bundle, frame``, and ``offset, length`` in the decompressed frame."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._index_path)

    def read(self) -> DataFrame:
        """Scan every bundle and return all records, with the columns of ``RECORD_SCHEMA``."""
        total_bytes = self.index.agg(F.sum("length")).first()[0] or 0
        num_partitions = max(
            total_bytes // _BYTES_PER_READ_TASK,
            self._spark.sparkContext.defaultParallelism,
        )
        bundles = self.index.select("bundle").distinct()
        uri = self._bundles_uri
        return bundles.repartition(num_partitions).mapInArrow(
            lambda batches: _scan_bundles(uri, batches), RECORD_SCHEMA
        )

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Return the records whose ``record_id`` is in ``record_ids``, reading only their frames, once each."""
        locations = self.index.join(
            record_ids.select("record_id"), "record_id", "left_semi"
        )
        sorted_locations = locations.repartition("bundle").sortWithinPartitions(
            "bundle", "frame"
        )
        uri = self._bundles_uri
        return sorted_locations.mapInArrow(
            lambda batches: _read_indexed_records(uri, batches), RECORD_SCHEMA
        )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``refers_to``, the page id of each revisit's response, and copy its ``payload`` if that column is present.

    ``records`` must include the referenced responses, and is scanned twice.
    """
    response_cols = [name for name in ("page_id", "payload") if name in records.columns]
    responses = records.where(col("record_type") == RESPONSE).select(
        col("record_id").alias("target"), struct(*response_cols).alias("response")
    )
    # Responses join to themselves to avoid skew on a null join key.
    join_key = coalesce("refers_to_record", "record_id")
    resolved = records.withColumn("target", join_key).join(responses, "target", "left")
    if "payload" in response_cols:
        resolved = resolved.withColumn("payload", col("response.payload"))
    refers_to = when(col("record_type") == REVISIT, col("response.page_id"))
    return resolved.select(*records.columns, refers_to.alias("refers_to"))


def _build_records(pages: DataFrame, date: str, min_revisit_bytes: int) -> DataFrame:
    """Build a response or revisit record per page. Only digests are aggregated, and only duplicates are joined back."""
    records = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
        lit(0).cast("long").alias("serial"),
    )
    if not is_unique_key(records, "page_id"):
        records = stage(
            records.withColumn("serial", monotonically_increasing_id()),
            "numbered-pages",
        )
    records = records.withColumns(
        {
            "payload_digest": sha1("payload"),
            "payload_bytes": length("payload").cast("long"),
        }
    )
    records = records.withColumn(
        "record_id", _record_id(lit(date), "page_id", "serial", "url", "payload_digest")
    )

    dedup_keys = ["payload_digest", "payload_bytes"]
    by_payload = records.where(col("payload_bytes") >= min_revisit_bytes).groupBy(
        *dedup_keys
    )
    response_id = F.max(struct("page_id", "record_id"))["record_id"].alias(
        "response_id"
    )
    duplicates = (
        by_payload.agg(response_id, count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    is_revisit = col("response_id") != col("record_id")
    warc_cols = {
        "date": lit(date),
        "record_type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "refers_to_record": when(is_revisit, col("response_id")),
        "payload": when(is_revisit, None).otherwise(col("payload")),
    }
    return (
        records.join(broadcast_if_small(duplicates), dedup_keys, "left")
        .withColumns(warc_cols)
        .select(*RECORD_SCHEMA.names)
    )


def _record_id(*key_cols: Column | str) -> Column:
    """Build a name-based UUID (version 3), so that record ids are stable across task retries."""
    digest = md5(to_json(struct(*key_cols)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch[start : start + 256].to_pylist()


def _iter_frames(
    batches: Iterator[pa.RecordBatch], frame_bytes: int
) -> Iterator[Frame]:
    frame, size = [], 0
    for record in _iter_rows(batches):
        content = format_record(record)
        entry = {
            "record_id": record["record_id"],
            "page_id": record["page_id"],
            "offset": size,
            "length": len(content),
        }
        frame.append((entry, content))
        size += len(content)
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for ``uri``, mapping Hadoop's s3a scheme to s3."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_bundle(uri: str, frames: Iterator[Frame]) -> pa.RecordBatch:
    """Write one bundle and return its index rows."""
    file_system, directory = _resolve_filesystem(uri)
    file_system.create_dir(directory)
    temp_path = f"{directory}/.{uuid.uuid4().hex}.open"
    entries, digest = [], hashlib.sha256()
    with file_system.open_output_stream(temp_path) as stream:
        writer = FrameWriter(stream)
        for frame in frames:
            content = b"".join(record for _, record in frame)
            digest.update(content)
            frame_index = writer.write(content)
            entries += [entry | {"frame": frame_index} for entry, _ in frame]
        writer.finish()
    bundle_name = f"{digest.hexdigest()[:32]}.warc.zst"
    file_system.move(temp_path, f"{directory}/{bundle_name}")
    return pa.RecordBatch.from_pylist(
        [entry | {"bundle": bundle_name} for entry in entries], _ARROW_INDEX_SCHEMA
    )


def _scan_bundles(
    uri: str, bundles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, directory = _resolve_filesystem(uri)
    for row in _iter_rows(bundles):
        with file_system.open_input_file(f"{directory}/{row['bundle']}") as stream:
            reader = FrameReader(stream)
            for content in map(reader.read, range(len(reader))):
                records, offset = [], 0
                while offset < len(content):
                    record, offset = parse_record(content, offset)
                    records.append(record)
                yield _to_record_batch(records)


def _read_indexed_records(
    uri: str, locations: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, directory = _resolve_filesystem(uri)
    for bundle, bundle_entries in groupby(_iter_rows(locations), itemgetter("bundle")):
        with file_system.open_input_file(f"{directory}/{bundle}") as stream:
            reader = FrameReader(stream)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                content = reader.read(frame_index)
                yield _to_record_batch(
                    [
                        parse_record(content, entry["offset"])[0]
                        for entry in frame_entries
                    ]
                )


def _to_record_batch(records: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(records, to_arrow_schema(RECORD_SCHEMA))
