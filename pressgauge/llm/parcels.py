"""Shuffle large numbers of small records as compressed blocks to avoid Spark's per-row overhead."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pressgauge.llm.tasks import frees_memory, run_start_mask, hash_integers

BLOCK_SCHEMA = "bucket int, tag int, records binary"

# Maximum destinations a task splits its records across. A higher fan-out would shrink blocks to single records.
FAN_OUT = 4096

_ARROW_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "tag": pa.int32(), "records": pa.binary()}
)
_RECORDS_PER_BLOCK = 8192
_BYTES_PER_RELAY_STEP = 16 << 20

TaggedRecords = Iterator[tuple[int, np.ndarray]]
BucketFunction = Callable[[int, TaggedRecords], Iterator[pa.RecordBatch]]


class ShuffleRouter:
    """Routes records to buckets, repacking blocks in intermediate shuffles if the bucket count exceeds the fan-out.

    Each hop multiplies the destinations by the fan-out, so one intermediate shuffle supports over 16 million buckets.
    """

    def __init__(self, dtype: np.dtype, buckets: int):
        self._dtype = dtype
        self._buckets = buckets
        self._fan_out = FAN_OUT
        self._labelled = np.dtype([*dtype.descr, ("bucket", "<i4")])

    def send(self, records: np.ndarray, keys: np.ndarray, tag: int) -> pa.RecordBatch:
        """Build the blocks for the first hop. Records with equal integer ``keys`` end up in the same bucket."""
        return self._address(
            records, (keys % self._buckets).astype("<i4"), tag, self._fan_out
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Run blocks from :meth:`send` through any intermediate shuffles, so each is keyed by its final bucket."""
        num_destinations = self._fan_out
        while num_destinations < self._buckets:
            num_destinations *= self._fan_out
            blocks = map_buckets(
                blocks,
                self._labelled,
                partial(self._relay, num_destinations),
                BLOCK_SCHEMA,
            )
        return blocks

    def _address(
        self, records: np.ndarray, buckets: np.ndarray, tag: int, num_destinations: int
    ) -> pa.RecordBatch:
        if num_destinations < self._buckets:
            records = (
                np.hstack([as_byte_matrix(records), as_byte_matrix(buckets)])
                .ravel()
                .view(self._labelled)
            )
            buckets = buckets % num_destinations
        return pack(records, buckets, tag)

    def _relay(
        self, num_destinations: int, _: int, tagged_records: TaggedRecords
    ) -> Iterator[pa.RecordBatch]:
        for tag, arrays in group_by_tag(tagged_records):
            for batch in coalesce_arrays(
                arrays, _BYTES_PER_RELAY_STEP // self._labelled.itemsize
            ):
                records = (
                    as_byte_matrix(batch)[:, : self._dtype.itemsize]
                    .ravel()
                    .view(self._dtype)
                )
                yield self._address(records, batch["bucket"], tag, num_destinations)


def pack(
    records: np.ndarray, buckets: np.ndarray | int, tag: int = 0
) -> pa.RecordBatch:
    """Pack a structured array into compressed blocks keyed by bucket, preserving record order within each bucket."""
    buckets = np.broadcast_to(buckets, len(records))
    order = np.argsort(buckets, kind="stable")
    records, buckets = records.take(order), buckets[order]
    is_start = run_start_mask(buckets)
    is_start[::_RECORDS_PER_BLOCK] = True
    compressor = zstandard.ZstdCompressor(level=3)
    bounds = pairwise([*np.flatnonzero(is_start), len(records)])
    blocks = [
        compressor.compress(_to_columnar_bytes(records[start:end]))
        for start, end in bounds
    ]
    return pa.record_batch(
        [buckets[is_start].astype(np.int32), [tag] * len(blocks), blocks],
        schema=_ARROW_BLOCK_SCHEMA,
    )


def _to_columnar_bytes(records: np.ndarray) -> bytes:
    """Serialise the leading string field of all records, then their other bytes transposed for better compression."""
    matrix = records.view(np.uint8).reshape(len(records), -1)
    width = records.dtype[0].itemsize
    return matrix[:, :width].tobytes() + matrix[:, width:].T.tobytes()


def unpack(block: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress one block into a structured array of records."""
    data = np.frombuffer(zstandard.decompress(block), np.uint8)
    count = len(data) // dtype.itemsize
    strings, byte_planes = np.split(data, [count * dtype[0].itemsize])
    matrix = np.hstack([strings.reshape(count, -1), byte_planes.reshape(-1, count).T])
    return np.ascontiguousarray(matrix).view(dtype).ravel()


def map_buckets(
    blocks: DataFrame, dtype: np.dtype, func: BucketFunction, schema: str
) -> DataFrame:
    """Call ``func`` for each bucket with an iterator of its ``(tag, records)`` pairs, sorted by tag."""
    sorted_blocks = blocks.repartition("bucket").sortWithinPartitions("bucket", "tag")
    return sorted_blocks.mapInArrow(_for_each_bucket(dtype, func), schema)


def map_partitioned_buckets(
    blocks: DataFrame, dtype: np.dtype, func: BucketFunction, schema: str
) -> DataFrame:
    """Like :func:`map_buckets`, but with unordered tags and no shuffle if already partitioned by bucket."""
    return blocks.groupBy("bucket").applyInArrow(_for_each_bucket(dtype, func), schema)


def _for_each_bucket(
    dtype: np.dtype, func: BucketFunction
) -> Callable[..., Iterator[pa.RecordBatch]]:
    @frees_memory
    def process_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            (batch["bucket"].to_pylist(), batch["tag"].to_pylist(), batch["records"])
            for batch in batches
        )
        for bucket, group in groupby(
            (row for batch_columns in columns for row in zip(*batch_columns)),
            itemgetter(0),
        ):
            yield from func(
                bucket, ((tag, unpack(block.as_py(), dtype)) for _, tag, block in group)
            )

    return process_buckets


def group_by_tag(records: TaggedRecords) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Group a bucket's consecutive arrays by tag, yielding ``(tag, arrays)`` pairs."""
    return (
        (tag, map(itemgetter(1), group))
        for tag, group in groupby(records, itemgetter(0))
    )


def coalesce_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of at least ``size`` elements. The last batch may be smaller."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= size:
            batch, buffer, count = join(buffer), [], 0
            yield batch
    if count:
        yield join(buffer)


def join(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, which is much faster than field by field."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def as_byte_matrix(strings: np.ndarray) -> np.ndarray:
    """Convert fixed-width strings to a byte matrix with one row per string."""
    return (
        np.ascontiguousarray(strings)
        .view(np.uint8)
        .reshape(len(strings), strings.dtype.itemsize)
    )


def as_strings(matrix: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to fixed-width strings, which NumPy compares and sorts as unsigned bytes."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of a byte matrix. Use it only for partitioning, never for equality checks."""
    padded = np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % 8)))
    hashes = np.zeros(len(matrix), np.uint64)
    for column in np.ascontiguousarray(padded).view("<u8").T:
        hashes = hash_integers(hashes ^ column)
    return hashes
