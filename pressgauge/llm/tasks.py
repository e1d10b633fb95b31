"""Utilities for running NumPy and Arrow code inside Spark tasks, in chunks of bounded size."""

import ctypes
import math
import platform
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from pressgauge.session import distribute_package

# Fibonacci hashing constant, 2**64 divided by the golden ratio. Multiplying by it mixes a word into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_BLOCK_BYTES = 2 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def choose_group_count(
    spark: SparkSession, total_size: int, max_group_size: int
) -> int:
    """Return the number of groups needed for each to fit in memory, and at least one per shuffle partition."""
    return max(
        math.ceil(total_size / max_group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless a size is already configured.

    Spark's default is up to 64 MB, and the JVM and the worker each hold several off-heap copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * _BLOCK_BYTES)


def frees_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a generator over a task's batches to release unused memory to the OS once it is exhausted.

    Spark reuses idle Python workers for later tasks, and their allocators would otherwise retain their peak memory.
    """

    @wraps(task)
    def wrapper(batches: Iterator, *args: object) -> Iterator:
        yield from task(batches, *args)
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)

    return wrapper


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to blocks of about two megabytes, without splitting any text. Nulls are passed as empty strings."""

    @frees_memory
    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = texts.cast(pa.large_string()).fill_null("")
            yield from map(
                func, iter_blocks(texts, get_bytes_and_offsets(texts)[1], _BLOCK_BYTES)
            )

    distribute_package(SparkSession.active())
    return arrow_udf(map_blocks, return_type)(make_valid_utf8(text))


def iter_blocks(
    values: pa.Array, offsets: np.ndarray, max_size: int
) -> Iterator[pa.Array]:
    """Yield slices whose offsets span at most ``max_size``. An oversized value gets its own slice."""
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            np.searchsorted(offsets, int(offsets[start]) + max_size, "right") - 1,
        )
        yield values[start:end]
        start = end


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer."""
    hashes = values.astype(np.uint64) * GOLDEN_RATIO_64
    hashes = (hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64
    return hashes ^ (hashes >> 29)
