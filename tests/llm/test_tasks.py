import platform
import resource
from pathlib import Path

import pyarrow as pa
import pytest

from pressgauge.llm.tasks import (
    iter_blocks,
    get_bytes_and_offsets,
    frees_memory,
    limit_arrow_batch_size,
)


def get_rss_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize()


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="needs the GNU C library's allocator"
)
def test_task_releases_free_memory_from_fragmented_heap():
    live_buffers = []

    @frees_memory
    def allocate_buffers(batches, buffer_size):
        for count in batches:
            buffers = [b"x" * buffer_size for _ in range(count)]
            live_buffers.extend(buffers[::100])
            yield get_rss_bytes()

    [peak_rss] = allocate_buffers(iter([2000]), 50_000)
    assert get_rss_bytes() < peak_rss - 80_000_000


def test_iter_blocks_keeps_texts_whole_and_isolates_oversized_text():
    texts = pa.array(["ab", None, "cd", "e", "too long", "", "f"])
    blocks = [
        block.to_pylist()
        for block in iter_blocks(texts, get_bytes_and_offsets(texts)[1], 4)
    ]
    assert blocks == [["ab", None, "cd"], ["e"], ["too long"], ["", "f"]]


def test_arrow_batch_size_is_limited_unless_explicitly_configured(spark, set_conf):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    set_conf({conf_key: "9m"})
    limit_arrow_batch_size(spark)
    assert spark.conf.get(conf_key) == "9m"
    spark.conf.unset(conf_key)
    limit_arrow_batch_size(spark)
    assert int(spark.conf.get(conf_key)) == 4 << 20
