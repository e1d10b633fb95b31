import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from pressgauge.llm.seekable_zstd import FrameReader, FrameWriter
from pressgauge.llm.warc import Archive, resolve_revisits
from pressgauge.llm.warc_records import parse_record
from tests.helpers import assert_same_rows, frame, collect_rows
from tests.llm.samples import make_prose

DATE = "2024-03-04T12:00:00Z"
SCHEMA = "page_id long, url string, html string"

# Synthetic pages, including some that embed WARC syntax to test parser robustness.
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", make_prose(page_id, 200))
        for page_id in range(40)
    ),
    *(
        (page_id, "https://example.org/large", "é" * 500)
        for page_id in (50, 52, 51, None, 52)
    ),
    *((page_id, "https://example.org/small", "x" * 999) for page_id in (60, 61)),
    (70, None, None),
    (71, "https://example.org/empty", ""),
    (
        72,
        "https://example.org/ü x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0",
    ),
    (73, "https://example.org/long", make_prose(73, 50_000)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archives") / "with space"


@pytest.fixture(scope="module")
def archive(spark, folder):
    pages_df = (
        frame(spark, PAGES, SCHEMA)
        .withColumns({"payload": lit("mine"), "record_id": lit(1)})
        .coalesce(2)
    )
    return Archive(spark, str(folder)).write(
        pages_df, DATE, frame_bytes=5000, frames_per_bundle=3
    )


def test_pages_round_trip_and_large_payloads_are_deduplicated(archive):
    records_df = archive.read()
    resolved_rows = resolve_revisits(records_df).collect()
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    expected = [
        (page_id, data, len(data), hashlib.sha1(data).hexdigest())
        for page_id, data in payloads
    ]
    assert_same_rows(
        [
            (row.page_id, row.payload, row.payload_bytes, row.payload_digest)
            for row in resolved_rows
        ],
        expected,
    )
    revisits = [
        (row.page_id, row.refers_to)
        for row in resolved_rows
        if row.record_type == "revisit" or row.refers_to
    ]
    assert_same_rows(revisits, [(None, 52), (50, 52), (51, 52), (52, 52)])
    assert records_df.filter("payload IS NULL").count() == 4
    assert len({row.record_id for row in resolved_rows}) == len(PAGES)
    urls = {row.page_id: row.url for row in resolved_rows}
    assert (urls[0], urls[70]) == (PAGES[0][1], None)
    assert urls[72] == "https://example.org/%C3%BC%20x%0D%0AWARC-Type:%20revisit"


def test_index_and_seek_table_locate_each_record(archive, folder):
    index_rows = archive.index.collect()
    assert {row.bundle for row in index_rows} == {
        file.name for file in (folder / "bundles").iterdir()
    }
    assert {row.frame for row in index_rows} == {0, 1, 2} and any(
        row.offset for row in index_rows
    )
    for row in index_rows:
        data = (folder / "bundles" / row.bundle).read_bytes()
        n_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        seek_table = struct.unpack(
            f"<{2 + 2 * n_frames}I", data[-17 - 8 * n_frames : -9]
        )
        assert (flags, magic, *seek_table[:2]) == (
            0,
            0x8F92EAB1,
            0x184D2A5E,
            8 * n_frames + 9,
        )
        frame_start = sum(seek_table[2::2][: row.frame])
        record = zstandard.decompress(
            data[frame_start : frame_start + seek_table[2::2][row.frame]]
        )[row.offset :][: row.length]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert f"WARC-Record-ID: <{row.record_id}>".encode() in record
        assert (
            record
            in zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )


def test_fetches_selected_records_by_id(archive):
    fetched_df = archive.fetch(archive.index.filter("page_id IN (3, 4, 39, 72)"))
    assert_same_rows(
        fetched_df, collect_rows(archive.read().filter("page_id IN (3, 4, 39, 72)"))
    )


def test_archive_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    archive = Archive(spark, str(tmp_path)).write(frame(spark, PAGES[:1], SCHEMA), DATE)
    [bundle_path] = (tmp_path / "bundles").iterdir()
    (tmp_path / "bundles" / "left-over.warc.zst").write_bytes(bundle_path.read_bytes())
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write(frame(spark, PAGES[1:3], SCHEMA), DATE)
    assert collect_rows(archive.read().select("page_id")) == [(0,)]


def test_corrupt_data_raises_value_error(archive, folder):
    index_row = archive.index.filter("page_id = 60").first()
    record = FrameReader(
        io.BytesIO((folder / "bundles" / index_row.bundle).read_bytes())
    ).read(index_row.frame)[index_row.offset :]
    # The corruptions below are synthetic.
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"xxx", b"xyx", 1), 0)
    with pytest.raises(ValueError, match="length"):
        parse_record(record.replace(b"xxx", b"x", 1), 0)
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    writer.write(record)
    writer.finish()
    for corrupt_data in (stream.getvalue()[:-1], stream.getvalue()[1:], b""):
        with pytest.raises(ValueError, match="seek table"):
            FrameReader(io.BytesIO(corrupt_data))


def test_empty_input(spark, tmp_path):
    assert (
        resolve_revisits(
            Archive(spark, str(tmp_path)).write(frame(spark, [], SCHEMA), DATE).read()
        ).collect()
        == []
    )
