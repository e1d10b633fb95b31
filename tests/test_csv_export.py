import csv
import gzip
import random
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import count

from pressgauge.operators.profiling import null_profile, aggregate_columns
from pressgauge.queries import incremental, ingestion
from pressgauge.sources import csv_export
from pressgauge.sources.csv_export import (
    write_landing_files,
    read_export,
    read_inferred,
    stream_export,
)
from pressgauge.sources.schema import ARTICLE_SCHEMA
from tests import brute_force
from tests.awkward_data import HEADER, to_csv_record, write_tables
from tests.helpers import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_rows,
    read_input_rows,
)

RECORD_SCHEMA = "record_id bigint, file_name string, record_text string"


def read_data_records(data_dir):
    return [
        row
        for row in read_input_rows(data_dir, "article_csv")
        if not row["record_text"].startswith(",source_id,")
    ]


def test_ingestion_matches_reference_parser(spark, data_dir):
    articles_df = ingestion.article_csv_ingest(spark, data_dir)
    assert articles_df.schema == ARTICLE_SCHEMA
    assert_same_rows(
        articles_df,
        [
            brute_force.parse_record(row["record_text"])
            for row in read_data_records(data_dir)
        ],
    )


def test_schema_violations_match_reference(spark, data_dir):
    expected = [
        (row["record_id"], row["file_name"], *violation)
        for row in read_data_records(data_dir)
        for violation in brute_force.find_record_violations(row["record_text"])
    ]
    assert expected
    assert_same_rows(ingestion.csv_parse_problems(spark, data_dir), expected)


def test_streaming_record_routing_matches_reference(spark, data_dir):
    expected = []
    for row in read_data_records(data_dir):
        news_id, _, source, _, title, *rest = brute_force.parse_record(
            row["record_text"]
        )
        counters = rest[-4:]
        status = (
            "bad_source"
            if source in (None, "460.0")
            else "no_counters" if counters == [None] * 4 else "clean"
        )
        expected.append(
            (
                news_id,
                source,
                title,
                None if None in counters else sum(counters),
                status,
            )
        )
    assert_same_rows(incremental.stream_csv_ingest(spark, data_dir), expected)


def test_landing_writes_one_file_per_name_with_the_header_first(spark, tmp_path):
    records = [(3, "a", "3,z"), (1, "a", '1,"x\r\ny"'), (2, "a", HEADER), (4, "b", "4")]
    write_landing_files(
        frame(spark, records, RECORD_SCHEMA).repartition(3), str(tmp_path / "out")
    )
    contents = {
        path.parent.name: gzip.decompress(path.read_bytes()).decode()
        for path in tmp_path.rglob("*.gz")
    }
    assert contents == {
        "file_name=a": f'{HEADER}\n1,"x\r\ny"\n3,z\n',
        "file_name=b": "4\n",
    }


def test_large_landing_partition_is_one_file_readable_by_both_readers(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [
        (0, "big", HEADER),
        *((n, "big", f"{n},code" + "," * 13) for n in range(1, 120_001)),
    ]
    write_landing_files(frame(spark, records, RECORD_SCHEMA), str(tmp_path / "out"))
    assert len(list(tmp_path.rglob("*.gz"))) == 1
    for reader in (read_export, read_inferred):
        articles_df = reader(spark, str(tmp_path / "out"))
        assert articles_df.columns == ARTICLE_SCHEMA.names
        assert sorted(articles_df.select("news_id").toArrow()[0].to_pylist()) == list(
            range(1, 120_001)
        )


def test_all_readers_treat_wide_and_header_like_records_as_data(spark, tmp_path):
    # Synthetic records: none has the raw header prefix, even where the leading fields parse to the same values.
    texts = [
        '"",source_id,Wire' + ",1" * 12,
        ',"source_id",Wire' + ",1" * 12,
        ",source_id",
        "5,a,Wire" + ",1" * 25_000,
    ]
    rows = [
        {"record_id": n, "file_name": "a", "record_text": text}
        for n, text in enumerate([*texts, ",source_id,"])
    ]
    input_dir = write_tables(tmp_path, {"article_csv": pa.Table.from_pylist(rows)})
    assert_same_rows(
        ingestion.article_csv_ingest(spark, input_dir),
        map(brute_force.parse_record, texts),
    )
    routed_df = incremental.stream_csv_ingest(spark, input_dir).select(
        "total_engagements", "status"
    )
    assert_same_rows(routed_df, [(4, "clean")] * 3 + [(None, "bad_source")])
    expected = [
        (n, "a", *violation)
        for n, text in enumerate(texts)
        for violation in brute_force.find_record_violations(text)
    ]
    assert_same_rows(ingestion.csv_parse_problems(spark, input_dir), expected)


@pytest.mark.parametrize("filler", ["1", ""], ids=["filled", "blank"])
def test_header_detection_is_independent_of_field_count(spark, tmp_path, filler):
    # Synthetic records with 1 to 200 fields. Only those with the first prefix are headers.
    prefixes = [
        ",source_id",
        '"",source_id',
        ',"source_id"',
        " ,source_id",
        ",source_id ",
    ]
    texts = [
        '""',
        "7",
        *(
            prefix + f",{filler}" * extra_fields
            for prefix in prefixes
            for extra_fields in range(199)
        ),
    ]
    expected = [
        brute_force.parse_record(text)
        for text in texts
        if not text.startswith(",source_id,")
    ]
    assert len(expected) == len(texts) - 198
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "a.csv").write_text("\n".join(texts))
    articles_df = read_export(spark, str(tmp_path / "export"))
    assert_same_rows(articles_df, expected)
    assert articles_df.count() == articles_df.select("title").count() == len(expected)

    writer = stream_export(spark, str(tmp_path / "export")).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        str(tmp_path / "streamed"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(str(tmp_path / "streamed")), expected)


@pytest.mark.parametrize("largest, is_spread", [(10, False), (5000, True)])
def test_rows_are_repartitioned_when_file_sizes_are_skewed(
    spark, tmp_path, monkeypatch, largest, is_spread
):
    monkeypatch.setattr(csv_export, "SPREAD_FROM_BYTES", 100)
    for file_index, num_records in enumerate(
        [largest] + [10] * spark.sparkContext.defaultParallelism
    ):
        (tmp_path / f"{file_index}.csv").write_text("1,code\n" * num_records)
    is_spread &= spark.sparkContext.defaultParallelism > 2
    assert (
        "Exchange" in get_physical_plan(read_export(spark, str(tmp_path)))
    ) == is_spread


def test_single_large_file_is_repartitioned_after_parsing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_export, "SPREAD_FROM_BYTES", 100)
    path = tmp_path / "export.csv"
    path.write_text("".join(f"{n},code\n" for n in range(100)))
    articles_df = read_export(spark, str(path))
    assert articles_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(row.news_id for row in articles_df.collect()) == list(range(100))


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
@pytest.mark.parametrize("is_given", [True, False], ids=["given", "detected"])
def test_lf_and_crlf_both_terminate_records(spark, tmp_path, line_break, is_given):
    path = tmp_path / "export.csv"
    record = '1,,Wire,,,,,,2024-03-04T01:00:00+01:00,"a\r\nb",1,2,3,4,5.0'
    path.write_bytes(line_break.join([HEADER, record, ""]).encode())
    (row,) = read_export(spark, str(path), line_break if is_given else None).collect()
    assert (row.published_at, row.engagement_comment_plugin_count) == (
        datetime(2024, 3, 4),
        5,
    )
    assert row.content == "a\r\nb"


def test_schema_inference_names_index_column_and_infers_types(spark, tmp_path):
    path = tmp_path / "export.csv.gz"
    path.write_bytes(
        gzip.compress(b',the.title,shares\n0,"a\n""b""",6.0\n1,"",NA\n2, c ,\n')
    )
    df = read_inferred(spark, str(path))
    assert df.dtypes == [
        ("news_id", "int"),
        ("the.title", "string"),
        ("shares", "double"),
    ]
    assert collect_rows(df) == [(0, 'a\n"b"', 6.0), (1, None, None), (2, "c", None)]
    assert_same_rows(
        null_profile(df), [("news_id", 0), ("the.title", 1), ("shares", 2)]
    )
    assert ("the.title", "n", 2) in collect_rows(aggregate_columns(df, {"n": count}))


def test_inferred_columns_match_header(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    profile = {
        row.column_name: row
        for row in ingestion.inferred_export_columns(spark, input_dir).collect()
    }
    assert list(profile) == ARTICLE_SCHEMA.names
    assert profile["news_id"].data_type == "int"
    authors = [
        brute_force.parse_record(row["record_text"])[3]
        for row in read_data_records(input_dir)
    ]
    assert profile["author"].n_null == authors.count(None)


def test_random_special_characters_round_trip(spark, tmp_path):
    # Synthetic records made up mostly of CSV special characters.
    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "a",
        "6",
        "NA",
        "é",
        "#",
        "\ufffe",
        "\uffff",
        "1",
    ]
    texts = [
        to_csv_record(
            [
                "".join(rng.choices(tokens, k=rng.randrange(5)))
                for _ in range(rng.choice([1, 9, 15, 15, 17]))
            ],
            rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        for _ in range(4000)
    ]
    records_df = frame(
        spark, [(n, "a.csv", text) for n, text in enumerate(texts)], RECORD_SCHEMA
    )
    write_landing_files(records_df, str(tmp_path / "out"))
    assert_same_rows(
        read_export(spark, str(tmp_path / "out"), "\n"),
        map(brute_force.parse_record, texts),
    )
    expected = [
        (n, "a.csv", *violation)
        for n, text in enumerate(texts)
        for violation in brute_force.find_record_violations(text)
    ]
    assert_same_rows(csv_export.find_schema_violations(records_df), expected)
