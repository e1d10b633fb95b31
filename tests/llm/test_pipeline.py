import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pressgauge.llm import training_set
from tests.helpers import assert_same_rows, collect_rows, list_scratch_tables
from tests.llm.samples import EDGE_CASE_ROWS, make_low_quality_text, make_prose
from tests.llm.test_packing import expected_pieces, collect_and_check_sequences

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(["row", "kept", "score", "length", "doc"], pa.string())
)
SHARED_PASSAGE = make_prose("shared", 60)
CLEAN_ROWS = [
    (doc_id, make_prose(doc_id, 150, lang), lang)
    for doc_id, lang in enumerate(["de", "es"] * 60)
]
SHARED_PASSAGE_ROWS = [
    (doc_id, f"{make_prose(doc_id, 150)}{doc_id % 10}{SHARED_PASSAGE}", "de")
    for doc_id in (200, 201)
]
VALID_EDGE_CASE_ROWS = [
    (None, make_prose(300, 150), "de"),
    (301, make_prose(301, 20_000), None),
    (5, make_prose(302, 150, "es"), "es"),
]
LOW_QUALITY_ROWS = [
    (400 + seed, make_low_quality_text(seed, 150), "de") for seed in range(30)
]
DROPPED_ROWS_BY_STAGE = {
    "quality_rules": LOW_QUALITY_ROWS + [(*row, "de") for row in EDGE_CASE_ROWS],
    "language_id": [(500, " ".join(map(str, range(1000, 1100))), "de")],
    "simhash_near_dedup": [
        CLEAN_ROWS[0],
        (600, CLEAN_ROWS[1][1], "es"),
        (601, CLEAN_ROWS[2][1].replace(" ", "  "), "de"),
    ],
    "suffix_array_dedup": [(700, CLEAN_ROWS[4][1][:400], "de")],
}


def write_documents(folder, rows):
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, len(row[1] or ""), *["mine"] * 5)))
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": [*range(100), 301], "quality": [1] * 101}),
        folder / "labels.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def rows():
    return (
        CLEAN_ROWS
        + SHARED_PASSAGE_ROWS
        + VALID_EDGE_CASE_ROWS
        + [row for dropped in DROPPED_ROWS_BY_STAGE.values() for row in dropped]
    )


def test_each_stage_drops_only_expected_rows(spark, tmp_path, rows):
    folder = write_documents(tmp_path, rows)
    expected = list(rows)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        stage_fn(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        assert spark.read.parquet(f"{folder}/{name}").schema == docs_df.schema
        docs_df = spark.read.parquet(f"{folder}/{name}")
        for row in DROPPED_ROWS_BY_STAGE[name]:
            expected.remove(row)
        if name == "suffix_array_dedup":
            expected[expected.index(SHARED_PASSAGE_ROWS[1])] = (
                201,
                SHARED_PASSAGE_ROWS[1][1].removesuffix(SHARED_PASSAGE),
                "de",
            )
        assert_same_rows(
            docs_df, [(*row, len(row[1]), *["mine"] * 5) for row in expected]
        )

    packed_rows = corpus_pipeline.pack_sequences(spark, docs_df, folder).collect()
    pieces = expected_pieces([row[:2] for row in expected], 2048)
    assert_same_rows([row[:4] for row in packed_rows], [piece[:4] for piece in pieces])
    assert collect_and_check_sequences(packed_rows, 2048)


def test_interrupted_run_resumes_and_writes_documents_and_sequences(
    spark, tmp_path, rows, store, monkeypatch
):
    def instrument_stage(name, stage_fn):
        def wrapper(*args):
            started_stages.append(name)
            result_df = stage_fn(*args)
            if len(started_stages) == 3:
                raise InterruptedError
            return result_df

        return name, wrapper

    folder = write_documents(tmp_path, rows)
    started_stages = []
    tables_before = list_scratch_tables(spark)
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder, store.folder)
    assert store.parts("documents") == store.obsolete_releases() == []
    [checkpoint_path] = store.parts("unfinished")
    packed_df = corpus_pipeline.run(spark, folder, store.folder)
    assert_same_rows(
        corpus_pipeline.run(spark, folder, store.folder), packed_df.collect()
    )
    assert started_stages == stage_names[:3] + stage_names[2:]
    assert (
        store.obsolete_releases() == [str(Path(checkpoint_path).parent)]
        and list_scratch_tables(spark) <= tables_before
    )

    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    cleaned_rows = collect_rows(store.read("documents").select("doc_id", "text"))
    assert len(cleaned_rows) == len(
        CLEAN_ROWS + SHARED_PASSAGE_ROWS + VALID_EDGE_CASE_ROWS
    )
    sequences = dict(store.read("sequences").select("sequence_id", "ids").collect())
    stored_pieces = []
    for row in packed_df.collect():
        stored_pieces.append(
            (
                *row[:4],
                bytes(
                    sequences[row.sequence_id][
                        4 * row.offset : 4 * (row.offset + row.length)
                    ]
                ),
            )
        )
        assert zlib.crc32(stored_pieces[-1][-1]) == row.ids_crc32
    assert_same_rows(stored_pieces, list(expected_pieces(cleaned_rows, 2048)))
    assert sum(map(len, sequences.values())) == sum(
        len(ids) for *_, ids in stored_pieces
    )


def test_changed_input_triggers_rebuild(spark, tmp_path, store):
    stages = [
        ("unchanged", lambda _spark, docs_df, _folder: docs_df),
        corpus_pipeline.STAGES[-1],
    ]
    for count in (1, 2):
        assert (
            training_set.build(
                stages, write_documents(tmp_path, CLEAN_ROWS[:count]), store
            ).count()
            == count
        )
        assert store.read("documents").count() == count


@pytest.mark.parametrize(
    "name, apply",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, apply):
    long_row = VALID_EDGE_CASE_ROWS[1]
    null_row = (1, None, None)
    empty_row = (2, "", "de")
    duplicate_id_row = (5, make_prose(303, 150), "de")
    valid_rows = [
        long_row,
        VALID_EDGE_CASE_ROWS[0],
        VALID_EDGE_CASE_ROWS[2],
        duplicate_id_row,
        CLEAN_ROWS[0],
    ]
    rows = [*valid_rows, CLEAN_ROWS[0], null_row, empty_row]
    expected = {
        "simhash_near_dedup": [*valid_rows, null_row],
        "suffix_array_dedup": rows,
    }.get(name, [*valid_rows, CLEAN_ROWS[0]])
    folder = write_documents(tmp_path, rows)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = apply(spark, docs_df, folder)
    empty_result_df = apply(spark, docs_df.filter("n_chars < 0"), folder)
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )
    if name == "best_fit_packing":
        pieces = expected_pieces([row[:2] for row in rows], 2048)
        assert_same_rows(
            [(*row[:4], bytes(row.ids)) for row in result_df.collect()], list(pieces)
        )
    else:
        assert_same_rows(
            result_df.drop("n_chars"), [(*row, *["mine"] * 5) for row in expected]
        )


def test_fully_filtered_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_documents(tmp_path, [(1, None, None)]))
    assert result_df.collect() == [] and "sequence_id" in result_df.columns
