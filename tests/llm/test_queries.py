"""Validate each predefined query on the supplied tables against brute-force results, SQL or held-out labels."""

import random
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pressgauge.llm import queries
from pressgauge.llm.bpe import tokenizer_file
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    measure_shuffle_bytes,
    read_input_rows,
)
from tests.llm import test_embedding_dedup, test_simhash, test_suffix_dedup
from tests.llm.samples import noise
from tests.llm.test_bpe import reference_round_trip
from tests.llm.test_hilbert_shards import collect_and_check_shards
from tests.llm.test_packing import expected_pieces, collect_and_check_sequences
from tests.llm.test_quality_rules import reference_base_metrics


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return [
        (row["doc_id"], row["text"]) for row in read_input_rows(folder, "documents")
    ]


@pytest.fixture(scope="module")
def quality(folder):
    return {row["doc_id"]: row["quality"] for row in read_input_rows(folder, "labels")}


@pytest.fixture
def run(spark, folder):
    def check_schema_and_collect(query, schema):
        result_df = query(spark, folder)
        assert (
            ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes) == schema
        )
        return result_df.collect()

    return check_schema_and_collect


@pytest.fixture(scope="module")
def labelled_noise(tmp_path_factory):
    """Return a data folder with 20,000 labelled 1,000-byte texts, 10% of them labelled high quality."""
    folder = tmp_path_factory.mktemp("noise")
    doc_ids = np.arange(20_000)
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": list(map(noise, doc_ids.tolist()))}),
        folder / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": doc_ids, "quality": (doc_ids % 10 == 0).astype(int)}),
        folder / "labels.parquet",
    )
    return str(folder)


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_repeated_passages(run, texts):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            texts, test_suffix_dedup.brute_force(texts, 100)
        )
    ]
    assert_same_rows(run(queries.repeated_passages, schema), expected)


def test_document_languages(run, folder):
    rows = run(
        queries.document_languages,
        "doc_id bigint, held_out boolean, lang_pred string, score double",
    )
    languages = {
        row["doc_id"]: row["lang"] for row in read_input_rows(folder, "documents")
    }
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, assign_fold(doc_id, 5) == 0) for doc_id in languages],
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_language_id_and_filter_tolerate_noisy_labels(spark, folder, tmp_path):
    docs = read_input_rows(folder, "documents")
    for row in random.Random(0).sample(
        [row for row in docs if assign_fold(row["doc_id"], 5)], 200
    ):
        row["lang"] = f"stray {row['doc_id']}"
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    predictions = {
        row.doc_id: row.lang_pred
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    }
    assert (
        np.mean(
            [
                predictions[row["doc_id"]] == row["lang"]
                for row in docs
                if not assign_fold(row["doc_id"], 5)
            ]
        )
        >= 0.98
    )
    filtered_df = corpus_pipeline.filter_language(
        spark, queries.read_documents(spark, str(tmp_path)), str(tmp_path)
    )
    assert filtered_df.filter("lang NOT LIKE 'stray%'").count() >= 0.98 * (
        len(docs) - 200
    )


def test_packed_sequences(run, texts):
    position_fields = "sequence_id bigint, offset bigint"
    schema = f"doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, {position_fields}"
    rows = run(queries.packed_sequences, schema)
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(texts, 2048)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        len(collect_and_check_sequences(rows, 2048))
        <= sum(row.length for row in rows) // 2048 + 2
    )


def test_embedding_duplicates(run, folder):
    rows = run(
        queries.embedding_duplicates,
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    )
    vectors = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_input_rows(folder, "embeddings")
    )
    assert_same_rows(
        rows,
        test_embedding_dedup.reference_dedup(
            np.array([vector for _, vector in vectors])
        ),
    )


def test_embedding_duplicates_detects_injected_duplicates(spark, folder, tmp_path):
    rng = np.random.default_rng(0)
    originals = np.array(
        [row["embedding"] for row in read_input_rows(folder, "embeddings")]
    )
    near_duplicates = test_embedding_dedup.sample_vectors_at_cosine(
        rng, test_embedding_dedup.l2_normalize(originals[:60]), 0.94
    )
    matrix = np.vstack(
        [
            originals,
            near_duplicates,
            test_embedding_dedup.sample_vectors_at_cosine(
                rng, near_duplicates[:20], 0.94
            ),
            originals[55:65],
        ]
    )
    vectors = pa.array(matrix.tolist(), pa.list_(pa.float32()))
    pq.write_table(
        pa.table({"vec_id": range(len(matrix)), "embedding": vectors}),
        tmp_path / "embeddings.parquet",
    )
    expected = test_embedding_dedup.reference_dedup(np.array(vectors.to_pylist()))
    assert sum(not is_kept for *_, is_kept in expected) >= 90
    assert_same_rows(queries.embedding_duplicates(spark, str(tmp_path)), expected)


def test_token_round_trip(run, texts):
    rows = run(
        queries.token_round_trip,
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    expected = []
    for doc_id, text in texts:
        token_ids, decoded = reference_round_trip(tokenizer, text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), decoded)
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(rows, expected)


def test_quality_verdicts(run, texts, quality):
    count_fields = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    schema = f"doc_id bigint, {count_fields}, base_failed boolean, kept boolean, log_ratio double"
    rows = run(queries.quality_verdicts, schema)
    assert_same_rows(
        [row[:7] for row in rows],
        [(doc_id, *reference_base_metrics(text)) for doc_id, text in texts],
    )
    assert not any(row.kept for row in rows if row.base_failed)
    for label, min_recall in ((1, 0.99), (0, 0.7)):
        is_correct = [
            row.kept == label
            for row in rows
            if not row.base_failed and quality.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


@pytest.mark.parametrize(
    "query, moved_texts",
    [(queries.quality_verdicts, 2000), (queries.quality_scores, 2 * 4000)],
)
def test_large_label_table_shuffles_only_selected_texts(
    spark, request, monkeypatch, labelled_noise, query, moved_texts
):
    monkeypatch.setattr(queries, "use_every_core", lambda docs_df, _key: docs_df)
    baseline_rows = collect_rows(query(spark, labelled_noise))
    request.getfixturevalue("nothing_is_small")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: assert_same_rows(query(spark, labelled_noise), baseline_rows)
    )
    assert shuffle_bytes < 1.3 * 1000 * moved_texts


def test_document_shards(run, texts):
    shard_fields = "law string, shard int, slot bigint, grown_shard int, curve bigint"
    rows = run(
        queries.document_shards,
        f"doc_id bigint, size bigint, text_crc32 bigint, {shard_fields}",
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    shard_sizes = [len(collect_and_check_shards(rows)[shard]) for shard in range(24)]
    assert max(shard_sizes) - min(shard_sizes) <= 1 and sum(shard_sizes) == len(texts)


def test_quality_scores(run, texts, quality):
    rows = run(
        queries.quality_scores,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, assign_fold(doc_id, 3) == 1) for doc_id, _ in texts],
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and quality.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9


def test_simhash_groups(run, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in test_simhash.brute_force(texts)
    ]
    assert_same_rows(
        run(
            queries.simhash_groups,
            "doc_id bigint, fingerprint string, component_id bigint",
        ),
        expected,
    )


def test_archived_pages(run, folder):
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/pages.parquet").create_view("pages")
        assert_same_rows(
            run(queries.archived_pages, schema),
            connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall(),
        )


def test_infilling_examples(run, folder):
    length_fields = "prefix_chars bigint, middle_chars bigint"
    digest_fields = "output_sha256 string, restored_sha256 string"
    rows = run(
        queries.infilling_examples,
        f"doc_id bigint, n bigint, form string, {length_fields}, {digest_fields}",
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        assert_same_rows(
            rows, connection.sql(queries.INFILLING_EXAMPLES_SQL).fetchall()
        )
