"""Verify that results are unchanged when shuffle output is lost mid-query, as happens on executor failure."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pressgauge.llm import embedding_dedup, queries
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.test_embedding_dedup import make_clustered_vectors
from tests.test_recovery import losing_shuffle_output


def assert_recovers(spark, query, folder):
    baseline_rows = collect_rows(query(spark, folder))
    with losing_shuffle_output(spark):
        assert_same_rows(query(spark, folder), baseline_rows)
    return baseline_rows


@pytest.mark.parametrize(
    "query",
    # These queries drop superseded tables, use random numbers, number rows per partition or write files from tasks.
    [
        queries.repeated_passages,
        queries.packed_sequences,
        queries.document_shards,
        queries.archived_pages,
        queries.simhash_groups,
        corpus_pipeline.run,
    ],
)
def test_stage_recomputation_preserves_results(spark, data_root, query):
    assert_recovers(spark, query, str(data_root / "sf0.001"))


def test_tree_recomputation_preserves_embedding_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CELL", 400)
    matrix = make_clustered_vectors(
        np.random.default_rng(0), 800, topics=8, cosine=0.86
    )
    pq.write_table(
        pa.table({"vec_id": range(800), "embedding": matrix.tolist()}),
        tmp_path / "embeddings.parquet",
    )
    assert (
        sum(
            row[1]
            for row in assert_recovers(
                spark, queries.embedding_duplicates, str(tmp_path)
            )
        )
        > 1000
    )
