import logging
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from pressgauge.llm import cell_search, embedding_dedup
from pressgauge.llm.embedding_dedup import (
    CellPartitioner,
    choose_cell_size,
    near_duplicate_vectors,
)
from pressgauge.llm.projection_forest import pack, spill_leaves
from pressgauge.session import distribute_package
from tests.helpers import assert_same_rows, frame, collect_rows, list_scratch_tables
from tests.llm.samples import find_component_ids

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def sample_vectors_at_cosine(rng, unit_vectors, cosine):
    """For each unit vector, sample a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_clustered_vectors(rng, count, topics, cosine):
    """Generate vectors whose pairwise similarity within a topic is approximately ``cosine``."""
    return sample_vectors_at_cosine(
        rng,
        l2_normalize(rng.normal(size=(topics, 48)))[np.arange(count) % topics],
        math.sqrt(cosine),
    )


def make_embeddings_df(spark, matrix):
    return frame(spark, list(enumerate(matrix.tolist())), SCHEMA)


def reference_dedup(matrix):
    adjacency = (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.9).tolist()
    components = find_component_ids(range(len(matrix)), lambda i, j: adjacency[i][j])
    return [
        (vec_id, sum(adjacency[vec_id]) - 1, component, vec_id == component)
        for vec_id, component in enumerate(components)
    ]


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(1500, 48)))
    above = sample_vectors_at_cosine(rng, originals[:1000], 0.9 + 1e-9)
    below = sample_vectors_at_cosine(rng, originals[1000:], 0.9 - 1e-9)
    embeddings_df = make_embeddings_df(spark, np.vstack([originals, above, below]))
    linked_rows = [
        row
        for row in near_duplicate_vectors(
            embeddings_df, recall=0.999, leaf_size=128
        ).collect()
        if row.n_links
    ]
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 1500 < 1000
        for row in linked_rows
    )
    assert len(linked_rows) >= 0.995 * 2000


def test_large_cluster_link_counts_are_exact_across_cliques_cells_and_trees(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CELL", 1200)
    rng = np.random.default_rng(1)
    centre = np.tile(l2_normalize(rng.normal(size=16)), (450, 1))
    cosines = np.concatenate(
        [rng.uniform(0.995, 1, 300), rng.uniform(0.85, 0.99, 150)]
    )[:, None]
    cluster = [
        sample_vectors_at_cosine(rng, centre, cosines),
        centre[:100],
        3 * centre[:5],
    ]
    matrix = np.vstack([rng.normal(size=(1200, 16)), *cluster])
    rng.shuffle(matrix)
    tables_before = list_scratch_tables(spark)
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, matrix), leaf_size=100, recall=1 - 1e-7
    )
    assert_same_rows(result_df, reference_dedup(matrix))
    assert len(list_scratch_tables(spark) - tables_before) == 1


@pytest.mark.parametrize("cell_size", [1000, 200])
def test_isolated_dense_cluster_forms_one_component(spark, monkeypatch, cell_size):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CELL", cell_size)
    rng = np.random.default_rng(10)
    matrix = np.vstack(
        [
            rng.normal(size=(100, 48)),
            make_clustered_vectors(rng, 300, topics=3, cosine=0.99),
        ]
    )
    expected = reference_dedup(matrix)
    assert sum(is_kept for *_, is_kept in expected) == 103
    assert_same_rows(
        near_duplicate_vectors(make_embeddings_df(spark, matrix)), expected
    )


def test_meets_default_recall_on_clustered_vectors_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CELL", 1000)
    matrix = make_clustered_vectors(
        np.random.default_rng(2), 4000, topics=6, cosine=0.85
    )
    true_link_counts = (matrix @ matrix.T >= 0.9).sum(axis=1) - 1
    actual = sorted(near_duplicate_vectors(make_embeddings_df(spark, matrix)).collect())
    assert all(row.n_links <= true_link_counts[row.vec_id] for row in actual)
    assert sum(row.n_links for row in actual) >= 0.95 * true_link_counts.sum() > 10_000
    assert_same_rows(
        near_duplicate_vectors(make_embeddings_df(spark, matrix).repartition(3)), actual
    )


@pytest.mark.parametrize(
    ("cell_size", "settings"), [(3000, {}), (800, {}), (400, {"max_trees": 1})]
)
def test_finds_all_links_within_and_across_cells(
    spark, monkeypatch, cell_size, settings
):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CELL", cell_size)
    rng = np.random.default_rng(8)
    originals = l2_normalize(rng.normal(size=(900, 48)))
    above = sample_vectors_at_cosine(rng, originals[:800], 0.9 + 1e-9)
    below = sample_vectors_at_cosine(rng, originals[800:], 0.9 - 1e-9)
    dense_cluster = sample_vectors_at_cosine(
        rng, np.tile(originals[0], (400, 1)), rng.uniform(0.92, 1, (400, 1))
    )
    matrix = np.vstack(
        [
            originals,
            above,
            below,
            sample_vectors_at_cosine(rng, above[:200], 0.901),
            dense_cluster,
            above[:100],
        ]
    )
    assert_same_rows(
        near_duplicate_vectors(make_embeddings_df(spark, matrix), **settings),
        reference_dedup(matrix),
    )


def test_non_exhaustive_search_meets_default_recall(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CELL", 1000)
    matrix = make_clustered_vectors(
        np.random.default_rng(2), 4000, topics=6, cosine=0.85
    )
    true_link_counts = (matrix @ matrix.T >= 0.9).sum(axis=1) - 1
    actual = sorted(
        near_duplicate_vectors(
            make_embeddings_df(spark, matrix), exhaustive=False
        ).collect()
    )
    assert all(row.n_links <= true_link_counts[row.vec_id] for row in actual)
    assert (
        true_link_counts.sum()
        > sum(row.n_links for row in actual)
        >= 0.95 * true_link_counts.sum()
    )
    assert_same_rows(
        near_duplicate_vectors(
            make_embeddings_df(spark, matrix).repartition(3), exhaustive=False
        ),
        actual,
    )


def test_warns_when_max_trees_is_too_low_for_target_recall(spark, monkeypatch, caplog):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CELL", 200)
    with caplog.at_level(logging.WARNING, "pressgauge"):
        near_duplicate_vectors(
            make_embeddings_df(
                spark, make_clustered_vectors(np.random.default_rng(3), 400, 1, 0.85)
            ),
            max_trees=1,
        )
    assert "1 trees over 400 different vectors reached a recall of 0." in caplog.text


@pytest.mark.parametrize(
    "cosine", [0.1, 0.85, 1], ids=["spread", "clustered", "parallel"]
)
def test_oversized_cells_are_split_at_per_cell_medians(spark, cosine):
    rng = np.random.default_rng(4)
    matrix = make_clustered_vectors(rng, 16_000, topics=3, cosine=cosine) * rng.uniform(
        1, 2, (16_000, 1)
    )
    distribute_package(spark)
    nodes_df = spark.createDataFrame(
        pa.table({"vector": pack(pa.array(matrix.tolist()))})
    )
    nodes_df = nodes_df.withColumn("lot", xxhash64("vector"))
    partitioner = CellPartitioner(nodes_df, len(matrix), cell_size=512, seed=0)
    cells_df = partitioner.split_crowded(partitioner.route(nodes_df, tree=1), tree=1)
    sizes = dict(cells_df.groupBy("cell").count().collect())
    assert sorted(sizes) == list(range(32)) and sum(sizes.values()) == len(matrix)
    assert 250 < min(sizes.values()) and max(sizes.values()) < 850


def test_cells_are_large_only_in_a_large_table_of_short_vectors_with_few_links():
    assert choose_cell_size(10**9, mean_bytes=257, most_links=100) == 65_536
    assert choose_cell_size(10**9, mean_bytes=257, most_links=10**8) == 16_384
    assert choose_cell_size(10**9, mean_bytes=4097, most_links=0) < 5000
    assert choose_cell_size(200_000, mean_bytes=257, most_links=0) == 25_000
    assert choose_cell_size(0, mean_bytes=1, most_links=0) == 16_384


@pytest.mark.parametrize("spill", [0, 0.1])
def test_leaves_are_balanced_and_overlap_by_spill_fraction_for_uncentred_vectors(spill):
    rng = np.random.default_rng(5)
    leaves = spill_leaves(
        l2_normalize(rng.normal(size=(8000, 32)) + 0.7), 250, spill, rng
    )
    assert 125 < leaves.shape[1] <= 250 and len(np.unique(leaves)) == 8000
    assert leaves.size == pytest.approx(
        8000 * (1 + 2 * spill) ** math.log2(len(leaves)), rel=0.02
    )


def test_cell_search_counts_each_owned_pair_once_across_overlapping_leaves():
    rng = np.random.default_rng(6)
    unit_vectors = make_clustered_vectors(rng, 900, 2, 0.88)
    copy_counts = rng.integers(1, 5, 900)
    previous_cells = rng.integers(6, size=(900, 2))
    clique_ids = np.where(np.arange(900) < 300, np.arange(900) % 2, -1 - np.arange(900))
    link_counts, roots = cell_search.search(
        cell_search.Members(unit_vectors, copy_counts, clique_ids, previous_cells),
        0.9,
        1,
        30,
        0.1,
        rng,
    )
    owned_pairs = (
        (unit_vectors @ unit_vectors.T >= 0.9)
        & (clique_ids[:, None] != clique_ids)
        & (previous_cells[:, None] != previous_cells).all(axis=2)
    )
    assert link_counts.tolist() == (owned_pairs @ copy_counts).tolist()
    assert roots.tolist() == find_component_ids(
        range(900), lambda i, j: owned_pairs[i, j]
    )


def test_cell_search_counts_links_missed_by_subtrees():
    rng = np.random.default_rng(9)
    originals = l2_normalize(rng.normal(size=(700, 48)))
    unit_vectors = np.vstack(
        [originals, sample_vectors_at_cosine(rng, originals, 0.901)]
    )
    indices = np.arange(1400)
    members = cell_search.Members(
        unit_vectors, np.ones_like(indices), -1 - indices, np.zeros((1400, 0))
    )
    link_counts, roots = cell_search.search(members, 0.9, 0.5, 30, 0.04, rng)
    assert link_counts.tolist() == [1] * 1400
    assert roots.tolist() == (indices % 700).tolist()


@pytest.mark.parametrize("leaf_size", [2, 64, 65, 200, 3000])
def test_verifier_emits_each_link_once_per_leaf_for_any_leaf_size(leaf_size):
    rng = np.random.default_rng(7)
    unit_vectors = make_clustered_vectors(rng, 2100, 3, 0.87)
    verifier = cell_search.CosineVerifier(unit_vectors, 0.9)
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)
    leaves = spill_leaves(verifier.singles, leaf_size, 0.1, rng)
    expected = [
        pair
        for leaf in leaves
        for pair in leaf[np.argwhere(adjacency[np.ix_(leaf, leaf)])].tolist()
    ]
    assert (
        sorted(np.hstack(list(verifier.within(leaves))).T.tolist())
        == sorted(expected)
        != []
    )


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_embeddings * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (None, [1e-300, 0.0]),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
        (23, [0.0, 1.0]),
        (None, None),
        (24, [1.0]),
    ]
    embeddings_df = frame(spark, rows, SCHEMA).withColumns(
        {"kept": lit("mine"), "vector": lit("mine")}
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23, 23, 24]]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (None, 0, None, False),
    ]
    assert_same_rows(near_duplicate_vectors(embeddings_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(near_duplicate_vectors(frame(spark, [], SCHEMA))) == []
