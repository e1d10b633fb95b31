import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from pressgauge.llm import components, hamming_trie
from pressgauge.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.helpers import assert_same_rows, frame, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_prose,
    find_component_ids,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % (1 << 64)).bit_count()


def brute_force(rows):
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    return list(
        zip(
            doc_ids,
            fingerprints,
            find_component_ids(
                doc_ids,
                lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= 3,
            ),
        )
    )


def test_groups_match_brute_force(spark):
    rows = [
        (doc_id, f"{make_prose(doc_id % 5, 900)} {make_prose(doc_id, doc_id // 5)}")
        for doc_id in range(60)
    ]
    rows += [
        (70, rows[0][1].upper()),
        (71, "a b c " * 70_000),
        (72, "two words"),
        (73, "TWO\n\nwords"),
        *EDGE_CASE_ROWS,
    ]
    expected = [
        (doc_id, signed(fingerprint), component_id)
        for doc_id, fingerprint, component_id in brute_force(rows)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    docs_df = make_documents_df(spark, rows).withColumns(
        {"fingerprint": lit(1), "node": lit(1), "own": lit(1)}
    )
    assert_same_rows(near_duplicate_groups(docs_df), expected)


@pytest.mark.parametrize(
    "budget, per_task", [(0, 50_000), (3, 50_000), (6, 50_000), (3, 150)]
)
def test_trie_join_components_match_all_pairs_comparison(
    spark, monkeypatch, budget, per_task
):
    monkeypatch.setattr(hamming_trie, "FINGERPRINTS_PER_TASK", per_task)
    rng = random.Random(budget)
    centres = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(20))]
    perturbed = (
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for centre in centres * 10
    )
    dense_cluster = (
        centres[2] ^ rng.getrandbits(64) & 0xF0F0_FF0F_FF00 for _ in range(500)
    )
    fingerprints = sorted(map(signed, {*perturbed, *dense_cluster}))

    edges = collect_rows(
        hamming_trie.spanning_links(
            frame(spark, [(value,) for value in fingerprints], "node long"), budget
        )
    )
    undirected_edges = {*edges, *((b, a) for a, b in edges)}
    expected = find_component_ids(
        fingerprints,
        lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= budget,
    )
    assert (
        find_component_ids(
            fingerprints,
            lambda i, j: (fingerprints[i], fingerprints[j]) in undirected_edges,
        )
        == expected
    )


@pytest.mark.parametrize(
    "count, layout",
    [(0, (4, 1)), (10**8, (4, 1)), (4 * 10**10, (5, 2)), (10**12, (6, 3))],
)
def test_block_count_scales_with_corpus_size(count, layout):
    assert hamming_trie.choose_blocks(count, budget=3) == layout


@pytest.mark.parametrize("layout", [(4, 1), (5, 2), (6, 3), (7, 4)])
def test_each_block_layout_finds_exactly_the_pairs_within_max_distance(
    spark, monkeypatch, layout
):
    monkeypatch.setattr(hamming_trie, "choose_blocks", lambda count, budget: layout)
    rng = random.Random(0)
    originals = [rng.getrandbits(64) for _ in range(3000)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 3, 4])))
        for _ in originals
    ]
    pairs = [
        sorted([signed(value), signed(value ^ mask)])
        for value, mask in zip(originals, flip_masks)
    ]
    edges_df = hamming_trie.spanning_links(
        frame(spark, [(value,) for pair in pairs for value in pair], "node long"), 3
    )
    assert {(b, a) for a, b in collect_rows(edges_df)} == {
        (a, b) for a, b in pairs if hamming_distance(a, b) <= 3
    }


@pytest.mark.parametrize("links_per_task", [0, 100])
def test_single_task_and_distributed_components_match(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    nodes_df = frame(
        spark,
        [(1, 30), (2, None), (3, 10), (4, 40), (5, None), (6, None), (7, 70)],
        "node long, id long",
    )
    edges_df = frame(spark, [(1, 2), (2, 3), (4, 3), (3, 4), (5, 6)], "a long, b long")
    expected = [(1, 10), (2, 10), (3, 10), (4, 10), (5, None), (6, None), (7, 70)]
    assert_same_rows(
        components.propagate_component_min(nodes_df, edges_df, "id"), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first_text, second_text, third_text = (make_prose(seed, 300) for seed in range(3))
    rows = [
        (2, first_text, "a"),
        (1, first_text.replace(" ", "  "), "b"),
        (None, first_text, "c"),
        (5, second_text, "d"),
        (5, second_text, "d"),
    ]
    rows += [(None, third_text, "e"), (7, None, "f"), (8, "", "g")]
    deduplicated_df = drop_near_duplicates(
        frame(spark, rows, "doc_id long, text string, variant string")
    )
    assert_same_rows(deduplicated_df, [rows[1], rows[3], rows[5], rows[6]])


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
