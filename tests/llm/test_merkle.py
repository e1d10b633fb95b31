from hashlib import sha256

import pytest
from pyspark.sql.functions import col, create_map, lit

from pressgauge.llm import merkle
from tests.helpers import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_rows,
    list_scratch_tables,
)
from tests.llm.samples import EDGE_CASE_ROWS


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def hash_leaf(*fields):
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_reference_tree(leaves, arity):
    """Build a Merkle tree bottom-up and return its root and each leaf's proof as ``before, after`` sibling hashes."""
    proofs, positions, nodes = [[] for _ in leaves], range(len(leaves)), leaves
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def reference_proofs(rows, arity):
    """Return each ``source, doc_id, leaf`` row with its expected ``subroot, root, proof`` appended."""
    sources = sorted(
        {row[0] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is not None, row[1], row[2]))
    rows_by_source = [
        [row for row in sorted_rows if row[0] == source] for source in sources
    ]
    subtrees = [
        build_reference_tree([row[2] for row in source_rows], arity)
        for source_rows in rows_by_source
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (*row, subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            rows_by_source, subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def compute_root_from_proof(leaf, proof):
    for left_siblings, right_siblings in proof:
        leaf = digest(left_siblings, leaf, right_siblings)
    return leaf


def make_leaves(spark, sizes):
    rows = [
        (f"s{source}", -7 * n, digest(f"{source} {n}"))
        for source, size in enumerate(sizes)
        for n in range(size)
    ]
    return rows, frame(spark, rows, "source string, doc_id long, leaf string")


@pytest.mark.parametrize(
    "sizes, arity",
    [
        ([1], 3),
        ([10], 3),
        ([1, 1, 1, 1], 3),
        ([1, 2, 3, 4, 9, 10, 27, 28, 1, 800], 3),
        ([70, 1, 5], 2),
    ],
)
def test_proofs_match_reference(spark, sizes, arity):
    rows, leaves_df = make_leaves(spark, sizes)
    proofs_df = merkle.with_proofs(leaves_df, arity).withColumn(
        "folded", merkle.root_from_proof(col("leaf"), col("proof"))
    )
    assert_same_rows(
        proofs_df, [(*row, row[4]) for row in reference_proofs(rows, arity)]
    )


def test_large_source_is_partitioned_when_broadcast_is_disabled(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(merkle, "NODES_PER_BLOCK", 8)
    monkeypatch.setattr(merkle, "LEAVES_PER_LANE", 7)
    rows, leaves_df = make_leaves(spark, [3, 600, 1, 8, 9, 64, 65])
    proofs_df = merkle.with_proofs(leaves_df.repartition(5))
    # Pointer doubling covers the 13 tree levels in four joins.
    assert get_physical_plan(proofs_df).count(
        "SortMergeJoin"
    ) == 4 and "SinglePartition" not in get_physical_plan(proofs_df)
    assert_same_rows(proofs_df, reference_proofs(rows, 2))


def test_handles_edge_case_rows_and_sources(spark):
    # In UTF-8 byte order, the full-width letter sorts before the emoji; in UTF-16 it would sort after.
    sources = [None, "", "Z", "a", "ａ", "😀"]
    rows = [
        (source, *row)
        for source in sources
        for row in [*EDGE_CASE_ROWS, (1, "-"), (2, "long " * 200_000)]
    ]
    docs_df = frame(spark, rows, "source string, doc_id long, text string")
    leaves_df = docs_df.select(
        "source", "doc_id", merkle.leaf_digest(docs_df.columns).alias("leaf")
    )
    conflicting_columns = {
        "row": create_map(lit(1), lit(2)),
        "level": lit("mine"),
        "root": lit("mine"),
    }
    proofs_df = merkle.with_proofs(leaves_df.withColumns(conflicting_columns), arity=3)
    assert proofs_df.columns == [
        "source",
        "doc_id",
        "leaf",
        "row",
        "level",
        "subroot",
        "root",
        "proof",
    ]
    assert_same_rows(
        proofs_df.drop("row", "level"),
        reference_proofs([(*row[:2], hash_leaf(*row)) for row in rows], 3),
    )
    assert collect_rows(merkle.with_proofs(leaves_df.limit(0))) == []


def test_verify_detects_changed_rows_added_rows_and_forged_proofs(spark, tmp_path):
    rows, leaves_df = make_leaves(spark, [6, 3])
    merkle.with_proofs(leaves_df).write.parquet(str(tmp_path / "manifest"))
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    # Simulate tampering: change one row, add one, and change another along with its manifest entry.
    tampered_rows = [
        (*rows[0][:2], digest("changed")),
        ("s0", 99, digest("added")),
        (*rows[1][:2], digest("forged")),
    ]
    tampered_df = frame(
        spark, tampered_rows + rows[2:], "source string, doc_id long, leaf string"
    )
    verified_df = merkle.verify(
        tampered_df,
        manifest_df.replace(rows[1][2], digest("forged"), "leaf"),
        manifest_df.first().root,
    )
    assert_same_rows(
        verified_df,
        [(*row, False) for row in tampered_rows] + [(*row, True) for row in rows[2:]],
    )


def test_diff_reports_changed_added_duplicated_and_deleted_rows(spark):
    rows = (
        make_leaves(spark, [6, 3])[0]
        + [(None, None, digest("nameless"))] * 3
        + [("s1", 5, "")]
    )
    # Simulate tampering: change, delete, duplicate and add one row each, and drop two of three identical rows.
    retained_rows = [*rows[2:10], ("s1", 5, None)]
    tampered_rows = [
        (*rows[0][:2], digest("changed")),
        rows[2],
        ("new", 1, digest("added")),
        *retained_rows,
    ]
    tampered_df, manifest_df = (
        frame(spark, data, "source string, doc_id long, leaf string")
        for data in (tampered_rows, rows)
    )
    tables_before = list_scratch_tables(spark)
    diff_df = merkle.diff_against_manifest(
        tampered_df.withColumn("sign", lit("mine")),
        manifest_df,
        reference_proofs(rows, 2)[0][4],
    )
    expected = [
        ("s0", 0, "changed", 1, 1),
        ("s0", -7, "missing", 0, 1),
        ("s0", -14, "added", 1, 0),
    ]
    assert_same_rows(
        diff_df, [*expected, ("new", 1, "added", 1, 0), (None, None, "missing", 0, 2)]
    )
    assert list_scratch_tables(spark) == tables_before


def test_diff_raises_when_row_is_deleted_from_both_data_and_manifest(spark):
    rows, leaves_df = make_leaves(spark, [5])
    tampered_df = leaves_df.filter("doc_id <> 0")
    with pytest.raises(ValueError, match="the manifest has the root"):
        merkle.diff_against_manifest(
            tampered_df, tampered_df, reference_proofs(rows, 3)[0][4], arity=3
        )


def test_diff_against_empty_manifest_reports_all_rows_as_added(spark):
    rows, leaves_df = make_leaves(spark, [2])
    assert_same_rows(
        merkle.diff_against_manifest(leaves_df, leaves_df.limit(0), None),
        [(*row[:2], "added", 1, 0) for row in rows],
    )
