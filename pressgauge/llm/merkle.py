"""Merkle manifests for datasets: one root digest and an inclusion proof for every row (Merkle, 1987).

Each source has a tree over its rows, and a top tree over the sources' subroots produces the root. Trees are hashed
bottom-up in blocks of bounded size, several levels per shuffle, so a large source does not cause skew.

Proofs are built by pointer jumping (Wyllie, 1979). Every node points to an ancestor and stores the proof segment of
siblings along that path. Each self-join appends the ancestor's segment and doubles the distance, so a path of d levels
takes log2(d) joins. A node is dropped once no leaf can point to it in a later round.

Leaves are numbered globally across sources. A node covers the leaf range ``low`` to ``high`` and is keyed by its level
and ``low``. The top tree's levels start at an offset that no source's tree can reach.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    signum,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from pressgauge.llm.columns import unwrap_rows, wrap_rows
from pressgauge.operators.ordering import add_row_number
from pressgauge.operators.sizing import broadcast_stored_if_small
from pressgauge.session import stage, stage_with_cleanup, temporary_tables

# Maximum nodes per block. A task hashes each block up through as many levels as it can.
NODES_PER_BLOCK = 1024

# Leaves per salt bucket. A node is replicated to every bucket it covers, so at most this many leaves share a join key.
LEAVES_PER_LANE = 1 << 15

_TOP_TREE = 64
_ENTRY = ("source", "doc_id", "leaf")


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or as ``-`` if null."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    framed = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*framed), 256)


def with_proofs(leaves: DataFrame, arity: int = 2) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``source, doc_id, leaf`` rows, replacing columns with those names.

    Within a source, leaves are sorted by ascending ``doc_id``. Each group of ``arity`` consecutive nodes, including a
    partial last group, is replaced by the SHA-256 of their hex digests until only the subroot remains. The subroots,
    sorted by source, are hashed the same way to produce the root. A proof has one step per level, holding the sibling
    digests ``before`` and ``after`` the node on the path; see :func:`root_from_proof`.

    A null source is treated as its own source and sorts first. Null ids also sort first, and ties on id are broken by
    leaf. Duplicate rows become separate leaves, and a null leaf is treated as the empty string. Other columns are
    carried through the shuffles, so drop text columns first to keep the cost independent of document length. Empty
    input has no root and returns an empty DataFrame.
    """
    root_digest, nodes, max_depth = _build_trees(leaves, arity)
    proofs = _jump_to_root(nodes, max_depth)
    root = lit(root_digest).cast("string")
    return unwrap_rows(
        proofs, subroot=coalesce("subroot", root), root=root, proof=col("segment")
    )


def root_of(leaves: DataFrame, arity: int = 2) -> str | None:
    """Compute the same root as :func:`with_proofs` without building proofs. Return None for empty input."""
    with temporary_tables(leaves.sparkSession):
        return _build_trees(leaves.select(*_ENTRY), arity)[0]


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if both are unchanged."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat_ws("", step["before"], acc, step["after"]), 256),
    )


def concat_sibling_digests(proof: Column) -> Column:
    """Concatenate a proof's sibling digests, level by level and from left to right."""
    return array_join(
        transform(proof, lambda step: concat(step["before"], step["after"])), ""
    )


def verify(leaves: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Add a ``verified`` flag that is true if the manifest has a valid proof of the row's ``leaf`` for ``root``.

    The manifest is a stored result of :func:`with_proofs`; only the root needs to be trusted. Modified rows, added
    rows and rows with modified proofs all fail verification. Use this for a subset of a dataset, and
    :func:`diff_against_manifest` to check a full dataset for completeness.
    """
    valid = manifest.filter(root_from_proof(col("leaf"), col("proof")) == root).select(
        "leaf", lit(True).alias("proven")
    )
    lookup = broadcast_stored_if_small(stage(valid.distinct(), "proven"))
    joined = wrap_rows(leaves, leaf=col("leaf")).join(lookup, "leaf", "left")
    return unwrap_rows(joined, verified=col("proven").isNotNull())


def diff_against_manifest(
    leaves: DataFrame, manifest: DataFrame, root: str | None, arity: int = 2
) -> DataFrame:
    """Compare a dataset's ``source, doc_id, leaf`` rows with a stored manifest, returning one row per mismatched id.

    ``n_added`` counts the id's rows found only in the dataset, and ``n_missing`` those found only in the manifest.
    ``change`` is ``added``, ``missing`` or, if both apply, ``changed``. Unlike :func:`verify`, this detects deleted and
    duplicated rows. The manifest's root is recomputed first and a ValueError is raised if it differs from the trusted
    ``root``, so a deletion cannot be hidden by also removing the manifest entry.

    Sources and ids are compared null-safely, and a null leaf is treated as the empty string. Other columns are ignored.
    Rows are partially aggregated before the shuffle, so an id may have any number of them. Matching inputs return an
    empty DataFrame.
    """
    if (manifest_root := root_of(manifest, arity)) != root:
        raise ValueError(
            f"at an arity of {arity} the manifest has the root {manifest_root}, not {root}"
        )
    actual, expected = (
        df.select(*_ENTRY).fillna({"leaf": ""}) for df in (leaves, manifest)
    )
    signed = actual.withColumn("sign", lit(1)).union(
        expected.withColumn("sign", lit(-1))
    )
    mismatches = (
        signed.groupBy(*_ENTRY)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus <> 0")
    )
    added, missing = (
        F.sum(greatest(sign * col("surplus"), lit(0))) for sign in (1, -1)
    )
    change = (
        when(missing == 0, "added")
        .when(added == 0, "missing")
        .otherwise("changed")
        .alias("change")
    )
    return mismatches.groupBy("source", "doc_id").agg(
        change, added.alias("n_added"), missing.alias("n_missing")
    )


def _build_trees(leaves: DataFrame, arity: int) -> tuple[str | None, DataFrame, int]:
    """Hash all trees. Return the root, all other nodes with their initial proof segments, and the maximum depth."""
    if not 2 <= arity <= NODES_PER_BLOCK:
        raise ValueError(f"the arity must be from 2 to {NODES_PER_BLOCK}")
    spark = leaves.sparkSession
    level = col("level")
    height = col("height")
    indexed = stage_with_cleanup(spark, lambda: _index_leaves(leaves, arity), "leaves")
    max_height, num_sources = indexed.agg(
        zeroifnull(F.max(height)), count_if(col("index") == 0)
    ).first()
    groups = _hash_levels(indexed, 0, max_height, arity)

    singletons = indexed.filter(height == 0)
    subroots = singletons.select("node").union(
        groups.filter(level + 1 == height).select(_parent_node(col("run")))
    )
    top_height = sum(arity**levels < num_sources for levels in range(_TOP_TREE))
    top_leaves = add_row_number(
        subroots.select(col("node").dropFields("row").alias("node")),
        ["node.low"],
        "index",
    )
    top_leaves = top_leaves.select(
        lit(0).alias("tree"),
        lit(_TOP_TREE + top_height).alias("height"),
        (col("index") - 1).alias("index"),
        col("node")
        .withField(
            "row", lit(None).cast(indexed.schema["node"].dataType["row"].dataType)
        )
        .alias("node"),
    )
    top_groups = _hash_levels(top_leaves, _TOP_TREE, _TOP_TREE + top_height, arity)
    root_node = (
        top_groups.filter(level + 1 == height).select(
            _parent_node(col("run")).alias("node")
        )
        if top_height
        else top_leaves
    )
    root = root_node.agg(F.max("node.digest")).first()[0]
    return (
        root,
        _initial_proof_segments(groups.union(top_groups), singletons),
        max(max_height, 1) + top_height,
    )


def _index_leaves(leaves: DataFrame, arity: int) -> DataFrame:
    """Return each leaf as a ``node`` with its source's ``tree`` id, that tree's ``height`` and its ``index`` in it."""
    sort_keys = {
        "source": col("source"),
        "id": col("doc_id"),
        "digest": coalesce("leaf", lit("")),
    }
    # The sort reads its input twice, so stage it to hash the texts only once. The last key avoids skew from duplicates.
    hashed = stage(
        wrap_rows(leaves, **sort_keys, at=monotonically_increasing_id()), "digests"
    )
    numbered = add_row_number(hashed, [*sort_keys, "at"], "number")
    number = col("number")
    trees = numbered.groupBy(col("source").alias("own")).agg(
        F.min(number).alias("tree"), count("*").alias("size")
    )
    powers = lit(
        [arity**levels for levels in range(_TOP_TREE) if arity**levels < 1 << 63]
    )
    return numbered.join(
        broadcast_stored_if_small(stage(trees, "trees")), expr("source <=> own")
    ).select(
        "tree",
        size(F.filter(powers, lambda power: power < col("size"))).alias("height"),
        (number - col("tree")).alias("index"),
        struct(number.alias("low"), number.alias("high"), "digest", "row").alias(
            "node"
        ),
    )


def _hash_levels(
    nodes: DataFrame, lowest: int, max_height: int, arity: int
) -> DataFrame:
    """Hash upward from ``nodes`` at level ``lowest``, returning one ``height, level, run`` row per sibling group."""
    block_levels = int(math.log(NODES_PER_BLOCK + 0.5, arity))
    level, height = col("level"), col("height")
    tiers = [
        nodes.limit(0).select(
            height, lit(lowest).alias("level"), array("node").alias("run")
        )
    ]
    for base in range(lowest, max_height, block_levels):
        sorted_nodes = array_sort(
            collect_list("node"), lambda a, b: signum(a["low"] - b["low"]).cast("int")
        )
        block = expr(f"index div {arity**block_levels}").alias("index")
        blocks = nodes.groupBy("tree", height, block).agg(sorted_nodes.alias("nodes"))
        level_cols = []
        for step in range(min(block_levels, max_height - base)):
            level_cols.append(f"runs{step}")
            blocks = blocks.withColumn(
                level_cols[-1], _group_siblings(col("nodes"), arity)
            )
            blocks = blocks.withColumn("nodes", transform(level_cols[-1], _parent_node))
        by_level = blocks.select(
            "tree", height, "index", posexplode(array(*level_cols))
        )
        groups = by_level.withColumns(
            {"level": base + col("pos"), "run": explode("col")}
        ).drop("pos", "col")
        tier = stage(groups.filter(level < height), "runs")
        tiers.append(tier.select(height, level, "run"))
        pending = tier.filter((level == base + block_levels - 1) & (level + 1 < height))
        nodes = pending.withColumn("node", _parent_node(col("run")))
    return reduce(DataFrame.union, tiers)


def _group_siblings(nodes: Column, arity: int) -> Column:
    return transform(
        sequence(lit(1), size(nodes), lit(arity)),
        lambda start: F.slice(nodes, start, arity),
    )


def _parent_node(run: Column) -> Column:
    return struct(
        run[0]["low"].alias("low"),
        element_at(run, -1)["high"].alias("high"),
        sha2(array_join(run["digest"], ""), 256).alias("digest"),
        when(lit(False), run[0]["row"]).alias("row"),
    )


def _initial_proof_segments(groups: DataFrame, singletons: DataFrame) -> DataFrame:
    """Return every node with a parent pointer (``to_level, to_low``) and the one-step proof ``segment`` to it.

    A subroot appears only as a leaf of the top tree. Leaves in ``singletons`` are already their source's subroot, so
    they point to the top tree with an empty segment.
    """
    level = col("level")
    siblings = col("run")
    pos = col("pos")
    before = F.slice(siblings["digest"], 1, pos)
    after = F.slice(siblings["digest"], pos + 2, size(siblings))
    step = struct(
        array_join(before, "").alias("before"), array_join(after, "").alias("after")
    )
    nodes = groups.union(singletons.select("height", lit(0), array("node"))).select(
        "*", posexplode("run")
    )
    return nodes.select(
        level,
        "col.low",
        "col.high",
        "col.row",
        when(level == _TOP_TREE, col("col.digest")).alias("subroot"),
        F.slice(array(step), 1, (level < col("height")).cast("int")).alias("segment"),
        when((level < _TOP_TREE) & (level + 1 >= col("height")), _TOP_TREE)
        .otherwise(level + 1)
        .alias("to_level"),
        siblings[0]["low"].alias("to_low"),
    )


def _jump_to_root(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Return the leaves in ``nodes`` with segments extended to the root. Pointers stop there, as it has no row."""
    level = col("level")
    leaves = nodes.filter(level == 0)
    internal = nodes.filter(level > 0).drop("row")
    distance = 1
    while distance < max_depth:
        internal = stage(internal, "segments")
        ancestors = _ancestor_lookup(internal)
        leaves = _jump_pointers(leaves, ancestors)
        distance *= 2
        # Keep all top-tree nodes: leaves start at the same level but can enter the top tree after any number of steps.
        internal = _jump_pointers(
            internal.filter((level % distance == 0) | (level >= _TOP_TREE)), ancestors
        )
    return leaves


def _ancestor_lookup(staged: DataFrame) -> DataFrame:
    """Key the nodes by the pointer columns for joining. Unless broadcast, each is replicated per salt bucket."""
    salt = explode(sequence(_salt_bucket("low"), _salt_bucket("high"))).alias("lane")
    next_hop = struct("subroot", "segment", "to_level", "to_low").alias("onward")
    ancestors = staged.select(
        col("level").alias("to_level"), col("low").alias("to_low"), salt, next_hop
    )
    return broadcast_stored_if_small(ancestors)


def _jump_pointers(nodes: DataFrame, ancestors: DataFrame) -> DataFrame:
    joined = nodes.withColumn("lane", _salt_bucket("low")).join(
        ancestors, ["to_level", "to_low", "lane"], "left"
    )
    updates = {
        name: coalesce(col("onward")[name], name)
        for name in ("subroot", "to_level", "to_low")
    }
    updates["segment"] = coalesce(concat("segment", "onward.segment"), "segment")
    return joined.withColumns(updates).select(*nodes.columns)


def _salt_bucket(number: str) -> Column:
    return expr(f"{number} div {LEAVES_PER_LANE}")
