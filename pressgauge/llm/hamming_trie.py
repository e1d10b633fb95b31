"""Link 64-bit fingerprints within a maximum Hamming distance, using a self-join of their binary trie.

The join traverses node pairs, accumulates the Hamming distance between their paths, and prunes a pair as soon as it
exceeds ``budget``. When split into bit blocks, matching fingerprints differ in at most ``budget`` blocks (Manku et
al., 2007). Each combination of blocks that could match exactly therefore gets a trie with those blocks as its prefix,
and traversal starts below the prefix at distance 0. Larger corpora use more blocks to keep the start nodes small.

Node pairs that are too large for one task, such as those from a large near-duplicate cluster, are expanded in Spark.
Tasks traverse the rest and return only a spanning forest of their matches, never all pairs in a cluster.
"""

from functools import cache, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from pressgauge.llm.components import union_sets
from pressgauge.llm.tasks import choose_group_count, lengths_to_offsets, run_start_mask
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.session import distribute_package, stage

# Maximum fingerprints in a node pair handled by a single task, and the approximate number it processes at a time.
FINGERPRINTS_PER_TASK = 50_000

# Blocks are added until start nodes average at most this many fingerprints, or the trie limit is reached.
_FINGERPRINTS_PER_START_NODE = 4096
_MAX_TRIE_COUNT = 64

_BITS = 64
_BITS_PER_SHUFFLE = 4
_PAIRS_PER_STEP = 50_000
_NODE_PAIR_KEY = ["trie", "depth", "low", "high"]


def spanning_links(fingerprints: DataFrame, budget: int) -> DataFrame:
    """Return ``a, b`` links with the same connected components as all pairs within Hamming distance ``budget``.

    ``fingerprints`` must have distinct, non-null values in ``node`` and is scanned several times.
    """
    if not 0 <= budget < _BITS:
        raise ValueError(f"the budget must be from 0 to {_BITS - 1} bits")
    spark = fingerprints.sparkSession
    distribute_package(spark)
    num_fingerprints = fingerprints.count()
    num_blocks, num_leading = choose_blocks(num_fingerprints, budget)
    depth = _start_depth(num_blocks, num_leading)
    paths = [
        _path(num_blocks, leading)
        for leading in combinations(range(num_blocks), num_leading)
    ]
    members = fingerprints.select(
        "node", posexplode(array(*paths)).alias("trie", "path")
    )
    members = _assign_node_pairs(members, _prefix(depth), depth)

    ready_dfs = []
    num_rows = num_fingerprints * len(paths)
    while True:
        # A pair with an empty node cannot produce links.
        has_both_nodes = (F.min("own") == col("low")) & (F.max("own") == col("high"))
        pairs = members.groupBy(*_NODE_PAIR_KEY).agg(
            count("*").alias("size"), has_both_nodes.alias("whole")
        )
        oversized = stage(
            pairs.filter(col("size") > max(FINGERPRINTS_PER_TASK, 2)), "node-pairs"
        )
        if oversized.isEmpty():
            ready_dfs.append(members)
            break
        with_sizes = members.join(broadcast_if_small(oversized), _NODE_PAIR_KEY, "left")
        ready_dfs.append(
            with_sizes.filter(col("size").isNull()).select(*members.columns)
        )
        bits = min(_BITS_PER_SHUFFLE, _BITS - depth)
        depth += bits
        members = stage(
            _descend(with_sizes.filter("whole"), bits, depth, budget), "node-members"
        )
        num_rows += members.count()

    bucket = pmod(
        xxhash64(*_NODE_PAIR_KEY),
        lit(choose_group_count(spark, num_rows, FINGERPRINTS_PER_TASK)),
    )
    bucketed = reduce(DataFrame.unionByName, ready_dfs).select(
        *_NODE_PAIR_KEY, "own", "path", "node", bucket.alias("share")
    )
    return bucketed.groupBy("share").applyInArrow(
        lambda table: _traverse_node_pairs(table, budget), "a long, b long"
    )


def choose_blocks(num_fingerprints: int, budget: int) -> tuple[int, int]:
    """Return the number of blocks per fingerprint and per trie prefix. Every link is found regardless of the choice."""
    num_blocks, num_leading = max(budget, 1) + 1, 1
    while num_fingerprints > _FINGERPRINTS_PER_START_NODE << _start_depth(
        num_blocks, num_leading
    ):
        if comb(num_blocks + 1, num_leading + 1) > _MAX_TRIE_COUNT:
            break
        num_blocks = num_blocks + 1
        num_leading = num_leading + 1
    return num_blocks, num_leading


def _start_depth(num_blocks: int, num_leading: int) -> int:
    return _BITS // num_blocks * num_leading


def _path(num_blocks: int, leading: tuple[int, ...]) -> Column:
    """Permute the fingerprint so that the ``leading`` blocks come first. Remainder bits stay at the end."""
    width = _BITS // num_blocks
    path = col("node").bitwiseAND((1 << _BITS % num_blocks) - 1)
    for position, block in enumerate(
        [*leading, *(block for block in range(num_blocks) if block not in leading)]
    ):
        bits = shiftrightunsigned("node", _BITS - (block + 1) * width).bitwiseAND(
            (1 << width) - 1
        )
        path = path.bitwiseOR(shiftleft(bits, _BITS - (position + 1) * width))
    return path


def _prefix(depth: int) -> Column:
    return shiftrightunsigned("path", _BITS - depth)


def _assign_node_pairs(
    members: DataFrame, other_prefix: Column, depth: int
) -> DataFrame:
    """Assign each fingerprint to the pair formed by its ``own`` node at ``depth`` and the node ``other_prefix``."""
    own_prefix = _prefix(depth)
    pair_key = [
        least(own_prefix, other_prefix).alias("low"),
        greatest(own_prefix, other_prefix).alias("high"),
    ]
    return members.select(
        "trie",
        "path",
        "node",
        lit(depth).alias("depth"),
        own_prefix.alias("own"),
        *pair_key,
    )


def _descend(members: DataFrame, bits: int, depth: int, budget: int) -> DataFrame:
    """Expand node pairs into descendant pairs ``bits`` levels deeper, keeping those within distance ``budget``."""
    other_prefix = col("low").bitwiseXOR(col("high")).bitwiseXOR(col("own"))
    branches = members.withColumn(
        "branch", explode(sequence(lit(0), lit((1 << bits) - 1)))
    )
    descendants = _assign_node_pairs(
        branches, shiftleft(other_prefix, bits).bitwiseOR(col("branch")), depth
    )
    return descendants.filter(bit_count(col("low").bitwiseXOR(col("high"))) <= budget)


def _traverse_node_pairs(members: pa.Table, budget: int) -> pa.Table:
    """Traverse a batch of node pairs down to the leaves. Each node is the range of sorted paths sharing its prefix."""
    pair_key = [members[name].to_numpy() for name in _NODE_PAIR_KEY]
    paths = members["path"].to_numpy().view(np.uint64)
    order = np.lexsort((paths, *pair_key))
    paths, prefixes, depths = (
        paths[order],
        members["own"].to_numpy()[order],
        members["depth"].to_numpy()[order],
    )
    nodes, leaves = np.unique(members["node"].to_numpy()[order], return_inverse=True)
    is_pair_start = np.any(
        [run_start_mask(column[order]) for column in pair_key], axis=0
    )
    starts = np.flatnonzero(is_pair_start)
    ends = np.append(starts[1:], len(paths))
    node_starts = np.flatnonzero(is_pair_start | run_start_mask(prefixes))
    b_starts = node_starts[np.searchsorted(node_starts, ends) - 1]
    distance = np.bitwise_count(
        (prefixes[starts] ^ prefixes[b_starts]).view(np.uint64)
    ).astype(np.int64)
    pairs = np.array(
        [starts, np.where(b_starts > starts, b_starts, ends), b_starts, ends, distance],
        np.int32,
    )

    @cache
    def count_zeros_before(depth: int) -> np.ndarray:
        return lengths_to_offsets(paths >> (_BITS - 1 - depth) & 1 == 0).astype(
            np.int32
        )

    roots = np.arange(len(nodes))
    has_both_nodes = (b_starts > starts) | (
        members["low"].to_numpy() == members["high"].to_numpy()
    )[order[starts]]
    stack = [
        (depth, pairs[:, has_both_nodes & (depths[starts] == depth)])
        for depth in np.unique(depths).tolist()
    ]
    while stack:
        depth, pairs = stack.pop()
        a, a_end, b, b_end, _ = pairs
        # A node with a single leaf has no further branches, so compare all remaining bits at once.
        is_leaf_pair = (a_end - a == 1) & (b_end - b == 1)
        is_match = is_leaf_pair & (np.bitwise_count(paths[a] ^ paths[b]) <= budget)
        roots = union_sets(roots, leaves[a[is_match]], leaves[b[is_match]])
        if not is_leaf_pair.all():
            children = _child_pairs(
                pairs[:, ~is_leaf_pair], count_zeros_before(depth), budget
            )
            batch_starts = range(0, children.shape[1], _PAIRS_PER_STEP)
            stack.extend(
                (depth + 1, children[:, start : start + _PAIRS_PER_STEP])
                for start in batch_starts
            )
    non_root = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[non_root], "b": nodes[roots[non_root]]})


def _child_pairs(
    pairs: np.ndarray, zeros_before: np.ndarray, budget: int
) -> np.ndarray:
    a, a_end, b, b_end, distance = pairs
    a_split = a + zeros_before[a_end] - zeros_before[a]
    b_split = b + zeros_before[b_end] - zeros_before[b]
    children = np.hstack(
        [
            [a, a_split, b, b_split, distance],
            [a_split, a_end, b_split, b_end, distance],
            [a, a_split, b_split, b_end, distance + 1],
            [a_split, a_end, b, b_split, distance + 1],
        ]
    )
    a, a_end, b, b_end, distance = children
    return children[:, (a < a_end) & (b < b_end) & (a <= b) & (distance <= budget)]
