"""Cosine similarity search within one cell of a projection tree, run in a single task by building subtrees.

A link is a pair of vectors whose cosine similarity meets the threshold. The number of subtrees needed depends on how
the vectors cluster, so recall is measured on a sample of probe vectors whose links are computed by brute force. Each
probe also gets a synthetic neighbour exactly at the threshold, in case real links are rare.

An exact pass then adds the links that the subtrees missed. Later cells rely on this, since they skip every pair that
has already shared a cell. The same pass finds the links between two cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from pressgauge.llm.components import union_sets
from pressgauge.llm.projection_forest import (
    spill_leaves,
    random_vectors_at_cosine,
    unit_vectors,
)

_PROBES = 512
_ROWS_PER_STEP = 256

# The exact pass compares square tiles of this size, so its memory use does not depend on the cell size.
_ROWS_PER_TILE = 512

# Leaves are compared in bands of rows, which skips most symmetric pairs and fits in the CPU cache.
_ROWS_PER_BAND = 64
_COSINES_PER_STEP = 1 << 17

# After this many subtrees the leaf size doubles with each new one, so at worst the search ends with a single leaf.
_SUBTREES_PER_SIZE = 10


@dataclass(frozen=True)
class Members:
    """The vectors in a cell that have the same dimension.

    ``copies`` is the number of duplicates each vector represents. Pairs that share a ``clique`` or match in any column
    of ``earlier`` cells are counted elsewhere. A negative clique id marks a singleton.
    """

    units: np.ndarray
    copies: np.ndarray
    clique: np.ndarray
    earlier: np.ndarray

    @classmethod
    def by_length(cls, nodes: pa.Table) -> Iterator[tuple[np.ndarray, "Members"]]:
        """Yield the row indices and members for each vector dimension, skipping rows with zero copies."""
        nonzero_rows = np.flatnonzero(nodes["copies"].to_numpy())
        copies = nodes["copies"].to_numpy()
        clique = nodes["clique"].to_numpy()
        cells = (
            nodes["earlier"].combine_chunks().flatten().to_numpy()
            if "earlier" in nodes.column_names
            else []
        )
        for rows, units in unit_vectors(nodes["vector"].take(nonzero_rows)):
            indices = nonzero_rows[rows]
            yield indices, cls(
                units,
                copies[indices],
                clique[indices],
                np.reshape(cells, (len(nodes), -1))[indices],
            )

    def count_links(
        self, probes: np.ndarray, candidates: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Count each probe's links to the candidate rows by brute force, and how many of them are new pairs."""
        counts = np.zeros((2, len(self.units)), np.int64)
        for a, b in CosineVerifier(self.units, min_cosine).between(candidates, probes):
            np.add.at(counts[0], b, 1)
            np.add.at(counts[1], self.new_pairs(a, b)[1], 1)
        return counts[:, probes]

    def new_pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that share neither a clique nor an earlier cell."""
        is_new = self.clique[a] != self.clique[b]
        for cells in self.earlier.T:
            is_new &= cells[a] != cells[b]
        return a[is_new], b[is_new]


class CosineVerifier:
    """Checks pairs of unit vectors against the cosine threshold in float32, rechecking borderline pairs in float64."""

    def __init__(self, units: np.ndarray, min_cosine: float):
        self.singles = units.astype(np.float32)
        self._units = units
        self._min_cosine = min_cosine
        self._doubt = (units.shape[1] + 4) * float(np.finfo(np.float32).eps)

    def between(
        self, rows: np.ndarray, others: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the links between ``rows`` and ``others``, one batch of rows at a time."""
        other_vectors = self.singles[others]
        for start in range(0, len(rows), _ROWS_PER_STEP):
            batch = rows[start : start + _ROWS_PER_STEP]
            (row, col), cosines = self._close(self.singles[batch] @ other_vectors.T)
            yield self._links(batch[row], others[col], cosines)

    def within(self, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of links within leaves, once per leaf with the lower row first. Leaf rows must be ascending."""
        leaf_size = leaves.shape[1]
        leaves_per_batch = max(_COSINES_PER_STEP // (leaf_size * _ROWS_PER_BAND), 1)
        for first_leaf in range(0, len(leaves), leaves_per_batch):
            rows = leaves[first_leaf : first_leaf + leaves_per_batch]
            vectors = self.singles.take(rows, axis=0)
            # Copying also stops NumPy from using its symmetric product routine, which is slower at this size.
            transposed = vectors.mT.copy()
            for start in range(0, leaf_size, _ROWS_PER_BAND):
                band = (
                    vectors[:, start : start + _ROWS_PER_BAND]
                    @ transposed[:, :, start:]
                )
                diagonal = np.arange(band.shape[1])
                band[:, diagonal, diagonal] = -1
                (leaf, row, col), cosines = self._close(band)
                a, b = self._links(
                    rows[leaf, start + row], rows[leaf, start + col], cosines
                )
                yield a[a < b], b[a < b]

    def upward(
        self, rows: np.ndarray, others: np.ndarray, rank: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all links from ``rows`` to ``others`` of higher ``rank``. Large groups of equal rank add no cost."""
        rows, others = (side[np.argsort(rank[side])] for side in (rows, others))
        other_vectors = self.singles[others]
        first_higher = np.searchsorted(rank[others], rank[rows], side="right")
        for row_start in range(0, len(rows), _ROWS_PER_TILE):
            batch = rows[row_start : row_start + _ROWS_PER_TILE]
            vectors = self.singles[batch]
            for col_start in range(
                first_higher[row_start], len(others), _ROWS_PER_TILE
            ):
                (row, col), cosines = self._close(
                    vectors @ other_vectors[col_start : col_start + _ROWS_PER_TILE].T
                )
                a, b = batch[row], others[col_start + col]
                if (is_higher := rank[a] < rank[b]).any():
                    yield self._links(a[is_higher], b[is_higher], cosines[is_higher])

    def _close(self, cosines: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Return the indices and values of the cosines that may meet the threshold, allowing for rounding error."""
        candidates = np.flatnonzero(cosines >= self._min_cosine - self._doubt)
        return np.unravel_index(candidates, cosines.shape), cosines.take(candidates)

    def _links(
        self, a: np.ndarray, b: np.ndarray, cosines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_link = cosines >= self._min_cosine + self._doubt
        borderline = np.flatnonzero(~is_link)
        for start in range(0, len(borderline), _ROWS_PER_STEP):
            batch = borderline[start : start + _ROWS_PER_STEP]
            is_link[batch] = (
                np.vecdot(self._units[a[batch]], self._units[b[batch]])
                >= self._min_cosine
            )
        return a[is_link], b[is_link]


def search(
    members: Members,
    min_cosine: float,
    recall: float,
    leaf_size: int,
    spill: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's count of new neighbours, weighted by copies, and the lowest row in its component.

    Subtrees are built until the target ``recall`` is reached on both the probes' links and their synthetic neighbours.
    An exact pass finds the remaining links.
    """
    size = len(members.units)
    counter = _DistinctLinkCounter(members)
    probes = rng.permutation(size)[:_PROBES]
    # Skip cliques: a synthetic neighbour lies far outside one, so no subtree would colocate it with a specific member.
    singleton_probes = probes[members.clique[probes] < 0]
    verifier = CosineVerifier(
        np.vstack(
            [
                members.units,
                random_vectors_at_cosine(
                    members.units[singleton_probes], min_cosine, rng
                ),
            ]
        ),
        min_cosine,
    )
    expected = [
        counter.pair_numbers(*members.new_pairs(*links))
        for links in verifier.between(np.arange(size), probes)
    ]
    colocated = np.zeros(len(singleton_probes), bool)
    for subtree in count(1):
        leaves = spill_leaves(
            verifier.singles,
            leaf_size << max(subtree - _SUBTREES_PER_SIZE, 0),
            spill,
            rng,
        )
        colocated[_colocated_probes(leaves, singleton_probes, size)] = True
        for a, b in verifier.within(leaves):
            counter.add(a[b < size], b[b < size])
        n_found = sum(map(counter.count_known, expected))
        if n_found >= recall * sum(
            map(len, expected)
        ) and colocated.sum() >= recall * len(colocated):
            break
    for a, b in verifier.upward(np.arange(size), np.arange(size), members.clique):
        counter.add(a, b)
    return counter.totals()


def search_between(
    members: Members, in_first_cell: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`search`, but across two cells: only pairs with exactly one endpoint ``in_first_cell`` count."""
    verifier = CosineVerifier(members.units, min_cosine)
    counter = _LinkCounter(members)
    first = np.flatnonzero(in_first_cell)
    second = np.flatnonzero(~in_first_cell)
    for rows, others in ((first, second), (second, first)):
        for a, b in verifier.upward(rows, others, members.clique):
            counter.add(a, b)
    return counter.totals()


def _colocated_probes(
    leaves: np.ndarray, probes: np.ndarray, synthetic_start: int
) -> np.ndarray:
    """Return the indices into ``probes`` of those that share a leaf with their synthetic neighbour."""
    leaf_offsets = np.arange(len(leaves)) * (synthetic_start + len(probes))
    sorted_keys = (leaf_offsets[:, None] + leaves).ravel()
    synthetic_positions = np.flatnonzero(leaves >= synthetic_start)
    probe_indices = leaves.take(synthetic_positions) - synthetic_start
    probe_keys = (
        leaf_offsets[synthetic_positions // leaves.shape[1]] + probes[probe_indices]
    )
    return probe_indices[
        sorted_keys[np.searchsorted(sorted_keys, probe_keys)] == probe_keys
    ]


class _LinkCounter:
    """Counts new pairs and merges their endpoints with union-find. Assumes that no link is added twice."""

    def __init__(self, members: Members):
        size = len(members.units)
        self._members = members
        self._partners = np.zeros(size, np.int64)
        self._roots = np.arange(size)
        self._pending, self._waiting = [], 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self._pending.append((a, b))
        self._waiting += len(a)
        if self._waiting > len(self._roots):
            self._settle()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's neighbour count, weighted by copies, and the lowest row in its component."""
        self._settle()
        return self._partners, self._roots

    def _uncounted(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._members.new_pairs(a, b)

    def _settle(self) -> None:
        if not self._pending:
            return
        a, b = self._uncounted(*map(np.concatenate, zip(*self._pending)))
        self._pending, self._waiting = [], 0
        np.add.at(self._partners, a, self._members.copies[b])
        np.add.at(self._partners, b, self._members.copies[a])
        self._roots = union_sets(self._roots, a, b)


class _DistinctLinkCounter(_LinkCounter):
    """Deduplicates links across leaves, using a bitset with one bit per pair instead of a list of links.

    Rows are assigned bitset slots when they first link, so memory is only touched for linked rows.
    """

    def __init__(self, members: Members):
        super().__init__(members)
        size = len(members.units)
        self._known = np.zeros(size * size // 16 + 1, np.uint8)
        self._places, self._placed = np.full(size, -1), 0

    def pair_numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the bit index for each pair of distinct rows."""
        endpoints = np.stack([a, b])
        new_rows = np.unique(endpoints[self._places[endpoints] < 0])
        self._places[new_rows] = self._placed + np.arange(len(new_rows))
        self._placed += len(new_rows)
        slot_a, slot_b = self._places[endpoints]
        max_slot = np.maximum(slot_a, slot_b)
        return max_slot * (max_slot - 1) // 2 + np.minimum(slot_a, slot_b)

    def count_known(self, bit_indices: np.ndarray) -> int:
        """Count how many of the pairs at ``bit_indices`` have been added."""
        self._settle()
        return np.count_nonzero(self._has(bit_indices))

    def _has(self, bit_indices: np.ndarray) -> np.ndarray:
        return self._known[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1

    def _uncounted(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = super()._uncounted(a, b)
        bit_indices = self.pair_numbers(a, b)
        unseen = np.flatnonzero(~self._has(bit_indices))
        bit_indices, first_occurrence = np.unique(
            bit_indices[unseen], return_index=True
        )
        np.add.at(
            self._known, bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)
        )
        return a[unseen[first_occurrence]], b[unseen[first_occurrence]]
