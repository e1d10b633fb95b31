"""Random-projection spill trees (Dasgupta and Sinha, 2013) for cosine similarity search.

Every node projects its unit vectors onto a random direction and splits them at the median, so splits stay balanced
however the vectors cluster. All nodes at the same level share one direction (Hyvönen et al., 2016).

The upper levels of a tree, its :class:`PartitionTree`, partition vectors across tasks. They do not spill, because
duplicated vectors would have to be shuffled. Below them, each task builds many subtrees in which vectors near a median
go to both children, so a close pair is separated only if it straddles the entire overlap region.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pressgauge.llm.tasks import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    hash_integers,
)

# Vectors and directions are rounded to this many fractional bits. Their dot products are then exact in any summation
# order, so a vector follows the same path through the tree when a task is retried.
_PRECISION_BITS = 20


def pack(vectors: pa.Array) -> pa.Array:
    """Serialise float lists as binary values, which Spark transfers much faster. A trailing byte holds the float width.

    A vector with no defined direction becomes null: one that is empty or zero, or has a null or non-finite component.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(lengths)
    nonfinite, nonzero = (
        np.diff(lengths_to_offsets(mask)[offsets])
        for mask in (~np.isfinite(values), values != 0)
    )
    data = np.insert(
        values.view(np.uint8), values.itemsize * offsets[1:], values.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(values.itemsize * offsets + np.arange(len(offsets))),
        pa.py_buffer(data),
    ]
    packed = pa.Array.from_buffers(pa.large_binary(), len(vectors), buffers)
    return pc.if_else((nonfinite == 0) & (nonzero > 0), packed, None).cast(pa.binary())


def pack_like(matrix: np.ndarray, packed: bytes) -> list[bytes]:
    """Serialise each row with the same float width as the vector ``packed``."""
    return [row.astype(f"<f{packed[-1]}").tobytes() + packed[-1:] for row in matrix]


def unit_vectors(packed: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group packed vectors by byte length, yielding each group's row indices and L2-normalised vectors."""
    sizes = pc.binary_length(packed).to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        byte_matrix = get_bytes_and_offsets(packed.take(rows).combine_chunks())[
            0
        ].reshape(-1, size)
        matrix = (
            np.ascontiguousarray(byte_matrix[:, :-1])
            .view(f"<f{byte_matrix[0, -1]}")
            .astype(np.float64)
        )
        # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
        yield rows, normalised(
            np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
        )


def normalised(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows stay zero."""
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True).clip(
        min=np.finfo(float).tiny
    )


def exact_products(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Compute dot products of unit vectors and directions to about five digits, each independent of the other rows."""
    return (
        np.rint(np.ldexp(vectors, _PRECISION_BITS))
        @ np.rint(np.ldexp(directions, _PRECISION_BITS)).T
        / (1 << 2 * _PRECISION_BITS)
    )


def random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalised(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return normalised(cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal)


@dataclass(frozen=True)
class PartitionTree:
    """A subtree of depth ``levels``. Input rows need a packed ``vector`` and its hash in the ``lot`` column."""

    levels: int
    seed: Sequence[int]

    def medians(self, sample: pa.Table) -> np.ndarray:
        """Compute each node's split threshold, in heap order: the root is 1 and node n has children 2n and 2n + 1."""
        medians = np.zeros(1 << self.levels)
        nodes = np.ones(len(sample), np.int64)
        for values in self._project(sample):
            order = np.lexsort((values, nodes))
            node_ids, starts, sizes = np.unique(
                nodes[order], return_index=True, return_counts=True
            )
            medians[node_ids] = values[order[starts + sizes // 2]]
            nodes = 2 * nodes + (values >= medians[nodes])
        return medians

    def descend(self, rows: pa.Table, medians: np.ndarray) -> np.ndarray:
        """Traverse the tree and return each row's zero-based leaf index."""
        nodes = np.ones(len(rows), np.int64)
        for values in self._project(rows):
            nodes = 2 * nodes + (values >= medians[nodes])
        return nodes - (1 << self.levels)

    def _project(self, rows: pa.Table) -> np.ndarray:
        """Return one row of projections per level. A small jitter breaks ties between vectors of the same direction."""
        salts = np.random.default_rng(self.seed).integers(
            1 << 62, size=(self.levels, 1)
        )
        projections = np.ldexp(
            hash_integers(rows["lot"].to_numpy() ^ salts), -64 - _PRECISION_BITS
        )
        for indices, vectors in unit_vectors(rows["vector"]):
            directions = np.random.default_rng(self.seed).standard_normal(
                (self.levels, vectors.shape[1])
            )
            projections[:, indices] += exact_products(directions, vectors)
        return projections


def spill_leaves(
    vectors: np.ndarray, leaf_size: int, spill: float, rng: np.random.Generator
) -> np.ndarray:
    """Build one spill subtree over unit vectors, returning a row of sorted indices for each of its equal-sized leaves.

    Each child gets half of its parent's vectors plus an additional fraction ``spill`` of them.
    """
    sizes = [len(vectors)]
    while sizes[-1] > leaf_size:
        sizes.append(max(int((0.5 + spill) * sizes[-1]), (sizes[-1] + 1) // 2))
    rows = np.arange(len(vectors))
    row_bits = len(vectors).bit_length()
    directions = rng.standard_normal((len(sizes) - 1, vectors.shape[1]), vectors.dtype)
    nodes = rows[None]
    for child_size, values in zip(
        sizes[1:], (vectors @ np.ldexp(directions, _PRECISION_BITS).T).T
    ):
        # Sorting projections with the row index packed into the low bits is several times faster than argsort.
        nodes = (
            np.sort((values.astype(np.int64) << row_bits | rows).take(nodes), axis=1)
            & (1 << row_bits) - 1
        )
        nodes = np.vstack([nodes[:, :child_size], nodes[:, -child_size:]])
    return np.sort(nodes, axis=1)
