"""Sample-based clique detection and search recall estimation for a table of packed vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, xxhash64

from pressgauge.llm.cell_search import Members
from pressgauge.llm.projection_forest import (
    exact_products,
    normalised,
    pack_like,
    random_vectors_at_cosine,
    unit_vectors,
)

_MIN_CLIQUE_SIZE = 8


class Pivots:
    """Centres of dense clusters in a sample. Vectors within half the threshold angle of a pivot form a clique."""

    def __init__(self, sample: pa.Table, min_cosine: float):
        self._half_angle_cosine = np.cos(np.arccos(min_cosine) / 2)
        self._by_length = {
            vectors.shape[1]: self._centres(vectors, min_cosine)
            for _, vectors in unit_vectors(sample["vector"])
        }
        self._per_length = len(sample)

    def label(self, nodes: DataFrame) -> DataFrame:
        """Add a ``clique`` id to ``node, vector`` rows. Vectors not near any pivot get a unique negative id."""

        def assign_cliques(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(self._cliques(pa.Table.from_struct_array(batch)))
                for batch in batches
            )

        if not any(map(len, self._by_length.values())):
            return nodes.withColumn("clique", -1 - col("node"))
        return nodes.withColumn(
            "clique", arrow_udf(assign_cliques, "long")(struct("node", "vector"))
        )

    def label_table(self, nodes: pa.Table) -> pa.Table:
        """Like :meth:`label`, for an in-memory Arrow table."""
        return nodes.append_column("clique", [self._cliques(nodes)])

    def _cliques(self, nodes: pa.Table) -> np.ndarray:
        clique_ids = -1 - nodes["node"].to_numpy()
        for indices, vectors in unit_vectors(nodes["vector"]):
            if len(pivots := self._by_length.get(vectors.shape[1], ())):
                is_near = self._near(vectors, pivots)
                is_member = is_near.any(axis=1)
                clique_ids[indices[is_member]] = vectors.shape[
                    1
                ] * self._per_length + is_near[is_member].argmax(axis=1)
        return clique_ids

    def _near(self, vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        rounding_margin = 2e-6 * np.sqrt(vectors.shape[1])
        return (
            exact_products(vectors, pivots) > self._half_angle_cosine + rounding_margin
        )

    def _centres(self, vectors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Select pivots greedily by descending degree, trying each vector's neighbour centroid and the vector itself."""
        adjacency = vectors @ vectors.T >= min_cosine
        unassigned = np.ones(len(vectors), bool)
        centres = []
        for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            neighbours = np.flatnonzero(adjacency[row] & unassigned)
            if unassigned[row] and len(neighbours) >= _MIN_CLIQUE_SIZE:
                candidates = np.array(
                    [normalised(vectors[neighbours].mean(axis=0)), vectors[row]]
                )
                is_near = self._near(vectors[neighbours], candidates)
                best = is_near.sum(axis=0).argmax()
                if is_near[:, best].sum() >= _MIN_CLIQUE_SIZE:
                    centres.append(candidates[best])
                    unassigned[neighbours[is_near[:, best]]] = False
        return np.array(centres)


class RecallEstimator:
    """Estimates the recall of a search over ``nodes`` after each tree, using a ``sample`` of them as probes.

    The probes' ground-truth links are counted up front against all nodes. Since real links may be rare, each probe
    outside the cliques also gets a synthetic neighbour at the similarity threshold, which is assigned to cells like
    any node but has zero ``copies``. ``most_links`` is the maximum number of links any probe has outside its clique.
    """

    def __init__(
        self, sample: pa.Table, nodes: DataFrame, min_cosine: float, seed: int
    ):
        self._sample, self._nodes = sample, nodes
        self._links, external_links = _count_links(sample, nodes, min_cosine)
        self._found = (self._links - external_links).astype(float)
        self._originals = np.flatnonzero(sample["clique"].to_numpy() < 0)
        self._twins = _generate_synthetic_neighbours(
            sample.take(self._originals)["vector"], min_cosine, seed
        )
        self._twins_found = np.zeros(len(self._originals))
        self.recall = 0.0
        self.most_links = int(external_links.max(initial=0))

    def with_probes(self) -> DataFrame:
        """Union the nodes with the synthetic neighbours. ``probe`` flags the rows that :meth:`record` tracks."""
        node_ids = pa.array(range(-len(self._twins), 0), pa.int64())
        synthetic = self._nodes.sparkSession.createDataFrame(
            pa.table({"node": node_ids, "vector": self._twins})
        )
        synthetic = synthetic.coalesce(1).withColumns(
            {"copies": lit(0), "lot": xxhash64("node"), "probe": lit(True)}
        )
        flagged = self._nodes.withColumn(
            "probe", col("lot") <= max(self._sample["lot"].to_pylist(), default=0)
        )
        return flagged.unionByName(synthetic, allowMissingColumns=True)

    def record(self, search_results: DataFrame) -> None:
        """Update ``recall`` from each probe's latest ``cell`` and the number of new neighbours found there (``met``).

        ``recall`` is the minimum of overall link recall, mean per-probe recall, and synthetic neighbour recall.
        """
        tracked = (
            search_results.filter("probe")
            .select("node", "lot", "cell", "met")
            .toArrow()
            .sort_by("node")
        )
        synthetic = tracked[: len(self._twins)]
        probes = tracked[len(self._twins) :].sort_by("lot")[: len(self._sample)]
        same_cell = (
            synthetic["cell"].to_numpy() == probes["cell"].to_numpy()[self._originals]
        )
        self._twins_found[same_cell] = 1
        self._found += probes["met"].to_numpy()
        found = self._found[self._links > 0]
        expected = self._links[self._links > 0]
        recalls = (
            [found.sum() / expected.sum(), np.mean(found / expected)]
            if len(expected)
            else [1.0]
        )
        self.recall = min(
            *recalls, self._twins_found.mean() if len(self._twins) else 1.0
        )


def _count_links(sample: pa.Table, nodes: DataFrame, min_cosine: float) -> np.ndarray:
    """Count each sampled vector's links to other nodes, both in total and outside its clique."""
    columns = ["vector", "copies", "clique"]
    probes = sample.select(columns)

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, len(probes)), np.int64)
        for batch in batches:
            for indices, members in Members.by_length(
                pa.concat_tables([probes, pa.table(batch).cast(probes.schema)])
            ):
                probe_rows = np.flatnonzero(indices < len(probes))
                node_rows = np.flatnonzero(indices >= len(probes))
                totals[:, indices[probe_rows]] += members.count_links(
                    probe_rows, node_rows, min_cosine
                )
        counts = pa.record_batch(
            {"probe": np.arange(len(probes)), "links": totals[0], "outer": totals[1]}
        )
        yield counts.filter(totals[0] > 0)

    partial_counts = nodes.select(*columns).mapInArrow(
        count_partition_links, "probe long, links long, outer long"
    )
    totals = np.zeros((2, len(probes)), np.int64)
    for probe, links, external_links in (
        partial_counts.groupBy("probe").sum("links", "outer").collect()
    ):
        totals[:, probe] = max(links - 1, external_links), external_links
    return totals


def _generate_synthetic_neighbours(
    packed: pa.ChunkedArray, min_cosine: float, seed: int
) -> pa.Array:
    synthetic = np.empty(len(packed), object)
    rng = np.random.default_rng(seed)
    for indices, vectors in unit_vectors(packed):
        synthetic[indices] = pack_like(
            random_vectors_at_cosine(vectors, min_cosine, rng), packed[0].as_py()
        )
    return pa.array(synthetic, pa.binary())
