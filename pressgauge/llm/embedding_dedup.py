"""Near-duplicate detection for embeddings, using a random-projection forest and cosine similarity verification.

Trees are built sequentially, at one shuffle of the vectors each: a partition tree assigns the vectors to cells, and a
task builds many spill trees within each cell. The same task routes its vectors through the next partition tree, so they
are sent to Python once per tree. Only the latest table is retained, so disk usage does not grow with the forest. Trees
are added until the recall estimated on a sample reaches the target. An exhaustive search then covers the pairs that
never shared a cell: the last tree's cells are compared pairwise, so runtime is quadratic in table size but memory isn't.

Matching pairs never leave a task. Each is attributed to the first cell that its vectors share, and a task returns only
a count per vector and a spanning forest. Two optimisations keep large clusters cheap: identical vectors are
deduplicated, and vectors within half the threshold angle of a common pivot form a clique that needs no comparisons.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from pressgauge.llm.cell_search import Members, search, search_between
from pressgauge.llm.components import propagate_component_min
from pressgauge.llm.projection_forest import PartitionTree, pack
from pressgauge.llm.vector_sample import Pivots, RecallEstimator
from pressgauge.session import (
    ScratchDirectory,
    ScratchTable,
    distribute_package,
    stage_with_cleanup,
)

log = logging.getLogger(__name__)

# Approximate per-cell limits on vector count and size, which determine the depth of a partition tree.
VECTORS_PER_CELL = 1 << 16
BYTES_PER_CELL = 17 << 20

# Cells exceed the small size only if that leaves enough cells and keeps each within the link limit.
_SMALL_CELL_SIZE = 1 << 14
_MIN_CELLS = 8
_LINKS_PER_CELL = 1 << 24

# Approximate number of vectors sampled per cell to fit the split medians. Keeps cell sizes within 1/8 of the target.
SAMPLE_PER_CELL = 64

# Cells that each cell is paired with per shuffle of the exhaustive search. Each pairing copies the vectors on disk.
_CELL_PAIRINGS_PER_SHUFFLE = 2

Router = Callable[[pa.Table], np.ndarray]


@dataclass(frozen=True)
class ForestConfig:
    """Similarity threshold and search parameters; see :func:`near_duplicate_vectors`."""

    min_cosine: float = 0.9
    recall: float = 0.95
    leaf_size: int = 256
    spill: float = 0.04
    sample_size: int = 2048
    seed: int = 0
    max_trees: int = 1000

    def __post_init__(self):
        if not (
            0 < self.min_cosine <= 1
            and 0 < self.recall < 1
            and 0 <= self.spill <= 0.25
            and self.leaf_size > 1
        ):
            raise ValueError(
                "need min_cosine in (0, 1], recall in (0, 1), spill in [0, 0.25] and leaf_size above 1"
            )


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    *,
    exhaustive: bool = True,
    **options: float
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row; other columns are ignored.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``. ``n_links`` counts
    direct links, ``component_id`` is the minimum id in the connected component, and ``kept`` flags rows with that id.

    Every vector is indexed. ``options`` are passed to :class:`ForestConfig`. Trees are added until the forest reaches
    the target ``recall`` on the brute-force links of ``sample_size`` vectors and on synthetic pairs at the threshold.
    The achieved recall is logged, as a warning if ``max_trees`` was too low. Leaves hold up to ``leaf_size`` vectors
    unless a cell's vectors are too similar to split, and each child node also takes a ``spill`` fraction of its
    parent's vectors from the other side of the median.

    An exhaustive search then adds every link that the trees missed, in time quadratic in the number of distinct
    vectors. ``exhaustive=False`` skips it, at the cost of missing links between vectors that never shared a cell.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors
    of different lengths. Duplicate rows link to each other. A row with a null id is linked as usual but is never
    kept. Empty input gives empty output. The result does not depend on how the input is partitioned.
    """
    config = ForestConfig(min_cosine, **options)
    spark = vectors.sparkSession
    distribute_package(spark)
    [(_, input_type)] = vectors.select("embedding").dtypes
    embedding = col("embedding").cast(
        input_type if input_type == "array<float>" else "array<double>"
    )
    rows = vectors.select(
        "vec_id", arrow_udf(pack, "binary")(embedding).alias("vector")
    )
    digest = unhex(sha2("vector", 256)).alias("digest")

    def compute_components() -> DataFrame:
        indexed, num_cells = _search_forest(rows, config)
        # Small enough to broadcast: there is at most one clique per sampled vector.
        aggs = F.sum("copies").alias("together"), F.min("node").alias("hub")
        nodes = indexed.join(
            broadcast(indexed.filter("clique >= 0").groupBy("clique").agg(*aggs)),
            "clique",
            "left",
        )
        # The searches skip pairs within a clique, so link each member to the clique's hub here.
        links = nodes.select(
            col("node").alias("a"),
            explode(array_append("roots", col("hub"))).alias("b"),
        )
        n_links = (col("partners") + coalesce("together", "copies") - 1).alias(
            "n_links"
        )
        link_counts = nodes.select("node", "id", digest, n_links)
        if exhaustive and num_cells > 1:
            missed = _search_between_cells(indexed, num_cells, min_cosine)
            links = links.union(missed.select("node", "root"))
            link_counts = link_counts.join(
                missed.groupBy("node").agg(F.sum("found").alias("found")),
                "node",
                "left",
            )
            link_counts = link_counts.withColumn(
                "n_links", col("n_links") + zeroifnull("found")
            ).drop("found")
        return propagate_component_min(link_counts, links.filter("a <> b"), "id").drop(
            "node"
        )

    # Materialise before joining so that Spark can split partitions skewed by heavily duplicated vectors.
    joined = rows.select("vec_id", digest).join(
        stage_with_cleanup(spark, compute_components, "linked-vectors"),
        "digest",
        "left",
    )
    component_id = coalesce("id", "vec_id").cast("long")
    return joined.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def choose_cell_size(num_vectors: int, mean_bytes: float, most_links: int) -> int:
    """Return the maximum vectors per cell, given that each vector has up to about ``most_links`` links to find.

    Larger cells separate fewer pairs, so they need fewer trees and shuffles. Smaller cells are used when large ones
    would limit parallelism, or when links are so dense that a task's work would be quadratic in its row count.
    """
    size_limit = min(
        math.ceil(num_vectors / _MIN_CELLS), 2 * _LINKS_PER_CELL // max(most_links, 1)
    )
    return min(
        max(size_limit, _SMALL_CELL_SIZE),
        VECTORS_PER_CELL,
        math.ceil(BYTES_PER_CELL / mean_bytes),
    )


class CellPartitioner:
    """Assigns rows to a ``cell`` in each partition tree. Rows need a packed ``vector`` and its hash in ``lot``.

    The top levels of all trees are fitted on one shared sample of at most about one cell's size, which supports only a
    limited depth. Cells that are still oversized at that depth are split again, each at the medians of its own sample.
    For short vectors, this adds one shuffle for every 256- to 1,024-fold increase in row count.
    """

    def __init__(self, nodes: DataFrame, num_vectors: int, cell_size: int, seed: int):
        self._count = num_vectors
        self._cell_size = cell_size
        self._seed = seed
        self._depth = math.ceil(math.log2(max(num_vectors / cell_size, 1)))
        self._stride = max(int(math.log2(cell_size / SAMPLE_PER_CELL)), 1)
        self._sample = (
            self._sampled(nodes, tree=0, above=0).select("lot", "vector").toArrow()
        )

    @property
    def cells(self) -> int:
        """The number of cells per partition tree, always a power of two. Cell ids start at 0."""
        return 1 << self._depth

    def router(self, tree: int) -> Router:
        """Return a function that tasks can use to route rows through the top levels of a tree."""
        partition_tree = self._trunk(tree, above=0)
        return partial(
            partition_tree.descend, medians=partition_tree.medians(self._sample)
        )

    def route(self, nodes: DataFrame, tree: int) -> DataFrame:
        """Add the ``cell`` column computed by :meth:`router`."""
        router = self.router(tree)

        def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(router(pa.Table.from_struct_array(batch))) for batch in batches
            )

        cell = (
            arrow_udf(assign_cells, "long")(struct("lot", "vector"))
            if self._depth
            else lit(0).cast("long")
        )
        return nodes.withColumn("cell", cell)

    def split_crowded(self, routed: DataFrame, tree: int) -> DataFrame:
        """Split oversized cells by routing rows from their top-level ``cell`` through any remaining tree levels."""
        for above in range(self._stride, self._depth, self._stride):
            salted = routed.withColumn(
                "piece", floor(self._place(tree, above) / self._cell_size)
            )
            max_salt = (self._count >> above) // self._cell_size
            routed = _split_cells(
                salted,
                self._sampled(routed, tree, above),
                self._trunk(tree, above),
                max_salt,
            )
        return routed

    def _trunk(self, tree: int, above: int) -> PartitionTree:
        return PartitionTree(
            min(self._depth - above, self._stride), [self._seed, tree, above]
        )

    def _place(self, tree: int, above: int) -> Column:
        """Return a pseudorandom rank between 0 and the expected row count of a tree node at depth ``above``."""
        return (
            xxhash64(lit(self._trunk(tree, above).seed), "lot") / 2.0**64 + 0.5
        ) * (self._count / 2**above)

    def _sampled(self, nodes: DataFrame, tree: int, above: int) -> DataFrame:
        return nodes.filter(
            self._place(tree, above)
            < SAMPLE_PER_CELL << self._trunk(tree, above).levels
        )


def _split_cells(
    salted: DataFrame, sample: DataFrame, partition_tree: PartitionTree, max_salt: int
) -> DataFrame:
    """Split each cell at its medians, replicating them to every salt value so that no task receives a whole cell."""

    def fit_medians(rows: pa.Table) -> pa.Table:
        return pa.table(
            {"parent": rows["cell"][:1], "medians": [partition_tree.medians(rows)]}
        )

    def assign_cells(rows: pa.Table, fitted: pa.Table) -> pa.Table:
        medians = (
            fitted["medians"][0].values.to_numpy()
            if fitted
            else np.zeros(1 << partition_tree.levels)
        )
        cells = rows[
            "cell"
        ].to_numpy() << partition_tree.levels | partition_tree.descend(rows, medians)
        return rows.drop_columns(["cell", "piece"]).append_column("cell", [cells])

    fitted = sample.groupBy("cell").applyInArrow(
        fit_medians, "parent long, medians array<double>"
    )
    replicated = fitted.withColumn(
        "copy", explode(sequence(lit(0), lit(max_salt).cast("long")))
    )
    cogrouped = salted.groupBy("cell", "piece").cogroup(
        replicated.groupBy("parent", "copy")
    )
    return cogrouped.applyInArrow(
        assign_cells, salted.drop("piece").schema.simpleString()
    )


def _search_forest(rows: DataFrame, config: ForestConfig) -> tuple[DataFrame, int]:
    """Build and search the forest, returning one ``node`` row per distinct vector and the number of cells per tree.

    ``partners`` counts a node's links outside its ``clique``, and ``roots`` lists the component roots it connects to.
    """
    distinct = rows.groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("id")
    )
    key_columns = {
        "node": monotonically_increasing_id(),
        "lot": xxhash64(lit(config.seed), "vector"),
    }
    latest = ScratchTable(distinct.withColumns(key_columns), "vectors")
    nodes = latest.rows.filter(col("vector").isNotNull())
    count, mean_bytes = nodes.agg(F.count("*"), avg(octet_length("vector"))).first()

    sample = nodes.orderBy("lot").limit(config.sample_size).toArrow()
    pivots = Pivots(sample, config.min_cosine)
    estimator = RecallEstimator(
        pivots.label_table(sample), pivots.label(nodes), config.min_cosine, config.seed
    )
    partitioner = CellPartitioner(
        nodes,
        count,
        choose_cell_size(count, mean_bytes or 1, estimator.most_links),
        config.seed,
    )
    empty = array().cast("array<long>")
    nodes = estimator.with_probes().withColumns(
        {"partners": lit(0).cast("long"), "earlier": empty, "roots": empty}
    )
    nodes = partitioner.route(nodes, tree=0)
    for tree in range(config.max_trees):
        searched = _search_cells(
            partitioner.split_crowded(nodes, tree),
            config,
            tree,
            partitioner.router(tree + 1),
        )
        previous = latest
        latest = ScratchTable(searched, "vectors")
        previous.remove()
        nodes = latest.rows.drop("cell", "met").withColumnRenamed("onward", "cell")
        estimator.record(latest.rows)
        if estimator.recall >= config.recall:
            break
    level = logging.INFO if estimator.recall >= config.recall else logging.WARNING
    log.log(
        level,
        "%d trees over %d different vectors reached a recall of %.3f",
        tree + 1,
        count,
        estimator.recall,
    )
    return nodes.filter("copies > 0"), partitioner.cells


def _search_cells(
    routed: DataFrame, config: ForestConfig, tree: int, next_router: Router
) -> DataFrame:
    """Search within each cell and accumulate the results in ``partners`` and ``roots``.

    ``met`` counts each probe's links within its cell, and ``onward`` is the vector's cell in the next tree.
    """
    new_columns = ["found", "met", "root", "onward"]

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("lot")
        rng = np.random.default_rng([config.seed, tree, cell["cell"][0].as_py(), 1])
        node_ids = cell["node"].to_numpy()
        is_probe = cell["probe"].to_numpy()
        n_links = np.zeros_like(node_ids)
        probe_links = np.zeros_like(node_ids)
        roots = node_ids.copy()
        for indices, members in Members.by_length(cell):
            counts, local_roots = search(
                members,
                config.min_cosine,
                config.recall,
                config.leaf_size,
                config.spill,
                rng,
            )
            n_links[indices], roots[indices] = counts, node_ids[indices[local_roots]]
            probes = np.flatnonzero(is_probe[indices])
            _, probe_links[indices[probes]] = members.count_links(
                probes, np.arange(len(indices)), config.min_cosine
            )
        return pa.table(
            [*cell.columns, n_links, probe_links, roots, next_router(cell)],
            [*cell.column_names, *new_columns],
        )

    schema = routed.withColumns(
        dict.fromkeys(new_columns, col("node"))
    ).schema.simpleString()
    updates = {
        "partners": col("partners") + col("found"),
        "earlier": array_append("earlier", col("cell")),
        "roots": array_union("roots", array("root")),
    }
    return (
        routed.groupBy("cell")
        .applyInArrow(search_cell, schema)
        .withColumns(updates)
        .drop("found", "root")
    )


def _search_between_cells(
    nodes: DataFrame, num_cells: int, min_cosine: float
) -> DataFrame:
    """Find links between vectors that never shared a cell, returning ``node, found, root`` rows per cell pair.

    Cell ``c`` of the last tree is paired with ``c`` XOR 1, then ``c`` XOR 2 and so on, covering each pair exactly once.
    """
    spark = nodes.sparkSession
    schema = "node long, found long, root long"

    def search_cell_pair(pair: pa.Table) -> pa.Table:
        node_ids = pair["node"].to_numpy()
        in_first = pair["cell"].to_numpy() == pair["first"].to_numpy()
        n_links = np.zeros_like(node_ids)
        roots = node_ids.copy()
        for indices, members in Members.by_length(pair):
            counts, local_roots = search_between(members, in_first[indices], min_cosine)
            n_links[indices], roots[indices] = counts, node_ids[indices[local_roots]]
        return pa.table({"node": node_ids, "found": n_links, "root": roots}).filter(
            n_links > 0
        )

    routed = nodes.select(
        "node",
        "vector",
        "copies",
        "clique",
        "earlier",
        element_at("earlier", -1).alias("cell"),
    )
    first_cell = least("cell", col("cell").bitwiseXOR(col("meeting")))
    scratch_dir = ScratchDirectory(spark, "parted-links")
    xor_masks = range(1, num_cells)
    for start in range(0, len(xor_masks), _CELL_PAIRINGS_PER_SHUFFLE):
        paired = routed.withColumn(
            "meeting",
            explode(lit(list(xor_masks[start : start + _CELL_PAIRINGS_PER_SHUFFLE]))),
        )
        links = (
            paired.withColumn("first", first_cell)
            .groupBy("meeting", "first")
            .applyInArrow(search_cell_pair, schema)
        )
        links.write.parquet(scratch_dir.path, mode="append")
    return spark.read.schema(schema).parquet(scratch_dir.path)
