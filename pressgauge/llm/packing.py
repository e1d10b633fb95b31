"""Pack documents into as few training sequences as possible, splitting only those that do not fit in one.

Chunks are hash-partitioned into pools of bounded size, so every pool has the length distribution of the whole corpus.
Each pool is packed by an island-model genetic algorithm, with one Spark group per island. Between epochs, a shuffle
migrates each island's best packing to the next island in a ring. The search shuffles only lengths, never tokens.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from pressgauge.llm.bpe import Codec
from pressgauge.llm.columns import is_unique_key, text_or_empty, unwrap_rows, wrap_rows
from pressgauge.llm.genetic_packing import Island
from pressgauge.llm.tasks import lengths_to_offsets, positions_within_runs
from pressgauge.session import distribute_package, stage

_ID_BYTES = 4
_POPULATION_SCHEMA = "pool long, island int, lengths array<long>, packing array<long>, bins long, evenness double"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic algorithm settings. ``population`` is per island, and ``offspring`` is per island per epoch."""

    pieces_per_pool: int = 8192
    islands: int = 4
    population: int = 4
    epochs: int = 3
    offspring: int = 30
    seed: int = 0


def tokenize_and_chunk(
    docs: DataFrame, codec: Codec, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``doc_id, text`` row, append ``eos_id``, and split it into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, the zero-based chunk index ``piece``, the ``start`` offset in the document, ``length``, and
    ``ids`` as little-endian 32-bit integers. A null or empty text produces only the EOS token, and long texts are never
    truncated. Null and duplicate document ids are passed through unchanged, and other columns are ignored.
    """

    def split_into_chunks(ids: pa.ListArray) -> pa.Array:
        tokens = np.insert(
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths())[1:],
            eos_id,
        ).astype("<u4")
        lengths = ids.value_lengths().to_numpy() + 1
        counts = -(-lengths // capacity)
        starts = np.repeat(
            lengths_to_offsets(lengths)[:-1], counts
        ) + capacity * positions_within_runs(counts)
        buffers = [
            None,
            pa.py_buffer(_ID_BYTES * np.append(starts, len(tokens))),
            pa.py_buffer(tokens),
        ]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), chunks.cast(pa.binary())
        )

    chunks = docs.select(
        "doc_id",
        posexplode_outer(
            codec.map_ids(text_or_empty(), split_into_chunks, "array<binary>")
        ),
    )
    return chunks.select(
        "doc_id",
        col("pos").alias("piece"),
        (col("pos").cast("long") * capacity).alias("start"),
        (octet_length("col") / _ID_BYTES).cast("long").alias("length"),
        col("col").alias("ids"),
    )


def pack(
    chunks: DataFrame, capacity: int = 2048, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Existing columns with those two names are replaced, and all others are preserved. No pool uses more sequences than
    best-fit decreasing would. Duplicate rows and rows with null ids are each packed; if there are none, the result is
    independent of input partitioning. Raises ValueError if a length is not between 1 and ``capacity``. Empty input
    returns an empty DataFrame.
    """
    distribute_package(chunks.sparkSession)
    rows = stage(
        wrap_rows(
            chunks, length=col("length").cast("long"), at=monotonically_increasing_id()
        ),
        "pieces",
    )
    num_rows, num_valid = rows.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if num_valid < num_rows:
        raise ValueError(
            f"{num_rows - num_valid} pieces do not have a length from 1 to {capacity}"
        )
    key = ["row.doc_id", "row.piece"]
    row_hash = (
        xxhash64(lit(config.seed), *key)
        if is_unique_key(rows, *key)
        else xxhash64(lit(config.seed), "at")
    )
    pool = pmod(row_hash, lit(max(ceil(num_rows / config.pieces_per_pool), 1)))
    items = rows.select(pool.alias("pool"), "length", row_hash.alias("lot"), "at")

    lowest_cost = F.min(struct("bins", "evenness", "packing")).alias("best")
    best = _evolve(items, capacity, config).groupBy("pool").agg(lowest_cost)
    by_pool = items.groupBy("pool").cogroup(
        best.select(col("pool").alias("own"), "best.packing").groupBy("own")
    )
    assignments = by_pool.applyInArrow(_place, "at long, sequence_id long, offset long")
    return unwrap_rows(
        rows.join(assignments, "at"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed :func:`tokenize_and_chunk` output into one row per sequence.

    Each row has the concatenated token ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _evolve(items: DataFrame, capacity: int, config: SearchConfig) -> DataFrame:
    """Run the genetic algorithm and return every island's packings after the last epoch."""
    pools = items.groupBy("pool").agg(
        sort_array(collect_list("length"), asc=False).alias("lengths")
    )
    population = pools.withColumn(
        "island", explode(sequence(lit(0), lit(config.islands - 1)))
    )
    # The rows are small but expensive to process, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for epoch in range(config.epochs):
        islands = population.repartition(num_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        population = islands.applyInArrow(
            _make_epoch_function(epoch, capacity, config), _POPULATION_SCHEMA
        )
    return population


def _make_epoch_function(
    epoch: int, capacity: int, config: SearchConfig
) -> Callable[[pa.Table], pa.Table]:
    def evolve_island(population: pa.Table) -> pa.Table:
        """Evolve one island, keeping its packings and migrating a copy of the best one to the next island."""
        pool = population["pool"][0].as_py()
        island_id = population["island"][0].as_py()
        lengths = population["lengths"][0].values.to_numpy()
        island = Island(lengths, capacity, [config.seed, pool, island_id, epoch])
        if epoch == 0:
            island.settle(config.population)
        else:
            for packing in sorted(
                (cell.values.to_numpy() for cell in population["packing"]),
                key=np.ndarray.tobytes,
            ):
                island.admit(packing)
        island.evolve(config.offspring, config.population)

        assignments = [(island_id, packing) for packing in island.packings]
        assignments.append(((island_id + 1) % config.islands, island.packings[0]))
        rows = [
            (pool, np.int32(target), lengths, packing, *island.cost(packing))
            for target, packing in assignments
        ]
        return pa.table(
            list(map(list, zip(*rows))),
            ["pool", "island", "lengths", "packing", "bins", "evenness"],
        )

    return evolve_island


def _place(items: pa.Table, best: pa.Table) -> pa.Table:
    items = items.sort_by(
        [("length", "descending"), ("lot", "ascending"), ("at", "ascending")]
    )
    packing = best["packing"][0].values.to_numpy()
    order = np.argsort(packing, kind="stable")
    items, bins = items.take(order), packing[order]
    pool_offsets = lengths_to_offsets(items["length"].to_numpy())[:-1]
    offsets = pool_offsets - pool_offsets[np.searchsorted(bins, bins)]
    return pa.table(
        {
            "at": items["at"],
            "sequence_id": items["pool"].to_numpy() << 32 | bins,
            "offset": offsets,
        }
    )
