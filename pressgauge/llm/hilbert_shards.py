"""Hilbert curve sharding, so that a filter on any of several columns can prune most shards.

Each column is quantised into cells with roughly equal row counts. Rows are sorted by the Hilbert index of their
cell and then split into contiguous ranges, each of which covers a compact region of cells.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from pressgauge.llm.columns import unwrap_rows, wrap_rows
from pressgauge.operators.ordering import add_row_number, add_exclusive_prefix_sum
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.session import ScratchTable, distribute_package, stage


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of points given as one row of ``bits``-bit coordinates per axis (Skilling, 2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = axis >> level & 1 == 1
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
            axis ^= swap_mask
    gray = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve`` (Hilbert index), ``shard`` (0-based id) and ``slot`` (gapless 0-based position in the shard).

    Shard row counts differ by at most one. If an integer ``weight`` column is given, shard weights are instead within
    one row's weight of the mean; null and negative weights count as 0. The ``dimensions`` may have any atomic type
    that Spark can sort, and each is quantised into up to 2**``bits`` cells using exact counts over all rows.

    Nulls go in the lowest cell. Rows within a cell are ordered by content hash, so a skewed cell can be split across
    shards, and duplicate rows each get their own slot. Existing columns with the output names are replaced.
    With fewer rows than shards, some shards stay empty. Empty input gives empty output.
    """
    if num_shards < 1 or not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "need a shard, a dimension, 1 to 16 bits for each, and at most 63 bits in all"
        )
    axes = {f"axis{index}": df[name] for index, name in enumerate(dimensions)}
    row_weight = greatest(df[weight].cast("long"), lit(0)) if weight else lit(1)
    content_hash = xxhash64(struct("*").cast("string"))
    keyed = wrap_rows(
        df, **axes, load=row_weight, lot=content_hash, at=monotonically_increasing_id()
    )
    staged = ScratchTable(keyed, "unsorted")
    num_rows, total_weight = staged.rows.agg(count("*"), F.sum("load")).first()
    indexed = staged.rows.withColumn(
        "curve", _curve_position(staged.rows, list(axes), num_rows, bits)
    ).drop(*axes)
    ranked = add_row_number(indexed, ["curve", "lot", "at"], "rank")
    staged.remove()

    rank = col("rank") - 1
    if weight:
        sharded = add_exclusive_prefix_sum(ranked, ["rank"], col("load"), "before")
        sharded = sharded.withColumn(
            "shard",
            least(
                _mul_div(col("before"), num_shards, total_weight), lit(num_shards - 1)
            ),
        )
        sharded = sharded.join(
            broadcast_if_small(
                sharded.groupBy("shard").agg(F.min(rank).alias("first"))
            ),
            "shard",
        )
    else:
        sharded = ranked.withColumn("shard", _mul_div(rank, num_shards, num_rows))
        sharded = sharded.withColumn(
            "first",
            num_rows - _mul_div(num_shards - col("shard"), num_rows, num_shards),
        )
    return unwrap_rows(
        sharded,
        curve=col("curve"),
        shard=col("shard").cast("int"),
        slot=rank - col("first"),
    )


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, with a manifest of per-shard min/max statistics."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(f"{path}/shards")
    ranges = [
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    # Record the schema as a typed null, since it cannot be inferred from a directory with no shards.
    template = lit(None).cast(sharded.schema).alias("template")
    sharded.groupBy("shard").agg(
        struct(*ranges).alias("ranges"), template
    ).write.parquet(f"{path}/manifest")


def read_shards(
    spark: SparkSession, path: str, filters: Mapping[str, tuple]
) -> DataFrame:
    """Read rows within the inclusive dimension ranges in ``filters``. Files of pruned shards are not opened."""
    manifest = spark.read.parquet(f"{path}/manifest")
    df = spark.read.schema(manifest.schema["template"].dataType).parquet(
        f"{path}/shards"
    )
    for name, (low, high) in filters.items():
        bounds = col("ranges")[name]
        manifest = manifest.filter((bounds["low"] <= high) & (bounds["high"] >= low))
        df = df.filter(col(name).between(low, high))
    return df.filter(
        col("shard").isin([shard for (shard,) in manifest.select("shard").collect()])
    )


def _mul_div(value: Column, numerator: int, denominator: int | None) -> Column:
    """Compute ``value * numerator // denominator`` without overflow."""
    return call_function(
        "div", value.cast("decimal(19)") * lit(numerator), lit(denominator or 1)
    )


def _curve_position(df: DataFrame, axes: list[str], num_rows: int, bits: int) -> Column:
    bounds = _compute_cell_boundaries(df, axes, num_rows, bits)

    def compute_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for points in batches:
            yield pa.array(
                hilbert_index(
                    np.array(
                        [_bucketize(points.field(axis), *bounds[axis]) for axis in axes]
                    ),
                    bits,
                )
            )

    distribute_package(df.sparkSession)
    return arrow_udf(compute_indices, "long")(struct(*axes))


def _compute_cell_boundaries(
    df: DataFrame, axes: list[str], num_rows: int, bits: int
) -> dict[str, tuple[pa.Array, np.ndarray]]:
    """Return the lower bounds and ids of the non-empty cells per axis. Values are bucketed by their midpoint rank."""
    per_axis = [
        df.select(lit(index).alias("number"), axis) for index, axis in enumerate(axes)
    ]
    values = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), per_axis
    )
    histogram = stage(values.groupBy("number", *axes).count(), "histogram")
    cumulative = add_exclusive_prefix_sum(
        histogram, ["number", *axes], col("count"), "before"
    )
    doubled_midpoint = 2 * (
        col("before") - col("number").cast("long") * num_rows
    ) + col("count")
    by_cell = cumulative.groupBy(
        "number", _mul_div(doubled_midpoint, 1 << bits, 2 * num_rows).alias("cell")
    )
    lower_bounds = (
        by_cell.agg(*(F.min(axis).alias(axis) for axis in axes))
        .toArrow()
        .sort_by("cell")
    )
    bounds_by_axis = {
        axis: lower_bounds.filter(lower_bounds[axis].is_valid()) for axis in axes
    }
    return {
        axis: (bounds[axis].combine_chunks(), bounds["cell"].to_numpy())
        for axis, bounds in bounds_by_axis.items()
    }


def _bucketize(
    values: pa.Array, lower_bounds: pa.Array, cells: np.ndarray
) -> np.ndarray:
    """Map each value to the last cell whose lower bound is less than or equal to it."""
    ranks = pc.rank(
        pa.concat_arrays([lower_bounds.cast(values.type), values]), tiebreaker="dense"
    ).to_numpy()
    positions = np.searchsorted(
        ranks[: len(lower_bounds)], ranks[len(lower_bounds) :], "right"
    )
    return np.append(0, cells)[
        positions * values.is_valid().to_numpy(zero_copy_only=False)
    ]
