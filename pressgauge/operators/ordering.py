"""Row numbering and ranking without moving all rows to a single partition.

An unpartitioned window sorts the whole table in one task. These operators sort range partitions in
parallel and exchange only one total per partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.session import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33

# IDs are grouped in blocks of 2**6 = 64, the number of bits in a bigint.
_BLOCK_BITS = 6
_LAST_BIT = 63


def add_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a 1-based global row number in the given sort order. Ties are broken arbitrarily."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    row_index = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        output_col,
        _compute_partition_offsets(sorted_df, partition_id, lit(1)) + row_index + 1,
    )


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: SortOrder, weight: Column, output_col: str
) -> DataFrame:
    """Add the sum of an integer ``weight`` over all preceding rows. The sort key must be unique."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_range", spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offset = _compute_partition_offsets(sorted_df, col("_range"), weight)
    return sorted_df.withColumn(
        output_col, partition_offset + zeroifnull(F.sum(weight).over(preceding_window))
    ).drop("_range")


def _compute_partition_offsets(
    sorted_df: DataFrame, partition_id: Column, weight: Column
) -> Column:
    """Return the total ``weight`` of all preceding partitions. Collects only one value per partition."""
    totals = dict(sorted_df.groupBy(partition_id).agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return lit(list(offsets))[partition_id].cast("long")


def renumber_ids(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """Like :func:`add_row_number` for a unique, non-null integer key, but without sorting the table.

    Each block of 64 possible IDs is summarised by a bitmask of those in use. The row number is the count
    of IDs in preceding blocks plus the set bits up to and including the row's bit, so the other columns
    are not shuffled as long as the masks can be broadcast.
    """
    row_id = col(id_col).cast("long")
    bit_index = row_id.bitwiseAND(_LAST_BIT).cast("int")
    id_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    prefix_mask = call_function(
        "shiftrightunsigned", lit(-1).cast("long"), _LAST_BIT - bit_index
    )
    keyed = df.withColumn("_block", shiftright(row_id, _BLOCK_BITS))
    blocks = keyed.groupBy("_block").agg(bit_or(id_mask).alias("_used"))
    blocks = add_exclusive_prefix_sum(
        blocks, ["_block"], bit_count("_used"), "_earlier"
    )
    row_number = col("_earlier") + bit_count(col("_used").bitwiseAND(prefix_mask))
    return keyed.join(broadcast_if_small(blocks), "_block").select(
        row_number.alias(output_col), *df.columns
    )


def top_with_ties(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, including ties at the cutoff.

    Only the top ``k`` values of each partition are sent to a single task. Scans ``df`` twice.
    """
    top_values = df.select(measure).orderBy(desc(measure)).limit(k)
    return df.filter(col(measure) >= top_values.agg(F.min(measure)).scalar())


def top_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, k: int, rank: str = "rank"
) -> DataFrame:
    """Like :func:`top_with_ties` within each group, adding each row's rank.

    Spark also applies the rank limit before the shuffle, so a skewed group shuffles only its top rows.
    """
    window = Window.partitionBy(*keys).orderBy(desc(measure))
    return df.withColumn(rank, F.rank().over(window)).filter(col(rank) <= k)


def rows_at_maximum(df: DataFrame, measure: str) -> DataFrame:
    """Return all rows whose ``measure`` equals the table's non-null maximum."""
    return df.filter(col(measure) == df.agg(F.max(measure)).scalar())


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_col``. Null versions rank lowest.

    Each task shuffles only its latest row per key, so hot keys do not cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(desc_nulls_last(version_col))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )
