"""Find runs of consecutive equal values (gaps and islands) without moving all rows of a key to one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from pressgauge.operators.ordering import add_row_number
from pressgauge.operators.sizing import broadcast_if_small


def find_runs(df: DataFrame, key: str, order_col: str, value_col: str) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null ``key`` and the same ``value_col``.

    Rows are sorted by ``order_col``, which must be unique within a key. Null values compare as equal.

    Each run has its ``key``, its 1-based ``number`` within that key, and its ``length``. ``first`` and ``last`` are
    its first and last rows as structs, and ``next`` is the first row of the key's next run, or null.

    A window would sort all rows of a key in one task. Instead, rows are numbered across range partitions in
    parallel, and each is matched to the previous row by a self-join on the row number.
    """
    numbered = add_row_number(
        df.select(struct("*").alias("row")),
        [col("row")[key], col("row")[order_col]],
        "place",
    )
    row = col("row")
    prev_row = col("before")
    row_number = col("place")
    lagged = numbered.join(
        numbered.select((row_number + 1).alias("place"), row.alias("before")),
        "place",
        "full",
    )
    is_same_run = row[key].eqNullSafe(prev_row[key]) & row[value_col].eqNullSafe(
        prev_row[value_col]
    )
    # The final boundary comes after the last row, so it ends a run without starting a new one.
    boundaries = add_row_number(
        lagged.filter(~is_same_run), ["place"], "border"
    ).withColumn("key", row[key])

    run_ends = boundaries.select(
        (col("border") - 1).alias("border"),
        struct(row, prev_row, row_number).alias("end"),
    )
    first_boundaries = boundaries.groupBy("key").agg(F.min("border").alias("opening"))
    runs = boundaries.join(run_ends, "border").join(
        broadcast_if_small(first_boundaries), "key"
    )
    return runs.select(
        col("key").alias(key),
        (col("border") - col("opening") + 1).alias("number"),
        (col("end.place") - row_number).alias("length"),
        row.alias("first"),
        col("end.before").alias("last"),
        when(col("end.row")[key] == col("key"), col("end.row")).alias("next"),
    )
