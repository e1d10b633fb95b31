"""Data profiling: table shape, null counts and categorical levels."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    substring_index,
)

from pressgauge.functions.aggregates import null_count
from pressgauge.functions.fields import quoted_column
from pressgauge.operators.ordering import add_row_number
from pressgauge.operators.quantiles import histogram, quantile
from pressgauge.operators.reshape import aggregate_rows, to_struct_array
from pressgauge.operators.sizing import broadcast_if_small

Aggregator = Callable[[Column], Column]


def preview_table(df: DataFrame, unique_key: str, num_rows: int = 6) -> DataFrame:
    """Return the row count, column types and the values of the first ``num_rows`` rows by key, as strings.

    The keys are found first by scanning only the key column, so the other columns are read only for those keys.
    """
    first_keys_df = df.select(unique_key).orderBy(unique_key).limit(num_rows)
    first_keys = first_keys_df.agg(sort_array(collect_list(unique_key))).first()[0]

    def cast_to_string(name: str, data_type: str) -> Column:
        text = quoted_column(name).cast("string")
        return (
            substring_index(text, ".", 1) if data_type.startswith("timestamp") else text
        )

    cells = to_struct_array(
        {
            "column_position": position,
            "column_name": name,
            "data_type": dtype,
            "value": cast_to_string(name, dtype),
        }
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    key_type = dict(df.dtypes)[unique_key]
    position = array_position(
        lit(first_keys).cast(f"array<{key_type}>"), col(unique_key)
    )
    return (
        df.filter(col(unique_key).isin(first_keys))
        .select(position.cast("int").alias("row_position"), inline(cells))
        .withColumn("n_rows", df.agg(count("*")).scalar())
        .select(
            "column_position",
            "column_name",
            "data_type",
            "n_rows",
            "row_position",
            "value",
        )
    )


def null_profile(df: DataFrame, **table_aggs: Column) -> DataFrame:
    """Return ``column_name, n_null`` for every column in one pass. ``table_aggs`` are repeated on each row."""
    return aggregate_rows(
        df,
        (),
        (
            {
                "column_name": name,
                "n_null": null_count(quoted_column(name)),
                **table_aggs,
            }
            for name in df.columns
        ),
    )


def aggregate_columns(
    df: DataFrame, aggregators: Mapping[str, Aggregator]
) -> DataFrame:
    """Apply each aggregate function to every column and return ``column_name, reducer, value``.

    Columns are aggregated separately and then unioned. Each keeps its own type, each scan reads a single
    column, and a distinct count does not make Spark expand every row once per column.
    """
    per_column = (
        aggregate_rows(
            df,
            (),
            (
                {
                    "column_name": name,
                    "reducer": label,
                    "value": aggregator(quoted_column(name)),
                }
                for label, aggregator in aggregators.items()
            ),
        )
        for name in df.columns
    )
    return reduce(DataFrame.unionByName, per_column)


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Return the row count ``n`` for each non-null value of a column."""
    return df.dropna(subset=column).groupBy(column).agg(count("*").alias("n"))


def category_levels(df: DataFrame, columns: Sequence[str], measure: str) -> DataFrame:
    """Return ``column_name, level, n, level_index, median, level_order`` for the non-null values of string columns.

    Within each column, ``level_index`` numbers the levels in sorted order, and ``level_order`` by the
    median of the count column ``measure``, ascending with nulls last.
    """
    keys = ["column_name", "level"]
    unpivoted = df.unpivot(measure, [*columns], *keys).dropna(subset="level")
    levels = (
        histogram(unpivoted, keys, measure)
        .groupBy(*keys)
        .agg(F.sum("frequency").alias("n"), quantile(measure, 0.5).alias("median"))
    )
    levels = add_row_number(levels, keys, "level_index")
    levels = add_row_number(
        levels, ["column_name", asc_nulls_last("median"), "level"], "level_order"
    )
    # Both row numbers are global and sort by column name first, so they share the same per-column offset.
    offsets = levels.groupBy("column_name").agg(
        (F.min("level_index") - 1).alias("earlier")
    )
    return (
        levels.join(broadcast_if_small(offsets), "column_name")
        .withColumns(
            {
                name: col(name) - col("earlier")
                for name in ("level_index", "level_order")
            }
        )
        .select(*keys, "n", "level_index", "median", "level_order")
    )
