"""Reshape between long and wide formats. Levels are always explicit, so the schema never depends on the data."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)


def to_struct_array(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an array of structs from rows whose values are columns or literals."""
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )


def aggregate_rows(
    df: DataFrame, keys: Sequence[str], rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Compute several rows of aggregates and literals per group in one aggregation.

    This is cheaper than unpivoting the input first. Without keys, the rows are returned even for empty input.
    """
    return (
        df.groupBy(*keys)
        .agg(to_struct_array(rows).alias("_rows"))
        .select(*keys, inline("_rows"))
    )


def select_by_position(df: DataFrame, *positions: int | range) -> DataFrame:
    """Select columns by 1-based position in the given order, or drop them if all positions are negative."""
    ordinals = [
        ordinal
        for selector in positions
        for ordinal in (selector if isinstance(selector, range) else [selector])
    ]
    if not all(1 <= abs(ordinal) <= len(df.columns) for ordinal in ordinals) or min(
        ordinals
    ) < 0 < max(ordinals):
        raise ValueError(
            f"positions must have one sign and lie within {len(df.columns)} columns: {ordinals}"
        )
    names = [df.columns[abs(ordinal) - 1] for ordinal in ordinals]
    return df.select(names) if ordinals[0] > 0 else df.drop(*names)


def pivot_wide(
    df: DataFrame,
    id_cols: Sequence[str],
    key: str,
    value_col: str,
    levels: Sequence[str],
    fill: float | None = None,
) -> DataFrame:
    """Pivot to one column per level of ``key``, using ``fill`` for missing values. Expects at most one row per cell."""
    cells = (F.max(when(col(key) == level, col(value_col))) for level in levels)
    if fill is not None:
        cells = (coalesce(cell, lit(fill)) for cell in cells)
    return df.groupBy(*id_cols).agg(
        *(cell.alias(level) for cell, level in zip(cells, levels))
    )


def densify(
    df: DataFrame,
    id_cols: Sequence[str],
    key: str,
    value_col: str,
    levels: Sequence[str],
) -> DataFrame:
    """Return one row per level for every entity in the input, filling missing values with 0."""
    return pivot_wide(df, id_cols, key, value_col, levels, fill=0).unpivot(
        [*id_cols], [*levels], key, value_col
    )


def transpose(
    df: DataFrame,
    key: str,
    levels: Sequence[str],
    measures: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Pivot the ``levels`` of ``key`` into columns, and unpivot ``measures`` into rows labelled in ``label_col``."""
    return pivot_wide(
        df.unpivot(key, [*measures], label_col, "_cell"),
        [label_col],
        key,
        "_cell",
        levels,
    )


def stack_segments(
    df: DataFrame, id_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Stack each row's ``measures`` cumulatively from 0, returning ``category, segment_start, segment_end``.

    A null measure produces no row and does not offset later segments.
    """
    segments, start = [], lit(0.0)
    for measure in measures:
        segments.append(
            {
                "category": measure,
                "segment_start": start,
                "segment_end": start + col(measure),
            }
        )
        start = start + zeroifnull(measure)
    return df.select(*id_cols, inline(to_struct_array(segments))).dropna(
        subset="segment_end"
    )


def split_into_batches(df: DataFrame, key: str, num_batches: int) -> list[DataFrame]:
    """Hash-partition all rows into ``num_batches`` disjoint batches. Rows with the same key share a batch."""
    batch_id = pmod(xxhash64(key), lit(num_batches))
    return [df.filter(batch_id == index) for index in range(num_batches)]
