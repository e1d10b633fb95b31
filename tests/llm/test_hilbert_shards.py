import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pressgauge.llm.hilbert_shards import (
    assign_shards,
    hilbert_index,
    read_shards,
    write_shards,
)
from tests.helpers import assert_same_rows, frame, collect_rows


def collect_and_check_shards(assigned_rows):
    """Group rows by shard, asserting that slots are contiguous and in Hilbert curve order."""
    sorted_rows = sorted(assigned_rows, key=lambda row: (row.shard, row.slot))
    assert [row.curve for row in sorted_rows] == sorted(
        row.curve for row in assigned_rows
    )
    shards = defaultdict(list)
    for row in sorted_rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    positions = hilbert_index(cells.T, bits)
    assert sorted(positions) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(positions)], axis=0)).sum(axis=1) == 1
    ).all()


def test_rectangular_shards_enable_file_skipping_on_either_dimension(spark, tmp_path):
    rows = [(f"site{x:02}", float(y**3)) for x, y in product(range(32), repeat=2)]
    assigned_df = assign_shards(
        frame(spark, rows, "site string, size double"), ["site", "size"], 16
    )
    for shard in collect_and_check_shards(assigned_df.collect()).values():
        assert (
            len(shard) == 64
            and len({row.site for row in shard})
            == len({row.size for row in shard})
            == 8
        )

    write_shards(assigned_df, ["site", "size"], str(tmp_path))
    matching_partitions = {
        f"shard={row.shard}"
        for row in assigned_df.filter("size <= 27 OR site = 'site20'").collect()
    }
    assert len(matching_partitions) == 7
    for file in tmp_path.glob("shards/*/*.parquet"):
        if file.parent.name not in matching_partitions:
            # Deliberately corrupt the file so the read fails unless it is skipped.
            file.write_bytes(b"not Parquet")
    filtered_df = read_shards(spark, str(tmp_path), {"size": (0, 27)})
    assert_same_rows(
        filtered_df.select("site", "size"), [row for row in rows if row[1] <= 27]
    )
    assert (
        read_shards(spark, str(tmp_path), {"site": ("site20", "site20")}).count() == 32
    )


def test_row_counts_are_balanced_despite_nulls_duplicates_and_skew(spark):
    rng = random.Random(0)
    sources = ["a", "é", "", None]
    sizes = [None, -1, 5, 1 << 60]
    rows = [(rng.choice(sources), rng.choice(sizes), i) for i in range(200)]
    rows += [("hot", 7, None)] * 150 + [("x" * 100_000, 0, 0)]
    df = frame(spark, rows, "source string, size long, rank long").withColumn(
        "shard", lit("mine")
    )
    assigned_rows = assign_shards(df, ["source", "size"], 24).collect()
    assert_same_rows([row[:3] for row in assigned_rows], rows)
    assert Counter(map(len, collect_and_check_shards(assigned_rows).values())) == {
        15: 15,
        14: 9,
    }
    assert_same_rows(
        assign_shards(df.repartition(5), ["source", "size"], 24), assigned_rows
    )


def test_shard_assignment_matches_reference(spark):
    def quantize(value, column):
        num_below = (
            sum(other is None or other < value for other in column)
            if value is not None
            else 0
        )
        return (
            (2 * num_below + column.count(value)) * 16 // (2 * len(column))
            if value is not None
            else 0
        )

    def reference_hilbert_index(x, y, side=16):
        """Compute the index from the recursive definition: four lower-order curves, the first and last reflected."""
        if side == 1:
            return 0
        half = side // 2
        quadrant = [(0, 0), (0, 1), (1, 1), (1, 0)].index((x // half, y // half))
        x = x % half
        y = y % half
        x, y = {0: (y, x), 3: (half - 1 - y, half - 1 - x)}.get(quadrant, (x, y))
        return quadrant * half * half + reference_hilbert_index(x, y, half)

    rng = random.Random(2)
    sources = [
        rng.choice([None, "hot", "hot", "hot", f"site{rng.randrange(40)}"])
        for _ in range(500)
    ]
    sizes = [int(rng.paretovariate(0.5)) for _ in sources]
    curve_indices = [
        reference_hilbert_index(quantize(source, sources), quantize(size, sizes))
        for source, size in zip(sources, sizes)
    ]
    shards = [rank * 24 // len(curve_indices) for rank in range(len(curve_indices))]
    slots = [rank - shards.index(shard) for rank, shard in enumerate(shards)]
    df = frame(spark, list(zip(sources, sizes)), "source string, size long")
    assigned_rows = assign_shards(df, ["source", "size"], 24, bits=4).collect()
    assert_same_rows(
        [row[:3] for row in assigned_rows], list(zip(sources, sizes, curve_indices))
    )
    assert_same_rows(
        [row[2:] for row in assigned_rows],
        list(zip(sorted(curve_indices), shards, slots)),
    )


def test_shard_weights_are_balanced_to_within_one_row(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(5), rng.randrange(100)) for _ in range(600)] + [
        (None, None),
        (4, -3),
    ]
    assigned_rows = assign_shards(
        frame(spark, rows, "kind int, size int"), ["kind", "size"], 7, weight="size"
    ).collect()
    loads = [
        sum(max(row.size or 0, 0) for row in shard)
        for shard in collect_and_check_shards(assigned_rows).values()
    ]
    assert len(loads) == 7 and all(abs(load - np.mean(loads)) < 100 for load in loads)


@pytest.mark.parametrize("rows", [[], [(None,), (None,)]])
def test_handles_fewer_rows_than_shards(spark, rows):
    assigned_df = assign_shards(frame(spark, rows, "source string"), ["source"], 24)
    assert (
        sorted(collect_rows(assigned_df.select("shard", "slot")))
        == [(0, 0), (12, 0)][: len(rows)]
    )
