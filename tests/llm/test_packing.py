import random
import struct
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from pressgauge.llm import packing
from pressgauge.llm.bpe import Codec, tokenizer_file
from pressgauge.llm.genetic_packing import Island, lower_bound
from tests.helpers import assert_same_rows, frame, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, make_prose

TOKENIZER = "word_bpe_49k.json"


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def collect_and_check_sequences(packed_rows, capacity):
    """Group pieces by sequence, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def make_triplet_lengths(num_bins):
    """Generate length triplets that exactly fill ``num_bins`` bins of 1000, a known hard case for best fit."""
    rng = random.Random(0)
    first_lengths = [rng.randint(380, 490) for _ in range(num_bins)]
    second_lengths = [rng.randint(250, (1000 - first) // 2) for first in first_lengths]
    return np.sort(
        [
            *first_lengths,
            *second_lengths,
            *(1000 - a - b for a, b in zip(first_lengths, second_lengths)),
        ]
    )[::-1]


def best_fit_decreasing(lengths, capacity):
    residuals = []
    for length in sorted(lengths, reverse=True):
        residual = min(
            (residual for residual in residuals if residual >= length), default=None
        )
        residuals.append(
            capacity - length
            if residual is None
            else residuals.pop(residuals.index(residual)) - length
        )
    return len(residuals)


def optimal_bin_count(lengths, capacity, residuals=()):
    """Return the minimum bin count by trying each length in every bin with enough residual capacity and in a new bin."""
    if not lengths:
        return len(residuals)
    length, *remaining_lengths = lengths
    candidates = [
        (*residuals[:i], residual - length, *residuals[i + 1 :])
        for i, residual in enumerate((*residuals, capacity))
    ]
    return min(
        optimal_bin_count(remaining_lengths, capacity, candidate)
        for candidate in candidates
        if min(candidate) >= 0
    )


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return frame(spark, rows, "doc_id long, piece int, length long")


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 63),
        (2, "a " * 64),
        (3, "a " * 127),
        (4, make_prose(4, 5000)),
    ]
    rows += [(seed, make_prose(seed, seed)) for seed in range(5, 60)]
    pieces_df = packing.tokenize_and_chunk(
        make_documents_df(spark, rows).coalesce(1),
        Codec(spark, tokenizer_file(TOKENIZER)),
        64,
    )
    conflicting_df = pieces_df.withColumns({"pool": lit("mine"), "offset": lit("mine")})
    packed_df = packing.pack(
        conflicting_df, 64, packing.SearchConfig(pieces_per_pool=100, epochs=2)
    )
    packed_rows = packed_df.collect()
    assert_same_rows(
        [(*row[:4], bytes(row.ids)) for row in packed_rows],
        list(expected_pieces(rows, 64)),
    )
    expected = [
        (
            sequence_id,
            b"".join(row.ids for row in pieces),
            [row.doc_id for row in pieces],
            [row.offset for row in pieces],
        )
        for sequence_id, pieces in collect_and_check_sequences(packed_rows, 64).items()
    ]
    assert_same_rows(packing.assemble_sequences(packed_df), expected)


def test_genetic_search_outperforms_best_fit_regardless_of_partitioning(spark):
    lengths = make_triplet_lengths(40).tolist()
    packed_rows = packing.pack(make_pieces_df(spark, lengths), 1000).collect()
    assert (
        len(collect_and_check_sequences(packed_rows, 1000))
        <= best_fit_decreasing(lengths, 1000) - 2
    )
    assert_same_rows(
        packing.pack(make_pieces_df(spark, lengths).repartition(3), 1000), packed_rows
    )


def test_packing_is_optimal_on_small_cases_where_best_fit_is_not(spark):
    rng, hard_cases = random.Random(1), []
    while len(hard_cases) < 3:
        lengths = sorted((rng.randint(15, 55) for _ in range(9)), reverse=True)
        min_bins = optimal_bin_count(lengths, 100)
        assert lower_bound(np.array(lengths), 100) <= min_bins
        if min_bins < best_fit_decreasing(lengths, 100):
            hard_cases.append((lengths, min_bins))
    for lengths, min_bins in hard_cases:
        assert (
            len(
                collect_and_check_sequences(
                    packing.pack(make_pieces_df(spark, lengths), 100).collect(), 100
                )
            )
            == min_bins
        )


def test_best_packing_migrates_to_next_island(spark):
    items_df = make_pieces_df(spark, make_triplet_lengths(40).tolist()).withColumn(
        "pool", lit(0)
    )
    islands_by_packing = defaultdict(set)
    for row in packing._evolve(
        items_df, 1000, packing.SearchConfig(islands=3, epochs=1)
    ).collect():
        islands_by_packing[tuple(row.packing)].add(row.island)
    assert sorted(
        sorted(islands) for islands in islands_by_packing.values() if len(islands) == 2
    ) == [[0, 1], [0, 2], [1, 2]]


def test_crossover_child_is_valid_and_inherits_a_whole_donor_bin():
    lengths = make_triplet_lengths(200)
    island = Island(lengths, 1000, [0])
    island.settle(2)
    receiver, donor = island.packings

    def get_bins(assignment):
        return {
            tuple(np.flatnonzero(assignment == bin_id))
            for bin_id in range(assignment.max() + 1)
        }

    for _ in range(20):
        child = island.cross(receiver, donor)
        assert (
            0 < np.bincount(child, lengths).min()
            and np.bincount(child, lengths).max() <= 1000
        )
        assert get_bins(child) & get_bins(donor)


@pytest.mark.parametrize(
    "lengths, bins",
    [([10], 1), ([5, 5], 1), ([6, 6, 6], 3), ([7, 7, 4], 3), ([3] * 7, 3)],
)
def test_lower_bounds(lengths, bins):
    assert lower_bound(np.array(lengths), 10) == bins


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert collect_rows(packing.pack(make_pieces_df(spark, []))) == []
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(make_pieces_df(spark, [5, 0, 11, None]), 10)
