import random
from collections import Counter
from itertools import pairwise

import pytest

from pressgauge.operators import graph
from pressgauge.queries import text_details, words
from tests import brute_force
from tests.helpers import assert_same_rows, run_reference_sql, frame


def title_words(data_dir):
    stop_words = {
        row["word"] for row in run_reference_sql(text_details.stop_word_uses, data_dir)
    }
    return [
        brute_force.words(row["title"], stop_words)
        for row in run_reference_sql(text_details.engaged_titles, data_dir)
    ]


def count_adjacent_pairs(titles):
    return Counter(
        tuple(sorted(pair))
        for title in titles
        for pair in pairwise(title)
        if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    "neighbours_per_row", [graph.NEIGHBOURS_PER_ROW, 40], ids=["whole", "sharded hub"]
)
def test_page_rank_matches_reference_on_slowly_converging_graphs(
    spark, monkeypatch, neighbours_per_row
):
    monkeypatch.setattr(graph, "NEIGHBOURS_PER_ROW", neighbours_per_row)
    star_edges = [("hub", f"leaf{n}", 1) for n in range(500)]
    chain_edges = [(f"link{n}", f"link{n + 1}", 2**n) for n in range(25)]
    edges = [*star_edges, *chain_edges, ("hub", "link0", 1), ("x", "y", 1000)]
    scores_df = graph.page_rank(
        frame(spark, edges, "a string, b string, weight bigint")
    )
    assert_same_rows(scores_df, brute_force.page_rank(edges), relative=1e-3)


def test_keyword_scores_match_reference_page_rank(spark, data_dir):
    edges = [
        (*pair, weight)
        for pair, weight in count_adjacent_pairs(title_words(data_dir)).items()
    ]
    assert_same_rows(
        words.title_keyword_rank(spark, data_dir),
        brute_force.page_rank(edges),
        relative=1e-3,
    )


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(0)
    chain_edges = list(pairwise(rng.sample(range(1500), 1500)))
    random_edges = [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    actual = graph.connected_components(
        frame(spark, chain_edges + random_edges, "a int, b int")
    ).collect()
    nodes_by_component = brute_force.group_by_key(
        (row.component, row.node) for row in actual
    )
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        chain_edges + random_edges
    )
    assert len({row.node for row in actual}) == len(actual)


def test_phrase_groups_match_reference(spark, data_dir):
    titles = title_words(data_dir)
    word_counts = Counter(word for title in titles for word in title)
    pair_counts = count_adjacent_pairs(titles).items()
    edges = [
        pair
        for pair, weight in pair_counts
        if weight >= 2 and 10 * weight >= max(map(word_counts.get, pair))
    ]
    groups = brute_force.components(edges)
    expected = [
        (word, word_counts[word], min(group), len(group))
        for group in groups
        for word in group
    ]
    assert expected
    assert_same_rows(words.title_phrase_groups(spark, data_dir), expected)
