import random
from itertools import groupby
from pathlib import Path

import pytest
import xxhash
from pyspark.sql.functions import lit

from pressgauge.llm import parcels, suffix_dedup, suffix_index
from pressgauge.llm.suffix_dedup import (
    remove_indexed_repeats,
    remove_repeats,
    without_repeats,
)
from pressgauge.llm.suffix_index import SuffixIndex
from pressgauge.session import get_shared_dir
from pressgauge.sources.store import TableStore
from tests.helpers import assert_same_rows, frame, measure_shuffle_bytes
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, noise, make_prose


def brute_force(rows, min_length):
    """Return ``(doc_id, removed, kept)`` for each row by tracking every ``min_length``-byte window seen."""

    def sort_key(document):
        signed_hash = (xxhash.xxh64_intdigest(document[1], 42) + (1 << 63)) % (1 << 64)
        return document[0] is None, document[0] or 0, signed_hash

    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen_windows, results = set(), {}
    for doc_id, data in sorted(set(rows), key=sort_key):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen_windows:
                removed_mask[start : start + min_length] = b"\1" * min_length
            seen_windows.add(data[start : start + min_length])
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id, data] = (
            doc_id,
            [(span[0], span[-1] + 1) for span in spans],
            kept_bytes,
        )
    return [results[row] for row in rows]


def collect_dedup_results(result_df):
    return [
        (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in result_df.collect()
    ]


def make_two_letter_texts(count):
    rng = random.Random(1)
    return [
        (doc_id, "".join(rng.choices("a\0", k=rng.randrange(400))))
        for doc_id in range(count)
    ]


def test_handles_shared_passages_duplicates_periodic_text_and_edge_cases(spark):
    passage = make_prose("shared", 60).replace("ü", "u")
    long_text = make_prose("long", 60_000)
    rows = [
        (doc_id, f"{make_prose(doc_id)} {passage[: 90 + doc_id]}#{make_prose(-doc_id)}")
        for doc_id in range(1, 30)
    ]
    rows += [
        (40, passage[:99]),
        (41, passage[:100]),
        (42, passage[:60]),
        (43, passage[60:120]),
        (44, rows[0][1]),
    ]
    rows += [
        (50, "x" * 100),
        (51, "y" * 101),
        (52, "ab" * 70_000),
        (53, long_text + long_text[1000:200_000]),
    ]
    rows += [
        (None, passage),
        (None, passage + "!"),
        (60, make_prose(60)),
        (60, make_prose(60)),
        (60, make_prose(60) + "?"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("doc", "row", "anchors", "kept")}
    )
    result_df = remove_repeats(docs_df.repartition(3), batches=3)
    assert result_df.columns == [
        "doc_id",
        "text",
        "doc",
        "row",
        "anchors",
        "removed",
        "kept",
    ]
    assert_same_rows(collect_dedup_results(result_df), brute_force(rows, 100))


@pytest.mark.parametrize(
    "parts", [suffix_dedup.WINDOWS_PER_PART, {20: 4, 150: 1}], ids=["whole", "crowded"]
)
def test_many_partial_matches_with_and_without_prefix_group_splitting(
    spark, monkeypatch, parts
):
    monkeypatch.setattr(suffix_dedup, "WINDOWS_PER_PART", parts)
    rows = make_two_letter_texts(100)
    expected = brute_force(rows, 19)
    assert sum(len(spans) for _, spans, _ in expected) > 100
    assert_same_rows(
        collect_dedup_results(
            remove_repeats(make_documents_df(spark, rows), min_length=19, batches=1)
        ),
        expected,
    )


def test_multi_hop_shuffle_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    rows = make_two_letter_texts(100)
    result_df = remove_repeats(make_documents_df(spark, rows), min_length=19, batches=2)
    assert_same_rows(collect_dedup_results(result_df), brute_force(rows, 19))


def test_equal_size_levels_merge_and_survive_save_and_load(spark, tmp_path):
    rows = [
        (
            doc_id,
            f"{make_prose(doc_id, 30)} {make_prose(doc_id % 7, 25, 'es')} {make_prose(-doc_id, 9)}",
        )
        for doc_id in range(15)
    ]
    level_paths_before = set(Path(get_shared_dir(spark)).glob("*/suffix-level-*"))
    index = SuffixIndex.create(spark, expected_bytes=0, unique_ids=True)
    size_history = []
    for batch_id in (4, 0, 2, 1, 3):
        if batch_id == 1:
            index.save(str(tmp_path / "index"))
            index.finish()
            index = SuffixIndex.load(spark, str(tmp_path / "index"))
        index.add(make_documents_df(spark, rows[3 * batch_id : 3 * batch_id + 3]))
        size_history.append(index.level_sizes)
    assert size_history == [[1], [2], [1, 2], [4], [1, 4]]
    assert (
        len(
            set(Path(get_shared_dir(spark)).glob("*/suffix-level-*"))
            - level_paths_before
        )
        == 2
    )
    assert SuffixIndex.load(spark, str(tmp_path / "index")).level_sizes == [1, 2]
    assert_same_rows(
        collect_dedup_results(
            remove_indexed_repeats(make_documents_df(spark, rows), index)
        ),
        brute_force(rows, 100),
    )


def test_growing_index_splits_buckets_without_losing_matches(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(suffix_index, "TEXT_BYTES_PER_BUCKET", 250)
    rows = [
        (doc_id, f"{make_prose(doc_id % 4, 30, 'es')} {make_prose(doc_id, 30)}")
        for doc_id in range(24)
    ]
    index = SuffixIndex.create(spark, expected_bytes=0, unique_ids=True)
    index.add(make_documents_df(spark, rows[:2]))
    index.add(make_documents_df(spark, rows[2:3]))
    assert index.layout.buckets == 8
    index.save(str(tmp_path / "index"))
    index = SuffixIndex.load(spark, str(tmp_path / "index"))
    index.add(make_documents_df(spark, rows[3:]))
    min_buckets = sum(len(text.encode()) for _, text in rows) / 250
    assert (
        32 < min_buckets <= index.layout.buckets < 2 * min_buckets
        and index.level_sizes == [1, 2]
    )
    assert_same_rows(
        collect_dedup_results(
            remove_indexed_repeats(make_documents_df(spark, rows), index)
        ),
        brute_force(rows, 100),
    )
    assert SuffixIndex.load(spark, str(tmp_path / "index")).level_sizes == [2]


def test_incremental_batches_are_deduplicated_against_saved_index(spark, tmp_path):
    rows = [
        (
            doc_id,
            f"{make_prose(doc_id, 30)} {make_prose(doc_id % 5, 25, 'es')} {make_prose(-doc_id, 9)}",
        )
        for doc_id in range(12)
    ]
    batches = [
        rows[:3] + [(3, None)],
        rows[4:8] + [(8, rows[0][1])] * 2,
        rows[9:] + [(None, rows[7][1][20:])],
    ]
    index_path = str(tmp_path / "an index's folder")
    saved_parts = []
    SuffixIndex.create(spark, expected_bytes=0).save(index_path)
    for batch_number, batch in enumerate(batches, 1):
        index = SuffixIndex.load(spark, index_path)
        index.add(make_documents_df(spark, batch))
        if batch_number > 1:
            expected = brute_force(sum(batches[:batch_number], []), 100)[-len(batch) :]
            assert_same_rows(
                collect_dedup_results(
                    remove_indexed_repeats(make_documents_df(spark, batch), index)
                ),
                expected,
            )
            assert expected[-1][2] == b""
        index.save(index_path)
        saved_parts.append(
            {
                name: TableStore(spark, index_path).parts(name)
                for name in ("level-0", "level-1", "texts")
            }
        )
    assert (
        saved_parts[1]["level-0"] == []
        and saved_parts[2]["level-1"] == saved_parts[1]["level-1"] != []
    )
    assert saved_parts[2]["texts"][:-1] == saved_parts[1]["texts"]


def test_batch_shuffle_size_does_not_grow_with_index_size(spark, set_conf):
    def measure_batch_shuffle(n_indexed_docs):
        def deduplicate_batch():
            index.add(batch_df)
            assert sorted(
                len(row.kept)
                for row in remove_indexed_repeats(batch_df, index).collect()
            ) == [0, 1000]

        index = SuffixIndex.create(spark, expected_bytes=0, unique_ids=True)
        index.add(
            make_documents_df(
                spark, [(doc_id, noise(doc_id)) for doc_id in range(n_indexed_docs)]
            )
        )
        index.add(make_documents_df(spark, [(5000, noise(5000))]))
        return measure_shuffle_bytes(spark, deduplicate_batch)

    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch_df = make_documents_df(spark, [(6000, noise(1)), (6001, noise("fresh"))])
    assert measure_batch_shuffle(2000) < 1.1 * measure_batch_shuffle(2) < 50_000


def test_deduplicated_texts_are_valid_utf8_and_unmatched_texts_are_not_shuffled(
    spark, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    passage = "".join(map(str, range(100, 140)))
    # In UTF-8, é and ĩ end in the same byte, and é and è start with the same byte.
    rows = [
        (1, f"é{passage}é", "a"),
        (2, f"<ĩ{passage}è>", "b"),
        (3, passage, "c"),
        (4, None, "d"),
        (5, "", None),
    ]
    rows += [(doc_id, noise(doc_id), "e") for doc_id in range(6, 500)]
    result_df = without_repeats(
        frame(spark, rows, "doc_id long, text string, kept string")
    )
    assert measure_shuffle_bytes(spark, result_df.collect) < 5000
    assert_same_rows(result_df, [rows[0], (2, "<>", "b"), *rows[3:]])


def test_empty_input(spark):
    assert collect_dedup_results(remove_repeats(make_documents_df(spark, []))) == []
