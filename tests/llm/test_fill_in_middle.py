import re
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from pressgauge.llm.fill_in_middle import Sentinels, restore, transform
from pressgauge.llm.swar import TextUnits
from pressgauge.llm.tasks import get_bytes_and_offsets
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, make_prose

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S*\s+|\S+",
    "character": r"(?s).",
}

# Bytes adjacent in value to the unit delimiters, and characters whose UTF-8 continuation bytes differ from a
# delimiter only in the high bit.
EDGE_CASE_CHARS = "\n\n\t\x0b\x08\r\x0e\x1f !\x00\x01\x7faÊà 😊"


def reference_fill_in_middle(
    doc_id,
    text,
    unit,
    seed,
    percent,
    suffix_first_percent,
    sentinels=("<P>", "<S>", "<M>"),
):
    """Compute the expected ``n_units, form, prefix_chars, middle_chars, output`` by splitting the text with a regex."""
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first_split_hash, second_split_hash, sample_hash, form_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or sample_hash % 100 >= percent
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(
        split_hash % (len(units) + 1)
        for split_hash in (first_split_hash, second_split_hash)
    )
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    parts = {
        "p": sentinels[0] + prefix,
        "s": sentinels[1] + suffix,
        "m": sentinels[2] + middle,
    }
    form = "spm" if form_hash % 100 < suffix_first_percent else "psm"
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(parts[letter] for letter in form),
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS, max_size=40) | st.text("\n", max_size=20) | st.text(),
        max_size=6,
    )
)
def test_rank_and_select_match_regex_unit_boundaries(unit, texts):
    data, offsets = get_bytes_and_offsets(pa.array(texts, pa.string()))
    end_offsets = [
        0,
        *accumulate(
            len(match.encode())
            for text in texts
            for match in re.findall(UNIT_PATTERNS[unit], text)
        ),
    ]
    units = TextUnits(data, offsets, unit)
    assert units.select(np.arange(len(end_offsets))).tolist() == end_offsets
    positions = range(len(data) + 1)
    assert units.rank(np.array(positions)).tolist() == [
        sum(0 < end <= position for end in end_offsets) for position in positions
    ]


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_transform_matches_reference_and_round_trips(spark, unit):
    rows = [
        (doc_id, make_prose(doc_id, doc_id)) for doc_id in range(120)
    ] + EDGE_CASE_ROWS
    rows += enumerate(["\n", "\n\n\n", "a\r\nb\r\n", "<\nP>\n<S\n>", "<"] * 6, 200)
    rows += [
        (300, "a\n<P>"),
        (301, "<S>\nb"),
        (302, "a<M>b"),
        *((303 + i, "é\n" * 400_000) for i in range(3)),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("row", "cut", "lot", "FORM")}
    )
    result_df = transform(docs_df, unit, seed=3, percent=80, suffix_first_percent=30)
    assert "Exchange" not in get_physical_plan(result_df)
    actual = collect_rows(
        result_df.withColumn("restored", restore(col("output"), col("form")))
    )
    assert_same_rows(
        actual,
        [
            (
                *row,
                *["mine"] * 3,
                *reference_fill_in_middle(*row, unit, 3, 80, 30),
                row[1] or "",
            )
            for row in rows
        ],
    )
    assert {row[6] for row in actual} == {"plain", "psm", "spm"}


def test_supports_custom_sentinels(spark):
    sentinels = ("<|fim_prefix|>", "<|fim_suffix|>", "▁MID")
    rows = [
        (doc_id, f"<P>{make_prose(doc_id)}" + "▁MID" * (doc_id == 3))
        for doc_id in range(20)
    ]
    result_df = transform(
        make_documents_df(spark, rows), percent=100, sentinels=Sentinels(*sentinels)
    )
    restored_df = result_df.withColumn(
        "restored", restore(col("output"), col("form"), Sentinels(*sentinels))
    )
    assert_same_rows(
        restored_df,
        [
            (
                *row,
                *reference_fill_in_middle(*row, "line", 0, 100, 50, sentinels),
                row[1],
            )
            for row in rows
        ],
    )


@pytest.mark.parametrize("marks", [",b,c", "a,a,c", "<a>,a,c", "ab,bc,d", "##,b,c"])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="mistaken"):
        Sentinels(*marks.split(","))


def test_accepts_empty_input_and_rejects_unknown_unit(spark):
    assert collect_rows(transform(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="unit"):
        transform(make_documents_df(spark, []), "page")
