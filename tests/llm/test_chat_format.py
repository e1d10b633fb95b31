"""Tests for chat formatting. All conversations and URIs are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from tokenizers import Tokenizer

from pressgauge.llm import chat_format, chat_parts, queries
from pressgauge.llm.bpe import Codec, tokenizer_file
from pressgauge.llm.chat_format import (
    conversation_digests,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.brute_force import group_by_key
from tests.helpers import assert_same_rows, frame, get_physical_plan, collect_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGE_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<{chat_parts.PART_SCHEMA}>"
)
TEXT_FRAGMENTS = [
    "<",
    "|",
    "\\",
    ">",
    "\n",
    "<|im_end|>\n",
    "<|im_start|>",
    "<|line_feed|>",
    "<|image_1|>",
    "a ",
    "é",
    "😀",
]


@pytest.fixture(scope="module")
def codec(spark):
    return Codec(spark, tokenizer_file(queries.TOKENIZER))


def group_turns_by_conversation(rows):
    """Return each conversation's ``(role, text)`` pairs in turn order."""

    def sort_key(row):
        return (
            row[1] is None,
            row[1],
            *((value is not None, (value or "").encode()) for value in row[2:]),
        )

    return group_by_key(
        (conv_id, (role or "", text or ""))
        for conv_id, _, role, text in sorted(rows, key=sort_key)
    )


def reference_conversation_stats(rows):
    """Compute the expected ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256`` directly from the input rows."""
    expected = []
    for conv_id, turns in group_turns_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return expected


def make_adversarial_rows():
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(7)))

    rows = [
        (
            n // 5,
            n % 5,
            rng.choice(["user", "assistant", "assistant", random_text()]),
            random_text(),
        )
        for n in range(1500)
    ]
    rows += [
        (None, 0, "user", "no id"),
        (None, None, None, None),
        (-1, None, "assistant", "last"),
        (-1, 5, None, "x"),
    ]
    rows += [(-1, 2, "assistant", "twice")] * 2 + [
        (-1, 2, "assistant", None),
        (-1, 2, "user", "tie"),
        (-1, -9, "", ""),
    ]
    return rows + [
        (-2, (1 << 63) - 1, "assistant", "é<| " * 300_000),
        (-2, -(1 << 63), "user", "go"),
    ]


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(
    spark, codec
):
    def make_text_part(text):
        return {"type": "text", "text": text}

    image = {"type": "image", "uri": "a.png", "width": 56, "height": 29}
    question = [
        make_text_part("Is <"),
        make_text_part("|image_1|> "),
        image,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        make_text_part("?"),
    ]
    answer = [
        make_text_part("😀 See "),
        {"type": "document", "uri": "c.pdf", "pages": 2},
        image | {"uri": "d.png"},
        make_text_part(" here"),
    ]
    rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (2, 0, "user", [image]),
    ]
    first, second = (
        format_conversations(frame(spark, rows, MESSAGE_SCHEMA), codec)
        .orderBy("conv_id")
        .collect()
    )
    assert first.text == (
        "<|im_start|>user\nIs <\\|image_1|> <|image_1|><|audio_1|>?<|im_end|>\n"
        "<|im_start|>assistant\n😀 See <|document_1|><|image_2|> here<|im_end|>\n"
    )
    assert [
        (
            attachment.type,
            attachment.uri,
            first.text[attachment.start : attachment.end],
            attachment.tokens,
        )
        for attachment in first.attachments
    ] == [
        ("image", "a.png", "<|image_1|>", 4),
        ("audio", "b.wav", "<|audio_1|>", 38),
        ("document", "c.pdf", "<|document_1|>", 512),
        ("image", "d.png", "<|image_2|>", 4),
    ]
    assert [first.text[start:end] for start, end in first.loss_spans] == [
        "😀 See ",
        " here",
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    texts = ["user\nIs <\\|image_1|> ", "?", "assistant\n😀 See ", " here"]
    assert (
        first.n_tokens
        == sum(len(tokenizer.encode(text, add_special_tokens=False)) for text in texts)
        + 4
        + 558
    )
    assert (first.whole, first.n_turns, second.text) == (
        True,
        2,
        "<|im_start|>user\n<|image_1|><|im_end|>\n",
    )


def test_attachment_token_counts_for_edge_case_sizes_and_types(spark):
    uri, null = lit("somewhere"), lit(None)
    parts = {
        32 * 16: chat_parts.image_part(uri, lit(4000), lit(2000)),
        32: chat_parts.image_part(uri, lit(1), lit(2**31 - 1)),
        32 * 32: chat_parts.image_part(null, null, lit(5)),
        25: chat_parts.audio_part(uri, lit(float("nan"))),
        1: chat_parts.audio_part(uri, lit(0.001)),
        256: chat_parts.document_part(uri, lit(-3)),
        768: chat_parts.document_part(uri, lit(3)).withField("type", lit("video")),
        0: chat_parts.text_part(null).withField("type", null.cast("string")),
    }
    assert collect_rows(
        spark.range(1).select(
            *map(chat_parts.AttachmentTokenCounter().visit, parts.values())
        )
    ) == [tuple(parts)]


def test_handles_missing_parts_and_empty_input(spark, codec):
    messages_df = frame(
        spark,
        [(1, 0, "a", None), (1, 1, "b", []), (1, 2, "c", [None, {"text": "x"}])],
        MESSAGE_SCHEMA,
    )
    [row] = format_conversations(messages_df, codec, trained_roles=()).collect()
    assert row.text == "".join(
        f"<|im_start|>{turn}<|im_end|>\n" for turn in ("a\n", "b\n", "c\nx")
    )
    assert row.loss_spans == row.attachments == []
    assert collect_rows(queries.chat_round_trip(frame(spark, [], TURN_SCHEMA))) == []


def test_round_trip_handles_control_strings_nulls_ties_and_long_turns(spark):
    rows = make_adversarial_rows()
    turns_df = frame(spark, rows, TURN_SCHEMA).withColumns(
        {name: lit("mine") for name in ("parts", "piece", "total")}
    )
    assert_same_rows(
        [row[:5] for row in queries.chat_round_trip(turns_df.repartition(3)).collect()],
        reference_conversation_stats(rows),
    )


def test_loss_mask_round_trips_for_many_short_turns_with_special_leading_characters(
    spark,
):
    prefixes = ["\ufeff", "\ufffe", "\ufffd", "\0", "😀", "<", ""]
    rows = [
        (1, turn, "assistant", prefixes[turn % 7] * (turn % 3))
        for turn in range(30_000)
    ]
    stats_df = queries.chat_round_trip(frame(spark, rows, TURN_SCHEMA))
    assert_same_rows(
        [row[:5] for row in stats_df.collect()], reference_conversation_stats(rows)
    )


def test_long_conversation_is_split_into_bounded_segments_across_partitions(
    spark, codec, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (1, 10 * turn, ["user", "assistant"][turn % 2], f"<|turn {turn}")
        for turn in range(1500)
    ]
    rows += [(1, 70, "assistant", "again")] * 300 + [
        (1, None, "assistant", "end"),
        (2, 0, "user", "short"),
    ]
    formatted_df = format_conversations(
        chat_format.text_messages(frame(spark, rows, TURN_SCHEMA)),
        codec,
        segment_bytes=4000,
    )
    assert (
        get_physical_plan(formatted_df).count("Exchange hashpartitioning(conv_id") <= 2
    )
    parsed_df = formatted_df.select(
        "*", parse_turns(col("text")).alias("turns"), spark_partition_id().alias("task")
    )
    segments = sorted(parsed_df.collect(), key=lambda row: (row.conv_id, row.segment))
    assert [row.whole for row in segments] == [False] * (len(segments) - 1) + [True]
    assert (
        max(len(row.text) for row in segments) < 4100
        and len({row.task for row in segments}) > 4
    )
    assert [
        tuple(turn) for row in segments[:-1] for turn in row.turns
    ] == group_turns_by_conversation(rows)[1]

    loss_text = extract_loss_text(col("text"), col("loss_spans")).alias("trained")
    loss_text_df = formatted_df.select(
        "conv_id", "segment", "whole", "n_turns", loss_text
    )
    assert_same_rows(
        conversation_digests(loss_text_df),
        [(*row[:2], row[4]) for row in reference_conversation_stats(rows)],
    )


@pytest.mark.parametrize("first", [0, -1000, 1_700_000_000_000])
def test_outlier_turn_numbers_do_not_cause_partition_skew(
    spark, codec, set_conf, first
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turn_numbers = [
        *range(first, first + 3000),
        -(1 << 63),
        -1,
        (1 << 31) - 1,
        (1 << 63) - 1,
        None,
    ]
    rows = [(1, turn, "user", f"turn {turn}") for turn in turn_numbers]
    formatted_df = format_conversations(
        chat_format.text_messages(frame(spark, rows, TURN_SCHEMA)),
        codec,
        segment_bytes=2000,
    )
    segments = sorted(
        collect_rows(
            formatted_df.select(
                "segment", spark_partition_id(), parse_turns(col("text"))
            )
        )
    )
    assert [
        tuple(turn) for *_, turns in segments for turn in turns
    ] == group_turns_by_conversation(rows)[1]
    assert (
        max(
            map(
                sum,
                group_by_key(
                    (partition_id, len(turns)) for _, partition_id, turns in segments
                ).values(),
            )
        )
        < len(rows) / 3
    )
