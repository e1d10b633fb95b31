"""Tests for chat tokenization. All conversations and URIs are synthetic."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from pressgauge.llm.bpe import Codec, tokenizer_file
from pressgauge.llm.chat_format import format_conversations, text_messages
from pressgauge.llm.chat_tokens import ControlIds, encode_conversations
from pressgauge.llm.queries import TOKENIZER
from tests.helpers import frame, collect_rows
from tests.llm.test_chat_format import (
    MESSAGE_SCHEMA,
    TURN_SCHEMA,
    make_adversarial_rows,
    group_turns_by_conversation,
)

CONTROL_IDS = ControlIds(*range(60_000, 60_005))


def escape_text(text):
    return "".join(
        char + "\\" * (char == "<" and next_char in "|\\")
        for char, next_char in zip(text, text[1:] + "|")
    )


def reference_turn_tokens(tokenizer, role, parts):
    """Return ``(token_id, in_loss)`` for each token in a turn. Each part is a string or a placeholder token id."""

    def encode_text(text, in_loss):
        return [
            (token_id, in_loss)
            for token_id in tokenizer.encode(
                escape_text(text), add_special_tokens=False
            ).ids
        ]

    tokens = [(CONTROL_IDS.turn_start, False), *encode_text(f"{role}\n", False)]
    for part in parts:
        tokens += (
            encode_text(part, role == "assistant")
            if isinstance(part, str)
            else [(part, False)]
        )
    return [*tokens, (CONTROL_IDS.turn_end, role == "assistant")]


def test_adversarial_turns_match_per_turn_reference_encoding(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    codec = Codec(spark, path)
    tokenizer = Tokenizer.from_file(path)
    rows = [
        *make_adversarial_rows(),
        (-3, 0, "assistant", "image_1|><|endoftext|>"),
        (-3, 1, "<|endoftext|>", "\n\nhi"),
    ]
    formatted_df = format_conversations(
        text_messages(frame(spark, rows, TURN_SCHEMA)), codec
    )
    encoded_df = encode_conversations(formatted_df, codec, CONTROL_IDS)
    actual = {
        row.conv_id: list(zip(row.ids, row.loss_mask, strict=True))
        for row in encoded_df.collect()
    }
    for conv_id, turns in group_turns_by_conversation(rows).items():
        assert actual[conv_id] == [
            token
            for role, text in turns
            for token in reference_turn_tokens(tokenizer, role, [text])
        ]
    assert tokenizer.token_to_id("<|endoftext|>") not in dict(actual[-3])


@pytest.fixture(scope="module")
def codec(spark):
    return Codec(spark, tokenizer_file(TOKENIZER))


def test_placeholders_are_single_ids_excluded_from_loss_and_expanded_in_token_count(
    spark, codec
):
    image = {"type": "image", "uri": "a.png", "width": 56, "height": 29}
    answer = [
        {"text": "See"},
        image,
        {"type": "document", "uri": "c.pdf", "pages": 10**8},
        {"text": "audio here"},
    ]
    messages_df = frame(
        spark,
        [(1, 0, "user", [{"type": "audio"}]), (1, 1, "assistant", answer)],
        MESSAGE_SCHEMA,
    )
    [row] = encode_conversations(
        format_conversations(messages_df, codec), codec, CONTROL_IDS
    ).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    expected = reference_turn_tokens(tokenizer, "user", [CONTROL_IDS.audio])
    expected += reference_turn_tokens(
        tokenizer,
        "assistant",
        ["See", CONTROL_IDS.image, CONTROL_IDS.document, "audio here"],
    )
    assert list(zip(row.ids, row.loss_mask, strict=True)) == expected
    assert (
        len(row.ids) + sum(attachment.tokens - 1 for attachment in row.attachments)
        == row.n_tokens
    )


def test_handles_null_text_column_name_collisions_and_empty_input(spark, codec):
    formatted_df = frame(spark, [(None,), ("",)], "text string").withColumns(
        {"pieces": lit(1), "ids": lit(2)}
    )
    assert collect_rows(encode_conversations(formatted_df, codec, CONTROL_IDS, ())) == [
        (None, 1, [], []),
        ("", 1, [], []),
    ]
    assert (
        collect_rows(encode_conversations(formatted_df.limit(0), codec, CONTROL_IDS))
        == []
    )
