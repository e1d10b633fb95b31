"""Encode formatted conversations as token ids and a loss mask for training.

Spark splits each text at its control strings and after each role. Only the text in between is tokenized, so no token
crosses a mask boundary and a message cannot inject a control id. No shuffle is needed.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    col,
    concat,
    flatten,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from pressgauge.llm.bpe import Codec
from pressgauge.llm.chat_format import TURN_END, parse_turns
from pressgauge.llm.chat_parts import AUDIO, DOCUMENT, IMAGE, escape
from pressgauge.llm.columns import text_or_empty, unwrap_rows, wrap_rows


@dataclass(frozen=True)
class ControlIds:
    """A model's special token ids for the turn markers and for each attachment type's placeholder."""

    turn_start: int
    turn_end: int
    image: int
    audio: int
    document: int


def encode_conversations(
    formatted: DataFrame,
    codec: Codec,
    control_ids: ControlIds,
    trained_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Add or replace the equal-length arrays ``ids`` and ``loss_mask`` on the output of :func:`format_conversations`.

    The mask covers the text of the ``trained_roles`` and their end-of-turn marker, which teaches the model to stop.
    A placeholder is a single id, excluded from the loss. The n-th placeholder refers to the row's n-th attachment,
    whose ``tokens`` field gives its expanded length, so the arrays grow only with the text.

    Each row is encoded independently, regardless of length, so duplicate rows get identical results. A null text has
    no ids, and empty input gives empty output.
    """

    def build_ids(piece: Column, text_ids: Column) -> Column:
        return concat(_array_if_marker(piece, piece["marker"]), text_ids)

    def build_mask(piece: Column, text_ids: Column) -> Column:
        is_trained_end = piece["trained"] & (piece["marker"] == control_ids.turn_end)
        return concat(
            _array_if_marker(piece, is_trained_end),
            array_repeat(piece["trained"], size(text_ids)),
        )

    def split_into_pieces(turn: Column, role: Column) -> Column:
        return _split_turn(
            split(turn, "\n", 2)[1], role, role.isin(*trained_roles), control_ids
        )

    text = text_or_empty()
    turns = array_remove(split(text, rf"\Q{TURN_END}\E"), "")
    rows = wrap_rows(
        formatted,
        pieces=flatten(zip_with(turns, parse_turns(text)["role"], split_into_pieces)),
    )
    rows = rows.withColumn("spoken", codec.encode_each(col("pieces.text")))
    builders = {"ids": build_ids, "loss_mask": build_mask}
    return unwrap_rows(
        rows,
        **{
            name: flatten(zip_with("pieces", "spoken", fn))
            for name, fn in builders.items()
        },
    )


def _split_turn(
    content: Column, role: Column, trained: Column, control_ids: ControlIds
) -> Column:
    """Split a turn into structs of ``marker`` (a control id or null), the ``text`` after it, and a ``trained`` flag."""

    def build_piece(marker: Column, text: Column, is_trained: Column) -> Column:
        return struct(
            marker.alias("marker"), text.alias("text"), is_trained.alias("trained")
        )

    def parse_fragment(fragment: Column) -> Column:
        marker = (
            when(fragment.startswith(IMAGE), control_ids.image)
            .when(fragment.startswith(AUDIO), control_ids.audio)
            .when(fragment.startswith(DOCUMENT), control_ids.document)
        )
        return build_piece(marker, split(fragment, r"\|>", 2)[1], trained)

    # The content is still escaped, so every "<|" opens a placeholder. The first fragment is given an empty one.
    fragments = split(concat(lit("|>"), content), r"<\|")
    header = build_piece(
        lit(control_ids.turn_start), escape(concat(role, lit("\n"))), lit(False)
    )
    footer = build_piece(lit(control_ids.turn_end), lit(""), trained)
    return concat(array(header), transform(fragments, parse_fragment), array(footer))


def _array_if_marker(piece: Column, value: Column) -> Column:
    """Return ``[value]`` if the piece has a marker, otherwise an empty array."""
    return array_repeat(value, piece["marker"].isNotNull().cast("int"))
