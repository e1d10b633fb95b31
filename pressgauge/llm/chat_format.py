"""Format conversations as training texts with a loss mask, attachment references and a token count.

A turn is rendered as ``<|im_start|>role\\ncontent<|im_end|>\\n``. Its content is its parts in order, flattened by the
visitors in :mod:`chat_parts`. Control strings in roles and texts are escaped, so a message cannot inject a turn or a
placeholder, and the original can be recovered.

Messages are shuffled once. A conversation that is too long for one row is partitioned across tasks by turn range and
emitted as several segments of whole turns.
"""

import codecs
import hashlib
from collections.abc import Collection, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    decode,
    encode,
    expr,
    floor,
    length,
    lit,
    log2,
    octet_length,
    posexplode_outer,
    replace,
    row_number,
    sha2,
    shiftleft,
    signum,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from pressgauge.llm.bpe import Codec
from pressgauge.llm.chat_parts import (
    ATTACHMENTS,
    TEXT,
    AttachmentTokenCounter,
    Flattener,
    escape,
    text_part,
    resolve_part_type,
    unescape,
)
from pressgauge.llm.columns import let
from pressgauge.llm.tasks import frees_memory
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.session import distribute_package

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Replaces newlines within a role, since a literal newline terminates the role.
_ESCAPED_ROLE_NEWLINE = "<|line_feed|>"
_CONTROL_STRING = r"<\|\w+\|>"
_MARKER_TOKENS = 2
_CODE_POINT_BYTES = 4

# Approximate size overhead of a turn's markers or of a placeholder.
_MARKER_BYTES = 32
_DIGESTS_PER_BATCH = 4096

# Turn numbers below this share a magnitude bucket, so a typical conversation's size statistics take one row.
_SMALL_TURN_COUNT = 256


def text_messages(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to messages with a single text part, dropping other columns."""
    return turns.select(
        "conv_id", "turn", "role", array(text_part(col("text"))).alias("parts")
    )


def format_conversations(
    messages: DataFrame,
    codec: Codec,
    token_counter: AttachmentTokenCounter = AttachmentTokenCounter(),
    trained_roles: Collection[str] = ("assistant",),
    segment_bytes: int = 1 << 20,
) -> DataFrame:
    """Format ``conv_id, turn, role, parts`` rows, returning one row per ``conv_id`` and ``segment``.

    - ``whole``: whether the row holds the entire conversation. One larger than ``segment_bytes`` is split between turns
      into segments of about that size or less. ``segment`` orders them, and each is a standalone training text.
    - ``text`` and its ``n_turns``. Placeholders are numbered from 1 within the text, per type.
    - ``loss_spans``: the ``start, end`` code point offsets of each text part from one of the ``trained_roles``.
    - ``attachments``: the ``type``, ``uri``, placeholder ``start, end`` and expanded ``tokens`` of each, in order.
    - ``n_tokens``: the ``codec`` tokens between control strings, plus two markers per turn and the attachment tokens.

    A null role, text or parts list is treated as empty. Null turns sort last, and ties are broken by role and parts.
    Duplicate rows become separate turns. Rows with a null ``conv_id`` form one conversation. A turn is never split,
    however long. Other columns are ignored, and empty input gives empty output.
    """
    key = ["conv_id", "stretch", "piece"]
    turns = _assign_segments(
        messages.select("conv_id", "turn", "role", "parts"), segment_bytes
    )
    parts = turns.select(
        *key, "place", "role", F.size("parts").alias("size"), posexplode_outer("parts")
    )
    part = col("col")
    part_index = zeroifnull("pos")
    body = col("body")
    window = (
        Window.partitionBy(*key)
        .orderBy("place", "pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    role = replace(escape(col("role")), lit("\n"), lit(_ESCAPED_ROLE_NEWLINE))
    numbered = parts.withColumns(
        {
            kind: count_if(resolve_part_type(part) == kind).over(window)
            for kind in ATTACHMENTS
        }
    )
    flattened = numbered.select(
        *key,
        "place",
        "pos",
        resolve_part_type(part).alias("type"),
        part["uri"].alias("uri"),
        col("role").isin(*trained_roles).alias("trained"),
        when(part_index == 0, concat(lit(TURN_START), role, lit("\n"))).alias(
            "heading"
        ),
        Flattener({kind: col(kind) for kind in ATTACHMENTS}).visit(part).alias("body"),
        when(part_index + 1 < col("size"), "").otherwise(TURN_END).alias("closing"),
        token_counter.visit(part).alias("tokens"),
    )
    rendered = concat_ws("", "heading", body, "closing")
    is_text = col("type") == TEXT
    with_offsets = flattened.withColumn(
        "end", F.sum(length(rendered)).over(window) - length("closing")
    )
    with_offsets = with_offsets.withColumn("start", col("end") - length(body))
    attachment = struct("type", "uri", "start", "end", "tokens")
    segments = with_offsets.groupBy(*key).agg(
        array_join(_collect_in_order(rendered), "").alias("text"),
        count("heading").alias("n_turns"),
        _collect_in_order(when(is_text & col("trained"), struct("start", "end"))).alias(
            "loss_spans"
        ),
        _collect_in_order(when(~is_text, attachment)).alias("attachments"),
        F.sum("tokens").alias("expanded"),
    )
    n_text_tokens = codec.count_between(col("text"), _CONTROL_STRING)
    return segments.select(
        "conv_id",
        (shiftleft(zeroifnull("stretch"), 32) + col("piece")).alias("segment"),
        col("stretch").isNull().alias("whole"),
        *("text", "n_turns", "loss_spans", "attachments"),
        (n_text_tokens + _MARKER_TOKENS * col("n_turns") + col("expanded")).alias(
            "n_tokens"
        ),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted text into the unescaped ``role, content`` of each turn. Placeholders stay in the content."""

    def parse_turn(turn: Column) -> Column:
        header, content = (split(turn, "\n", 2)[i] for i in (0, 1))
        role = replace(
            substr(header, lit(len(TURN_START) + 1)),
            lit(_ESCAPED_ROLE_NEWLINE),
            lit("\n"),
        )
        return struct(unescape(role).alias("role"), unescape(content).alias("content"))

    return transform(array_remove(split(text, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated.

    Spans are sliced from UTF-32, where code points have a fixed width. In UTF-8, each slice would scan the text.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substr(
            utf32,
            _CODE_POINT_BYTES * span.start + 1,
            _CODE_POINT_BYTES * (span.end - span.start),
        )
        # Prepend a byte order mark so the decoder does not mistake a span's leading U+FEFF for one.
        return unescape(decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32"))

    texts = let(
        encode(text, "UTF-32"),
        lambda utf32: transform(loss_spans, lambda span: extract_span(utf32, span)),
    )
    return array_join(texts, "")


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Aggregate ``conv_id, segment, whole`` rows to one per conversation, in bounded memory.

    All other columns must be numbers, which are summed, or strings, which are hashed with SHA-256 in segment order.
    Unsplit conversations are hashed before the shuffle. A digest must be computed sequentially, so the segments of a
    longer conversation are streamed through a single task.
    """
    value_dtypes = segments.drop("conv_id", "segment", "whole").dtypes
    text_columns = [name for name, dtype in value_dtypes if dtype == "string"]
    numeric_columns = [name for name, _ in value_dtypes if name not in text_columns]
    hash_exprs = {
        name: when(col("whole"), sha2(name, 256)).otherwise(col(name))
        for name in text_columns
    }
    prehashed = segments.withColumns(hash_exprs)
    schema = prehashed.drop("segment", "whole").schema
    arrow_schema = to_arrow_schema(schema)

    @frees_memory
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            buffer.append(_digest_conversation(rows, text_columns, numeric_columns))
            if len(buffer) == _DIGESTS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    distribute_package(segments.sparkSession)
    return (
        prehashed.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(hash_partition, schema)
    )


def _digest_conversation(
    rows: Iterator[dict], text_columns: list[str], numeric_columns: list[str]
) -> dict:
    digests = {name: hashlib.sha256() for name in text_columns}
    sums = dict.fromkeys(numeric_columns, 0)
    for row in rows:
        if row["whole"]:
            return row
        for name in text_columns:
            digests[name].update(row[name].encode())
        for name in numeric_columns:
            sums[name] += row[name]
    return row | sums | {name: digest.hexdigest() for name, digest in digests.items()}


def _assign_segments(messages: DataFrame, segment_bytes: int) -> DataFrame:
    """Add each message's turn range (``stretch``), and its row number (``place``) and chunk (``piece``) in that range.

    The range is null if the conversation fits in one segment. Otherwise it is derived from the turn's estimated byte
    offset, interpolated within buckets of similar turn magnitude so that an outlier turn number cannot skew the rest
    into one range. Chunks bound the segment size in ranges with uneven turn sizes.
    """
    turn = col("turn").cast("double")
    parts_size = octet_length(array_join(col("parts")["text"], "")).cast(
        "long"
    ) + _MARKER_BYTES * F.size("parts")
    size = zeroifnull(parts_size) + zeroifnull(octet_length("role")) + _MARKER_BYTES
    magnitude = (signum(turn) * log2(F.abs(turn) / _SMALL_TURN_COUNT + 1)).cast("int")
    buckets = messages.groupBy(
        col("conv_id").alias("long_id"), magnitude.alias("magnitude")
    ).agg(
        F.sum(size).alias("own"),
        F.min(turn).alias("first"),
        (F.max(turn) - F.min(turn) + 1).alias("turns"),
    )
    conv_window = Window.partitionBy("long_id")
    bucket_offset = F.sum("own").over(
        conv_window.orderBy(asc_nulls_last("magnitude"))
    ) - col("own")
    buckets = buckets.withColumns(
        {"earlier": bucket_offset, "total": F.sum("own").over(conv_window)}
    )
    oversized = broadcast_if_small(buckets.where(col("total") > segment_bytes))
    estimated_offset = col("earlier") + col("own") * zeroifnull(
        (turn - col("first")) / col("turns")
    )
    joined = messages.join(
        oversized,
        [expr("conv_id <=> long_id"), magnitude.eqNullSafe(col("magnitude"))],
        "left",
    )
    joined = joined.select(
        *messages.columns, floor(estimated_offset / segment_bytes).alias("stretch")
    )
    range_window = Window.partitionBy("conv_id", "stretch").orderBy(
        asc_nulls_last("turn"), "role", "parts"
    )
    offset = (
        F.sum(size).over(range_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    return joined.withColumns(
        {
            "place": row_number().over(range_window),
            "piece": floor(offset / segment_bytes),
        }
    )


def _collect_in_order(value: Column) -> Column:
    """Collect the non-null values of a segment's parts in text order."""
    return sort_array(
        collect_list(
            when(value.isNotNull(), struct("place", "pos", value.alias("own")))
        )
    )["own"]
