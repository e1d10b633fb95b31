"""Exact byte-level substring deduplication: remove passages that occur earlier in a corpus.

A :class:`SuffixIndex` finds the anchors that share a prefix (``head``). Only these candidates are extended: each
carries an excerpt, the text of the windows that selected it, and excerpts are compared by their longest common
prefixes on both sides of the anchor. Hashes are used to partition the work, but equality is checked on the bytes.

Bloom filters on the ids keep texts out of the shuffles: first those with no matched anchor, then those with no
spans to remove.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    least,
    length,
    lit,
    percentile_approx,
    size,
    struct,
    when,
)

from pressgauge.llm import parcels
from pressgauge.llm.columns import is_unique_key, text_or_empty, unwrap_rows, wrap_rows
from pressgauge.llm.suffix_index import (
    OFFSET_BITS,
    IndexLayout,
    SuffixIndex,
    total_text_bytes,
)
from pressgauge.llm.tasks import (
    get_bytes_and_offsets,
    frees_memory,
    choose_group_count,
    positions_within_runs,
    run_start_mask,
)
from pressgauge.operators.key_filter import IdBloomFilter, filter_by_ids
from pressgauge.operators.sizing import broadcast_if_small
from pressgauge.session import distribute_package, stage, stage_with_cleanup

# Skew handling. Excerpts are partitioned by the bytes common to all their windows. When a prefix's anchor count exceeds
# a threshold (key), its excerpts are split into parts of at most this many windows (value). Smaller parts have more
# bytes in common, which gives longer partition keys and spreads them over more tasks.
WINDOWS_PER_PART = {4096: 16, 1 << 18: 1}

_KEY = ["doc", "variant"]
_EXCERPTS_PER_STEP = 60_000
_ROWS_PER_STEP = 512
_END_BITS = 32
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_SCHEMA = "struct<removed: array<struct<start: long, end: long>>, kept: binary>"
_SETTLED, _OPEN = 0, 1


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    batches: int = 4,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``min_length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one. Substrings may overlap,
    never cross document boundaries, and are matched against the original input. Documents are indexed in ``batches``
    id ranges, which does not affect the result.

    Every row is returned with ``removed``, the maximal removed spans as byte offsets ``start, end``, and ``kept``,
    the remaining bytes; these replace columns of the same names. With ``whole_characters``, spans are expanded to
    character boundaries so that ``kept`` is valid UTF-8.

    Null text is treated as empty, and texts are never truncated. Null ids sort last, and different texts with the same
    id are ordered by their hash. Rows with the same id and text count as one document and get the same result. Empty
    input returns an empty DataFrame.
    """
    text_bytes = total_text_bytes(docs)
    batch_dfs = _split_by_id_range(docs, batches)
    index = SuffixIndex.create(
        docs.sparkSession, text_bytes, min_length, is_unique_key(docs, "doc_id")
    )

    def compute_spans() -> DataFrame:
        for batch_df in batch_dfs:
            index.add(batch_df, text_bytes // len(batch_dfs))
        index.finish()
        return _repeated_spans(
            index.matches, index.layout.keyed_texts(docs), index.layout
        )

    return _remove_spans(
        docs,
        stage_with_cleanup(docs.sparkSession, compute_spans, "repeats"),
        index.layout,
        whole_characters,
    )


def without_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Deduplicate ``text`` with :func:`remove_repeats`, keeping the input columns. Drop rows whose text is fully removed."""
    row_without_text = struct("*").withField("text", lit("")).alias("row")
    deduped_df = remove_repeats(
        docs.select(row_without_text, "doc_id", "text"),
        min_length,
        whole_characters=True,
    )
    updated_row = col("row").withField(
        "text", when(col("text").isNotNull(), col("kept").cast("string"))
    )
    return unwrap_rows(
        deduped_df.filter((length("kept") > 0) | (size("removed") == 0)).select(
            updated_row.alias("row")
        )
    )


def remove_indexed_repeats(
    docs: DataFrame, index: SuffixIndex, whole_characters: bool = False
) -> DataFrame:
    """Deduplicate a subset of the documents in ``index``, such as its latest batch, against the whole index.

    The output is as for :func:`remove_repeats`. The index's matches and texts are scanned, but only those that share a
    prefix with these documents are shuffled.
    """

    def compute_spans() -> DataFrame:
        doc_matches = filter_by_ids(
            index.matches,
            docs.select(index.layout.document_key()["doc"].alias("doc")),
            "doc",
        )
        return _repeated_spans(
            stage(filter_by_ids(index.matches, doc_matches, "head"), "anchors"),
            index.texts,
            index.layout,
        )

    return _remove_spans(
        docs,
        stage_with_cleanup(docs.sparkSession, compute_spans, "repeats"),
        index.layout,
        whole_characters,
    )


def _repeated_spans(
    matches: DataFrame, texts: DataFrame, layout: IndexLayout
) -> DataFrame:
    """Return ``doc, variant, spans`` for texts in which a matched anchor's window duplicates an earlier window."""
    distribute_package(texts.sparkSession)
    router = parcels.ShuffleRouter(
        _excerpt_dtype(layout),
        choose_group_count(texts.sparkSession, matches.count(), _EXCERPTS_PER_STEP),
    )
    candidates_df, _ = IdBloomFilter(matches, "doc").split(texts, "doc")
    matched_df = candidates_df.join(_anchors_by_document(matches, layout), _KEY)
    blocks_df = matched_df.mapInArrow(
        lambda batches: _partition_excerpts(batches, layout, router),
        parcels.BLOCK_SCHEMA,
    )
    excerpts = router.deliver(blocks_df)
    spans = parcels.map_buckets(
        excerpts,
        _excerpt_dtype(layout),
        lambda _, records: _find_bucket_repeats(records, layout),
        "doc long, variant long, span long",
    )
    # Duplicate rows emit identical spans, so collect_set keeps the array bounded by the size of the text.
    collect_fn = collect_list if layout.unique_ids else collect_set
    return spans.groupBy(*_KEY).agg(collect_fn("span").alias("spans"))


def _remove_spans(
    docs: DataFrame, spans: DataFrame, layout: IndexLayout, whole_characters: bool
) -> DataFrame:
    text = text_or_empty("row.text").cast("binary")
    candidates_df, unmatched_df = IdBloomFilter(spans, "doc").split(
        wrap_rows(docs, **layout.document_key()), "doc"
    )
    deduped_df = candidates_df.join(spans, _KEY, "left").select(
        "row", _remove_spans_column(text, col("spans"), whole_characters).alias("cut")
    )
    unchanged_df = unmatched_df.select(
        "row", struct(array(), text).cast(_REMOVAL_SCHEMA)
    )
    return unwrap_rows(
        deduped_df.union(unchanged_df), removed=col("cut.removed"), kept=col("cut.kept")
    )


def _split_by_id_range(docs: DataFrame, batches: int) -> list[DataFrame]:
    """Split the documents into id ranges with roughly equal row counts, so each scan can skip the other ranges."""
    doc_id = col("doc_id")
    quantiles = [i / batches for i in range(1, batches)]
    bounds = sorted(
        set(
            quantiles
            and docs.agg(percentile_approx(doc_id, quantiles)).first()[0]
            or []
        )
    )
    if not bounds:
        return [docs]
    inner_ranges = [(doc_id > low) & (doc_id <= high) for low, high in pairwise(bounds)]
    return [
        docs.filter(predicate)
        for predicate in (
            doc_id <= bounds[0],
            *inner_ranges,
            (doc_id > bounds[-1]) | doc_id.isNull(),
        )
    ]


def _anchors_by_document(matches: DataFrame, layout: IndexLayout) -> DataFrame:
    """Collect each document's matched ``anchors``: packed position (``place``) and windows per part (``together``)."""
    windows_per_part = lit(None)
    for threshold, num_windows in sorted(WINDOWS_PER_PART.items()):
        windows_per_part = when(col("count") > threshold, num_windows).otherwise(
            windows_per_part
        )
    skewed_prefixes = (
        matches.groupBy("head")
        .count()
        .select("head", windows_per_part.alias("together"))
        .dropna()
    )
    anchor = struct("place", least("together", lit(layout.reach + 1)).alias("together"))
    anchors = matches.join(broadcast_if_small(skewed_prefixes), "head", "left")
    return anchors.groupBy(*_KEY).agg(collect_list(anchor).alias("anchors"))


def _excerpt_dtype(layout: IndexLayout) -> np.dtype:
    """Return the dtype of an excerpt: the windows that start ``near`` to ``far`` bytes before an anchor.

    ``context`` holds their bytes, with the anchor at offset ``reach``.
    """
    context_field = ("context", f"S{layout.reach + layout.min_length}")
    position_fields = [("doc", "<i8"), ("variant", "<i8"), ("anchor", "<i4")]
    return np.dtype(
        [
            context_field,
            ("near", "<i2"),
            ("far", "<i2"),
            ("together", "<i2"),
            *position_fields,
        ]
    )


@frees_memory
def _partition_excerpts(
    batches: Iterator[pa.RecordBatch], layout: IndexLayout, route: parcels.ShuffleRouter
) -> Iterator[pa.RecordBatch]:
    """Hash-partition excerpts so equal windows share a bucket. Duplicates within the task are resolved map-side."""
    excerpt_arrays = (
        excerpts for batch in batches for excerpts in _read_excerpts(batch, layout)
    )
    for excerpts in parcels.coalesce_arrays(excerpt_arrays, _EXCERPTS_PER_STEP // 2):
        excerpts, duplicates = _deduplicate_excerpts(excerpts)
        yield _send_known_duplicates(duplicates, route)
        for windows_per_part in np.unique(excerpts["together"]).tolist():
            for parts in _split_excerpts(
                excerpts.compress(excerpts["together"] == windows_per_part),
                windows_per_part,
                layout,
            ):
                parts, duplicates = _deduplicate_excerpts(parts)
                yield _send_known_duplicates(duplicates, route)
                substrings = sliding_window_view(
                    parcels.as_byte_matrix(parts["context"]),
                    layout.min_length - windows_per_part + 1,
                    1,
                )
                partition_keys = substrings[
                    np.arange(len(parts)),
                    layout.reach - parts["near"] // windows_per_part * windows_per_part,
                ]
                yield route.send(parts, parcels.hash_rows(partition_keys), _OPEN)


def _read_excerpts(batch: pa.RecordBatch, layout: IndexLayout) -> Iterator[np.ndarray]:
    data, offsets = get_bytes_and_offsets(batch["text"])
    contexts = sliding_window_view(
        np.pad(data, (layout.reach, layout.min_length)),
        layout.reach + layout.min_length,
    )
    anchors = batch["anchors"].flatten()
    parent_indices = batch["anchors"].value_parent_indices().to_numpy()
    offset_mask = (1 << OFFSET_BITS) - 1
    for start in range(0, len(anchors), _EXCERPTS_PER_STEP):
        chunk = slice(start, start + _EXCERPTS_PER_STEP)
        packed_positions = anchors[chunk].field("place").to_numpy()
        row_indices = parent_indices[chunk]
        excerpts = np.zeros(len(row_indices), _excerpt_dtype(layout))
        excerpts["doc"], excerpts["variant"] = (
            batch["doc"].to_numpy()[row_indices],
            batch["variant"].to_numpy()[row_indices],
        )
        excerpts["anchor"] = packed_positions >> 2 * OFFSET_BITS
        excerpts["far"], excerpts["near"] = (
            packed_positions >> OFFSET_BITS & offset_mask,
            packed_positions & offset_mask,
        )
        excerpts["together"] = anchors[chunk].field("together").to_numpy()
        excerpts["context"] = parcels.as_strings(
            contexts[offsets[row_indices] + excerpts["anchor"]]
        )
        yield _mask_outside_windows(excerpts, layout)


def _mask_outside_windows(excerpts: np.ndarray, layout: IndexLayout) -> np.ndarray:
    byte_matrix = parcels.as_byte_matrix(excerpts["context"])
    distance_to_anchor = layout.reach - np.arange(byte_matrix.shape[1], dtype=np.int16)
    byte_matrix *= distance_to_anchor <= excerpts["far"][:, None]
    byte_matrix *= distance_to_anchor + layout.min_length > excerpts["near"][:, None]
    excerpts["context"] = parcels.as_strings(byte_matrix)
    return excerpts


def _split_excerpts(
    excerpts: np.ndarray, windows_per_part: int, layout: IndexLayout
) -> Iterator[np.ndarray]:
    """Split excerpts wherever a window's distance from the anchor is a multiple of ``windows_per_part``."""
    chunk_size = _EXCERPTS_PER_STEP // (layout.reach // windows_per_part + 1)
    for start in range(0, len(excerpts), chunk_size):
        chunk = excerpts[start : start + chunk_size]
        part_counts = (
            chunk["far"] // windows_per_part - chunk["near"] // windows_per_part + 1
        )
        parts = chunk.repeat(part_counts)
        min_distance = (
            parts["near"] // windows_per_part + positions_within_runs(part_counts)
        ) * windows_per_part
        parts["near"], parts["far"] = np.maximum(
            parts["near"], min_distance
        ), np.minimum(parts["far"], min_distance + windows_per_part - 1)
        yield _mask_outside_windows(parts, layout)


def _deduplicate_excerpts(excerpts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct excerpt's first occurrence in corpus order, and the later duplicates, whose windows all repeat."""
    excerpts = excerpts.take(
        np.lexsort((excerpts["anchor"], excerpts["variant"], excerpts["doc"]))
    )
    key_width = excerpts.dtype.fields["together"][1]
    key_buffer = pa.py_buffer(
        np.ascontiguousarray(parcels.as_byte_matrix(excerpts)[:, :key_width])
    )
    group_ids = (
        pa.Array.from_buffers(pa.binary(key_width), len(excerpts), [None, key_buffer])
        .dictionary_encode()
        .indices
    )
    first_indices = _first_occurrence_indices(group_ids.to_numpy())
    corpus_ranks = _corpus_order_ranks(excerpts)
    return excerpts.compress(
        first_indices == np.arange(len(first_indices))
    ), excerpts.compress(corpus_ranks[first_indices] < corpus_ranks)


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    _, first_indices, group_ids = np.unique(
        values, return_index=True, return_inverse=True
    )
    return first_indices[group_ids]


def _corpus_order_ranks(excerpts: np.ndarray) -> np.ndarray:
    """Dense-rank sorted excerpts by corpus position. Duplicate rows tie, so neither counts as earlier."""
    return np.cumsum(
        run_start_mask(excerpts["doc"])
        | run_start_mask(excerpts["variant"])
        | run_start_mask(excerpts["anchor"])
    )


def _send_known_duplicates(
    copies: np.ndarray, route: parcels.ShuffleRouter
) -> pa.RecordBatch:
    copies["context"] = b""
    return route.send(copies, copies["doc"] ^ copies["variant"], _SETTLED)


def _find_bucket_repeats(
    records: parcels.TaggedRecords, layout: IndexLayout
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans among one bucket's excerpts. Only distinct excerpts are retained in memory."""
    distinct = np.zeros(0, _excerpt_dtype(layout))
    for tag, arrays in parcels.group_by_tag(records):
        for excerpts in parcels.coalesce_arrays(arrays, _EXCERPTS_PER_STEP):
            if tag == _OPEN:
                distinct, excerpts = _deduplicate_excerpts(
                    parcels.join([distinct, excerpts])
                )
            yield _span_rows(excerpts, layout)
    yield _span_rows(_repeated_windows(distinct, layout), layout)


def _repeated_windows(excerpts: np.ndarray, layout: IndexLayout) -> np.ndarray:
    """Narrow excerpts, given in corpus order, to the range of windows that also occur in an earlier excerpt.

    Two windows that start d bytes before their anchors are equal if the texts match for d bytes backward and
    ``min_length`` - d bytes forward. Such texts are adjacent when sorted in the corresponding direction.
    """
    byte_matrix = parcels.as_byte_matrix(excerpts["context"])
    forward_rank, forward_lcp = _ranks_and_common_prefixes(
        byte_matrix[:, layout.reach :]
    )
    # Start the backward strings at the anchor's first byte so that they are never empty.
    backward_rank, backward_lcp = _ranks_and_common_prefixes(
        byte_matrix[:, layout.reach :: -1]
    )
    # A match cannot extend past the excerpt's longest common prefix with a neighbour in each sort order.
    near = np.maximum(
        excerpts["near"],
        layout.min_length - _longest_common_prefix(forward_rank, forward_lcp),
    )
    far = np.minimum(
        excerpts["far"], _longest_common_prefix(backward_rank, backward_lcp) - 1
    )
    candidates = np.flatnonzero(near <= far)
    near = near[candidates]
    far = far[candidates]
    corpus_ranks = _corpus_order_ranks(excerpts)

    min_distance = np.full(len(excerpts), layout.reach)
    max_distance = np.full(len(excerpts), -1)
    for distance in range(layout.reach + 1):
        active = candidates[(near <= distance) & (distance <= far)]
        if len(active) > 1:
            forward_group = np.cumsum(forward_lcp < layout.min_length - distance)[
                forward_rank[active]
            ]
            backward_group = np.cumsum(backward_lcp <= distance)[backward_rank[active]]
            duplicates = active[
                corpus_ranks[
                    active[
                        _first_occurrence_indices(forward_group << 32 | backward_group)
                    ]
                ]
                < corpus_ranks[active]
            ]
            min_distance[duplicates], max_distance[duplicates] = (
                np.minimum(min_distance[duplicates], distance),
                distance,
            )
    excerpts["near"], excerpts["far"] = min_distance, max_distance
    return excerpts.compress(max_distance >= 0)


def _ranks_and_common_prefixes(
    byte_matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the LCP array: by rank, the longest common prefix length with the previous row."""
    order = np.argsort(parcels.as_strings(byte_matrix))
    sorted_rows = byte_matrix[order]
    mismatches = sorted_rows[1:] != sorted_rows[:-1]
    lcp = np.zeros(len(byte_matrix) + 1, np.int16)
    lcp[1:-1] = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), byte_matrix.shape[1]
    )
    return np.argsort(order), lcp


def _longest_common_prefix(rank: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp[rank], lcp[rank + 1])


def _span_rows(excerpts: np.ndarray, layout: IndexLayout) -> pa.RecordBatch:
    """Return one packed span per excerpt. Its windows all contain the anchor, so their union is contiguous."""
    anchor = excerpts["anchor"].astype(np.int64)
    span = (anchor - excerpts["far"]) << _END_BITS | anchor - excerpts[
        "near"
    ] + layout.min_length
    return pa.record_batch(
        {
            "doc": excerpts["doc"].copy(),
            "variant": excerpts["variant"].copy(),
            "span": span,
        }
    )


def _remove_spans_column(text: Column, spans: Column, whole_characters: bool) -> Column:
    @frees_memory
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for start in range(0, len(texts), _ROWS_PER_STEP):
                chunk = slice(start, start + _ROWS_PER_STEP)
                rows = zip(
                    texts[chunk].to_pylist(),
                    span_lists[chunk].to_numpy(zero_copy_only=False),
                )
                results = [
                    _remove_text_spans(text, spans, whole_characters)
                    for text, spans in rows
                ]
                yield pa.array(
                    results,
                    pa.struct({"removed": pa.list_(_SPAN), "kept": pa.binary()}),
                )

    # Mark the UDF nondeterministic so the optimizer cannot inline it into a later filter and evaluate it twice per row.
    return arrow_udf(remove_spans_udf, _REMOVAL_SCHEMA).asNondeterministic()(
        text, spans
    )


def _remove_text_spans(
    text: bytes, spans: np.ndarray | None, whole_characters: bool
) -> tuple[list[tuple[int, int]], bytes]:
    merged_spans = []
    for span in [] if spans is None else np.sort(spans).tolist():
        start, end = divmod(span, 1 << _END_BITS)
        while whole_characters and start > 0 and text[start] >> 6 == 0b10:
            start -= 1
        while whole_characters and end < len(text) and text[end] >> 6 == 0b10:
            end += 1
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = (merged_spans[-1][0], max(merged_spans[-1][1], end))
        else:
            merged_spans.append((start, end))
    gaps = pairwise([(0, 0), *merged_spans, (len(text), len(text))])
    return merged_spans, b"".join(
        text[prev_span[1] : next_span[0]] for prev_span, next_span in gaps
    )
