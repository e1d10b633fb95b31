"""Document quality scoring with a conditional random field (CRF) that labels every line good or bad.

Each line's feature vector holds its own surface features and those of the previous and next lines. A document's score
is the expected fraction of its bytes in good lines, computed from the forward-backward marginals.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, regexp_count, xxhash64

from pressgauge.llm.chain_crf import ChainCrf
from pressgauge.llm.columns import text_or_empty, unwrap_rows, wrap_rows
from pressgauge.llm.tasks import (
    iter_blocks,
    get_bytes_and_offsets,
    map_texts,
    lengths_to_offsets,
    run_start_mask,
)
from pressgauge.session import stage

# Punctuation classes: sentence, emphasis, decoration, markup and menus, and URLs and email addresses.
_PUNCTUATION_CLASSES = (".,;:", "!?", "#*$%&", "|<>{}[]^~\\", "_+@/=")
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    *_PUNCTUATION_CLASSES,
)
_BYTE_CLASS_IDS = {
    ord(char): class_id
    for class_id, chars in enumerate(_BYTE_CLASSES, 1)
    for char in chars
}
_BYTE_CLASS_LOOKUP = np.array(
    [_BYTE_CLASS_IDS.get(byte, 0) for byte in range(256)], np.uint8
)
_NUM_RATIO_FEATURES = len(_BYTE_CLASSES) + 2
_NUM_LINE_FEATURES = 2 * _NUM_RATIO_FEATURES + 4
_BYTES_PER_STEP = 1 << 20

# Approximate per-line memory overhead of feature extraction, in equivalent input bytes.
_BYTES_PER_LINE = 32


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000
) -> DataFrame:
    """Build a ``text, label`` sample for :func:`fit` from ``doc_id, text`` and ``doc_id, label`` tables of any size.

    At most ``max_documents`` labels of 0 or 1 are sampled by id hash and broadcast for the join, so unsampled
    text is never shuffled. Unmatched labels and duplicate rows are dropped.
    """
    valid_labels = labels.select("doc_id", "label").filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    sampled = valid_labels.orderBy(xxhash64("doc_id"), "label").limit(max_documents)
    return stage(
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .drop("doc_id")
        .distinct(),
        "sample",
    )


def fit(
    labelled: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 100_000,
    splice_every: int = 8,
    penalty: float = 0.3,
) -> ChainCrf:
    """Train a CRF on a hash-based sample of whole documents, each with ``text`` and a ``label`` of 0 or 1.

    The sample is capped at ``max_documents`` distinct documents and ``max_lines`` total lines. Lines inherit their
    document's label. Every ``splice_every``-th document is appended to the previous chain, so the model learns that
    labels can change within a chain and that a line's own features then matter. Duplicates and rows with other
    labels are ignored. If no rows remain, the model scores everything 0.5.
    """
    valid = labelled.filter(col("label").isin(0, 1)).select(
        text_or_empty().alias("text"), col("label").cast("int")
    )
    valid = valid.withColumn("lot", xxhash64("text", "label"))
    line_counts = valid.select(
        "lot", (regexp_count("text", lit("\n")) + 1).alias("lines")
    ).distinct()
    hashes, remaining_lines = [], max_lines
    for doc_hash, lines in line_counts.orderBy("lot").limit(max_documents).collect():
        if lines <= remaining_lines:
            hashes.append(doc_hash)
            remaining_lines -= lines

    sample_keys = broadcast(
        labelled.sparkSession.createDataFrame(
            pa.table({"lot": pa.array(hashes, pa.int64())})
        )
    )
    sample = valid.join(sample_keys, "lot").dropDuplicates(["lot"])
    featurized = sample.select(
        "lot",
        "label",
        map_texts(col("text"), _feature_lists, "array<float>").alias("lines"),
    )
    table = featurized.toArrow().sort_by("lot")
    lines = table["lines"].combine_chunks()
    features = lines.flatten().to_numpy().reshape(-1, _NUM_LINE_FEATURES)
    doc_idx = np.repeat(
        np.arange(len(table)), lines.value_lengths().to_numpy() // _NUM_LINE_FEATURES
    )
    is_start = run_start_mask(doc_idx - doc_idx // splice_every)
    return ChainCrf.fit(
        _with_neighbour_features(features, is_start),
        is_start,
        table["label"].to_numpy()[doc_idx],
        penalty,
    )


def score(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``line_scores`` (per-line marginals).

    Existing columns with these names are replaced. Results depend only on the full ``text``, so identical texts
    score the same. Long texts are processed in chunks, keeping only a few numbers per line in memory. A null or
    empty text is treated as one empty line. Empty input returns an empty DataFrame.
    """
    result = map_texts(
        text_or_empty(),
        lambda texts: score_texts(texts, model),
        "score double, lines array<double>",
    )
    scored = wrap_rows(docs, found=result)
    doc_score = col("found.score")
    return unwrap_rows(
        scored,
        score=doc_score,
        predicted=(doc_score >= 0.5).cast("int"),
        line_scores=col("found.lines"),
    )


def score_texts(texts: pa.Array, model: ChainCrf) -> pa.Array:
    """Return the ``score`` and per-line marginals (``lines``) for each text in a batch."""
    lines, offsets = _split_lines(texts)
    is_start = np.zeros(len(lines), bool)
    is_start[offsets[:-1]] = True
    lengths = pc.binary_length(lines).to_numpy() + 1
    # Round off floating-point noise, which depends on the other documents in the block.
    p_good = model.marginals(
        _emission_scores(lines, lengths, is_start, model), is_start
    ).round(9)
    scores = np.add.reduceat(p_good * lengths, offsets[:-1]) / np.add.reduceat(
        lengths, offsets[:-1]
    )
    return pa.StructArray.from_arrays(
        [scores.clip(0, 1), pa.ListArray.from_arrays(offsets, p_good)],
        ["score", "lines"],
    )


def _emission_scores(
    lines: pa.Array, lengths: np.ndarray, is_start: np.ndarray, model: ChainCrf
) -> np.ndarray:
    """Multiply the :func:`_with_neighbour_features` matrix by the weights without materializing it.

    Each line contributes to its own score and to those of its neighbours.
    """
    has_previous = np.append(~is_start, False)
    padded_scores, start = np.zeros(len(lines) + 2), 0
    for chunk in iter_blocks(
        lines, lengths_to_offsets(lengths + _BYTES_PER_LINE), _BYTES_PER_STEP
    ):
        end = start + len(chunk)
        self_contrib, next_contrib, prev_contrib = (
            model.weights.reshape(3, -1) @ _extract_line_features(chunk).T
        )
        padded_scores[start:end] += prev_contrib * has_previous[start:end]
        padded_scores[start + 1 : end + 1] += self_contrib
        padded_scores[start + 2 : end + 2] += (
            next_contrib * has_previous[start + 1 : end + 1]
        )
        start = end
    return padded_scores[1:-1]


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines and each text's start offset. The final offset is the total line count."""
    split = pc.split_pattern(texts, "\n")
    return split.flatten(), lengths_to_offsets(split.value_lengths())


def _feature_lists(texts: pa.Array) -> pa.Array:
    lines, offsets = _split_lines(texts)
    return pa.ListArray.from_arrays(
        _NUM_LINE_FEATURES * offsets, _extract_line_features(lines).ravel()
    )


def _extract_line_features(lines: pa.Array) -> np.ndarray:
    """Extract each line's surface features, independent of its neighbours."""
    lines = pc.ascii_trim_whitespace(lines)
    data, offsets = get_bytes_and_offsets(lines)
    log_len = np.log1p(np.diff(offsets))[:, None] / 5
    ratios = np.sqrt(
        np.hstack([_byte_class_ratios(data, offsets), _repetition_ratios(lines)])
    )
    starts_upper = pc.utf8_is_upper(pc.utf8_slice_codeunits(lines, 0, 1))
    ends_sentence = pc.is_in(pc.utf8_slice_codeunits(lines, -1), pa.array(list('.!?"')))
    # Ratios carry more weight in long lines. The constant is the bias term, and doubles as a presence
    # indicator when this line is used as a neighbour.
    return np.column_stack(
        [
            ratios,
            ratios * log_len,
            log_len,
            starts_upper,
            ends_sentence,
            np.ones(len(lines)),
        ]
    ).astype(np.float32)


def _byte_class_ratios(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each line's bytes in each byte class."""
    n_classes = len(_BYTE_CLASSES) + 1
    counts = np.zeros(n_classes * (len(offsets) - 1))
    for start in range(0, len(data), _BYTES_PER_STEP):
        row_base = np.repeat(
            np.arange(0, len(counts), n_classes),
            np.diff(offsets.clip(start, start + _BYTES_PER_STEP)),
        )
        counts += np.bincount(
            row_base + _BYTE_CLASS_LOOKUP.take(data[start : start + _BYTES_PER_STEP]),
            minlength=len(counts),
        )
    return counts.reshape(-1, n_classes)[:, 1:] / np.diff(offsets).clip(min=1)[:, None]


def _repetition_ratios(lines: pa.Array) -> np.ndarray:
    """Return each line's counts of consecutive duplicate words and duplicate bigrams, divided by its word count."""
    words = pc.ascii_split_whitespace(lines)
    line_ids = words.value_parent_indices().to_numpy()
    word_ids = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    bigram_ends = np.flatnonzero(~run_start_mask(line_ids))
    line_ids, word_ids, prev_word_ids = (
        line_ids[bigram_ends],
        word_ids[bigram_ends],
        word_ids[bigram_ends - 1],
    )
    bigram_keys = np.sort(
        line_ids << 32 | (prev_word_ids * 0x9E3779B1 + word_ids) & 0xFFFFFFFF
    )
    repeat_line_ids = [
        line_ids[word_ids == prev_word_ids],
        bigram_keys[~run_start_mask(bigram_keys)] >> 32,
    ]
    counts = np.column_stack(
        [np.bincount(ids, minlength=len(lines)) for ids in repeat_line_ids]
    )
    return counts / words.value_lengths().to_numpy()[:, None]


def _with_neighbour_features(own: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Concatenate each line's features with those of the previous and next lines, zero-padded at chain boundaries."""
    prev_features = np.roll(own, 1, axis=0) * ~is_start[:, None]
    next_features = np.roll(own * ~is_start[:, None], -1, axis=0)
    return np.hstack([own, prev_features, next_features], dtype=np.float64)
