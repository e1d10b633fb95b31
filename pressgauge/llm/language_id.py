"""Hierarchical language identification: predict the language family first, then the language within it.

Each level is a vote among one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The classifier
for two related languages is trained on only those two, so its weights focus on the features that distinguish them.
The families are learned from the texts, and the model has at most four classifiers per language.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, when, xxhash64

from pressgauge.llm.columns import text_or_empty, unwrap_rows, wrap_rows
from pressgauge.llm.language_families import (
    MAX_FAMILY_MEMBERS,
    Family,
    languages_of,
    learn_families,
    walk_families,
)
from pressgauge.llm.tasks import map_texts
from pressgauge.operators.ordering import top_per_group
from pressgauge.operators.sizing import broadcast_if_small, broadcast_stored_if_small
from pressgauge.session import stage, temporary_tables

UNDETERMINED = "und"

_MAX_FEATURE_BITS = 13
_WEIGHT_BYTES = 4

_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_BYTES_PER_STEP = 1 << 18
_OVERSAMPLE_ROWS = 100
_TOLERANCE = 0.02

# A label with fewer examples than this may be noise, so its examples are down-weighted against more frequent labels.
_SUFFICIENT_EXAMPLES = 100

# Sigmoid scale: a text that lies on an SVM's margin gets a confidence of 0.98.
_SHARPNESS = 4.0

# The indices and values of a text's nonzero features.
_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchy of language ``families``, with SVM weights in ``machines`` for each family with multiple members.

    Each weight matrix has one row per member pair and 2 ** ``feature_bits`` columns. A positive margin favours the
    first member of the pair.
    """

    families: Family
    machines: Mapping[Family, np.ndarray]
    feature_bits: int

    def identify(self, texts: pa.Array) -> pa.Array:
        """Predict each text's ``language`` and ``score``, the product of the confidences at all levels."""
        results = [
            self._identify(_extract_features(text, self.feature_bits))
            for text in _lower_case_bytes(texts)
        ]
        return pa.array(
            results, pa.struct({"language": pa.string(), "score": pa.float64()})
        )

    def _identify(self, features: np.ndarray) -> tuple[str, float]:
        node = self.families or UNDETERMINED
        score = float(bool(self.families))
        while not isinstance(node, str):
            node, confidence = (
                self._play(node, features) if len(node) > 1 else (node[0], 1.0)
            )
            score *= confidence
        return node, score

    def _play(self, family: Family, features: np.ndarray) -> tuple[str | Family, float]:
        """Return the member with the most one-vs-one votes and a confidence derived from its minimum margin.

        Ties go to the member with the largest minimum margin.
        """
        margins = [[] for _ in family]
        for (first, second), margin in zip(
            combinations(margins, 2), (self.machines[family] @ features).tolist()
        ):
            first.append(margin)
            second.append(-margin)
        scores = [
            (sum(margin > 0 for margin in member_margins), min(member_margins))
            for member_margins in margins
        ]
        best = max(scores)
        return family[scores.index(best)], (1 + np.tanh(_SHARPNESS * best[1] / 2)) / 2


def fit(
    labelled: DataFrame,
    rows_per_language: int = 600,
    rows_per_family: int = 1200,
    cost: float = 10.0,
    model_bytes: int = 64 << 20,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``rows_per_language`` distinct, untruncated texts per language.

    Every ``lang`` value becomes a class, even with a single example, though a rare class is seldom predicted over a
    closely related frequent one. Texts are sampled by hash. When a family is trained against other families,
    ``rows_per_family`` is split evenly among its languages, with at least one row each. Each family's classifiers are
    fitted in a separate task. N-grams are hashed into the largest feature space whose weights fit in ``model_bytes``:
    by default 8,192 features for up to 512 languages, halving each time the number of languages doubles.

    Duplicates and rows with no language or no letters are ignored. If no rows remain, the model labels every text as
    undetermined.
    """
    valid = labelled.select(text_or_empty().alias("text"), col("lang").cast("string"))
    valid = valid.filter(col("lang").isNotNull() & _has_letter()).withColumn(
        "lot", xxhash64("text")
    )
    with temporary_tables(labelled.sparkSession):
        sizes = stage(
            valid.groupBy("lang").agg(count_distinct("lot").alias("size")), "languages"
        )
        max_features = model_bytes // (
            _WEIGHT_BYTES * MAX_FAMILY_MEMBERS // 2 * max(sizes.count(), 1)
        )
        bits = min(max(max_features.bit_length() - 1, 1), _MAX_FEATURE_BITS)
        sample = stage(
            _sample_with_features(valid, sizes, rows_per_language, bits),
            "language-sample",
        )

        profiles = sample.groupBy("lang").applyInArrow(
            lambda examples: _compute_profile(examples, bits),
            "lang string, size long, profile binary",
        )
        languages = profiles.collect()
        families = learn_families(
            {row.lang: np.frombuffer(row.profile, np.float32) for row in languages}
        )
        trainable = [family for family in walk_families(families) if len(family) > 1]
        quotas = _assign_class_quotas(
            trainable, {row.lang: row.size for row in languages}, rows_per_family
        )
        fitted = (
            _fit_family_classifiers(
                sample, quotas, len(trainable), bits, cost
            ).collect()
            if trainable
            else []
        )
    weights = {
        trainable[index]: np.frombuffer(data, np.float32).reshape(-1, 1 << bits)
        for index, data in fitted
    }
    return LanguageModel(families, weights, bits)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, replacing any existing columns with those names.

    The prediction depends only on ``text``, which is never truncated, so identical texts get identical results. A text
    that is null or has no letters gets ``und`` and 0. Ties go to the member containing the language that sorts first.
    Empty input returns an empty DataFrame.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    result = map_texts(
        text_or_empty(),
        lambda texts: model_bc.value.identify(texts),
        "language string, score double",
    )
    return unwrap_rows(
        wrap_rows(docs, found=result, readable=_has_letter()),
        lang_pred=when(col("readable"), col("found.language")).otherwise(UNDETERMINED),
        score=when(col("readable"), col("found.score")).otherwise(0.0),
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose :func:`predict` score is at least ``min_score``, leaving their columns unchanged.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.families:
        return docs.filter(_has_letter())
    predicted = predict(wrap_rows(docs.filter(_has_letter()), text=col("text")), model)
    return unwrap_rows(predicted.filter(col("score") >= min_score))


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_with_features(
    docs: DataFrame, sizes: DataFrame, rows_per_language: int, bits: int
) -> DataFrame:
    """Sample texts per ``lang``, returning their ``rank`` and features. A hash pre-filter keeps the shuffle small."""
    est_rank = (col("lot") / 2.0**64 + 0.5) * col("size")
    subset = docs.join(broadcast_stored_if_small(sizes), "lang").filter(
        est_rank <= rows_per_language + _OVERSAMPLE_ROWS
    )
    sample = top_per_group(
        subset.dropDuplicates(["lang", "lot"]), ["lang"], "lot", rows_per_language
    )
    sparse = map_texts(
        col("text"),
        partial(_sparse_features, bits=bits),
        "places binary, values binary",
    )
    return sample.select("lang", "rank", "lot", sparse.alias("features")).select(
        "lang", "rank", "lot", "features.*"
    )


def _compute_profile(examples: pa.Table, bits: int) -> pa.Table:
    """Compute the L2-normalised centroid of one language's feature vectors."""
    total = np.zeros(1 << bits, np.float32)
    for indices, values in _unpack_sparse_features(examples.sort_by("lot")):
        total[indices] += values
    profile = total / np.linalg.norm(total)
    return pa.table(
        {
            "lang": examples["lang"][:1],
            "size": [len(examples)],
            "profile": [profile.tobytes()],
        }
    )


def _assign_class_quotas(
    families: list[Family], sizes: Mapping[str, int], rows_per_family: int
) -> pa.Table:
    """For each family (``contest``), assign each language a class (``member``) and a ``quota`` of its ``size`` rows."""
    quotas = []
    for family_id, family in enumerate(families):
        for label, member in enumerate(family):
            languages = sorted(languages_of(member), key=sizes.get)
            budget = sizes[member] if isinstance(member, str) else rows_per_family
            for num_assigned, language in enumerate(languages):
                quota = max(
                    min(sizes[language], budget // (len(languages) - num_assigned)), 1
                )
                quotas.append(
                    dict(
                        lang=language,
                        size=sizes[language],
                        contest=family_id,
                        member=label,
                        quota=quota,
                    )
                )
                budget -= quota
    return pa.Table.from_pylist(quotas)


def _fit_family_classifiers(
    sample: DataFrame, quotas: pa.Table, num_families: int, bits: int, cost: float
) -> DataFrame:
    """Fit an SVM for every member pair, returning one ``contest, weights`` row of concatenated weights per family."""

    def fit_one_vs_one(examples: pa.Table) -> pa.Table:
        order = np.lexsort((examples["member"], examples["lot"]))
        members = examples["member"].to_numpy()
        vectors = _unpack_sparse_features(examples)
        sample_weights = np.sqrt(
            examples["size"].to_numpy().clip(max=_SUFFICIENT_EXAMPLES)
        )
        weights = []
        for pair in combinations(range(members.max() + 1), 2):
            rows = order[np.isin(members[order], pair)]
            labels = np.where(members[rows] == pair[0], 1, -1).tolist()
            costs = cost * sample_weights[rows] / sample_weights[rows].max()
            weights.append(
                _fit_linear_svm([vectors[row] for row in rows], labels, costs, bits)
            )
        return pa.table(
            {
                "contest": examples["contest"][:1],
                "weights": [np.array(weights, np.float32).tobytes()],
            }
        )

    train = sample.join(
        broadcast_if_small(sample.sparkSession.createDataFrame(quotas)), "lang"
    ).filter("rank <= quota")
    by_family = train.select(
        "contest", "member", "size", "lot", "places", "values"
    ).repartition(num_families, "contest")
    return by_family.groupBy("contest").applyInArrow(
        fit_one_vs_one, "contest long, weights binary"
    )


def _fit_linear_svm(
    vectors: list[_SparseVector], labels: list[int], costs: np.ndarray, bits: int
) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008) until convergence."""
    weights = np.zeros(1 << bits)
    duals = [0.0] * len(labels)
    ridge_terms = (1 / (2 * costs)).tolist()
    rng = np.random.default_rng(0)
    largest_step = np.inf
    while largest_step > _TOLERANCE:
        largest_step = 0.0
        for row in rng.permutation(len(labels)).tolist():
            indices, values = vectors[row]
            gradient = (
                labels[row] * (weights.take(indices) @ values)
                - 1
                + ridge_terms[row] * duals[row]
            )
            # Feature vectors have unit norm, so the squared norm in the denominator is 1.
            step = max(-gradient / (1 + ridge_terms[row]), -duals[row])
            if step:
                duals[row] += step
                weights[indices] += step * labels[row] * values
                largest_step = max(largest_step, abs(step))
    return weights


def _lower_case_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def _extract_features(text: bytes, bits: int) -> np.ndarray:
    """Return the square roots of the relative frequencies of a text's hashed byte 2-, 3- and 4-grams."""
    padded = b" " + text.translate(_ASCII_NON_LETTERS_TO_SPACE) + b"   "
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    counts = np.zeros(1 << bits, np.float32)
    for start in range(0, len(windows), _BYTES_PER_STEP):
        chunk = windows[start : start + _BYTES_PER_STEP].copy()
        ngrams = chunk[chunk & 0xFFFF != 0x2020] & _NGRAM_MASKS
        counts += np.bincount(
            (ngrams * np.uint32(0x9E3779B1) >> 32 - bits).ravel(), minlength=len(counts)
        )
    return np.sqrt(counts / max(counts.sum(), 1))


def _sparse_features(texts: pa.Array, bits: int) -> pa.Array:
    rows = []
    for text in _lower_case_bytes(texts):
        features = _extract_features(text, bits)
        indices = np.flatnonzero(features)
        rows.append((indices.astype(np.uint16).tobytes(), features[indices].tobytes()))
    return pa.array(rows, pa.struct({"places": pa.binary(), "values": pa.binary()}))


def _unpack_sparse_features(examples: pa.Table) -> list[_SparseVector]:
    """Deserialise the output of :func:`_sparse_features` without copying."""
    return [
        (
            np.frombuffer(indices.as_buffer(), np.uint16),
            np.frombuffer(values.as_buffer(), np.float32),
        )
        for indices, values in zip(examples["places"], examples["values"])
    ]
