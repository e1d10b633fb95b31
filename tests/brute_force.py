"""Brute-force reference implementations in plain Python, written for clarity rather than speed."""

import csv
import io
import math
import re
import statistics
from collections import defaultdict
from datetime import datetime, timezone

import numpy as np
import regex

from pressgauge.sources.schema import ARTICLE_SCHEMA

WORD_PATTERN = regex.compile(
    r"(?:\p{L}\p{M}*(?:['’.]\p{L}\p{M}*)*|\p{N}(?:['’.,]\p{N})*|_)+"
)

csv.field_size_limit(1 << 30)


def words(text, stop_words=()):
    return [
        word
        for word in WORD_PATTERN.findall((text or "").lower())
        if word not in stop_words
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def fill_content_from_description(articles):
    return [
        {**row, "content": row["description"]} if row["content"] is None else row
        for row in articles
    ]


def fields(record):
    values = next(csv.reader(io.StringIO(record + "\n", newline=""))) or [""]
    return [
        None if (text := value.strip(" \t")) in ("", "NA") else text for value in values
    ]


def try_cast(text, data_type):
    if text is None or data_type == "string":
        return text
    if data_type == "timestamp_ntz":
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)", text, re.ASCII
        ):
            return None
        try:
            return (
                datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z")
                .astimezone(timezone.utc)
                .replace(tzinfo=None)
            )
        except (ValueError, OverflowError):
            return None
    if not re.fullmatch(r"-?[0-9]+(\.0+)?", text):
        return None
    number = int(text.partition(".")[0])
    limit = 2 ** (31 if data_type == "int" else 63)
    return number if -limit <= number < limit else None


def parse_record(record):
    padded = fields(record) + [None] * len(ARTICLE_SCHEMA)
    return tuple(
        try_cast(text, field.dataType.simpleString())
        for text, field in zip(padded, ARTICLE_SCHEMA)
    )


def find_record_violations(record):
    values = fields(record)
    if len(values) != len(ARTICLE_SCHEMA):
        yield "*", "field_count", str(len(values))
    for text, field in zip(values, ARTICLE_SCHEMA):
        if text is not None and try_cast(text, field.dataType.simpleString()) is None:
            yield field.name, (
                "bad_time" if field.name == "published_at" else "bad_number"
            ), text


def t_two_sided_p_value(t, dof):
    """Compute P(|T| > |t|) by integrating the tail of Student's t density on a logarithmic grid."""
    offsets = np.exp(np.arange(-45, 60, 0.02))
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    densities = np.exp(
        log_norm - (dof + 1) / 2 * np.log1p((abs(t) + offsets) ** 2 / dof)
    )
    p = float(2 * 0.02 * densities @ offsets)
    return 0.0 if p < 1e-300 else p


def t_critical(confidence, dof):
    low, high = 0.0, 1e7
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if t_two_sided_p_value(mid, dof) > 1 - confidence
            else (low, mid)
        )
    return low


def mean(values):
    return statistics.fmean(values) if values else None


def welch_t_test(sample_a, sample_b, confidence=0.99):
    """Return the t-statistic, degrees of freedom, p-value and confidence interval bounds."""
    if (
        min(len(sample_a), len(sample_b)) < 2
        or len(set(sample_a)) == len(set(sample_b)) == 1
    ):
        return (None,) * 5
    a, b = (
        statistics.variance(sample) / len(sample) for sample in (sample_a, sample_b)
    )
    dof = (a + b) ** 2 / (a * a / (len(sample_a) - 1) + b * b / (len(sample_b) - 1))
    mean_diff = mean(sample_a) - mean(sample_b)
    std_err = math.sqrt(a + b)
    margin = std_err * t_critical(confidence, dof)
    return (
        mean_diff / std_err,
        dof,
        t_two_sided_p_value(mean_diff / std_err, dof),
        mean_diff - margin,
        mean_diff + margin,
    )


def correlation_test(pairs):
    """Return the sample size, Pearson's r and p-value, ignoring pairs that contain a null."""
    pairs = [pair for pair in pairs if None not in pair]
    n = len(pairs)
    if n < 2 or any(len(set(column)) == 1 for column in zip(*pairs)):
        return n, None, None
    r = statistics.correlation(*zip(*pairs))
    if n < 3:
        return n, r, None
    return (
        n,
        r,
        (
            0.0
            if abs(r) > 1 - 1e-15
            else t_two_sided_p_value(r * math.sqrt((n - 2) / (1 - r * r)), n - 2)
        ),
    )


def density(values, grid):
    """Yield the index, x, bandwidth and Gaussian kernel density estimate for each grid point."""
    values = np.array(values)
    std_dev, (q1, q3) = values.std(ddof=1), np.percentile(values, [25, 75])
    bandwidth = 0.9 * (min(std_dev, (q3 - q1) / 1.34) or std_dev) * len(values) ** -0.2
    for index, x in enumerate(grid):
        yield index, x, bandwidth, np.exp(
            -(((x - values) / bandwidth) ** 2) / 2
        ).mean() / (bandwidth * math.sqrt(2 * math.pi))


def remove_outliers(values):
    """Iteratively remove outliers by the 1.5 * IQR rule. Return the inliers and the number of passes that removed any."""
    passes = 0
    while True:
        q1, q3 = np.percentile(values, [25, 75])
        inliers = [
            value
            for value in values
            if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
        ]
        if len(inliers) == len(values):
            return inliers, passes
        values, passes = inliers, passes + 1


def components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def page_rank(edges, damping=0.85):
    """Solve the weighted PageRank linear system and return ``(node, strength, score)`` rows."""
    node_index = {
        node: i for i, node in enumerate({node for a, b, _ in edges for node in (a, b)})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] += weight
        weights[node_index[b], node_index[a]] += weight
    strength = weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - damping * weights / strength,
        np.full(len(node_index), 1 - damping),
    )
    return [
        (node, int(strength[i]), float(scores[i])) for node, i in node_index.items()
    ]


def area_under_curve(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pairwise_signs = np.sign(
        scores[labels == 1][:, None] - scores[labels == 0][None, :]
    )
    return (pairwise_signs.mean() + 1) / 2
