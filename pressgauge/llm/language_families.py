"""Hierarchical clustering of languages into families by text similarity, regardless of language name.

A language's profile is the mean feature vector of its texts. The group with the largest scatter is bisected along its
principal direction (Boley, 1998) until there are enough families, and oversized families are split recursively.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np

# Maximum members per family, so a model needs at most half this many classifiers per language.
MAX_FAMILY_MEMBERS = 8

_POWER_ITERATIONS = 50

# The members of a family are languages or subfamilies.
Family = tuple["str | Family", ...]


def learn_families(profiles: Mapping[str, np.ndarray]) -> Family:
    """Cluster n language profiles into about sqrt(n) families, capped at ``MAX_FAMILY_MEMBERS``."""
    groups = [sorted(profiles)] if profiles else []
    while len(groups) < min(math.sqrt(len(profiles)), MAX_FAMILY_MEMBERS):
        group_to_split = max(
            groups,
            key=lambda group: (
                np.square(_center_profiles(group, profiles)).sum(),
                len(group),
            ),
        )
        groups.remove(group_to_split)
        groups += _bisect_group(
            group_to_split, _center_profiles(group_to_split, profiles)
        )
    return tuple(
        (
            tuple(group)
            if len(group) <= MAX_FAMILY_MEMBERS
            else learn_families({name: profiles[name] for name in group})
        )
        for group in sorted(groups)
    )


def languages_of(member: str | Family) -> list[str]:
    """Flatten a family or a single language into a list of languages."""
    return (
        [member]
        if isinstance(member, str)
        else [name for child in member for name in languages_of(child)]
    )


def walk_families(family: Family) -> Iterator[Family]:
    """Yield a family and all its subfamilies in pre-order."""
    yield family
    for member in family:
        if not isinstance(member, str):
            yield from walk_families(member)


def _center_profiles(
    group: list[str], profiles: Mapping[str, np.ndarray]
) -> np.ndarray:
    points = np.array([profiles[name] for name in group])
    return points - points.mean(axis=0)


def _bisect_group(group: list[str], centered: np.ndarray) -> list[list[str]]:
    """Split a group at its mean. Each side gets at least a quarter, so that outliers cannot produce a deep tree."""
    scores = centered @ centered[np.square(centered).sum(axis=1).argmax()]
    for _ in range(_POWER_ITERATIONS):
        scores = centered @ (scores / (np.linalg.norm(scores) or 1) @ centered)
    min_size = math.ceil(len(group) / 4)
    left_size = np.clip(np.count_nonzero(scores < 0), min_size, len(group) - min_size)
    return [
        sorted(group[index] for index in side)
        for side in np.split(np.argsort(scores, kind="stable"), [left_size])
    ]
