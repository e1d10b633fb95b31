"""Weighted k-means with explicit initial centres, deterministic regardless of partitioning.

MLlib's KMeans does not accept initial centres in Python, and its random initialisation depends on partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, expr

Point = tuple[float, ...]

# Means are rounded to this many decimals, so that floating-point summation order cannot affect a centre.
DECIMALS = 9

# Squared distance below which a point differs from a centre only by that rounding.
_SAME_POINT_TOLERANCE = 1e-17

# While cluster assignments are still changing, centre updates are scaled by this factor to speed up convergence.
# Any factor below 2 still moves a centre closer to its cluster mean.
_OVERRELAXATION_FACTOR = 1.8


def k_means(
    points: DataFrame,
    features: Sequence[str],
    weight_col: str,
    initial_centres: Sequence[Point],
    k: int,
    tolerance: float,
) -> list[Point]:
    """Return centres that each lie within ``tolerance`` of their cluster's weighted mean.

    There are ``k`` centres unless there are fewer distinct points, and no cluster is empty. The sum of squared distances
    never increases, so the result is at least as good as ``initial_centres``. Each iteration scans ``points``.
    """
    if not initial_centres:
        return []
    centres, sizes = [*initial_centres], None
    weighted_sums = [F.sum(col(feature) * col(weight_col)) for feature in features]
    while True:
        stats = sorted(
            points.groupBy(nearest_centre(features, centres))
            .agg(F.sum(weight_col), *weighted_sums)
            .collect()
        )
        means = [
            tuple(round(total / size, DECIMALS) for total in totals)
            for _, size, *totals in stats
        ]
        previous_sizes = sizes
        sizes = [size for _, size, *_ in stats]
        if len(means) < k and (
            farthest := _find_farthest_point(points, features, means)
        ):
            centres = [*means, farthest]
        elif (
            len(means) == len(centres)
            and max(map(math.dist, means, centres)) <= tolerance
        ):
            return centres
        elif len(means) == len(centres) and sizes != previous_sizes:
            centres = [*map(_overrelax_centre, centres, means)]
        else:
            centres = means


def _overrelax_centre(centre: Point, mean: Point) -> Point:
    return tuple(
        old + _OVERRELAXATION_FACTOR * (new - old) for old, new in zip(centre, mean)
    )


def nearest_centre(features: Sequence[str], centres: Sequence[Point]) -> Column:
    """Return the index of each row's nearest centre, breaking ties by lowest index."""
    distances = _squared_distances(features, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(features: Sequence[str], centres: Sequence[Point]) -> Column:
    def squared_distance_to(centre: Point) -> Column:
        deltas = (
            f"(`{feature}` - {coordinate!r}D)"
            for feature, coordinate in zip(features, centre)
        )
        return expr(" + ".join(f"{delta} * {delta}" for delta in deltas))

    return array(*map(squared_distance_to, centres)).cast("array<double>")


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centres: Sequence[Point]
) -> Point | None:
    distance = array_min(_squared_distances(features, centres))
    farthest = (
        points.filter(distance > _SAME_POINT_TOLERANCE)
        .orderBy(distance.desc(), *features)
        .select(*features)
        .first()
    )
    return tuple(farthest) if farthest else None
