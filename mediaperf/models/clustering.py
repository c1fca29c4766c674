"""K-means over weighted colors, run until every center is the mean of a non-empty cluster."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.analysis import CHANNELS
from mediaperf.functions.sampling import SEED
from mediaperf.session import cached, materialize

Center = tuple[float, float, float]

_COLORS_PER_TASK = 100_000
_MAX_ITERATIONS = 500


def fit_color_centers(
    colors: DataFrame, k: int, tolerance: float = 0.5
) -> list[Center]:
    """Fit ``k`` clusters on the ``red``, ``green`` and ``blue`` columns and return the sorted centers.

    Rows are pre-aggregated by color, so the cost per iteration depends only on the number of distinct colors.
    """
    color_counts = materialize(
        colors.groupBy(*CHANNELS).agg(F.count("*").alias("weight"))
    )
    n_colors = color_counts.count()
    if n_colors <= k:
        return sorted(tuple(row) for row in color_counts.select(*CHANNELS).collect())
    sorted_colors = color_counts.repartition(
        math.ceil(n_colors / _COLORS_PER_TASK), *CHANNELS
    ).sortWithinPartitions(*CHANNELS)
    with cached(sorted_colors) as points:
        estimator = KMeans(
            k=k,
            weightCol="weight",
            seed=SEED,
            tol=tolerance / 2,
            maxIter=_MAX_ITERATIONS,
        )
        model = estimator.fit(
            points.withColumn("features", array_to_vector(F.array(*CHANNELS)))
        )
        return refine_centers(
            points,
            [tuple(center.tolist()) for center in model.clusterCenters()],
            k,
            tolerance,
        )


def refine_centers(
    points: DataFrame, centers: list[Center], k: int, tolerance: float
) -> list[Center]:
    """Run Lloyd iterations until every center is within ``tolerance`` of its cluster mean.

    MLlib may return fewer than ``k`` clusters or leave one empty; the farthest color then seeds a new cluster.
    """
    weighted_means = [
        F.sum(F.col("weight") * F.col(channel)) / F.sum("weight")
        for channel in CHANNELS
    ]
    for _ in range(_MAX_ITERATIONS):
        centers = sorted(centers)
        new_centers = [
            tuple(row[1:])
            for row in sorted(
                points.groupBy(nearest_center(centers)).agg(*weighted_means).collect()
            )
        ]
        if len(new_centers) < k:
            farthest_points = points.orderBy(
                F.array_min(_squared_distances(new_centers)).desc(), *CHANNELS
            ).select(*CHANNELS)
            new_centers.append(tuple(farthest_points.first()))
        elif np.abs(np.subtract(new_centers, centers)).max() <= tolerance:
            return centers
        centers = new_centers
    raise RuntimeError(
        f"The color clusters did not settle in {_MAX_ITERATIONS} iterations"
    )


def nearest_center(centers: list[Center]) -> Column:
    """Return the index of the center closest to each row's color, breaking ties by lowest index."""
    distances = _squared_distances(centers)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(centers: list[Center]) -> Column:
    def squared_distance_to(center: Center) -> Column:
        deltas = [F.col(channel) - value for channel, value in zip(CHANNELS, center)]
        return sum(delta * delta for delta in deltas)

    return F.array(*map(squared_distance_to, centers)).cast("array<double>")
