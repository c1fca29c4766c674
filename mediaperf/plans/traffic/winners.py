"""Select thumbnail test winners by each variant's posterior probability of having the highest click-through rate."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.operators.events import aggregate_variant_traffic
from mediaperf.operators.joins import lookup_join
from mediaperf.session import materialize
from mediaperf.sources.stored import StoredTable

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONFIDENCE = 0.95

_GRID_POINTS = 1024
_MAX_STEP = 0.005


def pick_winners(
    variants: DataFrame, events: DataFrame, output: str, confidence: float = CONFIDENCE
) -> StoredTable:
    """Publish each served variant's win probability and decision to the ``decisions`` table.

    Only videos with multiple served variants are included. Variants with identical traffic have the same win
    probability and are grouped first, which keeps the collected arrays small even for heavily skewed videos.
    """
    served_variants = materialize(
        variants.select("variant_id", "video_id")
        .join(
            aggregate_variant_traffic(events).filter("n_impressions > 0"), "variant_id"
        )
        .withColumn("clicked", F.least("n_clicks", "n_impressions"))
    )
    arm_key = ["video_id", "clicked", "n_impressions"]
    tests = (
        served_variants.groupBy(*arm_key)
        .count()
        .groupBy("video_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*arm_key[1:], "count"))).alias("arms"),
            F.sum("count").alias("n"),
        )
        .filter("n > 1")
        .withColumn(
            "win_chance", F.udf(win_chances, "array<double>", useArrow=True)("arms")
        )
    )
    is_decided = (F.array_max("win_chance") >= confidence).alias("is_decided")
    arms = tests.select(
        "video_id",
        is_decided,
        F.explode_outer(F.arrays_zip("arms", "win_chance")).alias("arm"),
    )
    decision = (
        F.when(F.col("win_chance") >= confidence, "roll_out")
        .when(F.col("is_decided"), "retire")
        .otherwise("keep_testing")
    )
    decisions = lookup_join(
        served_variants,
        arms.select("video_id", "is_decided", "arm.arms.*", "arm.win_chance"),
        arm_key,
    ).select(
        "variant_id",
        "video_id",
        "n_impressions",
        "n_clicks",
        "win_chance",
        decision.alias("decision"),
    )
    return StoredTable(variants.sparkSession, f"{output}/decisions").publish(decisions)


def win_chances(arms: Sequence[tuple[int, int, int]]) -> list[float]:
    """Return the per-variant win probability for each (clicks, impressions, variant count) under a uniform prior.

    The CDF of the maximum rate is the product of the posterior CDFs. The grid is refined until no interval
    has more than ``_MAX_STEP`` probability mass, and each interval's mass is allocated in proportion to the
    variants' log-CDF increments. The result is deterministic and sums to one across all variants.
    """
    cdfs = [
        _beta_cdf_points(1 + clicks, 1 + impressions - clicks)
        for clicks, impressions, _ in arms
    ]
    variant_counts = np.array([n_variants for _, _, n_variants in arms])
    grid = np.linspace(0, 1, 65)
    while True:
        log_cdfs = np.log(np.maximum([np.interp(grid, *cdf) for cdf in cdfs], 1e-300))
        interval_mass = np.diff(np.exp(variant_counts @ log_cdfs))
        coarse_indices = np.flatnonzero(interval_mass > _MAX_STEP)
        if not len(coarse_indices):
            increments = np.diff(log_cdfs)
            return np.clip(
                increments
                / np.maximum(variant_counts @ increments, 1e-300)
                @ interval_mass,
                0,
                1,
            ).tolist()
        grid = np.union1d(
            grid, np.linspace(grid[coarse_indices], grid[coarse_indices + 1], 9)
        )


def _beta_cdf_points(a: float, b: float) -> tuple[np.ndarray, np.ndarray]:
    """Return grid points and approximate CDF values for Beta(a, b) within 20 standard deviations of the mean."""
    mean = a / (a + b)
    half_width = 20 * (mean * (1 - mean) / (a + b + 1)) ** 0.5
    edges = np.linspace(
        max(mean - half_width, 0), min(mean + half_width, 1), _GRID_POINTS + 1
    )
    midpoints = (edges[1:] + edges[:-1]) / 2
    log_density = (a - 1) * np.log(midpoints) + (b - 1) * np.log1p(-midpoints)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return edges, np.concatenate([[0], cumulative_mass / cumulative_mass[-1]])
