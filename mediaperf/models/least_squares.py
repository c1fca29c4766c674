"""Ordinary least squares from precomputed moments, so any number of fits needs only one pass over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mediaperf.models.moments import COLUMNS, Moments
from mediaperf.operators.features import FEATURES
from mediaperf.session import create_local_dataframe
from mediaperf.sources.stored import StoredTable

_SCHEMA = "intercept double, weights map<string, double>, is_unique boolean"

# Relative singular value cutoff: directions with less variance than this are treated as collinear.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model with weights on the original feature scale."""

    intercept: float
    weights: dict[str, float]
    is_unique: bool

    @classmethod
    def solve(cls, moments: Moments, features: Sequence[str] = FEATURES) -> LinearFit:
        """Solve the normal equations for the given features.

        Constant features get weight 0. Collinear features give the minimum-norm solution with ``is_unique=False``.
        """
        scale = moments.spread
        correlation = moments.correlation
        active_indices = [
            index for index in map(COLUMNS.index, features) if scale[index] > 0
        ]
        scaled_weights, _, rank, _ = np.linalg.lstsq(
            correlation[np.ix_(active_indices, active_indices)],
            correlation[active_indices, -1],
            _RANK_TOLERANCE,
        )
        weights = np.zeros(len(COLUMNS))
        weights[active_indices] = scaled_weights * scale[-1] / scale[active_indices]
        intercept = float(moments.mean[-1] - weights @ moments.mean)
        return cls(
            intercept,
            {name: float(weights[COLUMNS.index(name)]) for name in features},
            bool(rank == len(active_indices)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearFit:
        return cls(*StoredTable(spark, path).read().first())

    def save(self, spark: SparkSession, path: str) -> None:
        StoredTable(spark, path).replace(
            create_local_dataframe(
                spark, [(self.intercept, self.weights, self.is_unique)], _SCHEMA
            )
        )

    def prediction(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in sorted(self.weights.items())),
            F.lit(self.intercept),
        )
