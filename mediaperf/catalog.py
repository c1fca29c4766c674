"""Registry of named jobs and reports that run on a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from mediaperf.plans.collection import queries as collection
from mediaperf.plans.enrichment import queries as enrichment
from mediaperf.plans.features import queries as features
from mediaperf.plans.insights import queries as insights
from mediaperf.plans.runs import queries as runs
from mediaperf.plans.traffic import queries as traffic
from mediaperf.plans.training import queries as training
from mediaperf.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        enrichment,
        collection,
        features,
        training,
        runs,
        insights,
        traffic,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
