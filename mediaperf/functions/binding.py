"""Let bindings for reusing an intermediate value within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once per row, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
