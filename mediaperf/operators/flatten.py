"""Flatten nested documents into a wide table of scalar columns."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, NumericType

from mediaperf.schemas import SchemaError, iter_leaf_fields


def flatten(df: DataFrame, separator: str = "_", lower_case: bool = True) -> DataFrame:
    """Flatten any schema into one column per leaf field, named by its path.

    Numbers are cast to double, arrays and maps are serialized to JSON, and nulls are preserved.
    """
    leaves = list(iter_leaf_fields(df.schema))
    names = [
        separator.join(path).lower() if lower_case else separator.join(path)
        for path, _ in leaves
    ]
    duplicate_names = [name for name, n in Counter(names).items() if n > 1]
    if duplicate_names:
        raise SchemaError(
            f"Several fields flatten to the same name: {', '.join(duplicate_names)}"
        )
    return df.select(
        *(
            _normalize_value(field(*path), dtype).alias(name)
            for (path, dtype), name in zip(leaves, names)
        )
    )


def field(*path: str) -> Column:
    """Reference a nested field, quoting each path segment so it can contain dots or backticks."""
    return F.col(".".join("`" + name.replace("`", "``") + "`" for name in path))


def _normalize_value(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, (ArrayType, MapType)):
        return F.to_json(value, {"ignoreNullFields": "false"})
    return value.cast("double") if isinstance(dtype, NumericType) else value
