"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from mediaperf.schemas import TABLE_SCHEMAS
from mediaperf.session import create_local_dataframe
from mediaperf.statements import expand_sql


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    """Run a query that may use the shared views and SQL macros, and return its rows."""
    return run_sql(data_dir, expand_sql(sql)).to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value."""
    input_df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [
        row["result"]
        for row in collect_rows(
            input_df.select(function(F.col("value")).alias("result"))
        )
    ]


def collect_sorted_tuples(df, *columns):
    return sorted(
        (tuple(row) for row in df.select(*(columns or "*")).collect()), key=_sort_key
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row):
    """Build a sort key with non-float values first, so that rounding errors cannot change the order."""
    leaves = list(_iter_leaves(row))
    exact_keys = [
        (value is not None, str(type(value)), value)
        for value in leaves
        if not isinstance(value, float)
    ]
    return exact_keys, [value for value in leaves if isinstance(value, float)]


def _iter_leaves(value):
    if isinstance(value, (dict, list, tuple)):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_leaves(child)
    else:
        yield value


def _is_close(actual, expected, tolerance):
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[key], expected[key], tolerance) for key in actual
        )
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
