"""Infer the fields of schemaless JSON records and flatten them into typed columns."""

from __future__ import annotations

import json
import re
import sys
from collections import defaultdict
from collections.abc import Sequence
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.json_text import (
    NUMBER_MARKER,
    protect_numbers,
    restore_numbers,
)
from mediaperf.operators.flatten import field
from mediaperf.schemas import SchemaError

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Using data values as keys makes the field count unbounded. Above this limit, flattening fails rather than drop fields.
MAX_FIELDS = 10_000

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "array",
    type(None): "null",
}
_COLUMN_TYPES = {("number",): "double", ("boolean",): "boolean", ("array",): "list"}

# Matches the start of a string that would be mistaken for an object, array or boolean after parsing.
_AMBIGUOUS_STRING_PATTERN = r'"(?=[{\[]|true"|false")'
_CELL_SCHEMA = "struct<field_path: string, column_type: string, number_value: double, text_value: string, list_json: string>"

FieldPath = tuple[str, ...]


def leaves(record_json: str) -> list[tuple[FieldPath, str]]:
    """Return the key path and JSON type of each leaf field in an object. Arrays are treated as leaves."""
    leaf_fields = []
    stack = [((), json.loads(record_json, parse_int=float))]
    while stack:
        parent_path, fields = stack.pop()
        for key, value in fields.items():
            if isinstance(value, dict):
                stack.append(((*parent_path, key), value))
            else:
                leaf_fields.append(((*parent_path, key), _JSON_TYPES[type(value)]))
    return leaf_fields


def infer_record_schemas(records: DataFrame) -> DataFrame:
    """Return ``n_records`` and ``leaves`` for each distinct schema in ``record_json``.

    Spark infers each record's schema and groups by it, so the Python UDF processes one example per schema.
    Records whose schema Spark cannot infer, such as those with duplicate keys, are grouped by their raw JSON.
    """
    schema_key = F.coalesce(
        F.schema_of_variant(F.try_parse_json("record_json")), "record_json"
    )
    leaves_udf = F.udf(
        lambda example: [
            (list(keys), json_type) for keys, json_type in leaves(example)
        ],
        "array<struct<keys: array<string>, json_type: string>>",
        useArrow=True,
    )
    return (
        records.groupBy(schema_key)
        .agg(
            F.count("*").alias("n_records"), F.any_value("record_json").alias("example")
        )
        .select("n_records", leaves_udf("example").alias("leaves"))
    )


def flatten_json_records(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns plus one column for each dotted field path found in any ``record_json``.

    A column is a double, boolean or JSON-encoded list if all its non-null values have that type, and otherwise
    a string. Colliding names get a numeric suffix, so column metadata stores the ``field_path`` and
    ``column_type``. Values are extracted one nesting level at a time in the JVM, without a shuffle.
    """
    fields = (
        infer_record_schemas(records)
        .select(F.inline("leaves"))
        .groupBy("keys")
        .agg(F.collect_set("json_type"))
    )
    leaf_fields = sorted(fields.limit(MAX_FIELDS + 1).collect())
    if len(leaf_fields) > MAX_FIELDS:
        raise SchemaError(f"The records have over {MAX_FIELDS} different fields")

    escaped_json = protect_numbers(
        F.regexp_replace("record_json", _AMBIGUOUS_STRING_PATTERN, f'"{NUMBER_MARKER}')
    )
    parent_paths = sorted(
        {tuple(keys[:depth]) for keys, _ in leaf_fields for depth in range(len(keys))}
    )
    object_cols = {keys: f"_object_{index}" for index, keys in enumerate(parent_paths)}

    def get_raw_value(keys: FieldPath) -> Column:
        if not keys:
            return escaped_json
        key = json.loads(
            re.sub(_AMBIGUOUS_STRING_PATTERN, f'"{NUMBER_MARKER}', json.dumps(keys[-1]))
        )
        return F.try_element_at(object_cols[keys[:-1]], F.lit(key))

    for depth in sorted({len(keys) for keys in parent_paths}):
        level_paths = [keys for keys in parent_paths if len(keys) == depth]
        records = records.withColumns(
            {
                object_cols[keys]: _parse_json_map(get_raw_value(keys))
                for keys in level_paths
            }
        )

    raw_values = defaultdict(list)
    json_types = defaultdict(set)
    for keys, types in leaf_fields:
        raw_value = get_raw_value(tuple(keys))
        raw_values[".".join(keys)].append(F.when(~raw_value.startswith("{"), raw_value))
        json_types[".".join(keys)].update(set(types) - {"null"})
    used_names = {"", *(name.lower() for name in keep)}
    columns = []
    for path in sorted(raw_values):
        column_type = _COLUMN_TYPES.get(tuple(json_types[path]), "string")
        name = next(
            name
            for n in count(1)
            if (name := path + f"_{n}" * (n > 1)).lower() not in used_names
        )
        used_names.add(name.lower())
        value = _cast_json_value(F.coalesce(*raw_values[path]), column_type)
        columns.append(
            value.alias(name, metadata={"field_path": path, "column_type": column_type})
        )
    return records.select(*keep, *columns)


def unpivot_fields(wide_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot ``flatten_json_records`` output to one row per non-null cell, with a number, text or list value."""
    cells = []
    for column in (
        column for column in wide_df.schema if "field_path" in column.metadata
    ):
        value = field(column.name)
        column_type = column.metadata["column_type"]
        text = F.initcap(value.cast("string")) if column_type == "boolean" else value
        values = {"double": (value, None, None), "list": (None, None, value)}.get(
            column_type, (None, text, None)
        )
        cell_fields = map(F.lit, (column.metadata["field_path"], column_type, *values))
        cells.append(
            F.when(value.isNotNull(), F.struct(*cell_fields).cast(_CELL_SCHEMA))
        )
    return wide_df.select(
        *keep, F.inline(F.array(*cells).cast(f"array<{_CELL_SCHEMA}>"))
    ).dropna(subset="field_path")


def _parse_json_map(text: Column) -> Column:
    return F.from_json(F.when(text.startswith("{"), text), "map<string, string>")


def _cast_json_value(text: Column, column_type: str) -> Column:
    unescaped = F.replace(
        F.when(text.startswith("["), restore_numbers(text)).otherwise(text),
        F.lit(NUMBER_MARKER),
    )
    if column_type in ("double", "boolean"):
        return unescaped.try_cast(column_type)
    return F.when(text.isin("true", "false"), F.initcap(text)).otherwise(unescaped)
