"""Strict parsing of JSON text.

By default ``from_json`` accepts single quotes, NaN and trailing text, and coerces any value to
a string where the schema declares one. These expressions return null in all of those cases.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from mediaperf.functions.binding import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# Spark reformats decimals, exponents, very large integers and -0. To preserve them during parsing, they are
# encoded as strings prefixed with this marker, a Unicode noncharacter reserved for internal use.
NUMBER_MARKER = "\ufdd0"
_LOSSY_NUMBER_PATTERN = r"(?=-0|-?[0-9]{19}|-?[0-9]++[.eE])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*+[,}\]])"


def protect_numbers(text: Column) -> Column:
    """Encode numbers that parsing would alter as marker-prefixed strings. Invalid JSON stays invalid."""
    skip_pattern = (
        rf'[^"0-9-]++|{STRING_TOKEN}|(?!{_LOSSY_NUMBER_PATTERN})[0-9-][0-9.eE+-]*+'
    )
    return F.regexp_replace(
        text,
        rf"\G((?:{skip_pattern})*+)({_LOSSY_NUMBER_PATTERN})",
        f'$1"{NUMBER_MARKER}$2"',
    )


def restore_numbers(text: Column) -> Column:
    """Undo ``protect_numbers``."""
    return F.when(
        text.contains(NUMBER_MARKER),
        F.regexp_replace(text, f'"{NUMBER_MARKER}([0-9.eE+-]++)"', "$1"),
    ).otherwise(text)


def _parse_wrapped(text: Column, data_type: str) -> Column:
    """Parse the text wrapped as ``[[text], []]``, so an extra value or unbalanced bracket changes the shape."""
    return F.from_json(
        F.concat(F.lit("[["), text, F.lit("],[]]")),
        f"array<array<{data_type}>>",
        STRICT_JSON_OPTIONS,
    )


def _is_wrapper_intact(wrapper: Column) -> Column:
    return F.transform(wrapper, lambda inner: F.array_size(inner)).eqNullSafe(
        F.lit([1, 0])
    )


def is_valid_json(text: Column) -> Column:
    """Check whether the entire text is a single JSON value. Returns false for null."""
    return _is_wrapper_intact(_parse_wrapped(text, "string"))


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``, returning null unless the entire text is valid JSON."""
    return let(
        _parse_wrapped(text, data_type),
        lambda wrapper: F.when(_is_wrapper_intact(wrapper), wrapper[0][0]),
    )


def string_array(text: Column, allow_nulls: bool = False) -> Column:
    """Parse a JSON array of strings, returning null if it contains any other type."""
    token = f"{STRING_TOKEN}|null" if allow_nulls else STRING_TOKEN
    has_only_strings = text.rlike(rf"\A\s*+\[(?:[\s,]++|{token})*+\]\s*+\z")
    return F.when(has_only_strings, parse_strict(text, "array<string>"))


def object_elements(
    text: Column, split: Callable[[Column], Column] | None = None
) -> Column:
    """Return each object in a JSON array as compact JSON text, with null for non-object elements.

    ``split`` extracts the array from the text; by default the text is the array itself.
    """
    split = split or (lambda json_text: parse_strict(json_text, "array<string>"))

    def object_or_null(element: Column, masked_element: Column) -> Column:
        return F.when(masked_element.startswith("{"), element)

    # After parsing, a string that starts with a brace is indistinguishable from an object. In that
    # rare case, split the text a second time with those braces masked to tell the two apart.
    def extract_objects(json_text: Column) -> Column:
        is_ambiguous = json_text.contains('"{') | json_text.contains("\\u007")
        masked = F.regexp_replace(json_text, r'"(?:\{|\\u007[bB])', '"_')
        elements = split(json_text)
        return F.when(
            is_ambiguous, F.zip_with(elements, split(masked), object_or_null)
        ).otherwise(
            F.transform(elements, lambda element: object_or_null(element, element))
        )

    return let(text, extract_objects)


def parse_struct_array(text: Column, element_type: str) -> Column:
    """Parse a JSON array of objects, returning null if it contains any other type."""
    return let(
        object_elements(text),
        lambda objects: F.when(
            F.forall(objects, lambda element: element.isNotNull()),
            F.transform(
                objects,
                lambda element: F.from_json(element, element_type, STRICT_JSON_OPTIONS),
            ),
        ),
    )


def with_json_fields(json_object: Column, fields: Mapping[str, Column]) -> Column:
    """Add or replace fields in a compact JSON object, preserving the rest. At least one other field must exist."""
    has_target_field = json_object.rlike(
        '"(?:' + "|".join(map(re.escape, fields)) + ')":'
    )
    entries = F.from_json(protect_numbers(json_object), "map<string, variant>")
    other_fields = restore_numbers(
        F.to_json(F.map_filter(entries, lambda name, _: ~name.isin(*fields)))
    )
    patch = F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
    return let(
        F.coalesce(F.when(has_target_field, other_fields), json_object),
        lambda base: F.concat(
            F.left(base, F.length(base) - 1), F.lit(","), F.substr(patch, F.lit(2))
        ),
    )
