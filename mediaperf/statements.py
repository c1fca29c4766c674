"""Reference SQL implementations of the reports, in DuckDB's dialect, used to verify results in tests.

Each statement is a ``.sql`` file next to the code it describes. It may use the CTEs in
``shared_views.sql`` and the macros below, and expects the input tables to be registered as views.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# The built-in sentiment words are duplicated here to keep the tests independent of the code under test.
_POSITIVE_WORDS = "happiness|active|toy|red|orange|smile|beautiful"
_NEGATIVE_WORDS = "electronic device|mobile phone|technology|screenshot"

_POSITIVE_COUNT_SQL = (
    f"len(list_filter({{0}}, lambda l: regexp_matches(lower(l), '{_POSITIVE_WORDS}')))"
)
_NEGATIVE_COUNT_SQL = (
    f"len(list_filter({{0}}, lambda l: regexp_matches(lower(l), '{_NEGATIVE_WORDS}')))"
)

SQL_MACROS = {
    "finite": (
        r"CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *') "
        "AND isfinite(TRY_CAST({0} AS DOUBLE)) THEN TRY_CAST({0} AS DOUBLE) END"
    ),
    "positive": _POSITIVE_COUNT_SQL,
    "negative": _NEGATIVE_COUNT_SQL,
    "sentiment": (
        "coalesce(CASE WHEN list_count({0}) = len({0}) "
        f"THEN ({_POSITIVE_COUNT_SQL} - {_NEGATIVE_COUNT_SQL}) / nullif({_POSITIVE_COUNT_SQL} + {_NEGATIVE_COUNT_SQL}, 0) END, 0)"
    ),
    "clean": "list_distinct(list_filter(list_transform({0}, lambda l: lower(trim(l, ' '))), lambda l: l <> ''))",
}


def list_statement_names() -> list[str]:
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/**/*.sql"))


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query."""
    (path,) = _PACKAGE_DIR.glob(f"*/**/{name}.sql")
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(query: str) -> str:
    """Prepend the shared views to a query and expand its macros, such as ``@finite(text)``."""
    shared_views = (_PACKAGE_DIR / "shared_views.sql").read_text(encoding="utf-8")
    sql = f"{shared_views}SELECT * FROM (\n{query})"
    return re.sub(
        r"@(\w+)\(([\w.]+)\)", lambda match: SQL_MACROS[match[1]].format(match[2]), sql
    )
