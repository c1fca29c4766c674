"""Render an HTML tree as plain text, handling visibility, line breaks, lists and tables."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

from mediaperf.llm.html_style import AncestorMatches, StyleSheet
from mediaperf.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
)

# Browser defaults: elements that are hidden, have margins, or preserve whitespace.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
_MARGIN_TAGS = HEADING_TAGS.union(
    LIST_TAGS, "blockquote dl figure hr p pre table".split()
)
_PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "tr"}
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)

_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_ZERO = re.compile(r"[0.]++%?")

# Cap padding and indentation to keep output size proportional to the input. Text is never truncated.
_WIDEST_COLUMN = 60
_MOST_COLUMNS = 64
_DEEPEST_INDENT = 16

Steps = Iterator["Steps"]


class _InheritedState(NamedTuple):
    sheet: StyleSheet
    ancestry: AncestorMatches
    is_visible: bool = True
    is_preformatted: bool = False
    depth: int = 0
    in_list: bool = False
    # The next number and the increment of the enclosing ordered list.
    counter: list[int] | None = None
    numerals: str | None = None


class _TextBox:
    """A text buffer that defers line breaks and spaces until more text is added, so adjacent margins collapse."""

    def __init__(self):
        self._parts: list[str] = []
        self._n_breaks, self._has_space = 0, False

    def margin(self, n_breaks: int) -> None:
        self._n_breaks = max(self._n_breaks, n_breaks)

    def line_break(self) -> None:
        self._n_breaks += 1

    def flow(self, text: str) -> None:
        text = _WHITESPACE.sub(" ", text)
        self._has_space |= text.startswith(" ")
        self.put(text.strip(" "))
        self._has_space |= text.endswith(" ")

    def put(self, text: str) -> None:
        """Append text without collapsing whitespace."""
        body = text.rstrip("\n")
        if body:
            if self._parts:
                self._parts.append("\n" * self._n_breaks or " " * self._has_space)
            self._parts.append(body)
            self._n_breaks, self._has_space = 0, False
        self._n_breaks += len(text) - len(body)

    def text(self) -> str:
        return "".join(self._parts)


class _Cell(NamedTuple):
    column: int
    n_columns: int
    lines: list[str]


def render(body: Element, stylesheet: StyleSheet) -> str:
    """Render the visible text of a tree, using an explicit stack of generators to avoid the recursion limit."""
    box, ancestry = _TextBox(), AncestorMatches()
    # Ignore the styles of <html> and <body>, which pages hide only until their scripts have run.
    for root in (Element("html", {}), body):
        _, ancestry = stylesheet.style_of(root, ancestry)
    stack = [
        _render_children(body.children, box, _InheritedState(stylesheet, ancestry))
    ]
    while stack:
        if child_steps := next(stack[-1], None):
            stack.append(child_steps)
        else:
            stack.pop()
    return box.text()


def _render_children(
    children: Iterable[Element | str], box: _TextBox, inherited: _InheritedState
) -> Steps:
    for child in children:
        if isinstance(child, str):
            if inherited.is_visible:
                (box.put if inherited.is_preformatted else box.flow)(child)
        elif resolved := _resolve_style(child, inherited):
            yield _render_element(child, box, *resolved)


def _resolve_style(
    element: Element, inherited: _InheritedState
) -> tuple[_InheritedState, str | None] | None:
    """Return the state the element's children inherit and its ``display`` value, or None if its subtree is hidden."""
    tag, attributes = element.tag, element.attributes
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or tag == "dialog"
        and "open" not in attributes
    ):
        return None
    if tag in _PREFORMATTED_TAGS:
        inherited = inherited._replace(is_preformatted=True)
    style, ancestry = inherited.sheet.style_of(element, inherited.ancestry)
    if ancestry is not inherited.ancestry:
        inherited = inherited._replace(ancestry=ancestry)
    if style:
        if style.get("display") == "none" or _ZERO.fullmatch(style.get("opacity", "")):
            return None
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            inherited = inherited._replace(is_visible=style["visibility"] == "visible")
        if "white-space" in style:
            inherited = inherited._replace(
                is_preformatted=style["white-space"].startswith(("pre", "break"))
            )
    return inherited, style.get("display")


def _render_element(
    element: Element, box: _TextBox, inherited: _InheritedState, display: str | None
) -> Steps:
    tag = element.tag
    attributes = element.attributes
    children = element.children
    if tag == "br":
        box.line_break()
    elif tag == "details" and "open" not in attributes:
        children = _filter_by_tag(children, {"summary"})[:1]
    elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        children = [children[0].removeprefix("\n"), *children[1:]]
    elif tag == "input" and (attributes.get("type") or "text").lower() in (
        "text",
        "button",
        "submit",
        "reset",
    ):
        children = [f" {attributes.get('value') or ''} "]

    is_block = (
        display in _BLOCK_DISPLAYS
        or tag in _LINE_BREAK_TAGS
        and not (display or "").startswith("inline")
    )
    n_breaks = is_block + (
        is_block
        and tag in _MARGIN_TAGS
        and not (tag in LIST_TAGS and inherited.in_list)
    )
    if tag in LIST_TAGS:
        counter = _init_list_counter(element) if tag == "ol" else None
        inherited = inherited._replace(
            in_list=True, counter=counter, numerals=attributes.get("type")
        )

    box.margin(n_breaks)
    can_indent = is_block and inherited.depth < _DEEPEST_INDENT
    if can_indent and tag == "table":
        yield _render_table(element, box, inherited._replace(depth=inherited.depth + 1))
    elif can_indent and tag in ("li", "dd", "blockquote"):
        marker = _next_list_marker(element, inherited) if tag == "li" else "  "
        content_box = _TextBox()
        yield from _render_children(
            children, content_box, inherited._replace(depth=inherited.depth + 1)
        )
        if text := content_box.text():
            box.put(marker + re.sub(r"\n(?=[^\n])", "\n" + " " * len(marker), text))
    else:
        yield from _render_children(children, box, inherited)
    box.margin(n_breaks)


def _init_list_counter(ordered_list: Element) -> list[int]:
    if "reversed" in ordered_list.attributes:
        return [
            _parse_int_attribute(
                ordered_list,
                "start",
                len(_filter_by_tag(ordered_list.children, {"li"})),
            ),
            -1,
        ]
    return [_parse_int_attribute(ordered_list, "start", 1), 1]


def _next_list_marker(item: Element, inherited: _InheritedState) -> str:
    if (counter := inherited.counter) is None:
        return "- "
    number = _parse_int_attribute(item, "value", counter[0])
    counter[0] = number + counter[1]
    return f"{_format_numeral(number, item.attributes.get('type') or inherited.numerals)}. "


def _format_numeral(number: int, list_type: str | None) -> str:
    """Format a number as letters or Roman numerals according to the list's ``type``, falling back to decimal."""
    text = ""
    if list_type in ("a", "A") and number > 0:
        while number:
            number, letter_index = divmod(number - 1, 26)
            text = chr(ord("a") + letter_index) + text
    elif list_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            text += symbol * count
    else:
        return str(number)
    return text.upper() if list_type.isupper() else text


def _render_table(table: Element, box: _TextBox, inherited: _InheritedState) -> Steps:
    """Render a table, placing captions and other non-cell content before the grid as browsers do."""
    rows: list[list[_Cell]] = []
    rowspan_ends: dict[int, int] = {}

    def collect_cells(parent: Element, inherited: _InheritedState) -> Steps:
        column = 0
        for child in parent.children:
            if isinstance(child, str) or not (
                child.tag in CELL_TAGS
                or child.tag in ROW_GROUP_TAGS
                or child.tag == "tr"
            ):
                yield _render_children([child], box, inherited)
            elif resolved := _resolve_style(child, inherited):
                if child.tag == "tr":
                    rows.append([])
                if child.tag not in CELL_TAGS:
                    yield collect_cells(child, resolved[0])
                    continue
                while rowspan_ends.get(column, 0) >= len(rows):
                    column += 1
                cell_box = _TextBox()
                n_columns = min(
                    max(_parse_int_attribute(child, "colspan", 1), 1), _MOST_COLUMNS
                )
                yield _render_children(child.children, cell_box, resolved[0])
                rows[-1].append(_Cell(column, n_columns, cell_box.text().split("\n")))
                spanned_columns = range(column, min(column + n_columns, _MOST_COLUMNS))
                rowspan_ends.update(
                    dict.fromkeys(
                        spanned_columns,
                        len(rows) + _parse_int_attribute(child, "rowspan", 1) - 1,
                    )
                )
                column += n_columns

    yield collect_cells(table, inherited)
    box.margin(1)
    box.put("\n".join(filter(None, _format_grid(rows))))


def _format_grid(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield lines of left-aligned cells, starting each column two spaces after the previous column's widest cell."""
    widths = [0] * _MOST_COLUMNS
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.n_columns
    ):
        end = cell.column + cell.n_columns
        cell_width = min(max(map(_display_width, cell.lines)), _WIDEST_COLUMN)
        if cell_width and end <= _MOST_COLUMNS:
            widths[end - 1] += max(cell_width + 2 - sum(widths[cell.column : end]), 0)
    column_offsets = [0, *accumulate(widths)]
    for row in filter(None, rows):
        height = max(len(cell.lines) for cell in row)
        lines = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                if text:
                    padding = max(
                        column_offsets[min(cell.column, _MOST_COLUMNS)]
                        - line_widths[line_index],
                        2 if lines[line_index] else 0,
                    )
                    lines[line_index] += [" " * padding, text]
                    line_widths[line_index] += padding + _display_width(text)
        yield from map("".join, lines)


def _display_width(text: str) -> int:
    """Return the monospace display width, counting wide characters as two columns and combining marks as zero."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
        if not unicodedata.combining(c)
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute) or "")
    return int(match[1]) if match else default


def _filter_by_tag(children: Iterable[Element | str], tags: set[str]) -> list[Element]:
    return [
        child for child in children if not isinstance(child, str) and child.tag in tags
    ]
