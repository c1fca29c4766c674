"""Extract the visible text of web pages, preserving the rendered layout."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.llm.arrays import split_batches_by_bytes
from mediaperf.llm.corpus import sanitize_text
from mediaperf.llm.html_layout import render
from mediaperf.llm.html_style import StyleSheet
from mediaperf.llm.html_tree import Element, parse_html


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``title`` (null if missing) and all visible ``text`` for each input row.

    Blocks are separated by line breaks and paragraphs by a blank line. List items get markers and table
    cells are aligned. Scripts, hidden elements and content hidden by CSS are excluded; menus and
    footers are visible, so they are left for ``line_dedup`` to remove. Null, empty or malformed HTML
    yields whatever text it contains. Rows are rendered independently, so no shuffle is needed.
    """

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html", 2**22):
            titles, texts = zip(*map(render_page, batch["html"].to_pylist()))
            with_titles = batch.drop_columns("html").append_column(
                "title", pa.array(titles, pa.string())
            )
            yield with_titles.append_column("text", pa.array(texts, pa.string()))

    page_id = F.col("page_id").cast("long").alias("page_id")
    url = F.col("url").cast("string").alias("url")
    sanitized_pages = pages.select(page_id, url, sanitize_text("html").alias("html"))
    return sanitized_pages.mapInArrow(
        extract_partition, "page_id long, url string, title string, text string"
    )


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    body, metadata = parse_html(html)
    title = next(
        (
            " ".join(_get_direct_text(element).split())
            for element in metadata
            if element.tag == "title"
        ),
        None,
    )
    screen_elements = (
        element
        for element in metadata
        if (element.attributes.get("media") or "all") in ("all", "screen")
    )
    return title, render(
        body,
        StyleSheet(
            _get_direct_text(element)
            for element in screen_elements
            if element.tag == "style"
        ),
    )


def _get_direct_text(element: Element) -> str:
    return "".join(child for child in element.children if isinstance(child, str))
