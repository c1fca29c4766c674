"""Convert web pages to the document schema expected by all other corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.llm.html_text import extract_text
from mediaperf.llm.line_dedup import host_of


def pages_as_documents(pages: DataFrame) -> DataFrame:
    """Return one document per page with its visible text, ``page_id`` as ``doc_id`` and URL host as ``source``.

    ``lang`` is always null, and ``source`` is null if the URL has no host. ``url`` and ``title`` are appended.
    """
    return extract_text(pages).select(
        F.col("page_id").alias("doc_id"),
        "text",
        F.lit(None).cast("string").alias("lang"),
        host_of("url").alias("source"),
        F.length("text").cast("long").alias("n_chars"),
        "url",
        "title",
    )
