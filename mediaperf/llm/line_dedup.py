"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.binding import let
from mediaperf.llm.corpus import (
    IDENTITY_COLUMNS,
    WHITESPACE,
    nest_with_identity,
    identity_columns,
    sanitize_text,
)
from mediaperf.operators.joins import lookup_join, prepare_join_table

MAX_SHARE, MIN_PAGES = 0.02, 5

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[.*?\]|[^/?#:\s]*)"


def host_of(url: Column | str) -> Column:
    """Extract the lowercase host of a URL without ``www.``, or null if it has no host."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST, 1), F.lit(""))


def find_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find lines that appear on more than ``max_share`` of a site's pages and on at least ``min_pages`` pages.

    The minimum protects small sites, where a single page is already a large share. Lines are trimmed
    and compared by 64-bit hash; blank lines are ignored. Every row counts as a page, including
    duplicates, and rows with a null site are grouped as one site.
    Returns ``site``, ``line_hash``, ``n_pages``, ``site_pages`` and ``share``.
    """
    site = _site_column(site)
    site_totals = docs.groupBy(site).agg(F.count("*").alias("site_pages"))
    page_lines = docs.select(
        site, F.explode(F.array_distinct(_line_hashes())).alias("line_hash")
    )
    counts = (
        page_lines.filter("line_hash IS NOT NULL")
        .groupBy("site", "line_hash")
        .agg(F.count("*").alias("n_pages"))
    )
    candidates = lookup_join(
        counts.filter(F.col("n_pages") >= min_pages), site_totals, "site"
    )
    return candidates.withColumn("share", F.expr("n_pages / site_pages")).filter(
        F.col("share") > max_share
    )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove all occurrences of the lines ``find_boilerplate_lines`` flags for each site; keep other lines as is.

    For each input row, returns the original ``row`` as a struct, ``site``, ``n_lines``, ``n_removed`` and
    the cleaned ``text``. Null text stays null and has zero lines; a page containing only boilerplate
    becomes empty. Text is never shuffled by site, so a dominant site does not cause skew.
    """
    boilerplate = prepare_join_table(
        find_boilerplate_lines(docs, site, max_share, min_pages).select(
            "site", "line_hash"
        )
    )
    page_keys = ("site", *IDENTITY_COLUMNS)
    hashed = docs.select(
        _site_column(site), *identity_columns(), _line_hashes().alias("hashes")
    )
    lines = hashed.select(
        *page_keys, F.posexplode_outer("hashes").alias("position", "line_hash")
    )
    matches = lookup_join(
        lines.filter("line_hash IS NOT NULL"),
        boilerplate.rows,
        ["site", "line_hash"],
        "left_semi",
    )
    dropped_positions = matches.groupBy(*page_keys).agg(
        F.collect_set("position").alias("dropped")
    )

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: all_lines[position]), "\n"
        )

    pages = lookup_join(
        nest_with_identity(docs, _site_column(site)),
        dropped_positions.hint("shuffle_hash"),
        page_keys,
        "left",
    )
    text = F.col("row.text").cast("string")
    all_lines = F.split(sanitize_text("row.text"), "\n")
    return pages.select(
        "row",
        "site",
        F.when(text.isNull(), 0)
        .otherwise(F.size(all_lines))
        .cast("long")
        .alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_removed"),
        F.when(F.col("dropped").isNull(), text)
        .otherwise(let(all_lines, join_remaining_lines))
        .alias("text"),
    )


def without_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return all rows and columns, with ``text`` cleaned by ``remove_boilerplate`` and its length as ``n_chars``."""
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return (
        remove_boilerplate(docs, site, max_share, min_pages)
        .select(row.alias("row"))
        .select("row.*")
    )


def _site_column(site: Column | str) -> Column:
    return (F.col(site) if isinstance(site, str) else site).cast("string").alias("site")


def _line_hashes() -> Column:
    """Hash each trimmed line, returning null for blank lines."""
    trimmed = F.transform(
        F.split(sanitize_text(), "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))
