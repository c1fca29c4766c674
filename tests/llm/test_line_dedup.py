from pyspark.sql import functions as F

from mediaperf.llm.html_text import extract_text
from mediaperf.llm.line_dedup import find_boilerplate_lines, host_of, remove_boilerplate
from tests.compare import apply_column_function, collect_sorted_tuples
from tests.llm.samples import documents

PAGE_SCHEMA = "doc_id long, text string, source string"


def test_boilerplate_threshold_applies_per_site(spark, many_partitions):
    small_site_rows = [
        (n, f"own {n}\nmenu" if n < 3 else f"own {n}", "small") for n in range(4)
    ]
    large_site_rows = [
        (n, f"own {n}\nmenu" if n < 15 else f"own {n}", "large") for n in range(10, 20)
    ]
    docs = documents(
        spark, small_site_rows + large_site_rows + [(30, "menu", "single")], PAGE_SCHEMA
    )
    assert collect_sorted_tuples(
        find_boilerplate_lines(docs, max_share=0.5, min_pages=2),
        "site",
        "n_pages",
        "share",
    ) == [("small", 3, 0.75)]
    texts = dict(
        collect_sorted_tuples(
            remove_boilerplate(docs, max_share=0.5, min_pages=2), "row.doc_id", "text"
        )
    )
    assert (texts[0], texts[10], texts[30]) == ("own 0", "own 10\nmenu", "menu")


def test_remove_boilerplate_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(50_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, "menu\n\nsame\nsame\n menu\r\n"),
        (4, f"menu\n{long_text}"),
        (None, "menu"),
    ]
    rows += [(5, "twice\nmenu"), (5, "twice\nmenu"), (5, "menu\nother")]
    docs = documents(spark, [(*row, None) for row in rows], PAGE_SCHEMA)
    assert collect_sorted_tuples(
        remove_boilerplate(docs, max_share=0.3, min_pages=2),
        "row.doc_id",
        "n_removed",
        "text",
    ) == [
        (None, 1, ""),
        (1, 0, None),
        (2, 0, ""),
        (3, 2, "\nsame\nsame\n"),
        (4, 1, long_text),
        (5, 1, "other"),
        (5, 1, "twice"),
        (5, 1, "twice"),
    ]
    assert remove_boilerplate(docs.limit(0)).collect() == []


def test_extracts_normalized_host_from_url(spark):
    urls = [
        "https://WWW.Example.org:8080/a?b",
        "//user@blog.example.org#top",
        "http://[::1]/x y",
        "no url",
        "",
        None,
    ]
    assert apply_column_function(spark, host_of, urls) == [
        "example.org",
        "blog.example.org",
        "[::1]",
        None,
        None,
        None,
    ]


def test_removes_per_host_footer_from_rendered_pages(spark):
    rows = [
        (n, f"https://site{n % 2}.example/{n}", f"<p>story {n}<footer>site {n % 2}")
        for n in range(12)
    ]
    pages = extract_text(
        documents(spark, rows, "page_id long, url string, html string")
    )
    cleaned = remove_boilerplate(
        pages.withColumn("doc_id", F.col("page_id")), host_of("url")
    )
    assert collect_sorted_tuples(cleaned, "row.doc_id", "text") == [
        (n, f"story {n}\n") for n in range(12)
    ]
