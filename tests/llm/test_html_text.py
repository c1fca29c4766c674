"""Tests for HTML text extraction. All pages are synthetic, and many are intentionally malformed."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mediaperf.llm.html_text import extract_text, render_page
from tests.compare import collect_sorted_tuples
from tests.llm.samples import documents

TAGS = "a b p div ul ol li table tr td caption tbody pre h1 dd".split()


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<h1>Head</h1><p>a  b\nc<p>d<div>e</div><div>f</div>",
            "Head\n\na b c\n\nd\n\ne\nf",
        ),
        ("a<b>b</b> <i> c </i>d<br>e<br><br>f", "ab c d\ne\n\nf"),
        ("<p><b>open<br><p>next</p>x</p>y", "open\n\nnext\n\nx\n\ny"),
        ("&lt;a&gt; &amp &#233;&nbsp;1 < 2<![x]>", "<a> & é\u00a01 < 2"),
        ("x<pre>\n  if a:\n\n    b\n</pre>y", "x\n\n  if a:\n\n    b\n\ny"),
        (
            "<div style='display:inline'>a</div>b<span style='display: block'>c</span>",
            "ab\nc",
        ),
    ],
)
def test_renders_blocks_and_whitespace(html, text):
    assert render_page(html)[1] == text


@pytest.mark.parametrize(
    "html",
    [
        "<head><title>no</title><script>x='</p>no'</script><style>p{}</style><p>yes<!-- no -->",
        "<p hidden>no<p>yes<template><p>no</template><noscript>no</noscript>",
        "<div style='DISPLAY: none !important'><div>no</div>no</div>yes<i style='opacity:0.0'>no</i>",
        "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>",
        "<style>.a, #b{display:none} @media print{.c{display:none}}</style><p class='x a'>no<p id=b>no<p class=c>yes",
        "<style>p {display:none} .on {display:block}</style><p>no<p class=on>yes",
        "<details><summary>yes</summary>no</details><dialog>no</dialog><input type=hidden value=no>",
        "<b hidden><p>no</b>yes</p>",
        "<svg><title>no</title><path d='a>no'/></svg><script/><a title=\"'>no\" href=/x/>yes</a>",
        "<table><tr hidden><td>no<tr><td hidden>no<td>yes</table>",
    ],
)
def test_only_visible_text_is_emitted(html):
    assert render_page(html)[1] == "yes"


@pytest.mark.parametrize(
    "css, html",
    [
        (
            "nav .sub {display:none}",
            "<nav><div><b class=sub>no</b></div></nav><b class=sub>yes</b>",
        ),
        ("nav > b {display:none}", "<nav><b>no</b><i><b>yes</b></i></nav>"),
        ("P.a.b {display:none}", "<p class='b a'>no<p class=a>yes"),
        (
            "[data-state='off'], i[lang] {display:none}",
            "<p data-state=off>no<p data-state=on>yes<i lang>no</i>",
        ),
        ("html body.home .x {display:none}", "<body class=home><p class=x>no<p>yes"),
        (
            ".x {display:none !important} #y {display:block}",
            "<p class=x id=y style='display:block'>no<p>yes",
        ),
        (
            "p {display:none !important; display:block} p {display:block}",
            "<p>no</p>yes",
        ),
        (
            ".open .x {display:block} .x {display:none}",
            "<p class=x>no</p><div class=open><p class=x>yes",
        ),
        ("p:hover, i + p, p::after, :is(a, p, b), > p {display:none}", "<p>yes"),
        ("body {display:none} * {opacity:0} p {opacity:1}", "<p>yes<b>no</b>"),
    ],
)
def test_style_rules_follow_css_cascade(css, html):
    assert render_page(f"<style>{css}</style>{html}")[1] == "yes"


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"{}[]()>*.#,;:='\"@ p", "display:none", "!important"])
    ).map("".join)
)
def test_tolerates_malformed_css(css):
    assert render_page(f"<style>{css}</style>text<p class=p>")[1] == "text"


@pytest.mark.parametrize(
    "attributes, markers",
    [
        ("type=a start=26", ["z", "aa"]),
        ("type=I start=1994", ["MCMXCIV", "MCMXCV"]),
        ("type=i start=0", ["0", "i"]),
    ],
)
def test_ordered_list_markers_respect_type_and_start(attributes, markers):
    assert render_page(f"<ol {attributes}><li>x<li>x")[1].split("\n") == [
        f"{marker}. x" for marker in markers
    ]


def test_decodes_very_long_character_references():
    assert render_page(f"&#{'0' * 5000}65;&#{'9' * 5000};")[1] == "A\ufffd"


def test_lists_have_markers_and_hanging_indents():
    html = "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li><li>e</ul><ol reversed><li>f<li>g</ol><dl><dt>h<dd>i</dl>"
    assert (
        render_page(html)[1]
        == "- a\n  9. b\n     c\n  10. d\n- e\n\n2. f\n1. g\n\nh\n  i"
    )


def test_table_cells_are_aligned():
    html = """<table><caption>Stock</caption><th>Name<th>Count<th>Note
        <tr><td rowspan=2>日本語<td>1<td>two<br>lines<tr><td>22<td>x<tr><td colspan=2>all<td>y</table>after"""
    assert render_page(html)[1].split("\n") == [
        "Stock",
        "Name    Count  Note",
        "日本語  1      two",
        "               lines",
        "        22     x",
        "all            y",
        "",
        "after",
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.tuples(st.booleans(), st.sampled_from(TAGS))))
def test_malformed_html_emits_each_visible_word_exactly_once(tags):
    html = "".join(
        f"<{'/' * is_end}{tag}> w{i} " for i, (is_end, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", render_page(html)[1]))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<table><td>"])
def test_handles_deeply_nested_elements(opening):
    assert render_page(f"{opening}x " * 5000)[1].count("x") == 5000


@pytest.mark.parametrize("unclosed", ["<a ", "<!--x", '<a b="', "<script>"])
def test_unterminated_markup_is_parsed_in_one_pass(unclosed):
    assert render_page("text" + unclosed * 200_000)[1] == "text"


def test_extract_text_renders_every_row_without_truncation(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p>word" * 30_000),
        *[(None, "u", "<title> A\nB</title>c")] * 2,
    ]
    pages = documents(spark, rows, "page_id long, url string, html string")
    assert collect_sorted_tuples(extract_text(pages)) == [
        *[(None, "u", "A B", "c")] * 2,
        (1, None, None, ""),
        (2, "u", None, ""),
        (3, "u", None, "\n\n".join(["word"] * 30_000)),
    ]
    assert extract_text(pages.limit(0)).collect() == []
