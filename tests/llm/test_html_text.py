"""Visible text of small pages, with the layout written out by hand."""

from __future__ import annotations

import pytest

from ledgerlens.llm.html_text import extract_text, visible_text

PAGES = {
    "<p>one<br>two <p hidden>no<p>three &amp; four\n lines": "one\ntwo\n\nthree & four lines",
    "<title>no</title><script>var a = '<p>';</script><h1>A <b>b</b></h1>text": "A b\n\ntext",
    "<ul><li>a<li>b<ul><li>b1<li>b2</ul><li>c</ul>after": "- a\n- b\n  - b1\n  - b2\n- c\n\nafter",
    "<ol start=9><li>x<li>y</ol>": "9. x\n10. y",
    "<table><tr><th>Name<th>Count<tr><td>long name<td>1<tr><td>x<td>22<br>33</table>": "Name       Count\nlong name  1\nx          22\n           33",
    "<table><tr><td>漢字<td>a<tr><td>xyzw<td>b</table>": "漢字  a\nxyzw  b",
    "<pre>\n a  b\n   c</pre>": " a  b\n   c",
    "<div style='DISPLAY : none'>no</div><div>a</div><div>b</div><span style='visibility:hidden'>no</span>": "a\nb",
    "a<b>b</b> c <i> d</i>": "ab c d",
    "</p></div>a</b><!-- no -->": "a",
    "": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_layout(html):
    assert visible_text(html) == PAGES[html]


@pytest.mark.parametrize("tag", ["div", "li", "ul><li", "table><tr><td", "p", "b"])
def test_deep_nesting(tag):
    assert "deep" in visible_text(f"<{tag}>" * 5000 + "deep")


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (None, "<p>a", "x"), (2, "<p>a", "x"), (2, "<p>a", "x"), (3, "word " * 50_000, "x")],
                                  "page_id long, html string, text string")
    got = sorted((str(r["page_id"]), r["text"]) for r in extract_text(pages).collect())
    assert got == [("1", ""), ("2", "a"), ("2", "a"), ("3", ("word " * 50_000).strip()), ("None", "a")]
    assert extract_text(pages.limit(0)).collect() == []


SPANS = {
    "<table><tr><th colspan=2>Both names of it<th>N<tr><td rowspan=2>a<td>b<td>1<tr><td>c<td>2</table>":
        "Both names of it  N\na  b              1\n   c              2",
    "<table><tr><td colspan=100>wide title<tr><td>a<td>b</table>": "wide title\na  b",
    "<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>": "a  b\n   c\n   d",
    "<table><tbody><tr><td rowspan=9>a<td>b<tbody><tr><td>c<td>d</table>": "a  b\nc  d",
    "<table><tr><td colspan=x rowspan=-1>a<td>b<tr><td>c<td>d</table>": "a  b\nc  d",
}


@pytest.mark.parametrize("html", SPANS)
def test_cells_that_span_columns_or_rows(html):
    assert visible_text(html) == SPANS[html]


def test_visible_parts_of_invisible_elements():
    assert visible_text("a<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b></div>b") == "a\nyes\nb"
    assert visible_text("<ul style='visibility:hidden'><li>no<li style='visibility:visible'>yes</ul>") == "- yes"
    assert visible_text("<table style='visibility:hidden'><tr><td>no<td style='visibility:visible'>yes</table>").strip() == "yes"


def test_lists_keep_their_markers_at_any_depth():
    text = visible_text("<ul><li>x" * 400)
    assert text.count("- x") == 400
    assert text.split("\n")[200] == "  " * 200 + "- x"
