import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.llm.samples import collect_column
from twinlane.llm import queries
from twinlane.llm.html_text import extract_text, page_text

TAGS = "p div b a li ul ol dd table tbody thead tr td th caption pre h1 h2 br blockquote span select option".split()


def text_of(page):
    return page_text(page.encode())


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<h1>Head</h1><p>one\n  two <b> three</b>.<p>four",
            "Head\n\none two three.\n\nfour",
        ),
        ("<div>a</div> <div><div>b</div></div>c", "a\nb\nc"),
        ("<br>a<br>b<br><br>c<br><p>d</p><br>", "a\nb\n\nc\n\nd"),
        ("<p><b>open<br><p>next</b> on</p>", "open\n\nnext on"),
        ("<b>a<p>b</b>c</p>", "a\n\nbc"),
        ("a</p>b</div>c</br>d", "a\n\nbc\nd"),
        ("<h1>a<h2>b</h3>c", "a\n\nb\n\nc"),
        ("x<pre>\n a  b\n\n\tc</pre>y", "x\n\n a  b\n\n\tc\n\ny"),
        (
            "<blockquote><p>a<p>b</blockquote><dl><dt>t<dd>d<dt>u</dl>",
            "  a\n\n  b\n\nt\n  d\nu",
        ),
        (
            "1 < 2 &amp;&nbsp;&copy &#x41;&#00000000066; &nope; <a title='a>b' href=x>c</a>",
            "1 < 2 & © AB &nope; c",
        ),
        (
            "<span style='display:block'>a</span><div style='display:inline'>b</div>c",
            "a\nbc",
        ),
        ("cut <a href='off", "cut"),
    ],
)
def test_handles_block_elements_whitespace_and_implied_tags(page, text):
    assert text_of(page) == text


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<ul><li>a<li>b<ul><li>c<br>d</ul><li><p>e</ul>f",
            "- a\n- b\n  - c\n    d\n\n- e\n\nf",
        ),
        (
            "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=20>d<li>e</ol>",
            "9. a\n10. b\n    c\n20. d\n21. e",
        ),
        (
            "<table><tr><th>Name<th>N<tr><td>Al<td>12345<td>x</table>",
            "Name  N\nAl    12345  x",
        ),
        (
            "<table><td>日本<td>a<tr><td>é<td>b<tr><td><td>c</table>",
            "日本  a\né     b\n      c",
        ),
        (
            "<table><tr><td colspan=2>wide cell<td>z<tr><td>a<td>b<td>c</table>",
            "wide cell  z\na  b       c",
        ),
        ("<table><tr><td rowspan=2>aa<td>b<tr><td>c</table>", "aa  b\n    c"),
        (
            "<table><tr><td>a<br>bbb<td><table><td>c<td>d<tr><td>ee<td>f</table></table>",
            "a    c   d\nbbb  ee  f",
        ),
        (
            "<table>lost<caption>T<tfoot><td>f<tbody><td>b<thead><td>h</table>x",
            "lost\n\nT\nh\nb\nf\n\nx",
        ),
        ("<div><table><td>a</div><td>b</table></div><td>c", "a  b\n\nc"),
    ],
)
def test_renders_lists_and_tables(page, text):
    assert text_of(page) == text


@pytest.mark.parametrize(
    "page",
    [
        "<!DOCTYPE html><head><title>x</title><meta charset=utf-8>seen<!-- <p>x -->",
        "<script>var t='</p>x';</SCRIPT ><style>p{}</style><noscript>x</noscript><template><p>x</template>seen",
        "<p hidden>x<b>x<p>seen",
        "<div style='color:red; DISPLAY : none'><p style='display:block'>x</div>seen",
        "<span hidden><div>x</span>seen",
        "<div style='visibility:hidden'>x<b style='visibility:visible'>seen</b></div>",
        "<p class='a b'>x<p id=c>x<p class=a>seen<style>/* } */ .a.b, #c {display:none}</style>",
        "<style>p.a{display:block} p{display:none} @media print{p.a{display:none}}</style><p>x<p class=a>seen",
        "<style>i{display:none!important} b{display:none}</style><i style=display:flex>x</i><b style=display:flex>seen",
        "<style media=print>p{display:none}</style><p>seen",
        "<details><summary>seen</summary>x<p>x</details><dialog>x</dialog>",
        "<svg><desc/><text>seen</text></svg><!-- x",
    ],
)
def test_extracts_only_visible_text(page):
    assert text_of(page) == "seen"


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [None] * 15
        ),
        max_size=40,
    )
)
def test_extracts_each_word_once_from_malformed_html(parts):
    page = "".join(part or f" w{i} " for i, part in enumerate(parts))
    assert sorted(re.findall(r"w\d+", text_of(page))) == sorted(
        re.findall(r"w\d+", page)
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>w", "<b>w ", "<ul><li>w", "<table><td>w", "</i>w <", "<td rowspan=99>w<tr>"],
)
def test_deeply_nested_and_long_pages_preserve_words_with_bounded_output_size(unit):
    text = text_of("<table>" + unit * 20_000 + "&#" + "9" * 5000)
    assert len(re.findall(r"\bw\b", text)) == 20_000 and len(text) < 10_000_000


def test_null_and_empty_pages_return_empty_text(spark):
    pages_df = spark.createDataFrame(
        list(enumerate([None, "", "<p> </p>", "plain"])), "page_id bigint, html string"
    )
    assert collect_column(extract_text(pages_df), "text", "page_id") == [
        "",
        "",
        "",
        "plain",
    ]
