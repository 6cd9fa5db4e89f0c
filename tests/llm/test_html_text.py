"""Test HTML text extraction against hand-written cases and, for full tables, against a reference parser."""

from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plaudit.llm import jobs
from plaudit.llm.html_text import extract_text, render_visible_text
from tests.support import assert_same_rows, make_dataframe

TAGS = "a b blockquote br caption dd div h1 li ol option p pre table tbody td th thead tr ul".split()


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<h1>Title</h2>\n<p>one\n <b> two</b>three<p>4<br>5</p>6",
            "Title\n\none twothree\n\n4\n5\n\n6",
        ),
        ("<div>a</div><div><div>b</div></div>c<br><br>d", "a\nb\nc\n\nd"),
        (
            "<head><title>no</title><style>p{}</style><script>'</p>'</script><p>yes<!-- <p>no -->",
            "yes",
        ),
        (
            "<p hidden>no<p>yes<span style='color: red; DISPLAY : none'>no</span><template><p>no</template>",
            "yes",
        ),
        (
            "<div style='visibility:hidden'>no <i style='visibility:visible'>yes</i></div>",
            "yes",
        ),
        (
            "<details><summary>yes</summary>no</details><dialog>no</dialog><details open>too</details>",
            "yes\ntoo",
        ),
        (
            "1 < 2 &amp;&nbsp;&#233;&copy <a title='a>b' href=x>link</a><img alt=no><b cut='off",
            "1 < 2 & é© link",
        ),
        (
            "<pre>\n a  b\n\n  c</pre><blockquote>d<br>e</blockquote>",
            " a  b\n\n  c\n\n    d\n    e",
        ),
        (
            "<ul><li>a<ol start=9><li>b<li>c<br>d<li value=3>e</ol><li>f</ul>",
            "- a\n  9. b\n  10. c\n      d\n  3. e\n- f",
        ),
        (
            "<ol reversed><li>a<li hidden>no<li>b</ol><dl><dt>term<dd>meaning</dl>",
            "2. a\n1. b\n\nterm\n    meaning",
        ),
        (
            "<b><p>one</b> two</p><span style='display:block'>three</span>four",
            "one two\n\nthree\nfour",
        ),
        (
            "<table><caption>c<tr><th>name<th>n<tr><td>中文字<td>1<tr><td><td>2</table>",
            "c\nname    n\n中文字  1\n        2",
        ),
        (
            "<table><td rowspan=2>a<td colspan=2>wide one<td>z<tr><td>b<td>c<td>y",
            "a  wide one  z\n   b  c      y",
        ),
        (
            "<table><tfoot><td>last<tbody><td>a<br>bb<td>c</td>stray</table>",
            "stray\na     c\nbb\nlast",
        ),
        (
            "<table><td><table><td>a<td>b</table><td>c<tr><td>d<td>e</table>",
            "a  b  c\nd     e",
        ),
    ],
)
def test_layout(html, text):
    assert render_visible_text(html) == text


@pytest.mark.parametrize(
    "css, shown",
    [
        (".note { display: none }", "ad"),
        ("DIV > .note, #last { display: none }", "ac"),
        ("div .note.deep { visibility: hidden }", "abd"),
        ("div > * > i, p div i, div div { display: none }", "abd"),
        (
            "#last { display: inline } i.note { display: inline } i { display: none }",
            "bcd",
        ),
        ("i { display: none } i { display: inline }", "abcd"),
        ("i { display: none ! important } #last { display: inline }", ""),
        ("i:hover, i + i, i[title], :not(b, i, u), .NOTE { display: none }", "abcd"),
        (
            "@media print { i { display: none } } @media (max-width: 9px) { i { display: none } }",
            "abcd",
        ),
        (
            "@import 'x'; i { display: none } @media screen and (min-width: 9px) { .deep { display: inline } }",
            "c",
        ),
        (
            "/* i { display: none } */ } #last { content: '}'; display: none } @keyframes k { i { display: none",
            "abc",
        ),
        ("html, body { display: none }", "abcd"),
    ],
)
def test_stylesheets_control_visibility(css, shown):
    body = "<body><div><i>a</i><i class=note>b</i><p><i class='deep note'>c</i></div><i id=last>d</i>"
    assert (
        "".join(render_visible_text(f"<html>{body}<style>{css}</style>").split())
        == shown
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<style>b{display:none}i{display:block}</style>a<b style='display:inline'>b</b><i>c</i>",
            "ab\nc",
        ),
        (
            "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template><p>a",
            "a",
        ),
        (
            "<style>nav ul{list-style:none}p{white-space:pre}</style><nav><ul><li>a</ul></nav><p>b  c",
            "a\n\nb  c",
        ),
        ("<ol type=a start=26><li>x<li>y<li value=0>z</ol>", "z. x\naa. y\n0. z"),
        ("<ol type=I start=1994><li>x<ul><li>y</ul></ol>", "MCMXCIV. x\n         - y"),
        (
            "<ul style='list-style-type:decimal'><li>x<li style='list-style:square'>y<li>z",
            "1. x\n- y\n3. z",
        ),
    ],
)
def test_styled_layout(html, text):
    assert render_visible_text(html) == text


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"{}();,>*.#'\" p", "/*", "*/", "@media", "display:block", "!important"]
        )
    )
)
def test_malformed_stylesheets_preserve_text(fragments):
    assert (
        render_visible_text(f"<style>{''.join(fragments)}</style><p class=p id=p>x")
        == "x"
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            ["x", " ", *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/"))]
        ),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_visible_text(fragments):
    assert render_visible_text("x".join(fragments)).count("x") == "x".join(
        fragments
    ).count("x")


@pytest.mark.parametrize(
    "part",
    ["<div>x", "<b>x", "<ol><li>x", "<table><td>x", "<p a='>'>x", f"&#{'9' * 5000};x"],
)
def test_pathological_markup_is_fully_parsed(part):
    assert render_visible_text(part * 2000).count("x") == 2000


def test_edge_case_rows(spark):
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        *[(2, "<p>" + "word " * 10**5, "old")] * 2,
    ]
    pages = make_dataframe(spark, "page_id bigint, html string, text string", rows)
    assert_same_rows(
        extract_text(pages),
        [(page_id, html, (html or "")[3:].strip()) for page_id, html, _ in rows],
    )
    assert extract_text(pages.limit(0)).isEmpty()


class TextOutsideScripts(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.text, self.skipping = "", False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        self.skipping = tag in ("script", "style", "title")
        self.text += "-" * (tag == "li")

    def handle_endtag(self, tag):
        self.skipping = False

    def handle_data(self, data):
        self.text += "" if self.skipping else data


def test_job_preserves_all_visible_text_in_order(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    actual = {
        row.page_id: "".join(row.text.split())
        for row in jobs.page_texts(spark, data_dir).collect()
    }
    assert actual == {
        page["page_id"]: "".join(TextOutsideScripts(page["html"]).text.split())
        for page in pages
    }
