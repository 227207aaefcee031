import html
import random
import re

import pandas as pd
import pytest

from pollscope.llm import queries
from pollscope.llm.html_text import MAX_TABLE_GROWTH, render_page
from tests.llm.support import collect_sorted_by_id

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  two<p>three<div>four</div><div>five</div>": "Title\n\none two\n\nthree\n\nfour\nfive",
    "in<b>line</b> <i> words </i> here<br> next<br><br>last": "inline words here\nnext\n\nlast",
    "<p><b>bold<br><p>after": "bold\n\nafter",
    "<p>a</p><pre>\n  kept\n\n   as is</pre>b": "a\n\n  kept\n\n   as is\n\nb",
    "<span style='display:block'>a</span><div style='display: inline'>b</div>c": "a\nbc",
    "<div style='white-space:pre-line'>a   b \n c</div>": "a b\nc",
    "<ul><li>one<li>two<ol start=9><li>x<li>y<br>z</ol><li>three</ul>": (
        "- one\n- two\n  9. x\n  10. y\n      z\n- three"
    ),
    "<ol reversed><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n6. c",
    "<dl><dt>term<dd>meaning<dt>other</dl>": "term\nmeaning\nother",
    "<table><caption>Sizes<tr><th>name<th>n<tr><td>a<td>1000<tr><td>한국어<td>2</table>": (
        "Sizes\nname   | n\na      | 1000\n한국어 | 2"
    ),
    "<table><td colspan=2>wide heading<td>c<tr><td rowspan=2>a<td>b<td>c<tr><td>e<br>f<td>g</table>": (
        "wide heading | c\na | b        | c\n  | e        | g\n  | f        |"
    ),
    "<table>stray<tr><td>a<td hidden>x<td>b</tr><tr hidden><td>y</table>": "stray\n\na | b",
    "&lt;a&gt; &amp;amp; &copy 1 < 2 &#x41;&nbsp;b": "<a> &amp; © 1 < 2 A\xa0b",
}
HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><style>p {}</style></head>yes",
    '<script>if (a < b) write("</p>no")</SCRIPT >yes<!-- <p>no -->',
    "<template><td>no</template><noscript>no</noscript><svg><text>no</text></svg><svg/>yes",
    "<p hidden>no<p>yes",
    "<ul><li style='color: red; DISPLAY : none'>no</ul>yes",
    '<div style="visibility:hidden">no<b style="visibility:visible">yes</b></div>',
    "<p><b hidden>no<p>no</b>yes",
    "<b hidden><p>no</b>yes</p>",
    '<a title="1 > no" href=x>yes</a><dialog>no</dialog><a href="no',
    "<style>.ad, #top { display: none } /* b {display:none} */</style><p class='x ad'>no<p id=top>no<p><b>yes",
    "<div class=a>no</div><p class=a>yes</p><style>@import 'x'; DIV.a{display:none} div{display:block}</style>",
    "<style>.a{display:none!important} #b{display:block}</style><p class=a id=b>no<p class=A>yes",
    "<style>.a{visibility:hidden} .b{visibility:visible}</style><p class=a>no<i class=b>yes</i>",
    "<style>.tab{display:none} main > .on{display:block}</style><main><p class=tab>no<p class='tab on'>yes",
    r"<style>.h{display:none} @media (width>1px){.md\:b{display:block}}</style><p class=h>no<p class='h md:b'>yes",
    "<style>p{display:none}</style><p>no<p style='display:block'>yes",
    "<style>@media print{p{display:none}} nav p, p:hover, i:not(a, p, b){display:none}</style><p>yes",
    "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template><p>yes",
]


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_renders_expected_layout(page):
    assert render_page(page)[1] == LAYOUT_CASES[page]


@pytest.mark.parametrize("page", HIDDEN_CONTENT_CASES)
def test_only_visible_text_is_kept(page):
    assert render_page(page)[1] == "yes"


def test_fuzzed_html_preserves_all_words():
    rng = random.Random(0)
    tags = "a b br button caption colgroup dd div h1 h2 i li ol option p pre select span table tbody td th tr ul"
    for _ in range(3_000):
        templates = [
            rng.choice(["<{}>", "<{}>", "</{}>", f" w{i} "]) for i in range(60)
        ]
        page = "".join(
            template.format(rng.choice(tags.split())) for template in templates
        )
        assert sorted(re.findall(r"w\d+", render_page(page)[1])) == sorted(
            re.findall(r"w\d+", page)
        ), page


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<ul><li>x", "<table><td>x", "<b><p>x", "x< ", "x&#" + "9" * 5_000],
)
def test_deeply_nested_and_malformed_pages_preserve_text(unit):
    assert render_page(unit * 2_000)[1].count("x") == 2_000


@pytest.mark.parametrize(
    "page",
    [
        "<table>" + "<tr><td rowspan=9999>x" * 3_000,
        "<table><tr>" + "<td colspan=50 rowspan=9999>x" * 1_000 + "<tr><td>x" * 3_000,
        "<table><tr>" + "<td>x" * 3_000 + "<br>x" * 3_000,
        ("<table><tr>" + "<td>x" * 25) * 30 + "<br>x" * 1_000,
    ],
    ids=["staircase", "wide spans", "one tall cell", "nested"],
)
def test_sparse_tables_preserve_text_with_bounded_output_size(page):
    text = render_page(page)[1]
    assert text.count("x") == page.count("x")
    assert len(text) <= MAX_TABLE_GROWTH * len(page)


def test_sample_pages_preserve_body_and_title_words(spark, source_dir):
    pages = (
        pd.read_parquet(f"{source_dir}/pages.parquet").set_index("page_id").sort_index()
    )
    actual = collect_sorted_by_id(queries.page_texts(spark, source_dir), "page_id")
    for page, title, text in zip(pages.html, actual.title, actual.text, strict=True):
        body = html.unescape(
            re.sub("<[^>]*>", " ", page[page.index("<body>") :].replace("<li>", " - "))
        )
        assert text.split() == body.split()
        assert (
            title.split()
            == html.unescape(re.search("(?s)<title>(.*?)</title>", page)[1]).split()
        )
