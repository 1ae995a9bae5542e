import time

import pytest

from tallymill.llm.main_text import extract_main_text, main_text
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

FIRST = make_text(60, 1)
SECOND = make_text(50, 2)
OTHER = make_text(20, 3)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.<div class='ad'>{OTHER}</div><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title\n{FIRST}\nYes.\n{SECOND}\nEnd."
MENU = "<ul>" + "<li><a href='/x'>A rather long menu entry</a>" * 30 + "</ul>"

PAGES = {
    "semantic": (
        f"<header><h1>Site</h1>{OTHER}</header><nav>{MENU}</nav><main><article>{BODY}"
        f"<footer>{OTHER}</footer></article><section id=comments><article>{OTHER * 9}</article>"
        f"</section></main><aside>{OTHER}</aside><form><label>{OTHER}</label></form>"
    ),
    "named": (
        f"<div class='cookie-notice'>{OTHER}</div><div class='page has-sidebar'><div>{BODY}</div>"
        f"<div id='sideBar'>{OTHER * 9}</div></div><p class=footer>{OTHER}"
    ),
    "unlabelled": (
        f"<div><div>Welcome back</div></div><div>{MENU}</div><div>{BODY}</div>"
        f"<div><h3>Elsewhere</h3><p>{OTHER}</p></div><div><p>All rights reserved</p></div>"
    ),
    "wrapped in a form": f"<form><div>{MENU}</div><main>{BODY}</main></form>",
    "with a teaser": f"<div>{BODY}</div><div><article><p>Read on</p></article></div>",
}


@pytest.mark.parametrize("layout", PAGES)
@pytest.mark.parametrize("gap", ["", "\n\n   "])
def test_extracts_only_article_text(layout, gap):
    head = "<head><title>Tab</title><style>p{}</style><script>var p = '</p>';</script></head>"
    page = f"<!DOCTYPE html><html>{head}<body><!-- <p>note -->{PAGES[layout]}</body></html>"
    assert main_text(page.replace("><", f">{gap}<")) == ARTICLE


def test_extraction_stops_at_short_block_and_resumes_at_long_block():
    blocks = [FIRST, "Advertise here", SECOND]
    page = "".join(f"<div><p>{block}</p></div>" for block in blocks)
    assert main_text(page) == f"{FIRST}\n{SECOND}"
    assert main_text(page, window=3) == "\n".join(blocks)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;amp; &lt;p&gt; &#233;&#x1F600; </p>",
            "a bc &amp; <p> é😀",
        ),
        ("<p title='a > b'>1 < 2<br/>see <a href=/x/>this</a></p>", "1 < 2\nsee this"),
        (
            "<article><header><h1><a>Title</a></h1>By me</header><p>x</article>",
            "Title\nx",
        ),
        (
            "<ul><li class=ad>no<li>one<li>two</ul><p hidden>no<p>three",
            "one\ntwo\nthree",
        ),
        ("<p>kept<script>never closed", "kept"),
        ("no markup", "no markup"),
        (f"<nav>{OTHER}</nav>{MENU}", ""),
    ],
)
def test_parses_markup_and_character_references(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "junk", ["<", "<a ", "<div>", "</b>", "<!--", "<a b='", "<script>", "&#9", "9"]
)
def test_parses_malformed_html_in_linear_time(junk):
    start_time = time.process_time()
    assert main_text("<p>start &#" + junk * 50_000).startswith("start")
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(frame):
    long_text = "\n".join([FIRST] * 3000)
    pages = [
        (None, ""),
        ("", ""),
        ("<p>a", "a"),
        ("<p>a", "a"),
        (long_text.replace("\n", "<p>"), long_text),
    ]
    pages_df = frame([(html, "stale") for html, _ in pages], "html string, text string")
    extracted_df = extract_main_text(with_conflicting_columns(pages_df))
    assert_rows(extracted_df.select("html", "text"), pages)
    assert_conflicting_columns_preserved(extracted_df)
