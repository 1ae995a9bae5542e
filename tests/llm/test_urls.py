import pytest

from tallymill.llm.queries import URL_RULES
from tallymill.llm.urls import apply_url_rules, create_rule_table
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows, final_plan

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_canonical_link_html(target):
    return f'<head><link href="{target}" rel="canonical"></head>'


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_applies_longest_matching_rule(spark, frame, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        "tallymill.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    long_host = "a." * 5000 + "example.org"
    # The URLs in these tests are synthetic.
    cases = [
        (
            "http://WWW.Example.ORG/es/x?q=/a#b",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("https://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "a://É.example.com/de/b://c",
            "É.example.com",
            "/de/b://c",
            "com/de/",
            "block",
        ),
        ("http://tie.example/x", "tie.example", "/x", "tie.example/", "allow"),
        (f"http://{long_host}/", long_host, "/", "org/", "allow"),
        ("example.com/de/", "", "", None, "allow"),
        *[("", "", "", None, "allow"), (None, "", "", None, "allow")],
    ] * 2
    extra_rules = [
        ("TIE.example", "/", "block"),
        ("tie.example", "/", "allow"),
        (None, "/", "block"),
    ]
    pages_df = with_conflicting_columns(
        frame([(None, url, None) for url, *_ in cases], PAGES_SCHEMA)
    )
    result_df = apply_url_rules(
        pages_df, create_rule_table(spark, URL_RULES + extra_rules)
    )
    assert_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert "Python" not in final_plan(result_df)


def test_blocks_propagate_to_aliases_unless_one_is_allowed(spark, frame):
    meta_refresh_html = (
        "<META content='0; URL=//one.example/?a=1&amp;b=2' http-equiv=Refresh>"
    )
    ignored_links_html = f"<!-- {make_canonical_link_html('http://bad.example/')} --><script>{make_canonical_link_html('//bad.example/')}"
    cases = [
        (
            "http://one.example/?a=1&b=2",
            make_canonical_link_html("https://BAD.example"),
            "block",
        ),
        ("http://two.example/a/b#part", meta_refresh_html, "block"),
        ("https://two.example/a/c/d", make_canonical_link_html("../b"), "block"),
        ("https://two.example/e", make_canonical_link_html("/a/./c/d"), "block"),
        ("http://moved.example/", None, "block"),
        (
            "http://mixed.example/",
            make_canonical_link_html("http://bad.example/2"),
            "allow",
        ),
        (
            "http://bad.example/2",
            make_canonical_link_html("http://good.example/"),
            "block",
        ),
        (
            "http://good.example/",
            make_canonical_link_html("http://mixed.example/"),
            "allow",
        ),
        ("http://hidden.example/", ignored_links_html, "allow"),
        (
            "http://self.example/",
            make_canonical_link_html("http://self.example/"),
            "allow",
        ),
        *[
            (None, make_canonical_link_html("http://bad.example/"), "allow"),
            ("no url", make_canonical_link_html("/x"), "allow"),
        ],
    ]
    pages_df = frame(
        [(n, url, html) for n, (url, html, _) in enumerate(cases)], PAGES_SCHEMA
    )
    redirect_chain = [
        "http://moved.example/",
        "http://hop.example/",
        "http://two.example/e",
        None,
    ]
    redirects_df = frame(
        list(zip(redirect_chain, redirect_chain[1:])), "url string, target string"
    )
    rules_df = create_rule_table(
        spark, [("bad.example", "/", "block"), ("good.example", "/", "allow")]
    )
    result_df = apply_url_rules(pages_df, rules_df, redirects_df)
    assert_rows(
        result_df.select("url", "verdict"),
        [(url, verdict) for url, _, verdict in cases],
    )
    assert_rows(
        result_df.filter("page_id < 5").select("blocked_alias").distinct(),
        [("bad.example/",)],
    )


def test_allows_all_urls_without_rules(spark, frame):
    result_df = apply_url_rules(
        frame([(1, "http://a.example/", "")], PAGES_SCHEMA),
        create_rule_table(spark, []),
    )
    assert_rows(result_df.select("rule", "verdict"), [(None, "allow")])
