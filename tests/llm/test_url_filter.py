"""Tests for URL rules and their propagation across aliases. All URLs and pages are synthetic."""

from __future__ import annotations

import re

import pytest

from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm.url_filter import Rule, extract_aliases, filter_urls

PAGES_SCHEMA = "page_id bigint, url string, html string"
ALIASES_SCHEMA = "source string, target string"
RULES = [
    Rule("block", "bad.test"),
    Rule("allow", "bad.test", "/en/"),
    Rule("block", "shop.bad.test", "/en/x"),
    Rule("block", "tie.test", "/"),
    Rule("allow", "tie.test", "/"),
]


def make_pages_df(spark, urls):
    return make_df(
        spark, PAGES_SCHEMA, [(page_id, url, None) for page_id, url in enumerate(urls)]
    )


def test_applies_longest_matching_rule_and_allows_malformed_urls(spark, capsys):
    long_path = "/" + "é" * 100_000
    expected = {
        "HTTP://WWW.Bad.Test/En/?q=/en/": ("www.bad.test", "/En/", "bad.test", "block"),
        "https://bad.test#/en/": ("bad.test", "", "bad.test", "block"),
        "https://a.b.bad.test/en/x#top": (
            "a.b.bad.test",
            "/en/x",
            "bad.test/en/",
            "allow",
        ),
        "://shop.bad.test/en/xy": (
            "shop.bad.test",
            "/en/xy",
            "shop.bad.test/en/x",
            "block",
        ),
        "https://notbad.test/": ("notbad.test", "/", None, "allow"),
        "https://É.test/?to=http://bad.test/": ("É.test", "/", None, "allow"),
        f"https://tie.test{long_path}": ("tie.test", long_path, "tie.test/", "allow"),
        "bad.test/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [*expected] * 2), "host", "verdict"
    )
    result_df = filter_urls(pages_df, RULES, extract_aliases(pages_df))
    rows = result_df.orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        *expected.values()
    ] * 2
    assert_conflicting_columns_preserved(rows)
    result_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
    assert (
        filter_urls(pages_df.limit(0), [], make_df(spark, ALIASES_SCHEMA, [])).collect()
        == []
    )


@pytest.mark.usefixtures("as_if_large")
def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    short_urls = [f"https://short.test/{n}" for n in range(300)]
    aliases = [
        ("http://a.test/1", "https://B.test/2#top"),
        ("https://c.test/3", "https://b.test/2"),
        ("https://c.test/3", "https://uncrawled.bad.test/"),
        ("https://c.test/3", "https://bad.test/en/ok"),
        ("https://bad.test/en/ok", "https://d.test/4"),
        ("https://e.test/5", "https://f.test/6"),
        ("https://f.test/6", "https://e.test/5"),
        ("https://e.test/5", None),
        ("nowhere", "https://bad.test/"),
        *((url, "https://z.bad.test/") for url in short_urls),
    ]
    inherited_block = ("block", "uncrawled.bad.test/")
    expected = {
        "https://a.test/1": inherited_block,
        "https://a.test/1?page=2": ("allow", None),
        "https://bad.test/en/ok": ("allow", None),
        "https://d.test/4": inherited_block,
        "https://e.test/5": ("allow", None),
        "nowhere": ("allow", None),
        **dict.fromkeys(short_urls, ("block", "z.bad.test/")),
    }
    urls = [*expected, *["https://a.test/1"] * 200]
    result_df = filter_urls(
        make_pages_df(spark, urls), RULES, make_df(spark, ALIASES_SCHEMA, aliases)
    )
    actual = collect_sorted_rows(result_df, "page_id", "verdict", "blocked_alias")
    assert [row[1:] for row in actual] == [expected[url] for url in urls]


def test_extracts_canonical_links_and_meta_refreshes_from_html(spark):
    targets_by_html = {
        '<link rel="canonical" href="https://x.test/?a=1&amp;b=2">': "https://x.test/?a=1&b=2",
        "<LINK href='//y.test/p' REL=canonical />": "https://y.test/p",
        '<link rel="canonical" href="/top">': "https://a.test/top",
        '<link rel="canonical" href="./next">': "https://a.test/dir/next",
        '<link rel="canonical" href="?v=2">': "https://a.test/dir/page?v=2",
        '<meta content="0; URL=http://z.test/" http-equiv="refresh">': "http://z.test/",
        "x" * 200_000 + '<link rel="canonical" href="/late">': "https://a.test/late",
    }
    html_without_aliases = [
        '<link rel="stylesheet" href="/canonical.css"><a rel="canonical" href="/a">',
        '<!-- <link rel="canonical" href="/old"> -->',
        '<script>"<link rel=canonical href=/js>"</script>',
        None,
    ]
    url = "https://a.test/dir/page?v=1"
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(0, url, html) for html in [*targets_by_html, *html_without_aliases]],
    )
    assert collect_sorted_rows(extract_aliases(pages_df), "target") == sorted(
        zip(targets_by_html.values())
    )
