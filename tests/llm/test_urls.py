import random
from itertools import pairwise

import pytest

from tests.builders import frame
from tests.llm.corpus import with_conflicting_columns
from tidemark.llm.queries import URL_RULES
from tidemark.llm.urls import apply_url_rules

# All URLs and pages are synthetic.
BLOCKED_URL = "http://bad.net/es/a?x=1&y=2"


def collect_url_verdicts(spark, pages, rules=URL_RULES, redirects=None):
    pages_df = with_conflicting_columns(
        frame(spark, pages, "page_id long, url string, html string")
    )
    redirects = redirects and frame(spark, redirects, "url string, target string")
    verdicts_df = apply_url_rules(
        pages_df,
        frame(spark, rules, "host string, path string, verdict string"),
        redirects,
    )
    return sorted(verdicts_df.collect(), key=lambda row: row.page_id or 0)


def make_canonical_html(target):
    return f'<html><head><LINK href="{target}" rel=canonical></head>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Blog.EXAMPLE.com/en/1?q=/x#y": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?u=http://x.net/es/": ("example.com", "", None, "allow"),
        "ftp://É.NET/fr/é": ("É.net", "/fr/é", "net/fr/", "block"),
        "http://x.net:80/fr/": ("x.net:80", "/fr/", None, "allow"),
        "http://tie.org/a": ("tie.org", "/a", "tie.org/", "allow"),
        "x.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES,
        *URL_RULES,
        ("tie.org", "/", "block"),
        ("TIE.org", "/", "allow"),
        (None, "/", "block"),
    ]
    actual = collect_url_verdicts(
        spark, [(page_id, url, None) for page_id, url in enumerate(cases)], rules
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == list(
        cases.values()
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, at_either_size):
    pages = {
        "http://a.org/1": (
            " " * 500_000 + make_canonical_html("https://BAD.net/es/a?x=1&amp;y=2#top"),
            "block",
        ),
        "http://a.org/x/y/2": (make_canonical_html("../../1"), "block"),
        "http://a.org/3": (
            "<meta http-equiv='Refresh' content=\"0; URL='/x/y/2'\">",
            "block",
        ),
        "http://b.com/4": (make_canonical_html("//a.org/3"), "allow"),
        "http://c.org/5": (make_canonical_html("http://b.com/4"), "block"),
        "http://c.org/5?p=2": (make_canonical_html("5"), "block"),
        "http://far.org/0": ("", "block"),
        "http://d.org/6": (
            f"<!-- {make_canonical_html(BLOCKED_URL)} --><script>'{make_canonical_html(BLOCKED_URL)}'</script>",
            "allow",
        ),
        "http://d.org/7": (
            f'<link rel="stylesheet" href="{BLOCKED_URL}">' + make_canonical_html("/8"),
            "allow",
        ),
        "http://d.org/8": (
            make_canonical_html("/7")
            + make_canonical_html("")
            + make_canonical_html("mailto:x"),
            "allow",
        ),
        None: (make_canonical_html(BLOCKED_URL), "allow"),
    }
    redirect_chain = [
        *pairwise([*(f"http://far.org/{n}" for n in range(12)), BLOCKED_URL]),
        (None, BLOCKED_URL),
        (BLOCKED_URL, None),
    ]
    actual = collect_url_verdicts(
        spark,
        [(n, url, html) for n, (url, (html, _)) in enumerate(pages.items())],
        redirects=redirect_chain,
    )
    assert [row.verdict for row in actual] == [verdict for _, verdict in pages.values()]
    assert {(row.verdict, row.blocked_alias) for row in actual} == {
        ("block", "bad.net/es/a?x=1&y=2"),
        ("allow", None),
    }


def test_handles_duplicate_rows_and_empty_input_and_rejects_invalid_rules(spark):
    assert [
        row.verdict
        for row in collect_url_verdicts(spark, [(None, BLOCKED_URL, "")] * 2)
    ] == ["block"] * 2
    assert collect_url_verdicts(spark, [], []) == []
    with pytest.raises(ValueError, match="deny"):
        collect_url_verdicts(spark, [], [("com", "/", "deny")])


def test_verdicts_match_union_find_reference_on_random_graph(spark):
    rng = random.Random(12)
    hosts = [
        "a.org",
        "b.org",
        "c.org",
        "x.net",
        "example.com",
        "www.example.com",
        "m.www.example.com",
        "com.org",
    ]
    url_parts = [
        (rng.choice(hosts), f"/{rng.choice(['en', 'es', 'fr', 'de', 'it'])}/{n}")
        for n in range(400)
    ]
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(190)]
    parents = list(range(400))

    def find_root(page):
        return page if parents[page] == page else find_root(parents[page])

    def get_rule_verdict(host, path):
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        return (
            max(matching_rules, key=lambda rule: len(rule[0] + rule[1]))[2]
            if matching_rules
            else None
        )

    for page, target in edges:
        parents[find_root(page)] = find_root(target)
    blocked_roots = {
        find_root(page)
        for page, parts in enumerate(url_parts)
        if get_rule_verdict(*parts) == "block"
    }
    expected = [
        get_rule_verdict(*parts)
        or ("block" if find_root(n) in blocked_roots else "allow")
        for n, parts in enumerate(url_parts)
    ]
    urls = [f"http://{host}{path}" for host, path in url_parts]
    pages = [
        (
            n,
            url,
            "".join(
                make_canonical_html(urls[dst]) for src, dst in edges[:90] if src == n
            ),
        )
        for n, url in enumerate(urls)
    ]
    actual = collect_url_verdicts(
        spark, pages, redirects=[(urls[src], urls[dst]) for src, dst in edges[90:]]
    )
    assert [row.verdict for row in actual] == expected and any(
        row.blocked_alias for row in actual
    )
