"""Tests for URL parsing, filter rules and block propagation to aliases. All sites are fictional."""

from collections import Counter
from urllib.parse import urljoin

from pyspark.sql.functions import col

from ridgepole.llm.url_filter import evaluate_urls
from ridgepole.llm.urls import declared_aliases, resolve_url, url_host, url_path
from tests.llm.samples import with_extra_columns

RULES = [
    ("block", "Bad.example", None),
    ("allow", "bad.example", "/help/"),
    ("block", "a.bad.example", "/help/"),
    ("block", "tie.example", "/"),
    ("allow", "tie.example", "/"),
    ("allow", "tie.example", "/"),
    ("allow", "good.example", "/"),
    ("block", None, "/"),
    (None, "example", "/"),
]


def collect_url_verdicts(spark, scratch, urls, aliases=(), rules=RULES):
    pages = with_extra_columns(
        spark.createDataFrame(urls, "page_id long, url string"),
        "host",
        "verdict",
        "address",
        "key",
    )
    rules = spark.createDataFrame(rules, "verdict string, host string, path string")
    verdicts_df = evaluate_urls(
        pages,
        rules,
        spark.createDataFrame(aliases, "source string, target string"),
        scratch,
    )
    return Counter(
        map(
            tuple,
            verdicts_df.select("page_id", "rule", "verdict", "blocked_alias").collect(),
        )
    )


def test_extracts_host_and_path(spark):
    expected = {
        None: ("", ""),
        "": ("", ""),
        "a.example/x": ("", ""),
        "HTTP://WWW.É.Example": ("www.É.example", ""),
        "http://U@h:80/P/q?x=/y#z": ("u@h:80", "/P/q"),
        "http://h?to=http://other/x": ("h", ""),
        "x?u=ftp://h/a\nb#c": ("h", "/a\nb"),
        "file:///etc": ("", "/etc"),
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert {
        row[0]: row[1:]
        for row in urls.select("url", url_host("url"), url_path("url")).collect()
    } == expected


def test_longest_matching_rule_takes_precedence(spark, scratch):
    urls = [
        (1, "http://bad.example"),
        (2, "https://x.y.BAD.example/help/me"),
        (3, "http://a.bad.example/help/me"),
        (4, "http://bad.example/help"),
        (5, "http://notbad.example/"),
        (6, "http://tie.example/x"),
        (6, "http://tie.example/x"),
        (7, None),
        (None, "http://" + "a." * 50_000 + "bad.example/" + "x" * 100_000),
    ]
    assert collect_url_verdicts(spark, scratch, urls) == Counter(
        [
            (1, "bad.example", "block", None),
            (2, "bad.example/help/", "allow", None),
            (3, "a.bad.example/help/", "block", None),
            (4, "bad.example", "block", None),
            (5, None, "allow", None),
            (6, "tie.example/", "allow", None),
            (6, "tie.example/", "allow", None),
            (7, None, "allow", None),
            (None, "bad.example", "block", None),
        ]
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, scratch):
    aliases = [
        (f"http://hop.example/{n}", f"https://HOP.example/{n + 1}#top")
        for n in range(20)
    ]
    aliases += [("http://hop.example/20", "http://bad.example/x?id=1")]
    aliases += [("http://good.example/a", "http://hop.example/0")]
    aliases += [
        ("http://free.example/", "http://good.example/b"),
        (None, "http://bad.example/"),
        ("junk", None),
    ]
    urls = [
        "http://hop.example/0?utm_source=x",
        "http://hop.example/0?page=2",
        "http://good.example/a",
    ]
    assert collect_url_verdicts(
        spark, scratch, list(enumerate([*urls, "http://free.example/", None])), aliases
    ) == Counter(
        [
            (0, None, "block", "bad.example/x?id=1"),
            (1, None, "allow", None),
            (2, "good.example/", "allow", None),
            (3, None, "allow", None),
            (4, None, "allow", None),
        ]
    )


def test_handles_empty_inputs(spark, scratch):
    assert collect_url_verdicts(
        spark, scratch, [(1, "http://bad.example/")], rules=[]
    ) == Counter([(1, None, "allow", None)])
    assert not collect_url_verdicts(spark, scratch, [])


def test_resolve_url_matches_urljoin(spark):
    links = [
        "http://o.example/x",
        "//o.example/x",
        "/x?y=1",
        "x",
        "./x/",
        "../x",
        "../../../x",
        "?q=2",
    ]
    pairs = [
        (link, base)
        for link in links
        for base in ("https://h.example/a/b/c.html?q=1", "https://h.example")
    ]
    resolved_df = spark.createDataFrame(pairs, "link string, base string").select(
        resolve_url(col("link"), col("base"))
    )
    assert [row[0] for row in resolved_df.collect()] == [
        urljoin(base, link) for link, base in pairs
    ]


def test_extracts_canonical_links_and_meta_redirects(spark):
    html = """<link rel=stylesheet href=a.css><LINK href='/c?a=1&amp;b=2' REL="canonical">
    <!-- <link rel=canonical href=/old> --><script>'<link rel=canonical href=/js>'</script>
    <meta name=x content="url=/no"><meta content="0; URL=http://new.example/" http-equiv="Refresh">"""
    pages = spark.createDataFrame(
        [("http://h.example/p", html), (None, None)], "url string, html string"
    )
    targets = [row.target for row in declared_aliases(pages).collect()]
    assert targets == ["http://h.example/c?a=1&b=2", "http://new.example/"]


def test_canonical_links_support_base_href_and_multiple_rel_values(spark):
    pages = {
        "http://h.example/a/1": "<base href='https://cdn.example/d/'><base href=/x/><link rel=canonical href=p>",
        "http://h.example/a/2": "<base target=_top><base href=/b/><link href=' q ' rel='alternate canonical'>",
        "http://h.example/a/3": "<link rel=canonical-print href=/no><link rel='canonical' href='' title=no>",
    }
    aliases_df = declared_aliases(
        spark.createDataFrame(list(pages.items()), "url string, html string")
    )
    assert sorted(row.target for row in aliases_df.collect()) == [
        "http://h.example/b/q",
        "https://cdn.example/d/p",
    ]
