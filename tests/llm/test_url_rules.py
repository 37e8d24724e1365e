"""URL verdicts against trying every rule on every URL."""

import itertools
import re

from reviewlens.llm.url_rules import SITES, UNWANTED, UrlRule, judge_urls, judged_pages, rule_index, word_counts

# Made up for the test.
URLS = [None, "", "no scheme", "://", "http://", "https://com/", "https://com", "http://a.com/x", "http://acom/",
        "http://EXAMPLE.com/en/1", "http://example.com/EN/1", "http://www.example.com/en/1?q=://b.net/fr/",
        "http://m.www.example.com/en/", "http://wwww.example.com/en/x", "http://a.net/es/", "http://a.net/es", "http://a.net/fr?/",
        "http://b.org/casino", "http://b.org/Casino/", "http://casino-win.org", "http://mycasino.org/", "http://b.org?casino#x",
        "http://b.org/#casino", "http://Kelvin.net/fr/é", "http://a.net:80/fr/", "http://b.org/ads\nx", "http://b.org/" + "a-" * 50_000]


def by_rule(url):
    """The site verdict, by plain string comparison."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(len(r.pattern), r.pattern[2:], r.verdict) for r in SITES
            for site, start in [(r.pattern[2:].split("/")[0], r.pattern[2 + r.pattern[2:].index("/"):])]
            if (host == site or host.endswith("." + site)) and path.startswith(start)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_site_rules_match_plain_comparison(spark, frame, scratch_dir):
    hosts = ["com", "www.example.com", "example.com", "blog.example.com", "x.net", "net", "y.org", "example.com.net"]
    made = [f"{s}{h}{p}{q}" for s, h, p, q in itertools.product(
        ["http://", "x"], hosts, ["", "/", "/en", "/en/", "/es/a", "/fr/"], ["", "?page=2", "#top"])]
    rows = list(enumerate(URLS + made + URLS))
    frame(rows, "page_id long, url string").selectExpr("*", "1 as host", "2 as pattern").write.parquet(f"{scratch_dir}/pages.parquet")
    got = {r.page_id: r for r in judged_pages(spark, scratch_dir).collect()}
    assert len(got) == len(rows)
    for i, url in rows:
        host, path, rule, verdict = by_rule(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdict or (rule is None and got[i].verdict in ("allow", "block"))
    blocked = {url for i, url in rows if got[i].rule is None and got[i].verdict == "block"}
    assert {"http://b.org/casino", "http://casino-win.org", "http://b.org?casino#x", "http://b.org/ads\nx"} <= blocked
    assert not blocked & {"http://mycasino.org/", "http://b.org/#casino", None, ""}


def test_index_loses_no_match(frame):
    rules = SITES + UNWANTED + [UrlRule("*mycas*", "block"), UrlRule("||b.org^cas*", "allow", 2), UrlRule("a.net", "block", 3)]
    pages = frame([(i, u) for i, u in enumerate(URLS)], "page_id long, url string")
    got = {r.page_id: r.pattern for r in judge_urls(pages, rules).collect()}
    everything = [UrlRule(r.pattern, r.verdict, r.priority) for r in rules]
    for i, url in enumerate(URLS):
        host, path = by_rule(url)[:2]
        rest = (url or "").partition("://")[2].partition("#")[0]
        subject = host + rest[len(host):]
        fits = [r for r in everything if host and re.search(r.expression(), subject, re.DOTALL)]
        assert got[i] == (min(fits, key=lambda r: (-r.priority, -len(r.pattern), r.verdict)).pattern if fits else None), url


def test_rules_stand_under_their_rarest_word(frame):
    pages = frame([("http://a.com/x/",), ("http://b.com/y/",), ("http://a.com/y/",)], "url string")
    rules = [UrlRule("||a.com/x/", "block"), UrlRule("*x*", "block")]
    index = rule_index(rules, word_counts(pages, rules[0].words()))
    assert index == {"x": [rules[0]], None: [rules[1]]}


def test_empty_table_and_text_ids(frame):
    pages = frame([("k", "http://a.com/")], "name string, url string")
    assert [tuple(r) for r in judge_urls(pages, SITES, "name").collect()] == [("k", "a.com", "/", "||com/", "allow")]
    assert judge_urls(pages.limit(0), SITES, "name").count() == 0
