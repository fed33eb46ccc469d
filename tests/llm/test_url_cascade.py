"""URL verdicts against a plain reading of the rules, and exactness of the cascade."""

from __future__ import annotations

import random

import pytest

from keyflow.llm import host_terms, queries
from keyflow.llm import url_cascade as uc

RULES = [
    uc.Rule("net", "/", "block"),
    uc.Rule("example.net", "/en/", "allow"),
    uc.Rule("example.com", "/de/", "block"),
    uc.Rule("org", "/fr/", "allow"),
]


def expected(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.name))
        return host, path, best.name, best.verdict
    bad = host == "bad.org" or host.endswith(".bad.org")
    return host, path, None, "block" if bad else "allow"


@pytest.mark.parametrize("max_bytes", [uc.MAX_FILTER_BYTES, 0])
def test_verdicts(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(uc, "MAX_FILTER_BYTES", max_bytes)
    rng = random.Random(2)
    hosts = ["a.example.net", "Example.NET", "example.com", "x.bad.org", "bad.org", "notbad.org", "b.org", "net", "ÄB.com", ""]
    paths = ["", "/", "/en/1", "/en", "/de/x?y#z", "/fr/", "/fr/#a?b", "?q=/en/", "#/de/"]
    urls = [f"{rng.choice(['http', 'https'])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no scheme", "http:/x", urls[0], "http://a.net/b://c"]
    rows = [(i, u, "x") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    blocked = spark.createDataFrame([("bad.org",), ("absent.org",), (None,)], "host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in uc.judge(spark, pages, RULES, blocked).collect()}
    assert got == {i: expected(u) for i, u, _ in rows}


def test_cascade_is_exact_over_its_universe(spark, scratch):
    names = [f"host{i}.example" for i in range(20_000)]
    universe = spark.createDataFrame([(n, i % 7 == 0) for i, n in enumerate(names)], "name string, listed boolean")
    cascade = uc.build_cascade(spark, universe, scratch)
    assert cascade.listed(names).tolist() == [i % 7 == 0 for i in range(len(names))]
    assert len(cascade.filters) > 2


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert uc.judge(spark, pages, RULES, spark.createDataFrame([], "host string")).count() == 0


# Made-up hosts for each category, and others with a term inside a word.
NAMED = {
    "betting": ["sports-betting.test", "www.myonlinecasinos.test", "bingo24.test"],
    "pills": ["pills4you.test", "viagrashop.test"],
    "adult": ["xxx.test", "adult.videos.test"],
    "ad tracking": ["ads.news.test", "adserver7.test"],
    "spam": ["antispammer.test"],
    "malware": ["get-malware.test", "phishing.test"],
}
PLAIN = ["alphabet.test", "essex.test", "loads.test", "caterpillar.test", "address.test", "news.test"]


def test_hosts_are_listed_by_category(spark):
    hosts = [h for names in NAMED.values() for h in names] + PLAIN
    pages = spark.createDataFrame([(f"https://{h.upper()}/a?b",) for h in hosts] + [(None,)], "url string")
    got = {tuple(r) for r in host_terms.listed_hosts(pages, host_terms.general_terms(spark)).collect()}
    assert got == {(h, c) for c, names in NAMED.items() for h in names}


def test_page_verdicts_use_the_list_that_is_passed_in(spark, scratch):
    urls = ["https://cheese.test/", "https://bets.test/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    blocked = lambda *terms: {r.host for r in queries.page_verdicts(spark, scratch, *terms).filter("verdict = 'block'").collect()}
    assert blocked() == {"bets.test"}
    assert blocked(spark.createDataFrame([("food", "cheese")], "category string, term string")) == {"cheese.test"}


def test_capitals_beyond_ascii_do_not_hide_a_host(spark):
    pages = spark.createDataFrame([("http://Ä-Casino.test/x",), ("http://plain.test/",)], "url string")
    listed = host_terms.listed_hosts(pages, host_terms.general_terms(spark))
    assert [r.host for r in listed.collect()] == [uc.host_and_path("http://Ä-Casino.test/x")[0]]
