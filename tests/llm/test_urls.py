"""Address rules against a loop over all rules."""

import random

from barsmith.llm.urls import judge_urls, rule_table

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
         ("block", "a.example.org/"), ("allow", "example.org/en/12")]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    page = rest.split("?")[0].split("#")[0]
    host, slash, path = page.partition("/")
    host, path = host.lower(), slash + path
    fits = [(len(r), len(r.split("/")[0]), r, v) for v, r in RULES for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_rules_match_plain_loop(spark):
    rng = random.Random(1)
    hosts = ["example.org", "a.example.org", "b.a.EXAMPLE.org", "xexample.org", "org", "com", "x.com", "x.net", "", "org."]
    urls = [f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/es/1', '/en/12?x=/es/', '/en/1#top', '/fr/', '/de/a/b', '?a', '/DE/'])}"
            for _ in range(300)] + [None, "", "example.org/es/", "://", "http://example.org/a://b"]
    rows = [(i % 150, u, "x") for i, u in enumerate(urls)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), rule_table(spark, RULES))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(i, *expected(u)) for i, u, _ in rows], key=str)
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rule_table(spark, RULES)).count() == 0
