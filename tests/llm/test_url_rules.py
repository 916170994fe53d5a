"""Verdicts on addresses against a search through all rules."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from facturo.llm.url_rules import judge_urls
from facturo.llm.queries import URL_RULES

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("Sub.example.org", "", "allow"), ("com", "/de/", "block"),
         ("com", "/de/", "allow"), ("a.com", "/d", "allow"), ("", "/", "block"), (None, "/", "block"), ("net", None, "block"), ("com", "x", "block")]
# Made up for the test: no scheme, no path, ports, user names, dots in odd places and marks inside queries.
ODD = [None, "", "example.org/es/", "http://", "https://org", "http://org/", "http://xorg/es/", "x://EXAMPLE.org/es/1?://com/de/", "http://a.example.org./es/",
       "http://..org/es/", "http://u@example.org:80/es/", "http://com?/de/", "http://com#/de/", "http://com/de/#", "http://É.COM/de/É", "http://sub.example.org"]


def expected(url, rules, default):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), (h + p).lower(), action) for h, p, action in rules
            if h and p is not None and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, default)))


@pytest.mark.parametrize("rules", [RULES, []])
def test_verdicts(spark, rules):
    draw = random.Random(11)
    hosts = [".".join(p) for k in (1, 2, 3) for p in itertools.product(["a", "sub", "example", "org", "com"], repeat=k)]
    urls = ODD + [f"http://{draw.choice(hosts)}/{draw.choice(['es/', 'en/1', 'en/12', 'en/2', 'de/', 'd', ''])}" for _ in range(400)]
    rows = [(k, url) for k, url in enumerate(urls)] + [(3, urls[3]), (None, None), (None, "http://org/es/")]
    pages = spark.createDataFrame([(i, url, "clashing", 0) for i, url in rows], "page_id long, url string, host string, best int")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, action string"), default="block").collect()
    want = [(page_id, *expected(url, rules, "block")) for page_id, url in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_registered_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://www.example.org/en/1234"), (2, "http://example.org/en/2"), (3, "http://x.com/de/"), (4, "http://x.net/de/")], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, spark.sql(URL_RULES)).collect()}
    assert got == {1: ("example.org/en/1", "block"), 2: ("org/", "allow"), 3: ("com/de/", "block"), 4: (None, "allow")}
    assert judge_urls(pages.limit(0), spark.sql(URL_RULES)).collect() == []
