from __future__ import annotations

import random
import re

from pointstream.llm.url_filter import judge_urls

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "a.com/x?"), ("block", "com/enormous"), ("allow", "com/")]


def by_definition(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in RULES:
        at = rule.index("/")
        if (host == rule[:at] or host.endswith("." + rule[:at])) and path.startswith(rule[at:]):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_longest_fitting_rule_wins(spark):
    rng = random.Random(9)
    hosts = ["example.com", "www.example.com", "WWW.Example.COM", "m.www.example.com", "badexample.com", "com", "x.net", "net", "", "ÄÖ.com", "a..com", "com."]
    paths = ["", "/", "/en/", "/en", "/es/a?b=/en/", "/enormous", "/EN/", "#/en/", "?q=://x.net/es/", "/en/" + "y" * 5000]
    urls = [f"{rng.choice(['http', 'ftp', ''])}://{h}{p}" for h in hosts for p in paths] + [None, "", "no url", "://", "a\nb://x.com/\n"]
    pages = spark.createDataFrame([(n, u, "h", "r") for n, u in enumerate(urls)], "page_id bigint, url string, host string, rule string")
    got = judge_urls(pages, RULES).orderBy("row.page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [by_definition(u) for u in urls]
    assert got[0].row.asDict() == {"page_id": 0, "url": urls[0], "host": "h", "rule": "r"}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id bigint, url string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, [], "block").collect()] == [(None, "block")]
    assert judge_urls(pages.limit(0), RULES).count() == 0
