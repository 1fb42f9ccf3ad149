from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tillflow.llm.url_rules import judge_urls

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("WWW.example.com", "/en/", "allow"), ("net", "/es/", "block"),
    ("a.net", "/es/x", "allow"), ("a.net", "", "block"), ("a.net", "/es/x", "block"), (None, "/", "block"),
]


def _judged(url: str | None):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [
        (len(h) + len(p), len(h), v == "block", h.lower() + p, v)
        for h, p, v in RULES
        if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


@pytest.mark.parametrize("stretches", [1, 13])
def test_same_verdicts_as_trying_every_rule(spark, stretches):
    rng = random.Random(51)
    hosts = ["example.com", "www.example.com", "x.www.example.com", "notexample.com", "a.net", "b.a.net", "net", "A.NET", "com", "example.com.org"]
    paths = ["", "/", "/en/", "/en", "/es/x1?q=/en/", "/es/#top", "?/en/", "/EN/"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)] + ["http://a.net/es/x"] * 300
    urls += [None, "", "no scheme/en/", "://", "http://", "ftp://a.net://b", "x\n://com/"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("row", F.lit(1))
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(table, rules, stretches=stretches).collect()
    assert len(found) == len(urls)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == _judged(r.url), r.url


def test_empty_tables(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    urls = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert judge_urls(urls, rules).first().verdict == "allow"
    assert judge_urls(urls.where("false"), rules).count() == 0
