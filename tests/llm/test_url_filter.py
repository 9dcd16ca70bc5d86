"""The filter cascade against checking every rule in Python."""

from __future__ import annotations

from urllib.parse import quote

from fleet_analytics.llm.url_filter import RULES, build_cascade, holds, judge_urls
from pyspark.sql import functions as F


def judge(host, path, rules):
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, "allow")


URLS = [
    None, "", "no scheme", "http://", "https://EXAMPLE.net/en/1?x=/de/", "http://a.b.example.net/en", "http://example.net",
    "http://example.net?/en/", "http://notexample.com/de/1", "http://x.example.com/de/#a", "http://org/fr/", "ftp://www.org/fr/a://b",
    "http://net.org/en/", "http://example.com/en/de/", "http://.net/", "http://" + "a." * 40 + "net/" + quote("é"), "http://example.com/de/",
]


def test_every_url_gets_the_longest_fitting_rule(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)], "page_id long, url string, verdict string")
    found = judge_urls(pages).collect()
    assert len(found) == 2 * len(URLS)
    assert all((r.rule, r.verdict) == judge(r.host, r.path, RULES) for r in found)
    by_id = {r.page_id: r for r in found}
    assert (by_id[4].host, by_id[4].path, by_id[4].verdict) == ("example.net", "/en/1", "allow")
    assert (by_id[0].host, by_id[0].path, by_id[2].host) == ("", "", "")


def test_cascade_is_exact_over_its_universe(spark, monkeypatch):
    monkeypatch.setattr("fleet_analytics.llm.url_filter.BITS_PER_KEY", 3)  # many false positives, so several levels
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = keys.where("key like '%7'")
    cascade = build_cascade(listed, keys)
    assert len(cascade) > 2
    assert keys.where(holds(cascade, F.col("key")) != F.col("key").like("%7")).count() == 0


def test_without_pages_or_rules(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages).count() == 0
    some = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(some, rules=[]).first().verdict == "allow"
