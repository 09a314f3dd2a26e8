from __future__ import annotations

import re

from pyspark.sql import functions as F

from sitepulse.llm import url_filter

URLS = [None, "", "no scheme", "http://", "http://a.net", "http://a.net/", "HTTPS://A.Example.NET/en/x?y#z", "x://b.example.com/de/1",
        "x://example.com/de", "x://notexample.com/de/", "x://a.org/fr/?q", "x://a.org/FR/", "x://listed.com/p/", "x://LISTED.com/p?q=1",
        "x://www.listed.com/p#f", "x://listed.com/P", "x://listed.com/p/q", "x://a.com?u=x://b.net/", "x://ÄA.com/ü\n/b?c"]


def plain_verdict(url, listed):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in url_filter.SITE_RULES if (host == r[0] or host.endswith(f".{r[0]}")) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    if best:
        return host, path, best[0] + best[1], best[2]
    return host, path, None, "block" if host.removeprefix("www.") + path.rstrip("/") in listed else "allow"


def test_verdicts(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)) + [(5, URLS[5])], "page_id bigint, url string")
    listed = spark.createDataFrame([("http://listed.com/p",), ("http://listed.com/p/",), (None,), ("",)], "url string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, listed).collect()}
    assert found == {at: plain_verdict(url, {"listed.com/p"}) for at, url in enumerate(URLS)}
    assert url_filter.judge_urls(pages, listed).count() == len(URLS) + 1
    assert url_filter.judge_urls(pages.where("false"), listed).count() == 0
    assert url_filter.judge_urls(pages, listed.where("false")).where("verdict = 'block'").count() == 3


def test_filter_passes_all_listed_and_few_others(spark):
    listed = spark.range(5_000).select(F.concat(F.lit("x://a.com/"), "id").alias("url"))
    pages = spark.range(10_000).select(F.col("id").alias("page_id"), F.concat(F.lit("x://a.com/"), "id").alias("url"))
    found = url_filter.judge_urls(pages, listed)
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == set(range(5_000))
    known = listed.select(url_filter.canonical_url(url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url"))).alias("canonical"))
    bits = url_filter.filter_blocks(known, 1_000)
    others = spark.range(5_000, 10_000).select(F.concat(F.lit("a.com/"), "id").alias("canonical"))
    tested = others.withColumn("block", url_filter._block(F.col("canonical"), 1_000)).join(bits, "block")
    own = url_filter._bits(F.col("canonical"))
    assert tested.where(F.col("bits").bitwiseAND(own) == own).count() < 500


def test_runs_without_python(spark):
    pages = spark.createDataFrame([(1, "x://a.com")], "page_id bigint, url string")
    plan = url_filter.judge_urls(pages, pages)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


#: Made up for the test; no site rule fits these hosts and paths.
HOSTS = {
    "gambling": ["m.casino-win.example.com", "free-bets.example.com"], "pills": ["cheap-pills.example.com"],
    "ad tracking": ["m.ads-track.example.com"], "adult": ["blog.adult-x.example.com"], "link farm": ["spam-farm.example.com"],
    None: ["blog.example.com", "farmers.example.com", "alphabets.example.com", "tracks.example.org"],
}


def test_every_unwanted_kind_is_blocked(spark, tmp_path):
    assert set(HOSTS) - {None} == set(url_filter.UNWANTED_HOSTS)
    rows = [(f"{kind} {host}", f"https://{host}/en/page") for kind, hosts in HOSTS.items() for host in hosts]
    spark.createDataFrame(rows, "page_id string, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_pages(spark, str(tmp_path)).collect()}
    assert found == {page: (None, "allow" if page.startswith("None") else "block") for page, _ in rows}
