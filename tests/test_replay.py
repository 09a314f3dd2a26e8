"""Bulk replay of the access log against answering each request on its own."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitepulse.operators import star as star_ops
from sitepulse.operators.aggregates import actions_by_bucket, unique_visitors_by_bucket, visitor_estimates
from sitepulse.plans import lambda_serving
from sitepulse.plans.dispatch import LambdaSources, StarSources, sources_from_tables
from sitepulse.plans.replay import replay_request_log, replay_requests
from sitepulse.schemas import REQUEST_LOG
from sitepulse.sources import tables
from tests.helpers import H0, HOUR, MINUTE, bag, master_df, star_dfs
from tests.test_golden import EVENTS

H2 = H0 + 2 * HOUR


def at(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


# Requests made up for the test: every backend and question, named and
# all-site requests, odd parameters and a few that cannot be answered.
REQUESTS = [
    (H0 + 150 * MINUTE, "/lambda/siteActions"),
    (H0 + 150 * MINUTE, "/lambda/siteActions?bucketsNumber=1"),
    (H0 + 150 * MINUTE, "/lambda/siteActions?siteName=a&bucketsNumber=2"),
    (H0 + 70 * MINUTE, "/lambda/siteActions?bucketsNumber=0"),
    (H0 + 150 * MINUTE, "/lambda/uniqueVisitors"),
    (H0 + 150 * MINUTE, "/lambda/uniqueVisitors?bucketIndex=1&siteName=a"),
    (H0 + 150 * MINUTE, "/lambda/uniqueVisitors?bucketIndex=2"),
    (H0 + 30 * MINUTE, "/lambda/uniqueVisitors?bucketIndex=0"),
    (H0 + 150 * MINUTE, "/rdbms/siteActions"),
    (H0 + 150 * MINUTE, "/rdbms/siteActions?bucketsNumber=1&siteName=a"),
    (H0 + 100 * MINUTE, "/rdbms/siteActions?bucketsNumber=2"),
    (H0 + 150 * MINUTE, "/rdbms/uniqueVisitors"),
    (H0 + 150 * MINUTE, "/rdbms/uniqueVisitors?bucketIndex=2"),
    (H0 + 150 * MINUTE, "/rdbms/uniqueVisitors?bucketIndex=2&siteName=a"),
    (H0 + 125 * MINUTE, "/rdbms/uniqueVisitors?bucketIndex=1&siteName=b"),
    (H0 + 150 * MINUTE, "/druid/siteActions"),
    (H0 + 150 * MINUTE, "/rdbms/siteActions?bucketsNumber=1.5"),
]


@pytest.fixture(scope="module")
def backends(spark):
    batch_events = master_df(spark, [e for e in EVENTS if e[0] <= H0 + 130 * MINUTE])
    speed_events = master_df(spark, EVENTS)
    lam = LambdaSources(actions_by_bucket(batch_events), unique_visitors_by_bucket(batch_events),
                        actions_by_bucket(speed_events), visitor_estimates(speed_events), H2)
    return lam, StarSources(*star_dfs(spark, EVENTS))


def one_by_one(uri_backend, question, site, param, now, lam, star):
    """Answer one request with the serving functions on the data visible at ``now``."""
    def visible(view):
        return view.where(F.col("timestamp_bucket") <= now)

    if uri_backend == "lambda" and question == "siteActions":
        rows = lambda_serving.site_actions(visible(lam.batch_actions), visible(lam.speed_actions), n=param,
                                           now_ms=now, site=site, merge="disjoint", horizon_ms=lam.horizon_ms)
    elif uri_backend == "lambda":
        rows = lambda_serving.unique_visitors(visible(lam.batch_visitors), visible(lam.speed_visitors), i=param,
                                              now_ms=now, site=site)
    elif question == "siteActions":
        facts = star.facts.where(F.col("timestamp_ms") <= now)
        rows = star_ops.site_actions(facts, star.sites, star.actions, param, now, site)
    else:
        rows = star_ops.unique_visitors(star.facts, star.sites, star.visitors, param, now, site)
    found = rows.collect()
    if question == "siteActions":
        return tuple(sum(r[c] for r in found) for c in ("fav_count", "comm_count", "view_count")) + (None,)
    return (None, None, None, sum(r["unique_visitors"] for r in found))


def test_replay_matches_answering_each_request(spark, backends):
    lam, star = backends
    log = spark.createDataFrame([(at(ms), "s1", 200, "GET", uri, 5) for ms, uri in REQUESTS], REQUEST_LOG)
    log = log.unionByName(log.limit(3))
    replayed = replay_requests(log, lam, star).withColumn("ms", F.unix_millis("logged_at"))
    got = {(r["uri"], r["ms"]): tuple(r[c] for c in ("fav_count", "comm_count", "view_count", "unique_visitors"))
           for r in replayed.collect()}
    assert len(got) == len(REQUESTS) - 2
    for ms, uri in REQUESTS[:-2]:
        parts = uri.split("?")[0].split("/")
        params = dict(p.split("=") for p in uri.split("?")[1].split("&")) if "?" in uri else {}
        param = int(params.get("bucketsNumber" if parts[2] == "siteActions" else "bucketIndex", 0))
        want = one_by_one(parts[1], parts[2], params.get("siteName"), param, ms, lam, star)
        assert got[(uri, ms)] == want, uri


def test_stored_views_answer_as_derived_ones(spark, sf0001):
    derived = replay_requests(tables.request_log(spark, sf0001), *sources_from_tables(spark, sf0001))
    found = replay_request_log(spark, sf0001)
    assert found.count() > 10 and bag(found.collect()) == bag(derived.collect())
