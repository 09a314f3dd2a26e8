"""Access-log parsing and latency percentiles against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from urllib.parse import unquote_plus

from sitepulse.operators.requests import latency_by_route, parse_requests
from sitepulse.schemas import REQUEST_LOG

T = dt.datetime(2025, 6, 12, 10, 0, tzinfo=dt.timezone.utc)

# Request lines made up for the test, odd ones included.
URIS = [
    "/lambda/siteActions?siteName=a.example&bucketsNumber=3",
    "/rdbms/uniqueVisitors?bucketIndex=-2&siteName=%C3%BCmlaut.example",
    "/lambda/siteActions",
    "/Lambda/siteactions?bucketIndex=3",
    "//siteActions?bucketsNumber=1",
    "/lambda/siteActions/?bucketsNumber=48",
    "/lambda/siteActions?bucketsNumber=1.5",
    "/lambda/siteActions?bucketsNumber=99999999999",
    "/lambda/siteActions?siteName=a+b%2Bc&siteName=second",
    "/rdbms/uniqueVisitors?bucketIndex",
    "/druid/uniqueVisitors?bucketIndex=24",
    "/lambda",
    "",
    "/rdbms/siteActions?bucketsNumber=%2B7",
]


def plain_parse(uri: str):
    path, _, query = uri.partition("?")
    segments = (path[1:] if path.startswith("/") else path).split("/")
    backend = segments[0]
    question = segments[1] if len(segments) > 1 else None
    params = []
    if "?" in uri:
        for pair in query.split("&"):
            name, eq, value = pair.partition("=")
            params.append((unquote_plus(name), unquote_plus(value) if eq else ""))

    def first(name):
        return next((v for n, v in params if n == name), None)

    site = first("siteName") or ""
    wanted = {"siteActions": "bucketsNumber", "uniqueVisitors": "bucketIndex"}.get(question)
    param = None
    if wanted:
        raw = first(wanted)
        if raw is None:
            param = 0
        else:
            body = raw[1:] if raw[:1] in "+-" else raw
            if body.isascii() and body.isdigit() and -2**31 <= int(raw) < 2**31:
                param = int(raw)
    return backend, question, site, param


def test_parse_matches_plain_python(spark):
    log = spark.createDataFrame([(T, "s1", 200, "GET", uri, 5) for uri in URIS], REQUEST_LOG)
    got = [tuple(r[1:5]) for r in parse_requests(log).collect()]
    assert got == [plain_parse(uri) for uri in URIS]


def nearest_rank(values, p):
    ordered = sorted(values)
    return ordered[math.ceil(p * len(ordered)) - 1]


def test_percentiles_are_nearest_rank(spark):
    rng = random.Random(7)
    lines = []
    for route, count in (("/lambda/siteActions", 1), ("/rdbms/siteActions", 20), ("/lambda/uniqueVisitors", 333)):
        for i in range(count):
            lines.append((T + dt.timedelta(seconds=i), "s1", 200, "GET", route, int(rng.paretovariate(1.2) * 10)))
    lines.append((T, "s1", 500, "GET", "/lambda/siteActions", 10_000))
    lines.append(lines[1])
    log = spark.createDataFrame(lines, REQUEST_LOG)
    got = {(r["backend"], r["question"]): tuple(r[2:]) for r in latency_by_route(log).collect()}
    unique = {line for line in lines if line[2] == 200}
    for (backend, question), stats in got.items():
        durations = [d for (_, _, _, _, uri, d) in unique if uri == f"/{backend}/{question}"]
        assert stats == (len(durations), nearest_rank(durations, 0.5), nearest_rank(durations, 0.95),
                         nearest_rank(durations, 0.99), max(durations))
