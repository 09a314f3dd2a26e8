"""Builders of small test tables and result comparison helpers."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from sitepulse.schemas import ACTION_FACT, ACTION_TYPE_DIM, MASTER_EVENT, SITE_DIM, TOPIC_RECORD, VISITOR_DIM

H0 = 1_704_067_200_000  # 2024-01-01 00:00 UTC
HOUR = 3_600_000
MINUTE = 60_000


def wire(ts, site, action, visitor, referrer="ref-0", previous="", geo="", spent=12, sub="p1"):
    """A wire line from event fields."""
    return "\t".join([str(ts), referrer, action, previous, visitor, geo, str(spent), sub, site])


def topic_df(spark, lines, partition=0, start_offset=0, publish_ms=None):
    """Topic records holding ``lines`` at consecutive offsets of one partition."""
    publish = dt.datetime.fromtimestamp((publish_ms or H0) / 1000, tz=dt.timezone.utc)
    data = [("0", line, "site-actions", partition, start_offset + i, publish, 0) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, TOPIC_RECORD)


def master_df(spark, events):
    """Master rows from (ts, site, action, visitor) tuples."""
    data = [(ts, ts - ts % HOUR, "ref-0", action, "", visitor, "", 12, "p1", site, "site-actions", 0, 0, 1)
            for ts, site, action, visitor in events]
    return spark.createDataFrame(data, MASTER_EVENT)


def star_dfs(spark, events):
    """A star schema (facts, sites, actions, visitors) from (ts, site, action, visitor) tuples."""
    sites = sorted({e[1] for e in events})
    actions = sorted({e[2] for e in events})
    visitors = sorted({e[3] for e in events})
    site_id = {name: i + 1 for i, name in enumerate(sites)}
    action_id = {name: i + 1 for i, name in enumerate(actions)}
    visitor_id = {name: i + 1 for i, name in enumerate(visitors)}
    facts = [(i + 1, ts, site_id[s], action_id[a], visitor_id[v], "ref-0", "", "", 12, "p1")
             for i, (ts, s, a, v) in enumerate(events)]
    return (spark.createDataFrame(facts, ACTION_FACT),
            spark.createDataFrame([(i, n) for n, i in site_id.items()], SITE_DIM),
            spark.createDataFrame([(i, n) for n, i in action_id.items()], ACTION_TYPE_DIM),
            spark.createDataFrame([(i, n) for n, i in visitor_id.items()], VISITOR_DIM))


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return round(value.timestamp() * 1000)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("topic_records", "master_events", "site_dim", "action_type_dim", "visitor_dim", "action_fact",
                 "request_log", "events"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_matches_sql(df, con, sql: str) -> None:
    """The DataFrame equals the SQL result as a multiset, with the same columns."""
    rel = con.sql(sql)
    assert df.columns == list(rel.columns)
    got, want = bag(df.collect()), bag(rel.fetchall())
    assert got == want, (list((got - want).items())[:5], list((want - got).items())[:5])
