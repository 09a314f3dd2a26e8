"""Reports on visitors with event times made up to meet the edges of hours and of BIGINT."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sitepulse.plans import audience, journeys, visitors
from tests.helpers import H0, HOUR, MINUTE, assert_matches_sql, master_df

DAY = 24 * HOUR


def against_sql(spark, tmp_path, report, sql, events):
    """Compare a report with its SQL over a few events with drawn pages and referrers."""
    import duckdb

    master = master_df(spark, events)
    number = F.pmod(F.xxhash64("timestamp_ms", "visitor", "site"), F.lit(6))
    master = master.withColumns({
        "sub_page": F.concat(F.lit("p"), number % 3, F.when(number > 3, F.concat(F.lit("?x="), number)).otherwise("")),
        "referrer": F.element_at(F.array(*map(F.lit, ("internal", "Internal", "", "search", "mail", "internal"))), (number + 1).cast("int"))})
    path = f"{tmp_path}/master_events.parquet"
    master.write.mode("overwrite").parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW master_events AS SELECT * FROM read_parquet('{path}/*.parquet')")
    assert_matches_sql(report(spark.read.parquet(path)), con, sql)


def drawn_events():
    draw = random.Random(8)
    times = [H0 + draw.randrange(-3, 4) * HOUR + draw.choice([0, 1, -1, 29 * MINUTE, 30 * MINUTE, 30 * MINUTE + 1]) for _ in range(250)]
    times += [draw.randrange(-2 * DAY, 2 * DAY) for _ in range(60)] + [H0 + draw.randrange(70) * DAY for _ in range(60)]
    return [(time, draw.choice("ab"), draw.choice(["page_view", "page_view", "comment", "add_to_favorites"]), draw.choice(["V1", "V2", ""]))
            for time in times]


def test_reports_on_drawn_events(spark, tmp_path):
    events = drawn_events()
    for report, sql in ((journeys.page_steps, journeys.PAGE_PATHS_SQL), (journeys.credited_referrers, journeys.REFERRAL_ATTRIBUTION_SQL),
                        (audience.active_visitors, audience.ACTIVE_VISITORS_SQL), (audience.audience_overlaps, audience.AUDIENCE_OVERLAP_SQL),
                        (visitors.visits, visitors.VISITOR_SESSIONS_SQL), (visitors.retention, visitors.VISITOR_RETENTION_SQL)):
        against_sql(spark, tmp_path, report, sql, events)


def test_any_bigint_is_a_time(spark):
    events = master_df(spark, [(time, "a", "page_view", "V1") for time in (1, 2, 3)]).withColumn(
        "timestamp_ms", F.element_at(F.array(F.lit(-(2**63)), F.lit(H0), F.lit(2**63 - 1)), F.col("timestamp_ms").cast("int")))
    assert visitors.visits(events).count() == 3
    assert sorted(row.visitors for row in visitors.retention(events).collect()) == [1, 1, 1]
    assert journeys.page_steps(events).agg(F.sum("steps")).first()[0] == 6
    assert journeys.credited_referrers(events).first().events == 3
    assert audience.active_visitors(events).where("visitors_1d = 1").count() == 3


def test_no_events(spark):
    events = master_df(spark, [(H0, "a", "page_view", "V1")]).where("false")
    for report in (journeys.page_steps, journeys.credited_referrers, audience.active_visitors, audience.audience_overlaps):
        assert report(events).count() == 0
