"""Visitor behaviour from the archive: visits across sites, and returning visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.config import DAY_MS
from sitepulse.functions.measures import action_counts, sum_action_counts
from sitepulse.functions.timeutil import day_start
from sitepulse.sources import tables

VISIT_GAP_MS = 1_800_000


def visits(events: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """One row per visit: a visitor's events, each at most ``gap_ms`` after the one before.

    Events in one slot as long as the gap always belong to one visit, so events are
    first added up by visitor, slot and site. Only slots are put in order, and their
    number for a visitor is bounded by the time that the archive spans, however many
    events a bot sends.
    """
    # The slot's number, rounded down; its start could lie before the first BIGINT.
    slot = F.expr(f"timestamp_ms div {int(gap_ms)}") - (F.col("timestamp_ms") % gap_ms < 0).cast("int")
    parts = events.groupBy("visitor", slot.alias("slot"), "site").agg(
        F.min(F.struct("timestamp_ms", "site", "referrer")).alias("entry"),
        F.max("timestamp_ms").alias("last"), F.count(F.lit(1)).alias("events"), *action_counts())
    slots = parts.groupBy("visitor", "slot").agg(F.min("entry.timestamp_ms").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("visitor").orderBy("slot")
    before = F.lag("last").over(in_time)
    # A gap too large for a BIGINT ends a visit too.
    goes_on = F.coalesce(F.try_subtract(F.col("first"), before) <= gap_ms, F.lit(False))
    starts = (slots.withColumn("new", F.when(~goes_on, F.col("first")))
              .select("visitor", "slot", F.last("new", ignorenulls=True).over(in_time).alias("session_start")))
    return (parts.join(starts, ["visitor", "slot"]).groupBy("visitor", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("events").alias("events"),
                 F.count_distinct("site").alias("sites"), *sum_action_counts(), F.min("entry").alias("entry"))
            .select("visitor", "session_start", "session_end", "events", "sites", "fav_count", "comm_count",
                    "view_count", F.col("entry.site").alias("entry_site"),
                    F.col("entry.referrer").alias("entry_referrer")))


def retention(events: DataFrame) -> DataFrame:
    """Per site and day of first visit: how many of its new visitors came on each later day."""
    days = events.select("site", "visitor", day_start(F.col("timestamp_ms")).alias("day")).distinct()
    first = days.groupBy("site", "visitor").agg(F.min("day").alias("cohort_day"))
    seen = (days.join(first, ["site", "visitor"])
            .groupBy("site", "cohort_day", F.expr(f"day div {DAY_MS} - cohort_day div {DAY_MS}").alias("days_later"))
            .agg(F.count(F.lit(1)).alias("visitors")))
    size = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("site", "cohort_day"))
    return seen.withColumn("retention", F.col("visitors") / size)


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of all visitors in the archive."""
    return visits(tables.master_events(spark, tables_dir))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returning visitors of every site in the archive."""
    return retention(tables.master_events(spark, tables_dir))


# ------------------------------------------------------------ DuckDB SQL

VISITOR_SESSIONS_SQL = """
WITH ordered AS (
  SELECT *, timestamp_ms - lag(timestamp_ms, 1, timestamp_ms) OVER (PARTITION BY visitor ORDER BY timestamp_ms) AS gap
  FROM master_events),
numbered AS (
  SELECT *, count_if(gap > 1800000) OVER (PARTITION BY visitor ORDER BY timestamp_ms) AS visit FROM ordered)
SELECT visitor, min(timestamp_ms) AS session_start, max(timestamp_ms) AS session_end, count(*) AS events,
       count(DISTINCT site) AS sites,
       CAST(count_if(action = 'add_to_favorites') AS BIGINT) AS fav_count,
       CAST(count_if(action = 'comment') AS BIGINT) AS comm_count,
       CAST(count_if(action = 'page_view') AS BIGINT) AS view_count,
       first(site ORDER BY timestamp_ms, site, referrer) AS entry_site,
       first(referrer ORDER BY timestamp_ms, site, referrer) AS entry_referrer
FROM numbered GROUP BY visitor, visit
"""
VISITOR_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT site, visitor, timestamp_ms - timestamp_ms % 86400000 AS day FROM master_events),
cohorts AS (SELECT *, min(day) OVER (PARTITION BY site, visitor) AS cohort_day FROM days),
seen AS (SELECT site, cohort_day, (day - cohort_day) // 86400000 AS days_later, count(*) AS visitors
         FROM cohorts GROUP BY ALL)
SELECT site, cohort_day, days_later, visitors,
       visitors / max(visitors) FILTER (days_later = 0) OVER (PARTITION BY site, cohort_day) AS retention FROM seen
"""
