"""Relational (star schema) backend answers and star-side reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import BUCKET_MS
from sitepulse.operators import star as star_ops
from sitepulse.operators.audits import star_integrity
from sitepulse.operators.dimensions import denormalize
from sitepulse.sources import tables

# Default clock of the star reports: 2025-06-11 23:30 UTC, mid-bucket.
STAR_NOW_MS = 1_749_684_600_000


def _star(spark: SparkSession, tables_dir: str):
    return (tables.action_fact(spark, tables_dir), tables.site_dim(spark, tables_dir),
            tables.action_type_dim(spark, tables_dir), tables.visitor_dim(spark, tables_dir))


def star_site_actions(spark: SparkSession, tables_dir: str, *, now_ms: int = STAR_NOW_MS, n: int = 24,
                      site: str | None = None) -> DataFrame:
    """Per site: action counts of facts within the last ``n`` buckets and the
    earliest event time among them."""
    facts, sites, actions, _ = _star(spark, tables_dir)
    return star_ops.site_actions(facts, sites, actions, n, now_ms, site)


def star_site_actions_one_site(spark: SparkSession, tables_dir: str, *,
                               site: str = "Megastream-Hub.example", n: int = 0,
                               now_ms: int = STAR_NOW_MS) -> DataFrame:
    """Full-history site actions for one exactly named site (case-sensitive)."""
    facts, sites, actions, _ = _star(spark, tables_dir)
    return star_ops.site_actions(facts, sites, actions, n, now_ms, site)


def star_unique_visitors(spark: SparkSession, tables_dir: str, *, now_ms: int = STAR_NOW_MS, i: int = 2,
                         site: str | None = None) -> DataFrame:
    """Per site: exact distinct visitors in the trailing interval ``i``."""
    facts, sites, _, visitors = _star(spark, tables_dir)
    return star_ops.unique_visitors(facts, sites, visitors, i, now_ms, site)


def star_visitors_trailing_intervals(spark: SparkSession, tables_dir: str, *, now_ms: int = STAR_NOW_MS,
                                     intervals: int = 24) -> DataFrame:
    """Distinct visitors per site for each of the trailing one-hour intervals."""
    facts, sites, _, visitors = _star(spark, tables_dir)
    return star_ops.visitors_by_trailing_interval(facts, sites, visitors, now_ms, intervals)


def fact_hourly_rollup(spark: SparkSession, tables_dir: str, *, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Hourly per-site action counts and exact distinct visitors from the star."""
    facts, sites, actions, _ = _star(spark, tables_dir)
    return star_ops.hourly_rollup(facts, sites, actions, bucket_ms)


def dimension_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven star-schema checks: NULL keys, dangling keys, repeated facts."""
    facts, sites, actions, visitors = _star(spark, tables_dir)
    return star_integrity(facts, sites, actions, visitors)


def star_fact_denormalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact with its site, action and visitor names."""
    facts, sites, actions, visitors = _star(spark, tables_dir)
    return denormalize(facts, sites, actions, visitors).select(
        "id", "timestamp_ms", "site", "action", "visitor", "referrer", "previous_page", "geo",
        "time_spent_seconds", "sub_page")


def export_answers_json(spark: SparkSession, tables_dir: str, *, now_ms: int = STAR_NOW_MS, n: int = 24) -> DataFrame:
    """The relational site-actions answer as one JSON object per site."""
    answer = star_site_actions(spark, tables_dir, now_ms=now_ms, n=n)
    return answer.select(F.to_json(F.struct("site", "timestamp_bucket", "fav_count", "comm_count",
                                            "view_count")).alias("json"))


# ------------------------------------------------------------ DuckDB SQL

_STAR_ACTIONS_SQL = """
SELECT s.name AS site, min(f.timestamp_ms) AS timestamp_bucket,
       CAST(count_if(a.name = 'add_to_favorites') AS BIGINT) AS fav_count,
       CAST(count_if(a.name = 'comment') AS BIGINT) AS comm_count,
       CAST(count_if(a.name = 'page_view') AS BIGINT) AS view_count
FROM action_fact f JOIN site_dim s ON f.site_id = s.id JOIN action_type_dim a ON f.action_type_id = a.id
WHERE {where} GROUP BY s.name
"""
# Star site actions over the 24 hours before 2025-06-11 23:30 UTC.
STAR_SITE_ACTIONS_SQL = _STAR_ACTIONS_SQL.format(where="f.timestamp_ms > 1749684600000 - 24 * 3600000")
# Full-history star site actions of one exactly named site.
STAR_SITE_ACTIONS_ONE_SITE_SQL = _STAR_ACTIONS_SQL.format(where="s.name = 'Megastream-Hub.example'")

# Distinct visitors in trailing interval 2 before 2025-06-11 23:30 UTC.
STAR_UNIQUE_VISITORS_SQL = """
SELECT s.name AS site, min(f.timestamp_ms) AS timestamp_bucket,
       CAST(count(DISTINCT f.visitor_id) AS BIGINT) AS unique_visitors
FROM action_fact f JOIN site_dim s ON f.site_id = s.id JOIN visitor_dim v ON f.visitor_id = v.id
WHERE f.timestamp_ms > 1749684600000 - 2 * 3600000 AND f.timestamp_ms <= 1749684600000 - 3600000
GROUP BY s.name
"""

# Distinct visitors for each of the 24 trailing intervals before 2025-06-11 23:30 UTC.
STAR_VISITORS_TRAILING_SQL = """
SELECT s.name AS site, CAST(r.i AS INTEGER) AS bucket_index, min(f.timestamp_ms) AS timestamp_bucket,
       CAST(count(DISTINCT f.visitor_id) AS BIGINT) AS unique_visitors
FROM action_fact f JOIN site_dim s ON f.site_id = s.id JOIN visitor_dim v ON f.visitor_id = v.id
JOIN range(1, 25) r(i)
  ON f.timestamp_ms > 1749684600000 - r.i * 3600000 AND f.timestamp_ms <= 1749684600000 - r.i * 3600000 + 3600000
GROUP BY s.name, r.i
"""

# Hourly action counts and distinct visitor ids per site from the star.
FACT_HOURLY_ROLLUP_SQL = """
SELECT s.name AS site, f.timestamp_ms - f.timestamp_ms % 3600000 AS timestamp_bucket,
       CAST(count_if(a.name = 'add_to_favorites') AS BIGINT) AS fav_count,
       CAST(count_if(a.name = 'comment') AS BIGINT) AS comm_count,
       CAST(count_if(a.name = 'page_view') AS BIGINT) AS view_count,
       CAST(count(DISTINCT f.visitor_id) AS BIGINT) AS unique_visitors
FROM action_fact f JOIN site_dim s ON f.site_id = s.id JOIN action_type_dim a ON f.action_type_id = a.id
GROUP BY 1, 2
"""

# The seven star-schema checks.
STAR_INTEGRITY_SQL = """
SELECT 'null_site_id' AS "check", CAST(count_if(site_id IS NULL) AS BIGINT) AS fact_rows FROM action_fact
UNION ALL SELECT 'null_action_type_id', CAST(count_if(action_type_id IS NULL) AS BIGINT) FROM action_fact
UNION ALL SELECT 'null_visitor_id', CAST(count_if(visitor_id IS NULL) AS BIGINT) FROM action_fact
UNION ALL SELECT 'dangling_site_id', CAST(count(*) AS BIGINT) FROM action_fact
  WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT id FROM site_dim)
UNION ALL SELECT 'dangling_action_type_id', CAST(count(*) AS BIGINT) FROM action_fact
  WHERE action_type_id IS NOT NULL AND action_type_id NOT IN (SELECT id FROM action_type_dim)
UNION ALL SELECT 'dangling_visitor_id', CAST(count(*) AS BIGINT) FROM action_fact
  WHERE visitor_id IS NOT NULL AND visitor_id NOT IN (SELECT id FROM visitor_dim)
UNION ALL SELECT 'duplicate_content', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM action_fact
  GROUP BY timestamp_ms, site_id, action_type_id, visitor_id, referrer, previous_page, geo,
           time_spent_seconds, sub_page)
"""

# Every fact with its names (NULL names for NULL keys).
DENORMALIZED_FACTS_SQL = """
SELECT f.id, f.timestamp_ms, s.name AS site, a.name AS action, v.name AS visitor, f.referrer,
       f.previous_page, f.geo, f.time_spent_seconds, f.sub_page
FROM action_fact f LEFT JOIN site_dim s ON f.site_id = s.id
LEFT JOIN action_type_dim a ON f.action_type_id = a.id LEFT JOIN visitor_dim v ON f.visitor_id = v.id
"""
