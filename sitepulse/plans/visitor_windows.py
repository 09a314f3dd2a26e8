"""Exact visitors of long intervals, from the hourly visitor sets kept beside the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.config import DAY_MS
from sitepulse.operators.visitor_sets import Window, visitors_in_windows
from sitepulse.plans.star_load import seed_star
from sitepulse.plans.star_serving import STAR_NOW_MS
from sitepulse.session import new_run_dir
from sitepulse.sources import star as star_io
from sitepulse.sources import tables, visitor_sets

TRAILING_DAYS = (1, 7, 30)


def visitors_between(spark: SparkSession, star_root: str, windows: list[Window]) -> DataFrame:
    """Per site and window, the exact distinct visitors and the earliest event time."""
    sets, summarized, others = visitor_sets.read(spark, star_root)
    return visitors_in_windows(sets, summarized, others, star_io.read_dimension(spark, star_root, "site"),
                               star_io.read_dimension(spark, star_root, "visitor"), windows)


def star_visitors_trailing_days(spark: SparkSession, tables_dir: str, *, now_ms: int = STAR_NOW_MS,
                                days: tuple[int, ...] = TRAILING_DAYS) -> DataFrame:
    """Store the given star with its visitor sets, and count each site's visitors of the last so many days."""
    root = new_run_dir(spark, "visitor_windows")
    seed_star(spark, tables_dir, root)
    star_io.write_facts(spark, root, tables.action_fact(spark, tables_dir), "given")
    visitor_sets.refresh(spark, root)
    found = visitors_between(spark, root, [Window(length, now_ms - length * DAY_MS, now_ms) for length in days])
    return found.withColumnRenamed("window", "days")


# ------------------------------------------------------------ DuckDB SQL

# Distinct visitors of the 1, 7 and 30 days before 2025-06-11 23:30 UTC.
VISITORS_TRAILING_DAYS_SQL = """
SELECT s.name AS site, CAST(d.days AS INTEGER) AS days, min(f.timestamp_ms) AS timestamp_bucket,
       count(DISTINCT f.visitor_id) AS unique_visitors
FROM action_fact f JOIN site_dim s ON f.site_id = s.id JOIN visitor_dim v ON f.visitor_id = v.id
JOIN (VALUES (1::BIGINT), (7), (30)) d(days)
  ON f.timestamp_ms > 1749684600000 - d.days * 86400000 AND f.timestamp_ms <= 1749684600000
GROUP BY s.name, d.days
"""
