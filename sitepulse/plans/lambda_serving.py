"""Lambda backend answers: exact batch views merged with speed views.

The job functions derive both views with Spark from the given tables -- the
batch view from master data, the speed view from the topic's valid lines --
and answer from them. ``site_actions`` / ``unique_visitors`` take any view
DataFrames, e.g. stored views read with ``sitepulse.sources.views``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.config import BUCKET_MS
from sitepulse.functions.wire import VALID_TOPIC_EVENTS_SQL
from sitepulse.operators.aggregates import actions_by_bucket, unique_visitors_by_bucket, visitor_estimates
from sitepulse.operators.ingest import valid_records
from sitepulse.operators.serving import site_actions_additive, site_actions_disjoint, unique_visitors_answer
from sitepulse.sources import tables

# Default clock of the lambda reports: 2025-06-15 23:30 UTC, mid-bucket.
LAMBDA_NOW_MS = 1_750_030_200_000
# First bucket the batch layer had not finalized at that time.
LAMBDA_HORIZON_MS = 1_749_686_400_000


def batch_actions_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actions_by_bucket(tables.master_events(spark, tables_dir))


def batch_visitors_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_visitors_by_bucket(tables.master_events(spark, tables_dir))


def speed_actions_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actions_by_bucket(valid_records(tables.topic_records(spark, tables_dir)))


def speed_visitors_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_estimates(valid_records(tables.topic_records(spark, tables_dir)))


def site_actions(batch_view: DataFrame, speed_view: DataFrame, *, n: int = 0, now_ms: int,
                 site: str | None = None, merge: str = "disjoint", horizon_ms: int | None = None,
                 bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Site actions over the last ``n`` buckets (``n <= 0``: all history).

    ``merge="disjoint"`` takes finalized batch buckets before ``horizon_ms`` and
    speed buckets from it on. ``merge="additive"`` adds each site's newest speed
    row, unfiltered, to the batch rows inside the lookback.
    """
    if merge == "additive":
        return site_actions_additive(batch_view, speed_view, n, now_ms, site, bucket_ms)
    if merge == "disjoint":
        if horizon_ms is None:
            raise ValueError("the disjoint merge needs horizon_ms")
        return site_actions_disjoint(batch_view, speed_view, n, now_ms, horizon_ms, site, bucket_ms)
    raise ValueError(f"unknown merge mode: {merge!r}")


def unique_visitors(batch_view: DataFrame, speed_view: DataFrame, *, i: int = 0, now_ms: int,
                    site: str | None = None, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``i <= 0``: newest speed estimate per site; otherwise the exact batch row
    as of ``i`` buckets before now."""
    return unique_visitors_answer(batch_view, speed_view, i, now_ms, site, bucket_ms)


# ---------------------------------------------------------------- jobs


def lambda_site_actions_additive(spark: SparkSession, tables_dir: str, *, now_ms: int = LAMBDA_NOW_MS,
                                 n: int = 120, site: str | None = None) -> DataFrame:
    """Site actions with the additive merge: batch rows in the lookback plus
    each site's newest speed row, unfiltered."""
    return site_actions(batch_actions_view(spark, tables_dir), speed_actions_view(spark, tables_dir),
                        n=n, now_ms=now_ms, site=site, merge="additive")


def lambda_site_actions_disjoint(spark: SparkSession, tables_dir: str, *, now_ms: int = LAMBDA_NOW_MS,
                                 n: int = 120, horizon_ms: int = LAMBDA_HORIZON_MS,
                                 site: str | None = None) -> DataFrame:
    """Site actions with disjoint layers split at the batch horizon."""
    return site_actions(batch_actions_view(spark, tables_dir), speed_actions_view(spark, tables_dir),
                        n=n, now_ms=now_ms, site=site, merge="disjoint", horizon_ms=horizon_ms)


def lambda_unique_visitors_latest(spark: SparkSession, tables_dir: str, *, site: str | None = None) -> DataFrame:
    """Index 0: each site's newest speed bucket with its estimated visitors."""
    return unique_visitors(batch_visitors_view(spark, tables_dir), speed_visitors_view(spark, tables_dir),
                           i=0, now_ms=LAMBDA_NOW_MS, site=site)


def lambda_unique_visitors_as_of(spark: SparkSession, tables_dir: str, *, now_ms: int = LAMBDA_NOW_MS,
                                 i: int = 100, site: str | None = None) -> DataFrame:
    """Positive index: each site's newest exact batch bucket before now - i buckets."""
    return unique_visitors(batch_visitors_view(spark, tables_dir), speed_visitors_view(spark, tables_dir),
                           i=i, now_ms=now_ms, site=site)


# ------------------------------------------------------------ DuckDB SQL

_VIEWS_CTE = f"""
batch AS (
  SELECT site, timestamp_bucket, count_if(action = 'add_to_favorites') AS fav_count,
         count_if(action = 'comment') AS comm_count, count_if(action = 'page_view') AS view_count
  FROM master_events GROUP BY site, timestamp_bucket),
speed AS (
  SELECT site, timestamp_bucket, count_if(action = 'add_to_favorites') AS fav_count,
         count_if(action = 'comment') AS comm_count, count_if(action = 'page_view') AS view_count
  FROM ({VALID_TOPIC_EVENTS_SQL}) GROUP BY site, timestamp_bucket)
"""

# Additive merge at 2025-06-15 23:30 UTC over 120 buckets.
LAMBDA_SITE_ACTIONS_ADDITIVE_SQL = f"""
WITH {_VIEWS_CTE},
rolled AS (
  SELECT site, min(timestamp_bucket) AS timestamp_bucket, sum(fav_count) AS fav_count,
         sum(comm_count) AS comm_count, sum(view_count) AS view_count, 0 AS layer
  FROM batch WHERE timestamp_bucket > 1750030200000 - 120 * 3600000 GROUP BY site),
newest AS (
  SELECT site, timestamp_bucket, fav_count, comm_count, view_count, 1 AS layer FROM speed
  QUALIFY row_number() OVER (PARTITION BY site ORDER BY timestamp_bucket DESC) = 1),
both_layers AS (SELECT * FROM rolled UNION ALL SELECT * FROM newest)
SELECT site, arg_min(timestamp_bucket, layer) AS timestamp_bucket,
       CAST(sum(fav_count) AS BIGINT) AS fav_count, CAST(sum(comm_count) AS BIGINT) AS comm_count,
       CAST(sum(view_count) AS BIGINT) AS view_count
FROM both_layers GROUP BY site
"""

# Disjoint merge at 2025-06-15 23:30 UTC over 120 buckets, horizon 2025-06-12 00:00.
LAMBDA_SITE_ACTIONS_DISJOINT_SQL = f"""
WITH {_VIEWS_CTE},
kept AS (
  SELECT * FROM batch WHERE timestamp_bucket < 1749686400000
  UNION ALL SELECT * FROM speed WHERE timestamp_bucket >= 1749686400000)
SELECT site, min(timestamp_bucket) AS timestamp_bucket,
       CAST(sum(fav_count) AS BIGINT) AS fav_count, CAST(sum(comm_count) AS BIGINT) AS comm_count,
       CAST(sum(view_count) AS BIGINT) AS view_count
FROM kept WHERE timestamp_bucket > 1750030200000 - 120 * 3600000 GROUP BY site
"""

# Exact visitors as of 100 buckets before 2025-06-15 23:30 UTC.
LAMBDA_UNIQUE_VISITORS_AS_OF_SQL = """
WITH v AS (
  SELECT site, timestamp_bucket, CAST(count(DISTINCT visitor) AS BIGINT) AS unique_visitors
  FROM master_events GROUP BY site, timestamp_bucket)
SELECT site, timestamp_bucket, unique_visitors FROM v
WHERE timestamp_bucket < 1750030200000 - 100 * 3600000
QUALIFY row_number() OVER (PARTITION BY site ORDER BY timestamp_bucket DESC) = 1
"""
