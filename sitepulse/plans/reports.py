"""Reporting jobs over the topic, the archive, the access log and the shared
click events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import BUCKET_MS, COMMENT, FAVOURITE, PAGE_VIEW
from sitepulse.functions.timeutil import hour_bucket, ntz_epoch_ms
from sitepulse.functions.wire import PARSED_TOPIC_LINES_SQL, VALID_TOPIC_EVENTS_SQL
from sitepulse.operators import aggregates as agg
from sitepulse.operators import audits, requests
from sitepulse.operators.ingest import ingest_counts as count_ingest
from sitepulse.operators.ingest import valid_records
from sitepulse.operators.star import full_history_counts
from sitepulse.plans.lambda_serving import LAMBDA_HORIZON_MS
from sitepulse.schemas import VISITOR_SKETCHES
from sitepulse.session import new_run_dir
from sitepulse.sources import tables

# ------------------------------------------------------------- topic audits


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republished lines per topic partition."""
    return audits.duplicate_lines(tables.topic_records(spark, tables_dir))


def offset_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset continuity per topic partition."""
    return audits.offset_gaps(tables.topic_records(spark, tables_dir))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic partition and publish hour, valid and malformed."""
    return count_ingest(tables.topic_records(spark, tables_dir))


def late_events_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late events reach the topic, per event-time bucket."""
    events = valid_records(tables.topic_records(spark, tables_dir), keep=("timestamp",))
    return audits.late_arrivals(events)


def batch_gap_late_arrivals(spark: SparkSession, tables_dir: str, *,
                            horizon_ms: int = LAMBDA_HORIZON_MS) -> DataFrame:
    """Topic events whose bucket lies before the batch horizon, i.e. buckets
    the batch layer had already finalized when they arrived."""
    events = valid_records(tables.topic_records(spark, tables_dir), keep=())
    late = events.where(F.col("timestamp_bucket") < F.lit(int(horizon_ms)))
    return late.groupBy("site", "timestamp_bucket").agg(
        F.count_if(F.col("action") == F.lit(FAVOURITE)).alias("fav_count"),
        F.count_if(F.col("action") == F.lit(COMMENT)).alias("comm_count"),
        F.count_if(F.col("action") == F.lit(PAGE_VIEW)).alias("view_count"),
        F.count(F.lit(1)).alias("events"),
    )


# ----------------------------------------------------------- archive audits


def lineage_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro-batch lineage coverage per source partition of the archive."""
    return audits.lineage_coverage(tables.master_events(spark, tables_dir))


def unknown_actions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions outside the three known kinds, in the archive and on the topic."""
    archive = audits.unknown_actions(tables.master_events(spark, tables_dir), "archive")
    topic = audits.unknown_actions(valid_records(tables.topic_records(spark, tables_dir), keep=()), "topic")
    return archive.unionByName(topic)


def site_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site names differing only in case or surrounding white space, across the
    site dimension, the archive and the topic."""
    names = (tables.site_dim(spark, tables_dir).select("name")
             .unionByName(tables.master_events(spark, tables_dir).select(F.col("site").alias("name")))
             .unionByName(valid_records(tables.topic_records(spark, tables_dir), keep=())
                          .select(F.col("site").alias("name"))))
    return audits.name_variants(names)


def backend_answer_diff(spark: SparkSession, tables_dir: str, *, horizon_ms: int = LAMBDA_HORIZON_MS) -> DataFrame:
    """Full-history site actions of the lambda backend (disjoint layers) beside
    those of the star backend, site by site."""
    batch = tables.master_events(spark, tables_dir).where(F.col("timestamp_bucket") < F.lit(int(horizon_ms)))
    speed = valid_records(tables.topic_records(spark, tables_dir), keep=()).where(
        F.col("timestamp_bucket") >= F.lit(int(horizon_ms)))
    layered = batch.select("site", "action").unionByName(speed.select("site", "action"))
    lam = layered.groupBy("site").agg(
        F.count_if(F.col("action") == F.lit(FAVOURITE)).alias("lambda_fav"),
        F.count_if(F.col("action") == F.lit(COMMENT)).alias("lambda_comm"),
        F.count_if(F.col("action") == F.lit(PAGE_VIEW)).alias("lambda_view"),
    )
    star = full_history_counts(tables.action_fact(spark, tables_dir), tables.site_dim(spark, tables_dir),
                               tables.action_type_dim(spark, tables_dir)).select(
        "site", F.col("fav_count").alias("rdbms_fav"), F.col("comm_count").alias("rdbms_comm"),
        F.col("view_count").alias("rdbms_view"))
    both = lam.join(star, "site", "full")
    agree = (F.col("lambda_fav").isNotNull() & F.col("rdbms_fav").isNotNull()
             & (F.col("lambda_fav") == F.col("rdbms_fav")) & (F.col("lambda_comm") == F.col("rdbms_comm"))
             & (F.col("lambda_view") == F.col("rdbms_view")))
    return both.select("site", "lambda_fav", "lambda_comm", "lambda_view", "rdbms_fav", "rdbms_comm",
                       "rdbms_view", F.coalesce(agree, F.lit(False)).alias("agree"))


# ------------------------------------------------------- rollups, sketches


def daily_actions_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-site totals of events and the three actions."""
    return agg.daily_actions(tables.master_events(spark, tables_dir))


def site_top_k_daily(spark: SparkSession, tables_dir: str, *, k: int = 10) -> DataFrame:
    """Top ``k`` sites by page views per day of master data."""
    return agg.top_sites_by_views(tables.master_events(spark, tables_dir), k)


def sketches_path(root: str) -> str:
    return f"{root.rstrip('/')}/visitor_sketches"


def store_visitor_sketches(spark: SparkSession, master: DataFrame, path: str) -> DataFrame:
    """Build and store hourly visitor sketches so later jobs can merge them."""
    agg.visitor_sketches(master).write.mode("overwrite").parquet(path)
    return spark.read.schema(VISITOR_SKETCHES).parquet(path)


def visitor_sketches_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly visitor sketches per site of master data, stored, with estimates."""
    path = sketches_path(new_run_dir(spark, "sketches"))
    return store_visitor_sketches(spark, tables.master_events(spark, tables_dir), path)


def daily_unique_visitors_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct visitors per site by merging hourly sketches."""
    hourly = agg.visitor_sketches(tables.master_events(spark, tables_dir))
    return agg.daily_visitors_from_sketches(hourly)


def sketch_accuracy_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact against sketched daily distinct visitors, with relative error."""
    return agg.sketch_accuracy(tables.master_events(spark, tables_dir))


# ------------------------------------------------------------ access log


def parse_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The API access log parsed into backend, question, site and parameter."""
    return requests.parse_requests(tables.request_log(spark, tables_dir))


def request_latency_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency percentiles of successful requests per backend and question."""
    return requests.latency_by_route(tables.request_log(spark, tables_dir))


def request_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly request outcomes per serving host."""
    return requests.error_rates(tables.request_log(spark, tables_dir))


def slowest_requests_top_k(spark: SparkSession, tables_dir: str, *, k: int = 10) -> DataFrame:
    """The ``k`` slowest requests per backend and question."""
    return requests.slowest_requests(tables.request_log(spark, tables_dir), k)


# ------------------------------------------------- shared click events


# Mapping of generic click event types to site actions.
SHARED_EVENT_ACTIONS = {"view": PAGE_VIEW, "click": COMMENT, "purchase": FAVOURITE}


def stand_in_site_events(events: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Site events derived from generic click events: the site comes from the
    integer in ``props`` (``site-<k mod 10>``), the visitor from the user id,
    and view/click/purchase map to page_view/comment/add_to_favorites; other
    event types pass through as unknown actions. Rows without a time, an event
    type or an integer in ``props`` are skipped."""
    k = F.regexp_extract(F.col("props"), r"[0-9]+", 0)
    ms = ntz_epoch_ms(F.col("ts"))
    mapped = F.col("event_type")
    for kind, name in SHARED_EVENT_ACTIONS.items():
        mapped = F.when(F.col("event_type") == F.lit(kind), F.lit(name)).otherwise(mapped)
    staged = events.select(ms.alias("timestamp_ms"), k.alias("__k"), "user_id", mapped.alias("action"))
    kept = staged.where(F.col("timestamp_ms").isNotNull() & F.col("action").isNotNull() & (F.col("__k") != F.lit("")))
    return kept.select(
        "timestamp_ms",
        hour_bucket(F.col("timestamp_ms"), bucket_ms).alias("timestamp_bucket"),
        F.concat(F.lit("site-"), (F.col("__k").cast("decimal(38,0)") % F.lit(10)).cast("bigint").cast("string"))
        .alias("site"),
        F.concat(F.lit("Visitor-"), F.col("user_id").cast("string")).alias("visitor"),
        "action",
    )


def shared_events_site_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly actions per site on stand-in events from the shared click table."""
    return agg.actions_by_bucket(stand_in_site_events(tables.shared_events(spark, tables_dir)))


def shared_events_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact hourly distinct visitors per site on the stand-in events."""
    return agg.unique_visitors_by_bucket(stand_in_site_events(tables.shared_events(spark, tables_dir)))


# ------------------------------------------------------------ DuckDB SQL

DUPLICATE_LINES_SQL = """
SELECT "partition", CAST(count(*) AS BIGINT) AS records, CAST(count_if(value IS NULL) AS BIGINT) AS null_values,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(count(*) - count_if(value IS NULL) - count(DISTINCT value) AS BIGINT) AS repeated_records
FROM topic_records GROUP BY "partition"
"""

OFFSET_GAPS_SQL = """
SELECT "partition", min("offset") AS min_offset, max("offset") AS max_offset, CAST(count(*) AS BIGINT) AS records,
       CAST(max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS BIGINT) AS missing_offsets
FROM topic_records GROUP BY "partition"
"""

# Brute force: overlaps by pairwise comparison, coverage by listing offsets.
LINEAGE_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, from_offset, until_offset FROM master_events),
overl AS (
  SELECT a.kafka_partition, count(*) AS overlapping_ranges FROM r a
  WHERE EXISTS (SELECT 1 FROM r b WHERE b.kafka_partition = a.kafka_partition
                AND (b.from_offset, b.until_offset) <> (a.from_offset, a.until_offset)
                AND b.from_offset < a.until_offset AND a.from_offset < b.until_offset
                AND a.from_offset < a.until_offset AND b.from_offset < b.until_offset)
  GROUP BY a.kafka_partition),
cov AS (
  SELECT kafka_partition, count(DISTINCT o) AS covered
  FROM (SELECT kafka_partition, unnest(range(from_offset, until_offset)) AS o FROM r) GROUP BY kafka_partition),
agg AS (
  SELECT kafka_partition, count(*) AS rows_, min(from_offset) AS min_from_offset,
         max(until_offset) AS max_until_offset
  FROM master_events GROUP BY kafka_partition),
ranges AS (SELECT kafka_partition, count(*) AS ranges FROM r GROUP BY kafka_partition)
SELECT agg.kafka_partition, CAST(rows_ AS BIGINT) AS "rows", CAST(ranges.ranges AS BIGINT) AS ranges,
       CAST(coalesce(overl.overlapping_ranges, 0) AS BIGINT) AS overlapping_ranges,
       min_from_offset, max_until_offset,
       CAST(max_until_offset - min_from_offset - coalesce(cov.covered, 0) AS BIGINT) AS uncovered_offsets
FROM agg JOIN ranges USING (kafka_partition) LEFT JOIN overl USING (kafka_partition)
LEFT JOIN cov USING (kafka_partition)
"""

INGEST_COUNTS_SQL = f"""
SELECT topic, "partition",
       to_timestamp(CAST(floor(epoch("timestamp") / 3600) * 3600 AS BIGINT)) AS publish_hour,
       CAST(count(*) AS BIGINT) AS lines, CAST(count_if(reject_reason IS NULL) AS BIGINT) AS valid_lines,
       CAST(count_if(reject_reason IS NOT NULL) AS BIGINT) AS malformed_lines
FROM ({PARSED_TOPIC_LINES_SQL}) GROUP BY ALL
"""

LATE_EVENTS_SQL = f"""
SELECT timestamp_bucket, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(epoch_ms("timestamp") - timestamp_bucket > 7200000) AS BIGINT) AS late_events,
       CAST(count_if(timestamp_ms > epoch_ms("timestamp")) AS BIGINT) AS future_events,
       CAST(max(CAST(epoch_ms("timestamp") AS HUGEINT) - timestamp_ms) AS BIGINT) AS max_delay_ms
FROM ({VALID_TOPIC_EVENTS_SQL}) GROUP BY timestamp_bucket
"""

BATCH_GAP_LATE_ARRIVALS_SQL = f"""
SELECT site, timestamp_bucket,
       CAST(count_if(action = 'add_to_favorites') AS BIGINT) AS fav_count,
       CAST(count_if(action = 'comment') AS BIGINT) AS comm_count,
       CAST(count_if(action = 'page_view') AS BIGINT) AS view_count, CAST(count(*) AS BIGINT) AS events
FROM ({VALID_TOPIC_EVENTS_SQL}) WHERE timestamp_bucket < 1749686400000 GROUP BY site, timestamp_bucket
"""

UNKNOWN_ACTIONS_SQL = f"""
SELECT 'archive' AS source, action, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT site) AS BIGINT) AS sites
FROM master_events WHERE action IS NULL OR action NOT IN ('add_to_favorites', 'comment', 'page_view')
GROUP BY action
UNION ALL
SELECT 'topic', action, CAST(count(*) AS BIGINT), CAST(count(DISTINCT site) AS BIGINT)
FROM ({VALID_TOPIC_EVENTS_SQL}) WHERE action NOT IN ('add_to_favorites', 'comment', 'page_view')
GROUP BY action
"""

SITE_NAME_VARIANTS_SQL = f"""
WITH names AS (
  SELECT name FROM site_dim UNION SELECT site FROM master_events
  UNION SELECT site FROM ({VALID_TOPIC_EVENTS_SQL})),
n AS (SELECT lower(trim(name, ' ' || chr(9) || chr(13) || chr(10))) AS normalized, name FROM names
      WHERE name IS NOT NULL)
SELECT normalized, name FROM n
WHERE normalized IN (SELECT normalized FROM n GROUP BY normalized HAVING count(*) > 1)
"""

BACKEND_ANSWER_DIFF_SQL = f"""
WITH lam AS (
  SELECT site, count_if(action = 'add_to_favorites') AS f, count_if(action = 'comment') AS c,
         count_if(action = 'page_view') AS v
  FROM (SELECT site, action FROM master_events WHERE timestamp_bucket < 1749686400000
        UNION ALL
        SELECT site, action FROM ({VALID_TOPIC_EVENTS_SQL}) WHERE timestamp_bucket >= 1749686400000)
  GROUP BY site),
star AS (
  SELECT s.name AS site, count_if(a.name = 'add_to_favorites') AS f, count_if(a.name = 'comment') AS c,
         count_if(a.name = 'page_view') AS v
  FROM action_fact x JOIN site_dim s ON x.site_id = s.id JOIN action_type_dim a ON x.action_type_id = a.id
  GROUP BY s.name)
SELECT coalesce(lam.site, star.site) AS site,
       CAST(lam.f AS BIGINT) AS lambda_fav, CAST(lam.c AS BIGINT) AS lambda_comm, CAST(lam.v AS BIGINT) AS lambda_view,
       CAST(star.f AS BIGINT) AS rdbms_fav, CAST(star.c AS BIGINT) AS rdbms_comm, CAST(star.v AS BIGINT) AS rdbms_view,
       coalesce(lam.site IS NOT NULL AND star.site IS NOT NULL AND lam.f = star.f AND lam.c = star.c
                AND lam.v = star.v, false) AS agree
FROM lam FULL OUTER JOIN star ON lam.site = star.site
"""

DAILY_ACTIONS_SQL = """
SELECT site, timestamp_ms - timestamp_ms % 86400000 AS day_start, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(action = 'add_to_favorites') AS BIGINT) AS fav_count,
       CAST(count_if(action = 'comment') AS BIGINT) AS comm_count,
       CAST(count_if(action = 'page_view') AS BIGINT) AS view_count
FROM master_events GROUP BY 1, 2
"""

SITE_TOP_K_DAILY_SQL = """
WITH d AS (
  SELECT timestamp_ms - timestamp_ms % 86400000 AS day_start, site, CAST(count(*) AS BIGINT) AS view_count
  FROM master_events WHERE action = 'page_view' GROUP BY 1, 2)
SELECT day_start, CAST(rank AS INTEGER) AS rank, site, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day_start ORDER BY view_count DESC, site ASC) AS rank FROM d)
WHERE rank <= 10
"""

# Backend and question of a request path, and a decoded query parameter.
_ROUTE_SQL = """
  CASE WHEN starts_with(split_part(uri, '?', 1), '/') THEN substr(split_part(uri, '?', 1), 2)
       ELSE split_part(uri, '?', 1) END"""


def _param_sql(name: str) -> str:
    return (f"(SELECT CASE WHEN p IS NULL THEN NULL WHEN strpos(p, '=') > 0 "
            f"THEN url_decode(replace(substr(p, strpos(p, '=') + 1), '+', ' ')) ELSE '' END "
            f"FROM (SELECT list_filter(string_split(CASE WHEN strpos(uri, '?') > 0 "
            f"THEN substr(uri, strpos(uri, '?') + 1) ELSE '' END, '&'), "
            f"lambda x: url_decode(replace(split_part(x, '=', 1), '+', ' ')) = '{name}')[1] AS p))")


_ROUTED_SQL = f"""
SELECT *, string_split({_ROUTE_SQL}, '/')[1] AS backend,
       string_split({_ROUTE_SQL}, '/')[2] AS question
FROM request_log
"""

_INT_PARAM = ("CASE WHEN {v} IS NULL THEN 0 WHEN regexp_full_match({v}, '[+-]?[0-9]+') "
              "THEN TRY_CAST({v} AS INTEGER) END")

PARSED_REQUESTS_SQL = f"""
SELECT logged_at, backend, question, coalesce({_param_sql('siteName')}, '') AS site_name,
       CASE WHEN question = 'siteActions' THEN {_INT_PARAM.format(v=_param_sql('bucketsNumber'))}
            WHEN question = 'uniqueVisitors' THEN {_INT_PARAM.format(v=_param_sql('bucketIndex'))} END AS param,
       status, duration_ms
FROM ({_ROUTED_SQL})
"""

LATENCY_BY_ROUTE_SQL = f"""
WITH ok AS (SELECT * FROM (SELECT DISTINCT * FROM request_log) d WHERE method = 'GET' AND status = 200),
r AS (
  SELECT backend, question, duration_ms,
         row_number() OVER (PARTITION BY backend, question ORDER BY duration_ms) AS rn,
         count(*) OVER (PARTITION BY backend, question) AS n
  FROM ({_ROUTED_SQL.replace('FROM request_log', 'FROM ok')}))
SELECT backend, question, CAST(max(n) AS BIGINT) AS requests,
       min(duration_ms) FILTER (WHERE rn * 100 >= 50 * n) AS p50_ms,
       min(duration_ms) FILTER (WHERE rn * 100 >= 95 * n) AS p95_ms,
       min(duration_ms) FILTER (WHERE rn * 100 >= 99 * n) AS p99_ms,
       max(duration_ms) AS max_ms
FROM r GROUP BY backend, question
"""

ERROR_RATES_SQL = """
SELECT to_timestamp(CAST(floor(epoch(logged_at) / 3600) * 3600 AS BIGINT)) AS hour, server,
       CAST(count(*) AS BIGINT) AS requests, CAST(count_if(status BETWEEN 200 AND 299) AS BIGINT) AS ok,
       CAST(count_if(status BETWEEN 400 AND 499) AS BIGINT) AS client_errors,
       CAST(count_if(status BETWEEN 500 AND 599) AS BIGINT) AS server_errors
FROM (SELECT DISTINCT * FROM request_log) GROUP BY 1, 2
"""

SLOWEST_REQUESTS_SQL = f"""
WITH d AS (SELECT * FROM ({_ROUTED_SQL.replace('FROM request_log', 'FROM (SELECT DISTINCT * FROM request_log)')})
           WHERE question IS NOT NULL)
SELECT backend, question, CAST(rank AS INTEGER) AS rank, logged_at, server, status, uri, duration_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY backend, question
                               ORDER BY duration_ms DESC, logged_at, uri, server) AS rank FROM d)
WHERE rank <= 10
"""

# Stand-in site events from the shared click events.
_STAND_IN_SQL = """
WITH raw AS (
  SELECT *, epoch_us(ts) // 1000 AS ms, CAST(regexp_extract(props, '[0-9]+') AS DECIMAL(38, 0)) AS k
  FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL AND regexp_extract(props, '[0-9]+') <> ''),
stand_in AS (
  SELECT ms - ms % 3600000 AS timestamp_bucket, 'site-' || CAST(k % 10 AS BIGINT) AS site,
         'Visitor-' || user_id AS visitor,
         CASE event_type WHEN 'view' THEN 'page_view' WHEN 'click' THEN 'comment'
              WHEN 'purchase' THEN 'add_to_favorites' ELSE event_type END AS action
  FROM raw)
"""

SHARED_EVENTS_SITE_ACTIONS_SQL = _STAND_IN_SQL + """
SELECT site, timestamp_bucket, CAST(count_if(action = 'add_to_favorites') AS BIGINT) AS fav_count,
       CAST(count_if(action = 'comment') AS BIGINT) AS comm_count,
       CAST(count_if(action = 'page_view') AS BIGINT) AS view_count
FROM stand_in GROUP BY site, timestamp_bucket
"""

SHARED_EVENTS_UNIQUE_VISITORS_SQL = _STAND_IN_SQL + """
SELECT site, timestamp_bucket, CAST(count(DISTINCT visitor) AS BIGINT) AS unique_visitors
FROM stand_in GROUP BY site, timestamp_bucket
"""
