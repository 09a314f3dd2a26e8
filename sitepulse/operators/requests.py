"""The serving API's access log: parsing, latency profiles, error rates, top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions import uri as U
from sitepulse.functions.timeutil import utc_hour

# Which query parameter carries the integer argument of each question.
QUESTION_PARAMETER = {"siteActions": "bucketsNumber", "uniqueVisitors": "bucketIndex"}


def parse_requests(log: DataFrame) -> DataFrame:
    """One row per log line: backend, question, decoded site name and the
    question's integer parameter (0 when absent, NULL when malformed, NULL for
    unknown questions)."""
    uri = F.col("uri")
    question = U.question(uri)
    param = F.lit(None).cast("int")
    for name, parameter in QUESTION_PARAMETER.items():
        param = F.when(question == F.lit(name), U.int_param(U.query_param(uri, parameter))).otherwise(param)
    return log.select(
        "logged_at",
        U.backend(uri).alias("backend"),
        question.alias("question"),
        F.coalesce(U.query_param(uri, "siteName"), F.lit("")).alias("site_name"),
        param.alias("param"),
        "status",
        "duration_ms",
    )


def latency_by_route(log: DataFrame) -> DataFrame:
    """Successful GET requests per backend and question: count, nearest-rank
    50th/95th/99th percentiles and maximum of ``duration_ms``.

    Identical log lines (shipped twice) count once. ``percentile_disc`` keeps a
    count per distinct duration in each group's buffer and merges buffers
    map-side, so memory follows the number of distinct durations, not rows.
    """
    ok = log.distinct().where((F.col("method") == F.lit("GET")) & (F.col("status") == F.lit(200)))
    routed = ok.select(U.backend(F.col("uri")).alias("backend"), U.question(F.col("uri")).alias("question"),
                       "duration_ms")
    return routed.groupBy("backend", "question").agg(
        F.count(F.lit(1)).alias("requests"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_ms)").cast("bigint").alias("p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY duration_ms)").cast("bigint").alias("p95_ms"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY duration_ms)").cast("bigint").alias("p99_ms"),
        F.max("duration_ms").alias("max_ms"),
    )


def error_rates(log: DataFrame) -> DataFrame:
    """Per UTC hour and server: requests, 2xx, 4xx and 5xx; identical lines count once."""
    status = F.col("status")
    return log.distinct().groupBy(utc_hour(F.col("logged_at")).alias("hour"), "server").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status.between(200, 299)).alias("ok"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
    )


def slowest_requests(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest distinct requests per backend and question, any status.

    Ties order by time, URI and server. The rank filter becomes a per-task
    top-``k`` before the shuffle, so a busy route never lands whole in one task.
    """
    routed = log.distinct().select(
        U.backend(F.col("uri")).alias("backend"), U.question(F.col("uri")).alias("question"),
        "logged_at", "server", "status", "uri", "duration_ms",
    ).where(F.col("question").isNotNull())
    order = Window.partitionBy("backend", "question").orderBy(
        F.col("duration_ms").desc(), F.col("logged_at").asc(), F.col("uri").asc(), F.col("server").asc())
    return (routed.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("backend", "question", "rank", "logged_at", "server", "status", "uri", "duration_ms"))
