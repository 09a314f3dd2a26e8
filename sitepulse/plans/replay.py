"""Bulk replay of the API access log.

Every distinct, well-formed logged request (known backend and question, a
parameter that parses) is answered as of its own logged time, against the
lambda views and the star schema. Only data visible at that time counts:
buckets starting at or before the request (lambda) and facts up to it (star).

A request's answer is reported as totals over its answer rows -- the three
action counts for ``siteActions``, the visitor count for ``uniqueVisitors``
-- for its site, or summed over all sites when it names none. Summing keeps
one row per request: no request is joined with every site.

Each total is a difference or value of running sums looked up at the
request's bounds (``sitepulse.operators.asof.step_sum_at``):

* site actions: counts of view rows (lambda) or facts (star) at positions
  ``<= now`` minus those ``<= now - n * bucket``;
* lambda visitors: the newest row's count as a step function of time, built
  from each site's change between consecutive buckets;
* star visitors: a fact counts for the interval ``(lo, lo + bucket]`` when it
  is its visitor's first fact after ``lo``, i.e. for ``lo`` in
  ``[max(previous fact, time - bucket), time)``; that range becomes a +1 and
  a -1 delta. Previous facts are found within hour blocks of one visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.config import BACKENDS, BUCKET_MS, COMMENT, FAVOURITE, PAGE_VIEW, QUESTIONS
from sitepulse.functions import uri as U
from sitepulse.functions.timeutil import epoch_ms
from sitepulse.operators.asof import step_sum_at
from sitepulse.operators.star import facts_with_site_and_action, site_visitors
from sitepulse.operators.requests import QUESTION_PARAMETER
from sitepulse.plans.batch_layer import refresh_batch_views
from sitepulse.plans.dispatch import LambdaSources, StarSources, sources_from_stores
from sitepulse.plans.lambda_serving import LAMBDA_HORIZON_MS
from sitepulse.plans.star_load import seed_star
from sitepulse.session import new_run_dir, shared_root, table_path
from sitepulse.sources import star as star_io
from sitepulse.sources import tables
from sitepulse.streaming.speed_layer import run_speed_views

REQUEST_COLUMNS = ("logged_at", "server", "uri", "backend", "question", "site_name", "param")
ANSWER_COLUMNS = ("fav_count", "comm_count", "view_count", "unique_visitors")
COUNTS = ["fav_count", "comm_count", "view_count"]


def replayable_requests(log: DataFrame) -> DataFrame:
    """Distinct log lines that the API could answer, with a request id, the
    parsed request, its clock ``now_ms`` and the lookup group (the site name,
    empty for all sites)."""
    uri = F.col("uri")
    question = U.question(uri)
    param = F.lit(None).cast("int")
    for name, parameter in QUESTION_PARAMETER.items():
        param = F.when(question == F.lit(name), U.int_param(U.query_param(uri, parameter))).otherwise(param)
    parsed = log.distinct().select(
        F.sha2(F.to_json(F.struct(*log.columns)), 256).alias("request_id"),
        "logged_at", "server", "uri",
        U.backend(uri).alias("backend"), question.alias("question"),
        F.coalesce(U.query_param(uri, "siteName"), F.lit("")).alias("site_name"),
        param.alias("param"),
        epoch_ms(F.col("logged_at")).alias("now_ms"),
    )
    return parsed.where(F.col("backend").isin(*BACKENDS) & F.col("question").isin(*QUESTIONS)
                        & F.col("param").isNotNull()).withColumn("__g", F.col("site_name"))


def _grouped(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows once per lookup group that asks for them: under their site name for
    requests naming it, and under the empty group for all-site requests."""
    named = requests.where(F.col("site_name") != F.lit("")).select(F.col("site_name").alias("site")).distinct()
    per_site = rows.join(named, "site", "left_semi").withColumn("__g", F.col("site"))
    return per_site.unionByName(rows.withColumn("__g", F.lit("")))


def _counts_between(deltas: DataFrame, requests: DataFrame, lower: F.Column) -> DataFrame:
    """Counts at positions in ``(lower, now_ms]`` per request; a NULL lower
    bound means all history."""
    probes = (requests.select("__g", F.concat(F.col("request_id"), F.lit(":hi")).alias("probe_id"),
                              F.col("now_ms").alias("pos"))
              .unionByName(requests.where(lower.isNotNull()).select(
                  "__g", F.concat(F.col("request_id"), F.lit(":lo")).alias("probe_id"), lower.alias("pos"))))
    sums = step_sum_at(deltas, probes, group=["__g"], values=COUNTS)
    side = F.substring_index(F.col("probe_id"), ":", -1)
    signed = [F.when(side == F.lit("hi"), F.col(c)).otherwise(-F.col(c)) for c in COUNTS]
    return sums.groupBy(F.substring_index(F.col("probe_id"), ":", 1).alias("request_id")).agg(
        *[F.sum(expr).cast("bigint").alias(c) for expr, c in zip(signed, COUNTS)])


def _lookback(bucket_ms: int) -> F.Column:
    return F.when(F.col("param") > 0, F.col("now_ms") - F.col("param").cast("bigint") * F.lit(int(bucket_ms)))


def lambda_site_actions(requests: DataFrame, lam: LambdaSources, bucket_ms: int = BUCKET_MS) -> DataFrame:
    mine = requests.where((F.col("backend") == "lambda") & (F.col("question") == "siteActions"))
    horizon = F.lit(int(lam.horizon_ms))
    layered = (lam.batch_actions.where(F.col("timestamp_bucket") < horizon)
               .unionByName(lam.speed_actions.where(F.col("timestamp_bucket") >= horizon))
               .select("site", F.col("timestamp_bucket").alias("pos"), *COUNTS))
    return _counts_between(_grouped(layered, mine).drop("site"), mine, _lookback(bucket_ms))


def star_site_actions(requests: DataFrame, star: StarSources, bucket_ms: int = BUCKET_MS) -> DataFrame:
    mine = requests.where((F.col("backend") == "rdbms") & (F.col("question") == "siteActions"))
    facts = facts_with_site_and_action(star.facts, star.sites, star.actions).select(
        "site", F.col("timestamp_ms").alias("pos"),
        F.when(F.col("action") == FAVOURITE, 1).otherwise(0).cast("bigint").alias("fav_count"),
        F.when(F.col("action") == COMMENT, 1).otherwise(0).cast("bigint").alias("comm_count"),
        F.when(F.col("action") == PAGE_VIEW, 1).otherwise(0).cast("bigint").alias("view_count"))
    return _counts_between(_grouped(facts, mine).drop("site"), mine, _lookback(bucket_ms))


def lambda_unique_visitors(requests: DataFrame, lam: LambdaSources, bucket_ms: int = BUCKET_MS) -> DataFrame:
    mine = requests.where((F.col("backend") == "lambda") & (F.col("question") == "uniqueVisitors"))
    answers = []
    for latest, view in ((True, lam.speed_visitors), (False, lam.batch_visitors)):
        asked = mine.where((F.col("param") <= 0) if latest else (F.col("param") > 0))
        by_time = Window.partitionBy("site").orderBy("timestamp_bucket")
        steps = view.select(
            "site", F.col("timestamp_bucket").alias("pos"),
            (F.col("unique_visitors") - F.coalesce(F.lag("unique_visitors").over(by_time), F.lit(0)))
            .alias("unique_visitors"))
        bound = F.col("now_ms") if latest else (
            F.col("now_ms") - F.col("param").cast("bigint") * F.lit(int(bucket_ms)))
        probes = asked.select("__g", F.col("request_id").alias("probe_id"), bound.alias("pos"))
        sums = step_sum_at(_grouped(steps, asked).drop("site"), probes, group=["__g"], values=["unique_visitors"],
                           inclusive=latest)
        answers.append(sums.select(F.col("probe_id").alias("request_id"), "unique_visitors"))
    return answers[0].unionByName(answers[1])


def star_unique_visitors(requests: DataFrame, star: StarSources, bucket_ms: int = BUCKET_MS) -> DataFrame:
    mine = requests.where((F.col("backend") == "rdbms") & (F.col("question") == "uniqueVisitors"))
    width = F.lit(int(bucket_ms))
    times = star.facts.withColumn("ts", F.col("timestamp_ms"))
    facts = (site_visitors(times, star.sites, star.visitors, also=("ts",)).select("site", "visitor_id", "ts")
             .withColumn("block", F.col("ts") - F.pmod(F.col("ts"), width)))
    in_block = Window.partitionBy("site", "visitor_id", "block").orderBy("ts")
    last_of_block = facts.groupBy("site", "visitor_id", "block").agg(F.max("ts").alias("block_last")).select(
        "site", "visitor_id", (F.col("block") + width).alias("block"), "block_last")
    previous = (facts.withColumn("prev", F.lag("ts").over(in_block))
                .join(last_of_block, ["site", "visitor_id", "block"], "left")
                .withColumn("prev", F.coalesce(F.col("prev"), F.col("block_last"))))
    start = F.greatest(F.coalesce(F.col("prev"), F.col("ts") - width), F.col("ts") - width)
    spans = previous.select("site", start.alias("start"), F.col("ts").alias("end")).where(
        F.col("start") < F.col("end"))
    deltas = (spans.select("site", F.col("start").alias("pos"), F.lit(1).cast("bigint").alias("unique_visitors"))
              .unionByName(spans.select("site", F.col("end").alias("pos"),
                                        F.lit(-1).cast("bigint").alias("unique_visitors"))))
    lo = F.col("now_ms") - F.greatest(F.col("param"), F.lit(1)).cast("bigint") * width
    probes = mine.select("__g", F.col("request_id").alias("probe_id"), lo.alias("pos"))
    sums = step_sum_at(_grouped(deltas, mine).drop("site"), probes, group=["__g"], values=["unique_visitors"])
    return sums.select(F.col("probe_id").alias("request_id"), "unique_visitors")


def replay_requests(log: DataFrame, lam: LambdaSources, star: StarSources, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per replayable request with its answer totals as of its time."""
    shared_root(log.sparkSession)
    requests = replayable_requests(log).checkpoint()
    counts = lambda_site_actions(requests, lam, bucket_ms).unionByName(star_site_actions(requests, star, bucket_ms))
    visitors = lambda_unique_visitors(requests, lam, bucket_ms).unionByName(
        star_unique_visitors(requests, star, bucket_ms))
    return (requests.join(counts, "request_id", "left").join(visitors, "request_id", "left")
            .select(*REQUEST_COLUMNS, *ANSWER_COLUMNS))


def replay_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every logged API request in bulk, as of each request's time, from
    what the jobs stored: the batch views and their horizon, the speed views,
    and the star schema."""
    root = new_run_dir(spark, "replay")
    refresh_batch_views(spark, tables.master_events(spark, tables_dir), f"{root}/batch", since_ms=-(1 << 63),
                        now_ms=LAMBDA_HORIZON_MS)
    run_speed_views(spark, table_path(tables_dir, "topic_records"), f"{root}/speed")
    seed_star(spark, tables_dir, f"{root}/star")
    star_io.write_facts(spark, f"{root}/star", tables.action_fact(spark, tables_dir), "given")
    return replay_requests(tables.request_log(spark, tables_dir),
                           *sources_from_stores(spark, f"{root}/batch", f"{root}/speed", f"{root}/star"))
