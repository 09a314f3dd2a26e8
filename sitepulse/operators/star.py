"""Answers from the star schema: per-site action counts and distinct visitors.

Facts are joined to the small site and action-type dimensions by broadcast
(after a size check). Membership in the visitor dimension is a semi join,
since no visitor column is needed. Returned ``timestamp_bucket`` is the
earliest event time of the kept facts, not a bucket start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import BUCKET_MS
from sitepulse.functions.measures import action_counts
from sitepulse.functions.timeutil import hour_bucket
from sitepulse.operators.joins import bounded_broadcast
from sitepulse.operators.serving import filter_interval, filter_lookback, filter_site


def facts_with_site_and_action(facts: DataFrame, sites: DataFrame, actions: DataFrame) -> DataFrame:
    """Facts inner-joined to site and action type; a NULL key drops the fact."""
    site_names = bounded_broadcast(sites.select(F.col("id").alias("site_id"), F.col("name").alias("site")))
    action_names = bounded_broadcast(actions.select(F.col("id").alias("action_type_id"),
                                                    F.col("name").alias("action")))
    return facts.join(site_names, "site_id", "inner").join(action_names, "action_type_id", "inner")


def site_visitors(facts: DataFrame, sites: DataFrame, visitors: DataFrame, site: str | None = None,
                  also: tuple[str, ...] = ()) -> DataFrame:
    """One row for each site, visitor and value of ``also``, with the earliest event time.

    Only visitors that are dimension members stay. Facts are reduced before that
    join, so a visitor with very many facts reaches it as a few rows.
    """
    site_names = bounded_broadcast(sites.select(F.col("id").alias("site_id"), F.col("name").alias("site")))
    members = visitors.select(F.col("id").alias("visitor_id"))
    seen = filter_site(facts.join(site_names, "site_id", "inner"), site).groupBy("site", *also, "visitor_id").agg(
        F.min("timestamp_ms").alias("timestamp_ms"))
    return seen.join(members, "visitor_id", "left_semi")


def site_actions(facts: DataFrame, sites: DataFrame, actions: DataFrame, n: int, now_ms: int,
                 site: str | None = None, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Per site: earliest kept event time and the three action counts of facts
    with ``timestamp_ms > now - n * bucket`` (``n <= 0``: all history)."""
    kept = filter_lookback(facts, "timestamp_ms", n, now_ms, bucket_ms)
    joined = filter_site(facts_with_site_and_action(kept, sites, actions), site)
    return joined.groupBy("site").agg(F.min("timestamp_ms").alias("timestamp_bucket"), *action_counts("action"))


def unique_visitors(facts: DataFrame, sites: DataFrame, visitors: DataFrame, i: int, now_ms: int,
                    site: str | None = None, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Per site: exact distinct visitor ids of facts in the trailing interval ``i``."""
    kept = filter_interval(facts, "timestamp_ms", i, now_ms, bucket_ms)
    return site_visitors(kept, sites, visitors, site).groupBy("site").agg(
        F.min("timestamp_ms").alias("timestamp_bucket"), F.count(F.lit(1)).alias("unique_visitors"))


def visitors_by_trailing_interval(facts: DataFrame, sites: DataFrame, visitors: DataFrame, now_ms: int,
                                  intervals: int = 24, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Distinct visitors per site for each trailing interval 1..``intervals``.

    A fact at time t belongs to interval ``(now - t) div bucket + 1`` when
    ``now - intervals * bucket < t <= now``; the index is computed per fact
    instead of joining facts against every interval.
    """
    lo = int(now_ms) - int(intervals) * int(bucket_ms)
    kept = facts.where((F.col("timestamp_ms") > F.lit(lo)) & (F.col("timestamp_ms") <= F.lit(int(now_ms))))
    age = F.lit(int(now_ms)) - F.col("timestamp_ms")
    indexed = kept.withColumn("bucket_index", ((age - age % F.lit(int(bucket_ms))) / F.lit(int(bucket_ms)))
                              .cast("int") + F.lit(1))
    return site_visitors(indexed, sites, visitors, also=("bucket_index",)).groupBy("site", "bucket_index").agg(
        F.min("timestamp_ms").alias("timestamp_bucket"),
        F.count(F.lit(1)).alias("unique_visitors"),
    ).select("site", "bucket_index", "timestamp_bucket", "unique_visitors")


def hourly_rollup(facts: DataFrame, sites: DataFrame, actions: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Per site name and hourly bucket: action counts and distinct visitor ids."""
    joined = facts_with_site_and_action(facts, sites, actions)
    return joined.groupBy("site", hour_bucket(F.col("timestamp_ms"), bucket_ms).alias("timestamp_bucket")).agg(
        *action_counts("action"), F.count_distinct("visitor_id").alias("unique_visitors"))


def full_history_counts(facts: DataFrame, sites: DataFrame, actions: DataFrame) -> DataFrame:
    """Per site name: the three action counts over all facts."""
    joined = facts_with_site_and_action(facts, sites, actions)
    return joined.groupBy("site").agg(*action_counts("action"))
