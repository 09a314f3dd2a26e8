"""Per-site aggregates over events: action counts, distinct visitors, sketches.

All are hash aggregations with map-side partial aggregation, so a hot site is
pre-aggregated in every task before anything is shuffled. Distinct visitors
are counted with Spark's distinct-aggregate plan, which first reduces rows to
distinct (site, bucket, visitor) triples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import PAGE_VIEW, SKETCH_LG_K
from sitepulse.functions.measures import action_counts, merged_estimate, visitor_estimate, visitor_sketch
from sitepulse.functions.timeutil import day_start
from sitepulse.schemas import VIEW_KEY


def actions_by_bucket(events: DataFrame, key: tuple[str, ...] = VIEW_KEY) -> DataFrame:
    """Favourites, comments and page views per site and bucket.

    Any other action counts nowhere but still creates the row.
    """
    return events.groupBy(*key).agg(*action_counts())


def unique_visitors_by_bucket(events: DataFrame, key: tuple[str, ...] = VIEW_KEY) -> DataFrame:
    """Exact distinct visitor strings per site and bucket, any action."""
    return events.groupBy(*key).agg(F.count_distinct("visitor").alias("unique_visitors"))


def batch_views(events: DataFrame, key: tuple[str, ...] = VIEW_KEY) -> DataFrame:
    """Both exact batch views in one pass: three action counts and distinct visitors."""
    return events.groupBy(*key).agg(*action_counts(), F.count_distinct("visitor").alias("unique_visitors"))


def visitor_estimates(events: DataFrame, key: tuple[str, ...] = VIEW_KEY, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct visitors per key from a sketch."""
    return events.groupBy(*key).agg(visitor_estimate("visitor", lg_k).alias("unique_visitors"))


def visitor_sketches(events: DataFrame, key: tuple[str, ...] = VIEW_KEY, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Serialized visitor sketch per key, with its estimate."""
    return events.groupBy(*key).agg(visitor_sketch("visitor", lg_k).alias("sketch")).withColumn(
        "estimate", F.hll_sketch_estimate("sketch"))


def merge_sketches(sketches: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Union stored sketches per ``key`` and estimate the union's size."""
    return sketches.groupBy(*key).agg(merged_estimate("sketch").alias("unique_visitors"))


def daily_visitors_from_sketches(hourly: DataFrame) -> DataFrame:
    """Distinct visitors per site and day by merging hourly sketches."""
    return merge_sketches(hourly.withColumn("day_start", day_start(F.col("timestamp_bucket"))),
                          ("site", "day_start"))


def daily_actions(events: DataFrame) -> DataFrame:
    """Per site and UTC day: all events and the three action counts."""
    return events.groupBy("site", day_start(F.col("timestamp_ms")).alias("day_start")).agg(
        F.count(F.lit(1)).alias("events"), *action_counts())


def sketch_accuracy(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact and sketched distinct visitors per site and day, with relative error."""
    daily = events.groupBy("site", day_start(F.col("timestamp_ms")).alias("day_start")).agg(
        F.count_distinct("visitor").alias("exact_visitors"),
        visitor_estimate("visitor", lg_k).alias("estimated_visitors"))
    return daily.withColumn(
        "relative_error",
        F.abs(F.col("estimated_visitors") - F.col("exact_visitors")).cast("double")
        / F.col("exact_visitors").cast("double"))


def top_sites_by_views(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites with most page views per UTC day.

    Ties go to the smaller site name in binary order. The window's rank limit
    lets Spark keep only each task's local top ``k`` per day before the shuffle.
    """
    daily = (events.where(F.col("action") == F.lit(PAGE_VIEW))
             .groupBy(day_start(F.col("timestamp_ms")).alias("day_start"), "site")
             .agg(F.count(F.lit(1)).alias("view_count")))
    order = Window.partitionBy("day_start").orderBy(F.col("view_count").desc(), F.col("site").asc())
    return (daily.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("day_start", "rank", "site", "view_count"))
