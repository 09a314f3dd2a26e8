"""Exact distinct visitors over any interval, from sets of visitors per site and hour.

A set is a bitmap of visitor ids. Ids are dense, so they are cut into segments of 32,768,
and each segment that occurs has one bitmap of 4 KiB, nearly all of it zeros that
compress well. Sets merge exactly, so a month of visitors is the union of its hours;
only the parts of an hour at both ends of an interval are counted from facts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.config import BUCKET_MS
from sitepulse.operators.joins import bounded_broadcast

EARLIEST_MS = -(1 << 62)  # earlier times count as this one, so their hour can be worked out


@dataclass(frozen=True)
class Window:
    """Events after ``after_ms`` up to ``until_ms``, inclusive."""

    name: int
    after_ms: int
    until_ms: int

    def hours(self, bucket_ms: int) -> tuple[int, int]:
        """The start of the first whole hour inside, and the end of the last one."""
        return (self.after_ms // bucket_ms + 1) * bucket_ms, (self.until_ms + 1) // bucket_ms * bucket_ms

    def holds_hour(self, hour: Column, bucket_ms: int) -> Column:
        first, end = self.hours(bucket_ms)
        return (hour >= F.lit(first)) & (hour < F.lit(end))

    def holds(self, time: Column) -> Column:
        return (time > F.lit(self.after_ms)) & (time <= F.lit(self.until_ms))

    def at_edge(self, time: Column, bucket_ms: int) -> Column:
        first, end = self.hours(bucket_ms)
        return self.holds(time) & ((time < F.lit(first)) | (time >= F.lit(end)) if first < end else F.lit(True))


def visitor_sets(facts: DataFrame, visitors: DataFrame, *keys: str) -> DataFrame:
    """``keys, segment, members, first_ms``: who was seen for each value of ``keys``, and when first.

    Only members of the visitor dimension count. Facts are reduced to one row for each
    visitor and value of ``keys`` before they are joined with it.
    """
    seen = facts.where(F.col("visitor_id").isNotNull()).groupBy(*keys, "visitor_id").agg(
        F.min("timestamp_ms").alias("first_ms"))
    known = seen.join(visitors.select(F.col("id").alias("visitor_id")), "visitor_id", "left_semi")
    return known.groupBy(*keys, F.bitmap_bucket_number("visitor_id").alias("segment")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("visitor_id")).alias("members"), F.min("first_ms").alias("first_ms"))


def hourly_visitor_sets(facts: DataFrame, visitors: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    time = F.greatest("timestamp_ms", F.lit(EARLIEST_MS))
    return visitor_sets(facts.withColumn("hour", time - F.pmod(time, F.lit(bucket_ms))), visitors, "site_id", "hour")


def merge_visitor_sets(sets: DataFrame, *keys: str) -> DataFrame:
    return sets.groupBy(*keys, "segment").agg(F.bitmap_or_agg("members").alias("members"),
                                              F.min("first_ms").alias("first_ms"))


def visitors_in_windows(sets: DataFrame, summarized: DataFrame, others: DataFrame, sites: DataFrame,
                        visitors: DataFrame, windows: list[Window], bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``site, window, timestamp_bucket, unique_visitors`` for each site seen in a window.

    ``sets`` holds the hourly sets of the facts ``summarized``, of which only the edges of
    windows are read. All facts in ``others`` are. ``timestamp_bucket`` is the earliest event time.
    """
    def in_windows(rows: DataFrame, test) -> DataFrame:
        tests = [(window, test(window)) for window in windows]
        some = tests[0][1]
        for _, held in tests[1:]:
            some = some | held
        return rows.where(some).withColumn("window", F.explode(F.array_compact(
            F.array(*[F.when(held, F.lit(window.name)) for window, held in tests]))))

    time = F.col("timestamp_ms")
    columns = ["site_id", "visitor_id", "timestamp_ms", "window"]
    counted = in_windows(summarized, lambda window: window.at_edge(time, bucket_ms)).select(columns).unionByName(
        in_windows(others, lambda window: window.holds(time)).select(columns))
    whole = in_windows(sets, lambda window: window.holds_hour(F.col("hour"), bucket_ms)).drop("hour")
    merged = merge_visitor_sets(whole.unionByName(visitor_sets(counted, visitors, "site_id", "window")), "site_id", "window")
    names = bounded_broadcast(sites.select(F.col("id").alias("site_id"), F.col("name").alias("site")))
    # A site name that has several ids is one site: its sets are merged again by name.
    return (merge_visitor_sets(merged.join(names, "site_id"), "site", "window").groupBy("site", "window")
            .agg(F.min("first_ms").alias("timestamp_bucket"), F.sum(F.bitmap_count("members")).alias("unique_visitors")))
