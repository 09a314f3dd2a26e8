"""Filters, per-site picks and layer merges behind the serving answers.

All bounds are computed in 64-bit integers and passed as literals, so Spark
folds them and pushes them to the scan. Values never get pasted into SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.config import BUCKET_MS
from sitepulse.schemas import ACTION_COUNT_COLUMNS


def filter_site(df: DataFrame, site: str | None) -> DataFrame:
    """Exact, case-sensitive site match; an empty or missing name keeps every site."""
    if not site:
        return df
    return df.where(F.col("site") == F.lit(site))


def lookback_bound(n: int, now_ms: int, bucket_ms: int = BUCKET_MS) -> int:
    return int(now_ms) - int(n) * int(bucket_ms)


def filter_lookback(df: DataFrame, column: str, n: int, now_ms: int, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Keep ``column > now - n * bucket`` (strict); ``n <= 0`` keeps all history."""
    if n <= 0:
        return df
    return df.where(F.col(column) > F.lit(lookback_bound(n, now_ms, bucket_ms)))


def interval_bounds(i: int, now_ms: int, bucket_ms: int = BUCKET_MS) -> tuple[int, int]:
    """``(lo, hi)`` of the trailing interval ``i``: ``lo = now - max(i, 1) * bucket``."""
    lo = int(now_ms) - max(int(i), 1) * int(bucket_ms)
    return lo, lo + int(bucket_ms)


def filter_interval(df: DataFrame, column: str, i: int, now_ms: int, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Keep ``lo < column <= lo + bucket``; anchored at now, not at bucket starts."""
    lo, hi = interval_bounds(i, now_ms, bucket_ms)
    return df.where((F.col(column) > F.lit(lo)) & (F.col(column) <= F.lit(hi)))


def recent_bucket(now_ms: int, bucket_ms: int = BUCKET_MS) -> Column:
    """Whether a bucket's start is at most one bucket older than now (in whole
    seconds), inclusive; later and future buckets pass."""
    return F.col("timestamp_bucket") >= F.lit(int(now_ms) // 1000 * 1000 - int(bucket_ms))


def filter_recent_buckets(df: DataFrame, now_ms: int, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Only the recent buckets; see ``recent_bucket``."""
    return df.where(recent_bucket(now_ms, bucket_ms))


def latest_per_site(view: DataFrame, values: tuple[str, ...] | list[str]) -> DataFrame:
    """Each site's row with the largest bucket, however old.

    A hash aggregate with ``max_by`` picks it without sorting the view; each
    site is reduced map-side before the shuffle.
    """
    picked = view.groupBy("site").agg(
        F.max_by(F.struct("timestamp_bucket", *values), F.col("timestamp_bucket")).alias("__row"))
    return picked.select("site", *[F.col(f"__row.{name}").alias(name) for name in ("timestamp_bucket", *values)])


def as_of_per_site(view: DataFrame, i: int, now_ms: int, values: tuple[str, ...] | list[str],
                   bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Each site's newest row with ``bucket < now - i * bucket`` (strict); a gap
    falls back to an older bucket, and sites without such a row are absent."""
    bound = int(now_ms) - int(i) * int(bucket_ms)
    return latest_per_site(view.where(F.col("timestamp_bucket") < F.lit(bound)), values)


def rollup_actions(view: DataFrame) -> DataFrame:
    """Per site: earliest bucket and the sums of the three counts."""
    return view.groupBy("site").agg(
        F.min("timestamp_bucket").alias("timestamp_bucket"),
        *[F.sum(name).cast("bigint").alias(name) for name in ACTION_COUNT_COLUMNS])


def merge_layers(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """Bag union of per-site batch and speed answers, summed per site.

    The bucket is the batch row's when the site has one, else the speed row's.
    """
    tagged = batch.withColumn("__layer", F.lit(0)).unionByName(speed.withColumn("__layer", F.lit(1)))
    return tagged.groupBy("site").agg(
        F.min_by("timestamp_bucket", "__layer").alias("timestamp_bucket"),
        *[F.sum(name).cast("bigint").alias(name) for name in ACTION_COUNT_COLUMNS])


def site_actions_additive(batch_view: DataFrame, speed_view: DataFrame, n: int, now_ms: int,
                          site: str | None = None, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Batch rows inside the lookback summed per site, plus each site's newest
    speed row with no time filter (a bucket held by both layers counts twice)."""
    batch = rollup_actions(filter_lookback(filter_site(batch_view, site), "timestamp_bucket", n, now_ms, bucket_ms))
    speed = latest_per_site(filter_site(speed_view, site), ACTION_COUNT_COLUMNS)
    return merge_layers(batch, speed)


def site_actions_disjoint(batch_view: DataFrame, speed_view: DataFrame, n: int, now_ms: int,
                          horizon_ms: int, site: str | None = None, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Finalized batch buckets before the horizon plus speed buckets from it on,
    the lookback applied to both; no bucket is counted from both layers."""
    batch = filter_site(batch_view, site).where(F.col("timestamp_bucket") < F.lit(int(horizon_ms)))
    speed = filter_site(speed_view, site).where(F.col("timestamp_bucket") >= F.lit(int(horizon_ms)))
    cols = ["site", "timestamp_bucket", *ACTION_COUNT_COLUMNS]
    both = batch.select(*cols).unionByName(speed.select(*cols))
    return rollup_actions(filter_lookback(both, "timestamp_bucket", n, now_ms, bucket_ms))


def unique_visitors_answer(batch_view: DataFrame, speed_view: DataFrame, i: int, now_ms: int,
                           site: str | None = None, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Index ``i <= 0``: each site's newest speed estimate; otherwise each site's
    exact batch row as of ``i`` buckets ago. Layers are never added together."""
    if i <= 0:
        return latest_per_site(filter_site(speed_view, site), ("unique_visitors",))
    return as_of_per_site(filter_site(batch_view, site), i, now_ms, ("unique_visitors",), bucket_ms)

