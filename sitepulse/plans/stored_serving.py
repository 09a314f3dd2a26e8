"""Serving from stored views: the full write-then-serve path of the lambda
backend.

The batch job writes the exact views and records its horizon; the speed layer
upserts running totals into the speed views; the answer reads both stored
views and splits them at the recorded horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators.serving import site_actions_disjoint
from sitepulse.plans.batch_layer import actions_view_path, horizon_path, read_batch_views, refresh_batch_views
from sitepulse.plans.lambda_serving import LAMBDA_HORIZON_MS, LAMBDA_NOW_MS
from sitepulse.schemas import ACTIONS_VIEW
from sitepulse.session import new_run_dir, table_path
from sitepulse.sources import tables, views
from sitepulse.streaming.speed_layer import read_speed_views, run_speed_views


def stored_site_actions(spark: SparkSession, batch_root: str, speed_paths: dict[str, str], *, n: int,
                        now_ms: int, site: str | None = None) -> DataFrame:
    """Site actions (disjoint layers) from the stored batch and speed views,
    split at the horizon the batch job recorded."""
    horizon = views.read_horizon(spark, horizon_path(batch_root))
    if horizon is None:
        raise RuntimeError("the batch views have no recorded horizon yet")
    batch = views.read_view(spark, actions_view_path(batch_root), ACTIONS_VIEW)
    speed = views.read_view(spark, speed_paths["actions"], ACTIONS_VIEW)
    return site_actions_disjoint(batch, speed, n, now_ms, horizon, site)


def stored_layers(spark: SparkSession, batch_root: str, speed_paths: dict[str, str]) -> DataFrame:
    """Stored rows of both layers per site and bucket, each bucket from one layer only.

    Buckets before the recorded horizon come from the batch views with exact
    visitors, the others from the speed views with estimated ones.
    """
    horizon = views.read_horizon(spark, horizon_path(batch_root))
    if horizon is None:
        raise RuntimeError("the batch views have no recorded horizon yet")
    none = F.lit(None).cast("bigint")
    final = F.col("timestamp_bucket") < F.lit(horizon)
    key_and_counts = ("site", "timestamp_bucket", "layer", "fav_count", "comm_count", "view_count")
    batch = read_batch_views(spark, batch_root).where(final).withColumns(
        {"layer": F.lit("batch"), "estimated_visitors": none})
    speed = read_speed_views(spark, speed_paths).where(~final).withColumns(
        {"layer": F.lit("speed"), "estimated_visitors": F.col("unique_visitors"), "unique_visitors": none})
    columns = (*key_and_counts, "unique_visitors", "estimated_visitors")
    return batch.select(*columns).unionByName(speed.select(*columns))


def lambda_site_actions_stored_views(spark: SparkSession, tables_dir: str, *, now_ms: int = LAMBDA_NOW_MS,
                                     n: int = 120, batch_run_ms: int = LAMBDA_HORIZON_MS) -> DataFrame:
    """Run the batch job over the archive as of ``batch_run_ms`` (every bucket
    since 0, finalizing up to that hour), stream the topic into the speed
    views, and answer site actions from the stored views."""
    root = new_run_dir(spark, "stored_serving")
    refresh_batch_views(spark, tables.master_events(spark, tables_dir), f"{root}/batch", since_ms=0,
                        now_ms=batch_run_ms)
    speed = run_speed_views(spark, table_path(tables_dir, "topic_records"), f"{root}/speed")
    return stored_site_actions(spark, f"{root}/batch", speed, n=n, now_ms=now_ms)
