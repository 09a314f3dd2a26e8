"""Erase visitors on request from everything that answers are served from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators.aggregates import batch_views
from sitepulse.operators.star import hourly_rollup
from sitepulse.plans import batch_layer
from sitepulse.plans.star_load import seed_star
from sitepulse.schemas import ACTIONS_VIEW, VISITORS_VIEW
from sitepulse.session import new_run_dir
from sitepulse.sources import archive as archive_io
from sitepulse.sources import star as star_io
from sitepulse.sources import folder_log, tables, views, visitor_sets
from sitepulse.streaming import speed_layer

PROBE_BOTS = tuple(f"probe-bot-{number}" for number in range(8))


def erase(spark: SparkSession, names: list[str], *, archive: str, views_root: str, star_root: str,
          speed_root: str | None = None) -> list[str]:
    """Remove visitors, by exact name, from the archive, the batch and speed views and the star.

    The archive is rewritten first and the views are computed from it, so a site and
    bucket without other visitors loses its row. Every step can be repeated after an
    interruption, and erasing again changes nothing.

    A running stream still has the visitors in its state. It writes its own totals again for
    an hour that gets more events, until the batch run after that hour takes over.

    Returns the folders that are no longer read but hold the old rows, for the storage's
    retention to drop.
    """
    archive_io.compact(spark, archive, keep=~F.col("visitor").isin(names))
    remaining = archive_io.read_archive(spark, archive)
    replaced = [archive, batch_layer.actions_view_path(views_root), batch_layer.visitors_view_path(views_root)]
    _rewrite(spark, batch_views(remaining), *replaced[1:])
    if speed_root is not None:
        speed = speed_layer.speed_paths(speed_root)
        horizon = views.read_horizon(spark, batch_layer.horizon_path(views_root))
        recent = remaining if horizon is None else remaining.where(F.col("timestamp_bucket") >= horizon)
        _rewrite(spark, speed_layer.running_speed_views(recent), speed["actions"], speed["visitors"])
        replaced += [speed["actions"], speed["visitors"]]
    visitor_sets.forget(spark, star_root)
    star_io.remove_visitors(spark, star_root, names)
    replaced += [star_io.dim_path(star_root, "visitor"), visitor_sets.sets_path(star_root)]
    return [f"{path}/{name}" for path in replaced for name in folder_log.replaced_folders(spark, path)]


def _rewrite(spark: SparkSession, rows: DataFrame, actions: str, visitors: str) -> None:
    fresh = rows.persist()
    try:
        views.write_view(spark, fresh, actions, ACTIONS_VIEW)
        views.write_view(spark, fresh, visitors, VISITORS_VIEW)
    finally:
        fresh.unpersist()


def erase_visitors(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = PROBE_BOTS) -> DataFrame:
    """Store the given archive and star, erase the probing bots from both backends,
    and return what each backend then holds per site and hour."""
    root = new_run_dir(spark, "erasure")
    archive_io.append_batch(spark, tables.master_events(spark, tables_dir), f"{root}/master", "given")
    seed_star(spark, tables_dir, f"{root}/star")
    star_io.write_facts(spark, f"{root}/star", tables.action_fact(spark, tables_dir), "given")
    erase(spark, list(names), archive=f"{root}/master", views_root=f"{root}/views", star_root=f"{root}/star")
    star = hourly_rollup(star_io.read_facts(spark, f"{root}/star"),
                         star_io.read_dimension(spark, f"{root}/star", "site"),
                         star_io.read_dimension(spark, f"{root}/star", "action_type"))
    columns = batch_layer.BATCH_VIEW_COLUMNS
    return (batch_layer.read_batch_views(spark, f"{root}/views").select(F.lit("lambda").alias("backend"), *columns)
            .unionByName(star.select(F.lit("rdbms").alias("backend"), *columns)))


# ------------------------------------------------------------ DuckDB SQL

ERASED_VISITORS_SQL = """
WITH counted AS (
  SELECT 'lambda' AS backend, site, timestamp_bucket, action, visitor FROM master_events
  WHERE visitor NOT SIMILAR TO 'probe-bot-[0-7]'
  UNION ALL
  SELECT 'rdbms', s.name, f.timestamp_ms - f.timestamp_ms % 3600000, a.name, CAST(f.visitor_id AS VARCHAR)
  FROM action_fact f JOIN site_dim s ON s.id = f.site_id JOIN action_type_dim a ON a.id = f.action_type_id
  WHERE f.visitor_id IS NULL
     OR f.visitor_id NOT IN (SELECT id FROM visitor_dim WHERE name SIMILAR TO 'probe-bot-[0-7]'))
SELECT backend, site, timestamp_bucket,
       CAST(count_if(action = 'add_to_favorites') AS BIGINT) AS fav_count,
       CAST(count_if(action = 'comment') AS BIGINT) AS comm_count,
       CAST(count_if(action = 'page_view') AS BIGINT) AS view_count, count(DISTINCT visitor) AS unique_visitors
FROM counted GROUP BY backend, site, timestamp_bucket
"""
