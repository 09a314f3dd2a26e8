"""Check stored speed views against the stream's own state, and rebuild them from it.

The running totals behind the speed views live in the checkpoint. After a restart, or
after the views were lost or damaged, that state tells what they should hold, without
reading the topic again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.schemas import ACTIONS_VIEW, VISITORS_VIEW
from sitepulse.session import new_run_dir, table_path
from sitepulse.sources import views
from sitepulse.streaming.speed_layer import SPEED_COLUMNS, read_speed_views, run_speed_views, speed_paths

# What the state of ``running_speed_views`` holds for each key; Spark gives several fields one name.
TOTALS = "struct<fav_count: bigint, comm_count: bigint, view_count: bigint, sketch: binary>"


def state_totals(spark: SparkSession, root: str) -> DataFrame:
    """The speed views' rows as the stopped stream under ``root`` has them in its state.

    Streams with a retention drop old state, so they can't be read this way.
    """
    state = spark.read.format("statestore").load(f"{speed_paths(root)['checkpoints']}/views")
    if len(state.schema["key"].dataType.names) != 2:
        raise ValueError("the state of a stream with a retention holds only its newest hours")
    return state.select("key.*", F.col("value").cast(TOTALS).alias("totals")).select(
        "site", "timestamp_bucket", "totals.fav_count", "totals.comm_count", "totals.view_count",
        F.hll_sketch_estimate("totals.sketch").alias("unique_visitors"))


def differing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that only the state or only the stored views hold, by ``held_by``; none if all is well.

    A view that the batch layer or an erasure has corrected since differs rightly.
    """
    state, stored = state_totals(spark, root), read_speed_views(spark, speed_paths(root)).select(*SPEED_COLUMNS)
    return (state.exceptAll(stored).withColumn("held_by", F.lit("state"))
            .unionByName(stored.exceptAll(state).withColumn("held_by", F.lit("views"))))


def rebuild_speed_views(spark: SparkSession, root: str) -> DataFrame:
    """Replace both stored speed views by the totals in the state, and return them."""
    paths, totals = speed_paths(root), state_totals(spark, root).persist()
    try:
        views.write_view(spark, totals, paths["actions"], ACTIONS_VIEW)
        views.write_view(spark, totals, paths["visitors"], VISITORS_VIEW)
    finally:
        totals.unpersist()
    return read_speed_views(spark, paths)


def speed_view_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the topic, rebuild the speed views from the stream's state, and return the action counts."""
    root = new_run_dir(spark, "recovery")
    run_speed_views(spark, table_path(tables_dir, "topic_records"), root)
    rebuild_speed_views(spark, root)
    return views.read_view(spark, speed_paths(root)["actions"], ACTIONS_VIEW)
