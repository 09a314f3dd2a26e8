"""Spark session settings and the shared working folder.

Jobs that keep state -- stored views, the archive, stream checkpoints -- write
under the folder the cluster names in ``spark.checkpoint.dir``. That folder must
be on shared storage (HDFS, S3, ...) so a lost executor's work can be redone
anywhere. Only in local mode, where every task runs on this machine, is a
private temporary folder created when the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session settings for large inputs: adaptive execution re-plans joins and
# partition counts at runtime, splits skewed shuffle partitions, and the
# RocksDB state store keeps streaming state off the JVM heap.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "sitepulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
        if found:
            return found
    except Exception:
        pass
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
        return master.startswith("local") and not master.startswith("local-cluster")
    except Exception:
        return False


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``.

    In local mode, when the setting is absent, a private temporary folder is
    made and registered as the checkpoint folder. On a cluster the setting is
    required.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="sitepulse-")
    spark.sparkContext.setCheckpointDir(local)
    return _checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/sitepulse/{job}/{uuid.uuid4().hex}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting for a while."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` in ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")
