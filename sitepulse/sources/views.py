"""Stored aggregate views keyed by (site, timestamp_bucket), with keyed upsert.

An upsert only writes the rows it was given, with a version above all earlier ones. It
reads and rewrites nothing, however many days its rows touch. Readers take the newest
version of each key. Now and then an upsert folds small writes into larger ones, newest
versions only. A write counts once it is complete (see ``folder_log``): interrupted ones
lose nothing. This assumes a single writer per view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sitepulse.schemas import VIEW_KEY
from sitepulse.sources import files, folder_log

VERSION = "row_version"


def create_view_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty view at ``path`` unless one exists."""
    if not folder_log.exists(spark, path):
        write_view(spark, spark.createDataFrame([], schema), path, schema)


def _read(spark: SparkSession, path: str, schema: StructType, key: tuple[str, ...], folders: list[str],
          with_version: bool = False) -> DataFrame:
    """The newest version of each key in some folders; one folder holds each key once."""
    columns = [*schema.names, VERSION] if with_version else schema.names
    stored = StructType([*schema.fields, StructField(VERSION, LongType())])
    if not folders:
        return spark.createDataFrame([], stored).select(*columns)
    rows = spark.read.schema(stored).parquet(*[f"{path.rstrip('/')}/{name}" for name in folders])
    if len(folders) > 1:
        rows = rows.groupBy(*key).agg(*[F.max_by(name, VERSION).alias(name) for name in schema.names if name not in key],
                                      F.max(VERSION).alias(VERSION))
    return rows.select(*columns)


def read_view(spark: SparkSession, path: str, schema: StructType, key: tuple[str, ...] = VIEW_KEY) -> DataFrame:
    """A stored view with its schema's columns. Filters on the key reach the scan."""
    return _read(spark, path, schema, key, folder_log.live_folders(spark, path))


def upsert_view(spark: SparkSession, rows: DataFrame, path: str, schema: StructType,
                key: tuple[str, ...] = VIEW_KEY) -> None:
    """Replace stored rows whose key appears in ``rows``, which has each key once, and keep all others.

    New rows replace old ones whole; counts are never added.
    """
    name = folder_log.next_name(folder_log.live_folders(spark, path))
    _write(rows, path, name, schema)
    folder_log.record(spark, path, name)

    def merge(old: list[str], new: str) -> None:
        # In order of time, so that a filter on the bucket skips most of a file.
        (_read(spark, path, schema, key, old, with_version=True).repartitionByRange("timestamp_bucket", "site")
         .sortWithinPartitions("timestamp_bucket", "site").write.parquet(f"{path.rstrip('/')}/{new}"))

    folder_log.fold(spark, path, merge)


def _write(rows: DataFrame, path: str, name: str, schema: StructType) -> None:
    """Rebalanced first, so that a few rows from many tasks don't make many files."""
    version = F.lit(folder_log.version_and_size(name)[0]).cast("bigint")
    rows.select(*schema.names, version.alias(VERSION)).hint("rebalance").write.parquet(f"{path.rstrip('/')}/{name}")


def write_view(spark: SparkSession, rows: DataFrame, path: str, schema: StructType) -> None:
    """Replace a whole view with ``rows``, which may be read from it."""
    live = folder_log.live_folders(spark, path)
    name = folder_log.next_name(live)
    _write(rows, path, name, schema)
    folder_log.replace(spark, path, name, live)


def write_horizon(spark: SparkSession, path: str, horizon_ms: int) -> None:
    """Record the first bucket the batch layer has not finalized."""
    files.write_text(spark, path, str(int(horizon_ms)))


def read_horizon(spark: SparkSession, path: str) -> int | None:
    if not files.exists(spark, path):
        return None
    return int(files.read_text(spark, path).strip())
