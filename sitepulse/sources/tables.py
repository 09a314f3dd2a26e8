"""Readers of the input tables, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitepulse.schemas import TABLES
from sitepulse.session import table_path


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, selecting columns by name."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(tables_dir, name), TABLES[name])


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def master_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "master_events")


def action_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "action_fact")


def site_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_dim")


def action_type_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "action_type_dim")


def visitor_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visitor_dim")


def request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_log")


def shared_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "events")
