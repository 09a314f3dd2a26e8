"""Ingest jobs: parsing topic records, quarantining bad lines, lineage,
encoding events back to the wire and publishing them to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from sitepulse.config import EVENT_TOPIC
from sitepulse.functions.wire import PARSED_TOPIC_LINES_SQL, VALID_TOPIC_EVENTS_SQL
from sitepulse.operators.ingest import attach_lineage as tag_lineage
from sitepulse.operators.ingest import encode_events as to_wire
from sitepulse.operators.ingest import parse_records, rejected_records, topic_messages, valid_records
from sitepulse.session import new_run_dir
from sitepulse.sources import tables

QUARANTINE = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("value", StringType()),
    StructField("reject_reason", StringType()),
])

MESSAGES = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
])


def split_and_quarantine(spark: SparkSession, records: DataFrame, quarantine_path: str) -> DataFrame:
    """Append rejected lines (value as received, with the reason) to the
    quarantine table and return the valid lines, parsed, for the next stage."""
    rejected_records(records).write.mode("append").parquet(quarantine_path)
    return valid_records(records)


def publish(messages: DataFrame, *, path: str | None = None,
            kafka_options: dict[str, str] | None = None) -> None:
    """Write topic messages to Kafka, or as Parquet files to ``path``."""
    if kafka_options:
        messages.write.format("kafka").options(**kafka_options).save()
        return
    if path is None:
        raise ValueError("give a path or Kafka options")
    messages.write.mode("append").parquet(path)


# ---------------------------------------------------------------- jobs


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record parsed into typed event columns, or rejected with a reason."""
    return parse_records(tables.topic_records(spark, tables_dir))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside the topic lines that fail parsing, in a quarantine table,
    and return that table."""
    path = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    split_and_quarantine(spark, tables.topic_records(spark, tables_dir), path)
    return spark.read.schema(QUARANTINE).parquet(path)


def attach_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of the topic, read as one batch, tagged with the batch's
    offset range per partition."""
    tagged = tag_lineage(tables.topic_records(spark, tables_dir))
    return tagged.select("topic", "partition", "offset", "from_offset", "until_offset")


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived events written back as wire lines."""
    return to_wire(tables.master_events(spark, tables_dir))


def publish_events(spark: SparkSession, tables_dir: str, *, partitions: int = 4,
                   topic: str = EVENT_TOPIC) -> DataFrame:
    """Export archived events to the topic (here: topic files in the run
    folder) and return the records written."""
    path = f"{new_run_dir(spark, 'publish')}/topic"
    publish(topic_messages(tables.master_events(spark, tables_dir), partitions, topic), path=path)
    return spark.read.schema(MESSAGES).parquet(path).select(
        "key", "value", "topic", F.col("partition").cast("int").alias("partition"))


# ------------------------------------------------------------ DuckDB SQL

# Every record parsed, or rejected with its reason.
PARSED_RECORDS_SQL = f"""
SELECT "partition", "offset", reject_reason,
       CASE WHEN reject_reason IS NULL THEN TRY_CAST(f[1] AS BIGINT) END AS timestamp_ms,
       CASE WHEN reject_reason IS NULL THEN f[2] END AS referrer,
       CASE WHEN reject_reason IS NULL THEN f[3] END AS action,
       CASE WHEN reject_reason IS NULL THEN f[4] END AS previous_page,
       CASE WHEN reject_reason IS NULL THEN f[5] END AS visitor,
       CASE WHEN reject_reason IS NULL THEN f[6] END AS geo,
       CASE WHEN reject_reason IS NULL THEN TRY_CAST(f[7] AS INTEGER) END AS time_spent_seconds,
       CASE WHEN reject_reason IS NULL THEN f[8] END AS sub_page,
       CASE WHEN reject_reason IS NULL THEN f[9] END AS site,
       CASE WHEN reject_reason IS NULL
            THEN TRY_CAST(f[1] AS BIGINT) - TRY_CAST(f[1] AS BIGINT) % 3600000 END AS timestamp_bucket
FROM ({PARSED_TOPIC_LINES_SQL})
"""

# Rejected records with their reason.
QUARANTINE_SQL = f"""
SELECT topic, "partition", "offset", value, reject_reason FROM ({PARSED_TOPIC_LINES_SQL})
WHERE reject_reason IS NOT NULL
"""

# Valid lines of the topic read as one batch, with the batch's offset range.
ONE_BATCH_LINEAGE_SQL = f"""
WITH ranges AS (
  SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset
  FROM topic_records GROUP BY topic, "partition")
SELECT e.topic, e."partition", e."offset", r.from_offset, r.until_offset
FROM ({VALID_TOPIC_EVENTS_SQL}) e JOIN ranges r ON e.topic = r.topic AND e."partition" = r."partition"
"""

# Archived events as wire lines.
ENCODED_EVENTS_SQL = """
SELECT concat_ws(chr(9), CAST(timestamp_ms AS VARCHAR), referrer, action, previous_page, visitor, geo,
                 CAST(time_spent_seconds AS VARCHAR), sub_page, site) AS value
FROM master_events
"""
