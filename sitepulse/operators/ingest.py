"""From topic records to events, master rows and back to the wire format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import BUCKET_MS, EVENT_TOPIC
from sitepulse.functions.timeutil import utc_hour
from sitepulse.functions.wire import encode_wire, parse_wire, valid_events
from sitepulse.operators.joins import bounded_broadcast
from sitepulse.schemas import EVENT_COLUMNS, MASTER_COLUMNS

PARSED_COLUMNS = ("partition", "offset", "reject_reason", *EVENT_COLUMNS, "timestamp_bucket")

# Topic partitions are few (a topic's partition count is configured, not
# data-driven); a batch's offset ranges have one row per partition.
MAX_TOPIC_PARTITIONS = 100_000


def parse_records(records: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One row per record: its partition and offset, ``reject_reason`` (NULL
    when valid) and the typed event columns (NULL when rejected)."""
    return parse_wire(records, "value", bucket_ms, keep=("partition", "offset")).select(*PARSED_COLUMNS)


def valid_records(records: DataFrame, bucket_ms: int = BUCKET_MS,
                  keep: tuple[str, ...] = ("topic", "partition", "offset"), strict: bool = False) -> DataFrame:
    """Valid lines only, as event columns plus ``timestamp_bucket`` and ``keep``.

    With ``strict`` a bad number in a line of nine fields fails the job.
    """
    return valid_events(records, "value", bucket_ms, keep=keep, strict=strict)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records whose line fails parsing, value as received, with the reason."""
    parsed = parse_wire(records, "value", keep=("topic", "partition", "offset", "value"))
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "value", "reject_reason")


def batch_offset_ranges(records: DataFrame) -> DataFrame:
    """Offset range ``[from, until)`` per topic partition of one batch of
    records, valid or not; gaps inside do not change the range."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))


def attach_lineage(records: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Valid lines of one batch tagged with the batch's offset range.

    The range table has one row per topic partition and is broadcast after its
    size is checked; the records themselves are never shuffled.
    """
    ranges = bounded_broadcast(batch_offset_ranges(records), MAX_TOPIC_PARTITIONS)
    events = valid_records(records, bucket_ms)
    return events.join(ranges, ["topic", "partition"], "inner")


def master_rows(records: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Master-data rows (14 columns) for one batch of topic records."""
    return attach_lineage(records, bucket_ms).withColumnRenamed("partition", "kafka_partition").select(
        *MASTER_COLUMNS)


def encode_events(events: DataFrame) -> DataFrame:
    """Events back in the wire format, one ``value`` per row."""
    return events.select(encode_wire().alias("value"))


def topic_messages(events: DataFrame, partitions: int, topic: str = EVENT_TOPIC, key: str = "0") -> DataFrame:
    """Events as topic messages: constant key, wire value, and a partition
    chosen by hashing the value, so equal values always land together."""
    value = encode_wire()
    return events.select(
        F.lit(key).alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(value), F.lit(partitions)).cast("int").alias("partition"),
    )


def ingest_counts(records: DataFrame) -> DataFrame:
    """Records per topic partition and publish hour, valid and malformed."""
    parsed = parse_wire(records, "value", keep=("topic", "partition", "timestamp"))
    return parsed.groupBy(
        "topic", "partition", utc_hour(F.col("timestamp")).alias("publish_hour")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid_lines"),
    ).withColumn("malformed_lines", F.col("lines") - F.col("valid_lines"))
