"""Explicit schemas of every table sitepulse reads or writes.

Tables are always read with these schemas: partition discovery would turn
string partition values into numbers, and an empty table has no footer to
infer a schema from.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Records as a topic source delivers them, value cast to text.
TOPIC_RECORD = _schema(
    ("key", StringType()),
    ("value", StringType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestamp_type", IntegerType()),
)

# The nine wire fields of one event, in wire order, with their types.
EVENT_FIELDS = (
    ("timestamp_ms", LongType()),
    ("referrer", StringType()),
    ("action", StringType()),
    ("previous_page", StringType()),
    ("visitor", StringType()),
    ("geo", StringType()),
    ("time_spent_seconds", IntegerType()),
    ("sub_page", StringType()),
    ("site", StringType()),
)
EVENT_COLUMNS = tuple(name for name, _ in EVENT_FIELDS)

# One archived event: event fields, its bucket and its source lineage.
MASTER_EVENT = _schema(
    ("timestamp_ms", LongType()),
    ("timestamp_bucket", LongType()),
    ("referrer", StringType()),
    ("action", StringType()),
    ("previous_page", StringType()),
    ("visitor", StringType()),
    ("geo", StringType()),
    ("time_spent_seconds", IntegerType()),
    ("sub_page", StringType()),
    ("site", StringType()),
    ("topic", StringType()),
    ("kafka_partition", IntegerType()),
    ("from_offset", LongType()),
    ("until_offset", LongType()),
)
MASTER_COLUMNS = tuple(f.name for f in MASTER_EVENT.fields)
ARCHIVE_PARTITION_COLUMNS = ("topic", "kafka_partition", "timestamp_bucket")

# Aggregate views keyed by (site, timestamp_bucket).
ACTIONS_VIEW = _schema(
    ("site", StringType()),
    ("timestamp_bucket", LongType()),
    ("fav_count", LongType()),
    ("comm_count", LongType()),
    ("view_count", LongType()),
)
VISITORS_VIEW = _schema(
    ("site", StringType()),
    ("timestamp_bucket", LongType()),
    ("unique_visitors", LongType()),
)
# Speed-view totals of one bucket, kept apart by the hour in which their events
# were current; the sketch lets visitors of several parts be counted once.
SPEED_PARTS = _schema(
    ("site", StringType()),
    ("timestamp_bucket", LongType()),
    ("part", LongType()),
    ("fav_count", LongType()),
    ("comm_count", LongType()),
    ("view_count", LongType()),
    ("sketch", BinaryType()),
)
# When the batch job last found new archive rows for a key.
CHANGES_VIEW = _schema(("site", StringType()), ("timestamp_bucket", LongType()), ("changed_ms", LongType()))
VIEW_KEY = ("site", "timestamp_bucket")
ACTION_COUNT_COLUMNS = ("fav_count", "comm_count", "view_count")

# Star schema: three dimensions and one fact table.
SITE_DIM = _schema(("id", IntegerType()), ("name", StringType()))
ACTION_TYPE_DIM = _schema(("id", IntegerType()), ("name", StringType()))
VISITOR_DIM = _schema(("id", LongType()), ("name", StringType()))
ACTION_FACT = _schema(
    ("id", LongType()),
    ("timestamp_ms", LongType()),
    ("site_id", IntegerType()),
    ("action_type_id", IntegerType()),
    ("visitor_id", LongType()),
    ("referrer", StringType()),
    ("previous_page", StringType()),
    ("geo", StringType()),
    ("time_spent_seconds", IntegerType()),
    ("sub_page", StringType()),
)
FACT_COLUMNS = tuple(f.name for f in ACTION_FACT.fields)

# Facts joined back to their names, as loaders report them.
LOADED_FACT_COLUMNS = (
    "timestamp_ms",
    "site",
    "action",
    "visitor",
    "site_id",
    "action_type_id",
    "visitor_id",
    "referrer",
    "previous_page",
    "geo",
    "time_spent_seconds",
    "sub_page",
)

# Access log of the serving API.
REQUEST_LOG = _schema(
    ("logged_at", TimestampType()),
    ("server", StringType()),
    ("status", IntegerType()),
    ("method", StringType()),
    ("uri", StringType()),
    ("duration_ms", LongType()),
)

# Generic click events used as stand-in input.
SHARED_EVENTS = _schema(
    ("event_id", LongType()),
    ("ts", TimestampNTZType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("value", DoubleType()),
    ("props", StringType()),
)

# Serialized visitor sketch per site and bucket.
VISITOR_SKETCHES = _schema(
    ("site", StringType()),
    ("timestamp_bucket", LongType()),
    ("sketch", BinaryType()),
    ("estimate", LongType()),
)

# Schemas by given-table name.
TABLES = {
    "topic_records": TOPIC_RECORD,
    "master_events": MASTER_EVENT,
    "site_dim": SITE_DIM,
    "action_type_dim": ACTION_TYPE_DIM,
    "visitor_dim": VISITOR_DIM,
    "action_fact": ACTION_FACT,
    "request_log": REQUEST_LOG,
    "events": SHARED_EVENTS,
}

__all__ = [
    "ACTIONS_VIEW",
    "ACTION_COUNT_COLUMNS",
    "ACTION_FACT",
    "ACTION_TYPE_DIM",
    "ARCHIVE_PARTITION_COLUMNS",
    "CHANGES_VIEW",
    "EVENT_COLUMNS",
    "EVENT_FIELDS",
    "FACT_COLUMNS",
    "LOADED_FACT_COLUMNS",
    "MASTER_COLUMNS",
    "MASTER_EVENT",
    "REQUEST_LOG",
    "SHARED_EVENTS",
    "SITE_DIM",
    "SPEED_PARTS",
    "TABLES",
    "TOPIC_RECORD",
    "VIEW_KEY",
    "VISITORS_VIEW",
    "VISITOR_DIM",
    "VISITOR_SKETCHES",
]
