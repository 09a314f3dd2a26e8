"""The tab-separated wire format of one event.

A line holds nine fields in order: event time (epoch ms), referrer, action,
previous page, visitor, geo, time spent (seconds), sub page, site. There is no
quoting; an absent field is empty text.

A line is valid when it is non-null, splits into exactly nine fields once its
trailing tabs are removed, and its first and seventh fields are an optional
sign followed by digits that fit BIGINT and INT respectively. Invalid lines are
tagged ``field_count`` or ``bad_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.config import BUCKET_MS
from sitepulse.functions.timeutil import hour_bucket
from sitepulse.schemas import EVENT_COLUMNS, EVENT_FIELDS

FIELD_COUNT = 9
TAB = "\t"
# An optional sign followed by ASCII digits, and nothing else.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

REJECT_FIELD_COUNT = "field_count"
REJECT_BAD_NUMBER = "bad_number"

# The optimizer copies parse expressions into every pushed-down predicate (a
# filter on the bucket lands inside the parse), so the fields that predicates
# use -- event time and time spent -- are cut out with cheap byte-level
# ``substring_index`` calls; the text fields come from one split per line.


def stripped_line(value: Column) -> Column:
    """The line without its trailing tab characters.

    Trimming measures every character of a line, so only lines that end in a tab are trimmed.
    """
    return F.when(value.endswith(TAB), F.rtrim(value, F.lit(TAB))).otherwise(value)


def wire_field(line: Column, position: int) -> Column:
    """Field ``position`` (1-based) of a stripped line of exactly nine fields."""
    if position == 1:
        return F.substring_index(line, TAB, 1)
    if position == FIELD_COUNT:
        return F.substring_index(line, TAB, -1)
    return F.substring_index(F.substring_index(line, TAB, position), TAB, -1)


def has_nine_fields(line: Column) -> Column:
    """Exactly nine tab-separated fields (Java's single-character split path)."""
    return F.size(F.split(line, TAB, -1)) == F.lit(FIELD_COUNT)


def signed_integer(text: Column, type_name: str) -> Column:
    """``text`` as ``type_name`` when it is a sign and digits in range, else NULL."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast(type_name))


def reject_reason(value: Column) -> Column:
    """NULL for a valid line, else ``field_count`` or ``bad_number``."""
    line = stripped_line(value)
    numbers_ok = (signed_integer(wire_field(line, 1), "bigint").isNotNull()
                  & signed_integer(wire_field(line, 7), "int").isNotNull())
    return (F.when(value.isNull() | ~has_nine_fields(line), F.lit(REJECT_FIELD_COUNT))
            .when(~numbers_ok, F.lit(REJECT_BAD_NUMBER)))


def event_expressions(value: Column, bucket_ms: int = BUCKET_MS,
                      fields: Column | None = None) -> list[tuple[str, Column]]:
    """``(name, expression)`` of the nine typed event columns and
    ``timestamp_bucket`` of a valid line.

    Event time comes from a cheap cut of the first field (filters on time or
    bucket get copied into scans). The text fields come from ``fields``, the
    line split once into an array, when given.
    """
    line = stripped_line(value)
    exprs = []
    for position, (name, _) in enumerate(EVENT_FIELDS, start=1):
        if name == "timestamp_ms":
            exprs.append((name, signed_integer(wire_field(line, 1), "bigint")))
        elif name == "time_spent_seconds":
            exprs.append((name, signed_integer(wire_field(line, 7), "int")))
        elif fields is not None:
            exprs.append((name, F.get(fields, position - 1)))
        else:
            exprs.append((name, wire_field(line, position)))
    exprs.append(("timestamp_bucket", hour_bucket(signed_integer(wire_field(line, 1), "bigint"), bucket_ms)))
    return exprs


def split_fields(value: Column) -> Column:
    """The stripped line split on tabs, once."""
    return F.split(stripped_line(value), TAB, -1)


def parse_wire(df: DataFrame, value: str = "value", bucket_ms: int = BUCKET_MS,
               keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Parse a column of wire lines into ``reject_reason``, the nine event
    columns and ``timestamp_bucket``.

    Every input row gives one output row. For rejected rows the ten event
    columns are NULL and ``reject_reason`` says why.
    """
    staged = df.select(*keep, F.col(value).alias("__value"), reject_reason(F.col(value)).alias("reject_reason"))
    valid = F.col("reject_reason").isNull()
    return staged.select(*keep, "reject_reason", *[
        F.when(valid, expr).alias(name) for name, expr in event_expressions(F.col("__value"), bucket_ms)])


def valid_events(df: DataFrame, value: str = "value", bucket_ms: int = BUCKET_MS,
                 keep: tuple[str, ...] | list[str] = (), strict: bool = False) -> DataFrame:
    """Only the valid lines, parsed into event columns plus ``timestamp_bucket``.

    With ``strict`` a bad number in a line of nine fields raises an error.
    """
    reason = reject_reason(F.col(value))
    if strict:
        bad = F.raise_error(F.concat(F.lit("bad number in line: "), F.col(value))).cast("string")
        reason = F.when(reason == F.lit(REJECT_BAD_NUMBER), bad).otherwise(reason)
    split = df.where(reason.isNull()).select(
        *keep, F.col(value).alias("__value"), split_fields(F.col(value)).alias("__fields"))
    return split.select(*keep, *[expr.alias(name) for name, expr in
                                 event_expressions(F.col("__value"), bucket_ms, F.col("__fields"))])


def encode_wire() -> Column:
    """The wire line of an event row: nine fields joined by single tabs.

    Numbers print in plain decimal; text is copied unchanged. A NULL field is
    written as empty text so the remaining fields keep their positions.
    """
    return F.concat_ws("\t", *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in EVENT_COLUMNS])


# DuckDB SQL of the same rule over a view named ``topic_records``: every record
# with its fields (``f``, 1-based) and ``reject_reason``.
PARSED_TOPIC_LINES_SQL = """
SELECT topic, "partition", "offset", "timestamp", value, f,
       CASE WHEN value IS NULL OR len(f) <> 9 THEN 'field_count'
            WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
                      AND regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL)
            THEN 'bad_number' END AS reject_reason
FROM (SELECT *, string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS f FROM topic_records)
"""

# DuckDB SQL: the valid lines of ``topic_records`` as typed events with their
# hourly bucket and record position.
VALID_TOPIC_EVENTS_SQL = f"""
SELECT topic, "partition", "offset", "timestamp",
       TRY_CAST(f[1] AS BIGINT) AS timestamp_ms,
       f[2] AS referrer, f[3] AS action, f[4] AS previous_page, f[5] AS visitor, f[6] AS geo,
       TRY_CAST(f[7] AS INTEGER) AS time_spent_seconds, f[8] AS sub_page, f[9] AS site,
       TRY_CAST(f[1] AS BIGINT) - TRY_CAST(f[1] AS BIGINT) % 3600000 AS timestamp_bucket
FROM ({PARSED_TOPIC_LINES_SQL}) WHERE reject_reason IS NULL
"""
