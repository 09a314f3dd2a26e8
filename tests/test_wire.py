"""Wire-line parsing: field-count and number rules, encoding round trip."""

from __future__ import annotations

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sitepulse.operators.ingest import encode_events, parse_records
from sitepulse.schemas import EVENT_COLUMNS, MASTER_EVENT
from tests.helpers import topic_df

BASE = ["1704067500000", "ref-0", "page_view", "", "V1", "", "12", "p1", "a"]


def line(fields):
    return "\t".join(fields)


def changed(position, value):
    fields = list(BASE)
    fields[position] = value
    return line(fields)


# Lines made up for the test; most are deliberately malformed.
CASES = [
    ("none", line(BASE), None),
    ("two trailing tabs", line(BASE) + "\t\t", None),
    ("leading plus", changed(0, "+1704067500000"), None),
    ("minus one", changed(0, "-1"), None),
    ("quotes in site", changed(8, "o'b\"c"), None),
    ("carriage return in site", changed(8, "a\r"), None),
    ("empty site", changed(8, ""), "field_count"),
    ("missing site", line(BASE[:8]), "field_count"),
    ("extra field", line(BASE + ["x"]), "field_count"),
    ("empty line", "", "field_count"),
    ("only tabs", "\t\t\t", "field_count"),
    ("null line", None, "field_count"),
    ("non-numeric time", changed(0, "x"), "bad_number"),
    ("leading space", changed(0, " 1704067500000"), "bad_number"),
    ("trailing newline in time", changed(0, "1704067500000\n"), "bad_number"),
    ("decimal time spent", changed(6, "1.5"), "bad_number"),
    ("time spent over INT", changed(6, "2147483648"), "bad_number"),
    ("time over BIGINT", changed(0, "9223372036854775808"), "bad_number"),
    ("spaces for tabs", line(BASE).replace("\t", " "), "field_count"),
]


def test_wire_cases(spark):
    records = topic_df(spark, [value for _, value, _ in CASES])
    parsed = {r["offset"]: r for r in parse_records(records).collect()}
    for offset, (label, value, reason) in enumerate(CASES):
        row = parsed[offset]
        assert row["reject_reason"] == reason, label
        if reason is None:
            assert row["site"] == value.rstrip("\t").split("\t")[8], label
            assert row["timestamp_bucket"] == row["timestamp_ms"] - row["timestamp_ms"] % 3_600_000 or (
                row["timestamp_ms"] < 0), label
        else:
            assert all(row[c] is None for c in EVENT_COLUMNS), label


def test_negative_time_truncates_toward_zero(spark):
    parsed = parse_records(topic_df(spark, [changed(0, "-1"), changed(0, "-3600001")])).collect()
    buckets = sorted(r["timestamp_bucket"] for r in parsed)
    assert buckets == [-3_600_000, 0]


def test_empty_fields_stay_empty_text(spark):
    row = parse_records(topic_df(spark, [line(BASE)])).first()
    assert row["previous_page"] == "" and row["geo"] == ""


text = st.text(alphabet=string.ascii_letters + string.digits + " .-/?=&'\"é字\r", max_size=12)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-2**62, 2**62), text, text, text, text, text,
                          st.integers(-2**31, 2**31 - 1), text, text.filter(lambda s: s != "")),
                min_size=1, max_size=8))
def test_encode_then_parse_is_identity(spark, events):
    master = spark.createDataFrame(
        [(e[0], 0, e[1], e[2], e[3], e[4], e[5], e[6], e[7], e[8], "t", 0, 0, 1) for e in events], MASTER_EVENT)
    encoded = [r["value"] for r in encode_events(master).collect()]
    parsed = parse_records(topic_df(spark, encoded)).orderBy("offset").collect()
    assert [r["reject_reason"] for r in parsed] == [None] * len(events)
    assert [tuple(r[c] for c in EVENT_COLUMNS) for r in parsed] == [tuple(e) for e in events]
