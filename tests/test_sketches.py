"""Visitor sketches: accuracy, empty visitors, merging."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitepulse.operators.aggregates import daily_visitors_from_sketches, sketch_accuracy, visitor_sketches
from sitepulse.plans import reports
from tests.helpers import H0, HOUR


def within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 2 if exact < 40 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("n", [1, 39, 500, 20_000])
def test_estimate_tolerance(spark, n):
    events = spark.range(n).select(F.lit("a").alias("site"), F.lit(H0).alias("timestamp_bucket"),
                                   F.concat(F.lit("Visitor-"), F.col("id").cast("string")).alias("visitor"))
    estimate = visitor_sketches(events.union(events)).first()["estimate"]
    assert within(estimate, n)


def test_empty_visitor_counts(spark):
    events = spark.createDataFrame([("a", H0, ""), ("a", H0, "x"), ("a", H0, "")],
                                   "site string, timestamp_bucket long, visitor string")
    assert visitor_sketches(events).first()["estimate"] == 2


def test_daily_merge_counts_a_visitor_once(spark):
    rows = [("a", H0 + h * HOUR, f"V{v}") for h in range(24) for v in range(h % 5, h % 5 + 30)]
    events = spark.createDataFrame(rows, "site string, timestamp_bucket long, visitor string")
    daily = daily_visitors_from_sketches(visitor_sketches(events)).first()
    assert within(daily["unique_visitors"], 34)


def test_accuracy_audit_on_archive(spark, sf001):
    audit = sketch_accuracy(reports.tables.master_events(spark, sf001)).collect()
    assert audit and all(within(r["estimated_visitors"], r["exact_visitors"]) for r in audit)
    assert all(r["relative_error"] == abs(r["estimated_visitors"] - r["exact_visitors"]) / r["exact_visitors"]
               for r in audit)


def test_stored_sketches_merge_like_the_union(spark, sf001):
    stored = reports.visitor_sketches_by_bucket(spark, sf001)
    merged = {(r["site"], r["day_start"]): r["unique_visitors"]
              for r in daily_visitors_from_sketches(stored).collect()}
    exact = {(r["site"], r["day_start"]): r["exact_visitors"]
             for r in sketch_accuracy(reports.tables.master_events(spark, sf001)).collect()}
    assert merged.keys() == exact.keys()
    assert all(within(merged[k], exact[k]) for k in exact)
