"""Stored views: keyed upsert, rerun safety, horizon, partition pruning."""

from __future__ import annotations

import uuid

import pytest

from sitepulse.operators.aggregates import actions_by_bucket
from sitepulse.schemas import ACTIONS_VIEW
from sitepulse.session import new_run_dir
from sitepulse.sources import views
from tests.helpers import H0, HOUR


def _dir(spark, name):
    return f"{new_run_dir(spark, 'tests')}/{name}-{uuid.uuid4().hex[:6]}"


def view_rows(spark, path, schema=ACTIONS_VIEW):
    return sorted(tuple(r) for r in views.read_view(spark, path, schema).collect())


def test_upsert_replaces_only_touched_keys(spark):
    path = _dir(spark, "view")
    stored = spark.createDataFrame([("a", H0, 1, 0, 0), ("b", H0, 2, 0, 0), ("a", H0 + HOUR, 3, 0, 0)], ACTIONS_VIEW)
    views.write_view(spark, stored, path, ACTIONS_VIEW)
    update = spark.createDataFrame([("a", H0, 5, 1, 1), ("c", H0 + 30 * HOUR, 1, 1, 1)], ACTIONS_VIEW)
    views.upsert_view(spark, update, path, ACTIONS_VIEW)
    expected = [("a", H0, 5, 1, 1), ("a", H0 + HOUR, 3, 0, 0), ("b", H0, 2, 0, 0), ("c", H0 + 30 * HOUR, 1, 1, 1)]
    assert view_rows(spark, path) == expected
    views.upsert_view(spark, update, path, ACTIONS_VIEW)
    assert view_rows(spark, path) == expected


def test_upsert_creates_missing_view(spark):
    path = _dir(spark, "fresh")
    views.upsert_view(spark, spark.createDataFrame([("a", H0, 1, 2, 3)], ACTIONS_VIEW), path, ACTIONS_VIEW)
    assert view_rows(spark, path) == [("a", H0, 1, 2, 3)]


def die(*_):
    raise RuntimeError("stopped")
