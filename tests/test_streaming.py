"""Streaming: totals across micro-batches and restarts, expiry, replays."""

from __future__ import annotations

import os
import uuid
from dataclasses import replace

import pytest
from sitepulse.operators.aggregates import actions_by_bucket
from sitepulse.operators.ingest import attach_lineage
from sitepulse.session import new_run_dir
from sitepulse.streaming.file_drop import run_file_drop_counts
from tests.helpers import H0, topic_df, wire


def _run(spark):
    return f"{new_run_dir(spark, 'tests')}/stream-{uuid.uuid4().hex[:6]}"


def land(spark, folder, lines, offset, publish_ms=H0, partition=0):
    """Land one file of topic records in ``folder``."""
    topic_df(spark, lines, partition, offset, publish_ms).coalesce(1).write.mode("append").parquet(folder)


def view(spark, df):
    return sorted(tuple(r) for r in df.collect())


def test_file_drop_reads_each_file_once(spark):
    run = _run(spark)
    folder = f"{run}/drop".replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "one.txt"), "w") as handle:
        handle.write(wire(H0, "a", "page_view", "V1") + "\n" + wire(H0, "a\r", "page_view", "V1") + "\n")
    run_file_drop_counts(spark, f"{run}/drop", f"{run}/speed")
    with open(os.path.join(folder, "two.txt"), "w") as handle:
        handle.write(wire(H0, "a", "page_view", "V1") + "\n")
    result = run_file_drop_counts(spark, f"{run}/drop", f"{run}/speed")
    assert view(spark, result) == [("a", H0, 0, 0, 2), ("a\r", H0, 0, 0, 1)]


def test_lineage_covers_dropped_lines(spark):
    """Offsets 10 to 14, of which 14 is malformed: four rows, each [10, 15)."""
    lines = [wire(H0, "a", "page_view", "V1")] * 4 + ["bad"]
    tagged = attach_lineage(topic_df(spark, lines, 0, 10)).collect()
    assert sorted((r["offset"], r["from_offset"], r["until_offset"]) for r in tagged) == [
        (o, 10, 15) for o in range(10, 14)]
