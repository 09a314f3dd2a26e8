"""Settings shared by batch, streaming and serving code."""

from __future__ import annotations

from dataclasses import dataclass

# Width of one time bucket: one hour in milliseconds.
BUCKET_MS = 3_600_000
# Width of one day in milliseconds, for daily rollups.
DAY_MS = 86_400_000
# HyperLogLog precision: 2^12 = 4,096 registers, about 1.6% standard error.
SKETCH_LG_K = 12

# The three action names that are counted; any other action still creates a row.
FAVOURITE = "add_to_favorites"
COMMENT = "comment"
PAGE_VIEW = "page_view"
KNOWN_ACTIONS = (FAVOURITE, COMMENT, PAGE_VIEW)

# Topic that carries the event lines.
EVENT_TOPIC = "site-actions"

# Serving backends and questions of the query API.
BACKENDS = ("lambda", "rdbms")
QUESTIONS = ("siteActions", "uniqueVisitors")


@dataclass(frozen=True)
class Settings:
    """Tunables of the pipelines; defaults follow the production workload."""

    bucket_ms: int = BUCKET_MS
    sketch_lg_k: int = SKETCH_LG_K
    # Streaming trigger interval of the speed layer.
    trigger_interval: str = "10 seconds"
    # Event-time lateness after which speed-view state for a bucket is dropped.
    state_retention: str = "120 minutes"
    # Upper bound on rows of a table we agree to broadcast in a join.
    broadcast_row_limit: int = 1_000_000
    # Number of hash shards used to number new dimension members in parallel.
    id_shards: int = 256
    # Files of a topic drop folder consumed per micro-batch.
    max_files_per_trigger: int = 64
    # Records of a Kafka topic consumed per micro-batch, over all its partitions.
    max_records_per_trigger: int = 50_000_000
    # Partitions of streaming aggregation state. Fixed by a query's first
    # checkpoint, so chosen for the expected state size up front; None keeps
    # the session's spark.sql.shuffle.partitions.
    state_partitions: int | None = None


DEFAULT_SETTINGS = Settings()
