"""sitepulse: clickstream analytics on Spark.

Website action events arrive as tab-separated lines on a topic. sitepulse parses
them, archives them as partitioned Parquet, keeps exact batch views and
low-latency streaming (speed) views of per-site actions and unique visitors,
loads a relational star schema, and answers two questions per site -- action
counts over a lookback and distinct visitors in a bucket -- from either the
lambda (batch + speed) backend or the star backend.

Layout:
  functions/  column expressions (wire format, time buckets, sketches, URIs)
  sources/    table readers and writers (topic, archive, views, star)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end batch jobs and serving queries
  streaming/  Structured Streaming pipelines
"""

__all__ = ["config", "schemas", "session"]
