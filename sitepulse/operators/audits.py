"""Data-quality audits of the topic, the archive and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import BUCKET_MS, KNOWN_ACTIONS
from sitepulse.functions.timeutil import epoch_ms
from sitepulse.operators.joins import bounded_broadcast
from sitepulse.schemas import FACT_COLUMNS


def duplicate_lines(records: DataFrame) -> DataFrame:
    """Per topic partition: records, NULL values, distinct values and records
    repeating a value already seen at a lower offset of the partition.

    The first holder of each value is the one with the lowest offset, so the
    repeats are exactly ``records - null_values - distinct_values``; counting
    distinct values is a two-level aggregation that never holds a whole
    partition in one task.
    """
    counts = records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_distinct("value").alias("distinct_values"),
    )
    return counts.withColumn(
        "repeated_records", F.col("records") - F.col("null_values") - F.col("distinct_values"))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records and offsets missing inside it."""
    return records.groupBy("partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("offset").alias("__distinct"),
    ).select(
        "partition", "min_offset", "max_offset", "records",
        (F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("__distinct")).alias("missing_offsets"),
    )


# Width, in offsets, of the blocks that split a partition's ranges for ordering.
OFFSET_BLOCK = 1 << 20


def lineage_coverage(master: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per source partition: rows, distinct micro-batch ranges, ranges that
    overlap another range, the extremes, and offsets no range covers.

    Ranges are first reduced to distinct ``[from, until)`` pairs (one per
    micro-batch, not per event) and ordered by start. With ``M`` the largest
    end among earlier ranges, a range overlaps an earlier one when
    ``M > from``, overlaps a later one when the next start is below its end,
    and adds ``max(0, until - max(from, M))`` new offsets to the union.

    The ordering is split into blocks of starting offsets: ``M`` and the next
    start combine a per-block running value with the maximum end of all
    earlier blocks and the minimum start of all later blocks (one row per
    block), so no task orders a whole partition's history.
    """
    rows = master.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("rows"))
    nonempty = F.col("until_offset") > F.col("from_offset")
    ranges = (master.select("kafka_partition", "from_offset", "until_offset").distinct()
              .where(F.col("from_offset").isNotNull() & F.col("until_offset").isNotNull())
              .withColumn("__block", F.col("from_offset") - F.pmod(F.col("from_offset"), F.lit(block))))
    live = ranges.where(nonempty)
    blocks = live.groupBy("kafka_partition", "__block").agg(
        F.max("until_offset").alias("__block_end"), F.min("from_offset").alias("__block_start"))
    by_block = Window.partitionBy("kafka_partition").orderBy("__block")
    around = blocks.select(
        "kafka_partition", "__block",
        F.max("__block_end").over(by_block.rowsBetween(Window.unboundedPreceding, -1)).alias("__end_before"),
        F.min("__block_start").over(by_block.rowsBetween(1, Window.unboundedFollowing)).alias("__start_after"))
    in_block = Window.partitionBy("kafka_partition", "__block").orderBy("from_offset", "until_offset")
    swept = (live.join(around, ["kafka_partition", "__block"], "left")
             .withColumn("__prev_end", F.greatest(
                 F.max("until_offset").over(in_block.rowsBetween(Window.unboundedPreceding, -1)),
                 F.col("__end_before")))
             .withColumn("__next_start", F.least(
                 F.min("from_offset").over(in_block.rowsBetween(1, Window.unboundedFollowing)),
                 F.col("__start_after")))
             .select(
                 "kafka_partition",
                 (F.coalesce(F.col("__prev_end") > F.col("from_offset"), F.lit(False))
                  | F.coalesce(F.col("__next_start") < F.col("until_offset"), F.lit(False))).alias("__overlaps"),
                 F.greatest(F.col("until_offset") - F.greatest(F.col("from_offset"), F.coalesce(
                     F.col("__prev_end"), F.col("from_offset"))), F.lit(0)).alias("__new")))
    covered = swept.groupBy("kafka_partition").agg(
        F.count_if(F.col("__overlaps")).alias("overlapping_ranges"), F.sum("__new").alias("__covered"))
    summary = ranges.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("ranges"),
        F.min("from_offset").alias("min_from_offset"),
        F.max("until_offset").alias("max_until_offset"),
    )
    return (rows.join(summary, "kafka_partition", "left")
            .join(covered, "kafka_partition", "left")
            .select(
                "kafka_partition", "rows",
                F.coalesce(F.col("ranges"), F.lit(0)).alias("ranges"),
                F.coalesce(F.col("overlapping_ranges"), F.lit(0)).alias("overlapping_ranges"),
                "min_from_offset", "max_until_offset",
                (F.col("max_until_offset") - F.col("min_from_offset")
                 - F.coalesce(F.col("__covered"), F.lit(0))).cast("bigint").alias("uncovered_offsets"),
            ))


def late_arrivals(events: DataFrame, late_after_ms: int = 2 * BUCKET_MS) -> DataFrame:
    """Per event-time bucket: events, late ones (published more than
    ``late_after_ms`` after the bucket start), future-dated ones and the
    largest publish delay.

    A bogus event time far from the publish time is late or future-dated like
    any other; only its delay, which no 64-bit number holds, is left out.
    """
    publish = epoch_ms(F.col("timestamp"))
    return events.groupBy("timestamp_bucket").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("timestamp_bucket") < publish - F.lit(int(late_after_ms))).alias("late_events"),
        F.count_if(F.col("timestamp_ms") > publish).alias("future_events"),
        F.max(F.try_subtract(publish, F.col("timestamp_ms"))).alias("max_delay_ms"),
    )


def unknown_actions(events: DataFrame, source: str) -> DataFrame:
    """Actions other than the three known ones, with events and distinct sites."""
    unknown = events.where(~F.col("action").isin(*KNOWN_ACTIONS) | F.col("action").isNull())
    return unknown.groupBy(F.lit(source).alias("source"), "action").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("site").alias("sites"))


# Characters trimmed before names are compared: space, tab, CR, LF.
NAME_PADDING = " \t\r\n"


def name_variants(names: DataFrame) -> DataFrame:
    """Distinct names whose trimmed, lower-cased form is shared with another
    distinct name. Names are only reported, never merged."""
    distinct = names.select("name").where(F.col("name").isNotNull()).distinct()
    normalized = distinct.withColumn("normalized", F.lower(F.btrim(F.col("name"), F.lit(NAME_PADDING))))
    shared = (normalized.groupBy("normalized").agg(F.count(F.lit(1)).alias("__names"))
              .where(F.col("__names") > 1).select("normalized"))
    return normalized.join(shared, "normalized", "left_semi").select("normalized", "name")


def star_integrity(facts: DataFrame, sites: DataFrame, actions: DataFrame, visitors: DataFrame) -> DataFrame:
    """Seven counts, one row each: NULL keys, dangling keys, and extra copies of
    facts equal in every column but the id (NULLs compare equal).

    Key checks take one pass: facts are left-joined to each dimension's ids
    (site and action type by broadcast after a size check, visitors by
    shuffle) and counted in a single aggregate. Copies are counted by grouping
    on the content columns, which pre-aggregates map-side.
    """
    def ids(dim: DataFrame, key: str, small: bool) -> DataFrame:
        found = dim.select(F.col("id").alias(key)).distinct().withColumn(f"__has_{key}", F.lit(True))
        return bounded_broadcast(found) if small else found

    keys = ("site_id", "action_type_id", "visitor_id")
    joined = (facts.select(*keys)
              .join(ids(sites, "site_id", True), "site_id", "left")
              .join(ids(actions, "action_type_id", True), "action_type_id", "left")
              .join(ids(visitors, "visitor_id", False), "visitor_id", "left"))
    key_checks = joined.agg(
        *[F.count_if(F.col(k).isNull()).alias(f"null_{k}") for k in keys],
        *[F.count_if(F.col(k).isNotNull() & F.col(f"__has_{k}").isNull()).alias(f"dangling_{k}") for k in keys],
    )
    content = [c for c in FACT_COLUMNS if c != "id"]
    copies = (facts.groupBy(*content).agg(F.count(F.lit(1)).alias("__n"))
              .agg(F.coalesce(F.sum(F.col("__n") - F.lit(1)), F.lit(0)).cast("bigint").alias("duplicate_content")))
    names = [f"null_{k}" for k in keys] + [f"dangling_{k}" for k in keys]
    key_rows = key_checks.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("fact_rows")) for n in names
    ])).alias("__c")).select("__c.check", "__c.fact_rows")
    copy_rows = copies.select(F.lit("duplicate_content").alias("check"), F.col("duplicate_content").alias("fact_rows"))
    return key_rows.unionByName(copy_rows)
