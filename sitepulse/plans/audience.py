"""How many visitors sites have over days, weeks and months, and which they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.config import DAY_MS
from sitepulse.sources import tables

WINDOW_DAYS = (1, 7, 30)


def active_visitors(events: DataFrame, window_days: tuple[int, ...] = WINDOW_DAYS) -> DataFrame:
    """Per site and day, the exact distinct visitors of the last so many days, for each of ``window_days``.

    A visitor who comes on some day is active from then on, until the window has passed or
    the next day on which they come, whichever is first. So each such day adds one at its
    start and takes one at its end, and a running sum over a site's days counts every
    visitor once. No event is repeated for the windows it falls in. Days without a visitor
    in the longest window have no row; none lies beyond the newest day of all events.
    """
    day = F.expr(f"timestamp_ms div {DAY_MS}")
    days = events.select("site", "visitor", day.alias("day")).distinct()
    again = F.lead("day").over(Window.partitionBy("site", "visitor").orderBy("day"))
    names = [f"visitors_{length}d" for length in window_days]

    def step(at: Column, **changes: int) -> Column:
        return F.struct(at.alias("day"), *[F.lit(changes.get(name, 0)).alias(name) for name in names])

    ends = [step(F.least(F.col("day") + length, F.col("again")), **{name: -1})  # least skips a null
            for name, length in zip(names, window_days, strict=True)]
    changes = days.withColumn("again", again).select("site", F.explode(F.array(
        step(F.col("day"), **dict.fromkeys(names, 1)), *ends)).alias("step"))
    steps = changes.groupBy("site", "step.day").agg(*[F.sum(f"step.{name}").alias(name) for name in names])
    by_day = Window.partitionBy("site").orderBy("day")
    totals = steps.select("site", "day", F.lead("day").over(by_day).alias("until"), *[
        F.sum(name).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias(name) for name in names])
    newest = events.agg(F.max(day).alias("newest"))  # one row
    # Between two changes the numbers stay; with a visitor around that is for the longest window at most.
    stretch = F.sequence(F.col("day"), F.least(F.col("until") - 1, F.col("newest")))
    return (totals.where(F.col(names[-1]) > 0).join(F.broadcast(newest)).where(F.col("day") <= F.col("newest"))
            .select("site", F.explode(stretch).alias("day"), *names)
            .select("site", (F.col("day") * DAY_MS).alias("day"), *names))


def audience_overlaps(events: DataFrame) -> DataFrame:
    """Every two sites with common visitors: their audiences' sizes, the visitors in both and the similarity.

    Visitors of exactly the same sites are counted first. Pairs of sites are then formed once for
    each such set and added up in the task that forms them, so pairs aren't shuffled for every visitor.
    """
    audiences = events.select("site", "visitor").distinct()
    sets = (audiences.groupBy("visitor").agg(F.sort_array(F.collect_list("site")).alias("sites"))
            .groupBy("sites").agg(F.count(F.lit(1)).alias("visitors")))
    pairs = (sets.where(F.size("sites") > 1).select("sites", "visitors", F.posexplode("sites").alias("at", "site_a"))
             .select("visitors", "site_a", F.explode(F.slice("sites", F.col("at") + 2, F.size("sites"))).alias("site_b"))
             .groupBy("site_a", "site_b").agg(F.sum("visitors").alias("common_visitors")))
    sizes = audiences.groupBy("site").agg(F.count(F.lit(1)).alias("visitors"))

    def size_of(side: str) -> DataFrame:
        return sizes.select(F.col("site").alias(f"site_{side}"), F.col("visitors").alias(f"visitors_{side}"))

    return pairs.join(size_of("a"), "site_a").join(size_of("b"), "site_b").select(
        "site_a", "site_b", "visitors_a", "visitors_b", "common_visitors",
        (F.col("common_visitors") / (F.col("visitors_a") + F.col("visitors_b") - F.col("common_visitors"))).alias("similarity"))


def active_visitors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active visitors of every site in the archive."""
    return active_visitors(tables.master_events(spark, tables_dir))


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites of the archive that share visitors."""
    return audience_overlaps(tables.master_events(spark, tables_dir))


# ------------------------------------------------------------ DuckDB SQL

ACTIVE_VISITORS_SQL = """
WITH days AS (SELECT DISTINCT site, visitor, timestamp_ms - timestamp_ms % 86400000 AS day FROM master_events),
calendar AS (
  SELECT DISTINCT site, day + later * 86400000 AS day FROM days, range(30) AS r(later)
  WHERE day + later * 86400000 <= (SELECT max(day) FROM days))
SELECT c.site, c.day,
       count(DISTINCT visitor) FILTER (d.day = c.day) AS visitors_1d,
       count(DISTINCT visitor) FILTER (d.day > c.day - 604800000) AS visitors_7d,
       count(DISTINCT visitor) AS visitors_30d
FROM calendar c JOIN days d ON d.site = c.site AND d.day <= c.day AND d.day > c.day - 2592000000
GROUP BY c.site, c.day
"""
AUDIENCE_OVERLAP_SQL = """
WITH audiences AS (SELECT DISTINCT site, visitor FROM master_events),
sizes AS (SELECT site, count(*) AS visitors FROM audiences GROUP BY site),
common AS (
  SELECT a.site AS site_a, b.site AS site_b, count(*) AS common_visitors
  FROM audiences a JOIN audiences b ON a.visitor = b.visitor AND a.site < b.site GROUP BY ALL)
SELECT site_a, site_b, a.visitors AS visitors_a, b.visitors AS visitors_b, common_visitors,
       common_visitors / (a.visitors + b.visitors - common_visitors) AS similarity
FROM common JOIN sizes a ON a.site = site_a JOIN sizes b ON b.site = site_b
"""
