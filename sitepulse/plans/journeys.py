"""How visitors move through sites, and which sources bring those who act.

Both reports look at a visitor's events on a site in order. A bot may send a good part of
all events, so no window spans a whole visitor: events are ordered within an hour, and the
hours, one row for each, are ordered among themselves to carry over what an hour needs
from the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.config import BUCKET_MS, COMMENT, FAVOURITE, PAGE_VIEW
from sitepulse.plans.visitors import VISIT_GAP_MS
from sitepulse.sources import tables

INTERNAL = "internal"
IN_ORDER = ("site", "visitor")


def _with_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("hour", F.expr(f"timestamp_ms div {BUCKET_MS}"))


def page_steps(events: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Per site, how often each page follows each other one within a visit, and by how many visitors.

    A view more than ``gap_ms`` after the one before starts a new visit. Visits begin with a
    step from null and end with a step to null. Views of one page at one time count once.
    """
    page = F.substring_index("sub_page", "?", 1)
    views = _with_hour(events.where(F.col("action") == PAGE_VIEW).select(*IN_ORDER, "timestamp_ms", page.alias("page")).distinct())
    view = F.struct("timestamp_ms", "page")
    by_hour = Window.partitionBy(*IN_ORDER).orderBy("hour")
    hours = (views.groupBy(*IN_ORDER, "hour").agg(F.min(view).alias("first"))
             .select(*IN_ORDER, "hour", F.lead("first").over(by_hour).alias("following"),
                     F.lag("hour").over(by_hour).isNull().alias("opens")))
    within = Window.partitionBy(*IN_ORDER, "hour").orderBy("timestamp_ms", "page")
    ordered = (views.withColumn("next_here", F.lead(view).over(within)).withColumn("leads", F.lag("page").over(within).isNull())
               .join(hours, [*IN_ORDER, "hour"])
               .withColumn("next", F.coalesce("next_here", "following")))
    nowhere = F.lit(None).cast("string")

    def step(source, target):
        return F.struct(source.alias("from_page"), target.alias("to_page"))

    goes_on = F.coalesce(F.try_subtract(F.col("next.timestamp_ms"), F.col("timestamp_ms")) <= gap_ms, F.lit(False))
    steps = F.concat(
        F.when(F.col("opens") & F.col("leads"), F.array(step(nowhere, F.col("page")))).otherwise(F.array()),
        F.when(goes_on, F.array(step(F.col("page"), F.col("next.page"))))
        .when(F.col("next").isNull(), F.array(step(F.col("page"), nowhere)))
        .otherwise(F.array(step(F.col("page"), nowhere), step(nowhere, F.col("next.page")))))
    return (ordered.select("site", "visitor", F.explode(steps).alias("step")).groupBy("site", "step.from_page", "step.to_page")
            .agg(F.count(F.lit(1)).alias("steps"), F.count_distinct("visitor").alias("visitors")))


def credited_referrers(events: DataFrame) -> DataFrame:
    """Per site and referrer: events, visitors, and the favourites and comments it is credited with.

    A favourite or comment is credited to the last referrer from outside that brought the
    visitor to the site until then, of several at the same time the first by name, and to
    ``internal`` if there was none.
    """
    named = events.withColumn("referrer", F.when(F.lower("referrer") == INTERNAL, INTERNAL).otherwise(F.col("referrer")))
    moments = _with_hour(named.groupBy(*IN_ORDER, "timestamp_ms").agg(
        F.min(F.when(F.col("referrer") != INTERNAL, F.col("referrer"))).alias("brought_by"),
        F.count_if(F.col("action") == FAVOURITE).alias("fav_count"), F.count_if(F.col("action") == COMMENT).alias("comm_count")))
    last = F.max_by("brought_by", F.when(F.col("brought_by").isNotNull(), F.col("timestamp_ms")))
    earlier = Window.partitionBy(*IN_ORDER).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy(*IN_ORDER, "hour").agg(last.alias("last")).select(
        *IN_ORDER, "hour", F.last("last", ignorenulls=True).over(earlier).alias("brought_before"))
    until_now = Window.partitionBy(*IN_ORDER, "hour").orderBy("timestamp_ms").rowsBetween(Window.unboundedPreceding, 0)
    credits = (moments.withColumn("brought_by", F.last("brought_by", ignorenulls=True).over(until_now))
               .join(hours, [*IN_ORDER, "hour"])
               .groupBy("site", F.coalesce("brought_by", "brought_before", F.lit(INTERNAL)).alias("referrer"))
               .agg(F.sum("fav_count").alias("fav_count"), F.sum("comm_count").alias("comm_count")))
    seen = named.groupBy("site", "referrer").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("visitor").alias("visitors"))
    return seen.join(credits, ["site", "referrer"], "left").select(
        "site", "referrer", "events", "visitors", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("fav_count", "comm_count")])


def page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps between the pages of every site in the archive."""
    return page_steps(tables.master_events(spark, tables_dir))


def referral_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referrers of every site in the archive and what their visitors did."""
    return credited_referrers(tables.master_events(spark, tables_dir))


# ------------------------------------------------------------ DuckDB SQL

PAGE_PATHS_SQL = """
WITH views AS (
  SELECT DISTINCT site, visitor, timestamp_ms, split_part(sub_page, '?', 1) AS page FROM master_events WHERE action = 'page_view'),
ordered AS (
  SELECT *, lag(timestamp_ms) OVER w AS before, lead(timestamp_ms) OVER w AS after, lead(page) OVER w AS next_page
  FROM views WINDOW w AS (PARTITION BY site, visitor ORDER BY timestamp_ms, page)),
steps AS (
  SELECT site, visitor, page AS from_page, CASE WHEN after - timestamp_ms <= 1800000 THEN next_page END AS to_page FROM ordered
  UNION ALL
  SELECT site, visitor, NULL, page FROM ordered WHERE before IS NULL OR timestamp_ms - before > 1800000)
SELECT site, from_page, to_page, count(*) AS steps, count(DISTINCT visitor) AS visitors FROM steps GROUP BY ALL
"""
REFERRAL_ATTRIBUTION_SQL = """
WITH named AS (
  SELECT * REPLACE (CASE WHEN lower(referrer) = 'internal' THEN 'internal' ELSE referrer END AS referrer) FROM master_events),
brought AS (
  SELECT site, visitor, timestamp_ms, min(referrer) AS referrer FROM named WHERE referrer <> 'internal' GROUP BY ALL),
credits AS (
  SELECT n.site, coalesce(b.referrer, 'internal') AS referrer, count_if(action = 'add_to_favorites') AS fav_count,
         count_if(action = 'comment') AS comm_count
  FROM named n ASOF LEFT JOIN brought b ON n.site = b.site AND n.visitor = b.visitor AND n.timestamp_ms >= b.timestamp_ms
  GROUP BY ALL)
SELECT site, referrer, count(*) AS events, count(DISTINCT visitor) AS visitors,
       CAST(coalesce(any_value(fav_count), 0) AS BIGINT) AS fav_count,
       CAST(coalesce(any_value(comm_count), 0) AS BIGINT) AS comm_count
FROM named LEFT JOIN credits USING (site, referrer) GROUP BY site, referrer
"""
