"""Allow or block web pages by their URL.

Site rules come first: a rule names a host, with all its subdomains, and the start
of a path. Pages without a rule are blocked if their canonical URL is on a list.

The list may be long and few pages are on it. A blocked Bloom filter of the listed
URLs answers most pages: each URL sets a few bits of one 64-bit block, so a page
needs a look at one block only. Pages that may be listed are joined with the list
itself, which removes the filter's false positives. Everything is built from column
functions and joins.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.session import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host, path and verdict of the standing site rules; the longest that fits decides.
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

#: Words in the names of hosts that are not wanted, by kind.
UNWANTED_HOSTS = {
    "gambling": "casino|casinos|bet|bets|betting|poker|slots",
    "pills": "pill|pills|pharmacy",
    "ad tracking": "ad|ads|adserver|track|tracker|tracking",
    "adult": "adult|porn|sex|xxx",
    "link farm": "spam|farm|linkfarm",
}

BITS_SET = 4  # of a block's 64, for each URL
BLOCK_URLS = 5  # URLs to a block, on average
MAX_BLOCKS = 1 << 22  # the filter takes 32 MB of bits at most; a longer list only passes more pages on


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    start = F.locate("://", url)
    return F.coalesce(F.when(start > 0, F.substring(url, start + 3, F.length(url))), F.lit(""))


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(after_scheme(url), r"(?s)^[^/?#]*([^?#]*)", 1)


def canonical_url(host: Column, path: Column) -> Column:
    """Host without ``www.`` and path without a slash at its end; no scheme, query or fragment."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def deciding_rule(host: Column, path: Column, rules=SITE_RULES) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, or null."""
    def fits(rule_host: str, rule_path: str) -> Column:
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)

    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        found = F.when(fits(rule_host, rule_path), F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                                            F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _bits(url: Column) -> Column:
    """A block with the URL's bits set."""
    spread = F.xxhash64(url, F.lit("bits"))
    places = [F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS_SET)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("bigint"), place) for place in places])


def filter_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The Bloom filter of ``listed.canonical``: ``block, bits``, at most ``blocks`` rows."""
    return (listed.groupBy(_block(F.col("canonical"), blocks).alias("block"))
            .agg(F.bit_or(_bits(F.col("canonical"))).alias("bits")))


def judge_urls(pages: DataFrame, listed: DataFrame, rules=SITE_RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page.

    ``listed`` has the blocked URLs in ``url``, in any spelling and any number of
    times. A null URL, or one without ``://``, has an empty host and path; no rule
    fits it and it is allowed. Repeated pages each get their verdict.
    """
    judged = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
              .withColumn("decided", deciding_rule(F.col("host"), F.col("path"), rules))
              .withColumn("canonical", canonical_url(F.col("host"), F.col("path"))))
    known = (listed.select(canonical_url(url_host(F.col("url")), url_path(F.col("url"))).alias("canonical"))
             .where(F.col("canonical") != "").distinct())
    blocks = min(MAX_BLOCKS, max(1, math.ceil(known.count() / BLOCK_URLS)))
    answered = (judged.withColumn("block", _block(F.col("canonical"), blocks))
                .join(F.broadcast(filter_blocks(known, blocks)), "block", "left")
                .withColumn("maybe", F.col("decided").isNull() & F.coalesce(
                    F.col("bits").bitwiseAND(_bits(F.col("canonical"))) == _bits(F.col("canonical")), F.lit(False))))
    certain = answered.where(~F.col("maybe")).withColumn("listed", F.lit(False))
    checked = (answered.where("maybe")
               .join(known.withColumn("listed", F.lit(True)), "canonical", "left"))
    columns = ("page_id", "host", "path", "decided", "listed")
    return certain.select(*columns).unionByName(checked.select(*columns)).select(
        "page_id", "host", "path", F.col("decided.rule").alias("rule"),
        F.coalesce("decided.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))


def unwanted_urls(pages: DataFrame) -> DataFrame:
    """``url`` of the pages on hosts of every unwanted kind."""
    return pages.where(url_host(F.col("url")).rlike(
        rf"(^|[.-])({'|'.join(UNWANTED_HOSTS.values())})([.-]|$)")).select("url")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all pages; those on unwanted hosts form the list to block."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return judge_urls(pages, unwanted_urls(pages))
