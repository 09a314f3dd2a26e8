"""Exact copies of documents, found with an extendible-hash index on shared files.

Two texts are copies if they are equal once spaces, tabs and line breaks are
removed. The index holds one entry for each distinct text:

* The hash of a text is its key. Tasks that own a range of keys compare the bytes
  of texts with equal keys; different texts with one key form a chain of entries.
  Copies inside one input split are merged before the shuffle, so a text that
  fills a third of the corpus reaches its owner as one row for each split.
* Entries lie in bucket files. A directory maps the leading bits of a key to a
  bucket; a bucket with too many entries is split, and the directory doubles when
  the bucket already uses all of its bits.

``find_copies`` looks documents up through the directory and reads only the buckets
that can hold them. ``add_documents`` adds later batches: only the buckets they fall in
are written anew, split where they got too full. The new directory then takes over in one
step, so a run that was interrupted leaves the index as it was.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.batches import read_documents
from sitepulse.session import new_run_dir
from sitepulse.sources import files

MAX_DEPTH = 16  # the directory has at most 2**MAX_DEPTH slots
BUCKET_ENTRIES = 100_000
SPACES = " \t\n\x0b\x0c\r"


def without_spaces(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def text_hash(text: Column) -> Column:
    return F.sha2(without_spaces(text).cast("binary"), 256)


def slot(key: Column, depth: int) -> Column:
    """The leading ``depth`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - depth).cast("int") if depth else F.lit(0)


@dataclass
class Directory:
    """The bucket of each slot, and the folder that each bucket lies in."""

    slots: list[int] = field(default_factory=lambda: [0])
    folders: dict[int, str] = field(default_factory=dict)
    next_bucket: int = 1  # numbers are never given again

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    def replace_buckets(self, touched: set[int], entries: dict[int, int], capacity: int, folder: str,
                        max_depth: int = MAX_DEPTH) -> None:
        """Put new buckets in place of ``touched``, split until each fits or uses ``max_depth`` bits.

        ``entries`` counts their entries by the leading ``max_depth`` bits of the keys.
        """
        before = np.zeros((1 << max_depth) + 1, np.int64)
        before[np.fromiter(entries, np.int64, len(entries)) + 1] = list(entries.values())
        before = before.cumsum()
        waiting = []
        starts = np.flatnonzero(np.diff(self.slots, prepend=-1))  # the slots of a bucket lie side by side
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(self.slots)], strict=True):
            if self.slots[start] in touched:
                bits = self.depth - (end - start).bit_length() + 1
                waiting.append((start >> self.depth - bits, bits))
        while waiting:
            prefix, bits = waiting.pop()
            low, high = prefix << max_depth - bits, prefix + 1 << max_depth - bits
            if bits < max_depth and before[high] - before[low] > capacity:
                if bits == self.depth:
                    self.slots = [bucket for bucket in self.slots for _ in (0, 1)]
                waiting += [(2 * prefix, bits + 1), (2 * prefix + 1, bits + 1)]
                continue
            width = 1 << self.depth - bits
            self.slots[prefix * width:(prefix + 1) * width] = [self.next_bucket] * width
            self.folders[self.next_bucket] = folder
            self.next_bucket += 1
        self.folders = {bucket: self.folders[bucket] for bucket in set(self.slots) if bucket in self.folders}


def _versions(spark: SparkSession, index: str) -> list[int]:
    return sorted(int(name.removesuffix(".json")) for name in files.names_in(spark, f"{index}/directory")
                  if name.endswith(".json"))


def read_directory(spark: SparkSession, index: str) -> Directory:
    """The newest directory, at most 2**MAX_DEPTH slots; that of a new index has one empty bucket."""
    versions = _versions(spark, index)
    if not versions:
        return Directory()
    stored = json.loads(files.read_text(spark, f"{index}/directory/{versions[-1]}.json"))
    return Directory(stored["slots"], {int(bucket): folder for bucket, folder in stored["folders"].items()},
                     stored["next_bucket"])


def read_buckets(spark: SparkSession, index: str, directory: Directory, buckets: set[int], id_type: str) -> DataFrame:
    """The entries of some buckets; no other bucket's files are read."""
    columns = f"key bigint, text_sha256 string, points int, keep_id {id_type}, group_size bigint"
    held = sorted(buckets & directory.folders.keys())
    if not held:
        return spark.createDataFrame([], columns)
    folders = sorted({f"{index}/buckets/{directory.folders[bucket]}" for bucket in held})
    return (spark.read.schema(f"{columns}, batch string, bucket int").option("basePath", f"{index}/buckets").parquet(*folders)
            .where(F.col("bucket").isin(held)).drop("batch", "bucket"))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One entry for each distinct text: ``key, text_sha256, points, keep_id, group_size``.

    The row with the most code points in its original text is kept, then the one
    with the smallest ``doc_id``.
    """
    bare = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("points"),
                       without_spaces(F.col("text")).alias("bare"))
    return (bare.groupBy(F.xxhash64("bare").alias("key"), "bare")
            .agg(F.min(F.struct((-F.col("points")).alias("order"), "doc_id")).alias("best"),
                 F.count(F.lit(1)).alias("group_size"))
            .select("key", F.sha2(F.col("bare").cast("binary"), 256).alias("text_sha256"),
                    (-F.col("best.order")).alias("points"), F.col("best.doc_id").alias("keep_id"), "group_size"))


def _merged(entries: DataFrame) -> DataFrame:
    """Entries of equal texts from several batches as one."""
    best = F.min(F.struct((-F.col("points")).alias("order"), "keep_id"))
    return (entries.groupBy("key", "text_sha256").agg(best.alias("best"), F.sum("group_size").alias("group_size"))
            .select("key", "text_sha256", (-F.col("best.order")).alias("points"), "best.keep_id", "group_size"))


def _slots_in(keyed: DataFrame, depth: int) -> dict[int, int]:
    """Rows by the leading bits of their key, at most 2**MAX_DEPTH numbers."""
    return {row["slot"]: row["count"] for row in keyed.groupBy(slot(F.col("key"), depth).alias("slot")).count().collect()}


def add_documents(docs: DataFrame, index: str, capacity: int = BUCKET_ENTRIES) -> None:
    """Add a batch of documents to the index at ``index``, which may be new. One batch at a time.

    Texts of different batches are equal if their SHA-256 is.
    """
    spark, batch = docs.sparkSession, f"batch={uuid.uuid4().hex}"
    distinct_texts(docs).write.parquet(f"{index}/entries/{batch}")
    entries = spark.read.parquet(f"{index}/entries/{batch}")
    directory = read_directory(spark, index)
    touched = {directory.slots[at] for at in _slots_in(entries, directory.depth)}
    if touched & directory.folders.keys():
        known = read_buckets(spark, index, directory, touched, docs.schema["doc_id"].dataType.simpleString())
        _merged(known.unionByName(entries)).write.parquet(f"{index}/entries/merged-{batch}")
        entries = spark.read.parquet(f"{index}/entries/merged-{batch}")
    directory.replace_buckets(touched, _slots_in(entries, MAX_DEPTH), capacity, batch)
    buckets = spark.createDataFrame(list(enumerate(directory.slots)), "at int, bucket int")
    (entries.withColumn("at", slot(F.col("key"), directory.depth)).join(F.broadcast(buckets), "at").drop("at")
     .repartition("bucket").sortWithinPartitions("bucket", "key")
     .write.partitionBy("bucket").parquet(f"{index}/buckets/{batch}"))
    version = 1 + max(_versions(spark, index), default=0)
    files.write_new_text(spark, f"{index}/directory/{version}.json", json.dumps(
        {"slots": directory.slots, "folders": directory.folders, "next_bucket": directory.next_bucket}))


def find_copies(docs: DataFrame, index: str) -> DataFrame:
    """Per document the entry of its text: ``doc_id, keep_id, group_size, kept, text_sha256``.

    A null text counts as empty, and all empty texts are copies of each other. Rows
    that repeat a ``doc_id`` with the same text all carry the same answer. Texts that
    the index doesn't hold have no row.
    """
    spark, bare = docs.sparkSession, without_spaces(F.col("text"))
    keys = f"{new_run_dir(spark, 'exact_copies')}/keys"
    docs.select("doc_id", F.xxhash64(bare).alias("key"), text_hash(F.col("text")).alias("text_sha256")).write.parquet(keys)
    keyed, directory = spark.read.parquet(keys), read_directory(spark, index)
    wanted = {directory.slots[at] for at in _slots_in(keyed, directory.depth)}
    entries = read_buckets(spark, index, directory, wanted, docs.schema["doc_id"].dataType.simpleString())
    return (keyed.join(entries, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def group_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index every document's text and report each document's group of copies."""
    docs = read_documents(spark, tables_dir)
    index = new_run_dir(spark, "exact_copies")
    add_documents(docs, index)
    return find_copies(docs, index)
