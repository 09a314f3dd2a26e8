"""Prepare web documents as training data for a language model.

Each stage takes the documents that the one before it kept. Its result is written to
the shared working folder and read again, so a lost executor never costs more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import decontamination, exact_copies, language_id, near_copies, pieces
from sitepulse.llm.batches import read_documents
from sitepulse.operators.joins import bounded_broadcast
from sitepulse.session import new_run_dir, table_path


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that their labels teach; null and letterless texts go."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The longest original of each group of equal texts, of several the smallest ``doc_id``.

    Different texts that share a ``doc_id`` are different documents. Of rows that repeat a
    ``doc_id`` with an equal text one stays. Rows without a ``doc_id`` all stay.
    """
    index = new_run_dir(spark, "exact_copies")
    exact_copies.add_documents(docs, index)
    copies = exact_copies.find_copies(docs, index).where(F.col("doc_id").isNotNull())
    copies, key = copies.withColumnRenamed("text_sha256", "__text"), ["doc_id", "__text"]
    # Both lists are worked out once, then checked for size and joined.
    repeated = copies.where("kept").groupBy(key).count().where("count > 1").select(key).checkpoint()
    dropped = copies.where("not kept").select(key).unionByName(repeated).checkpoint()
    if dropped.isEmpty():
        return docs
    marked = docs.withColumn("__text", exact_copies.text_hash(F.col("text")))
    kept = marked.join(bounded_broadcast(dropped), key, "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    row = F.struct(*[F.col(name) for name in docs.columns])
    once = (marked.join(bounded_broadcast(repeated), key, "left_semi").groupBy(key)
            .agg(F.max_by(row, F.length("text")).alias("row")).select("row.*"))
    return kept.unionByName(once)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near copies.

    Where texts share a ``doc_id``, they go only if each of them is a copy.
    """
    groups = near_copies.group_near_copies(docs).where(F.col("doc_id").isNotNull())
    copies = groups.groupBy("doc_id").agg(F.every(F.col("doc_id") != F.col("component_id")).alias("all")).where("all")
    return _without(docs, copies)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question, in its own words or with other values."""
    return decontamination.without_benchmark_items(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document with its ``piece_ids`` and the text ``decoded`` from them."""
    return pieces.encode_documents(docs, pieces.read_model())


STAGES = [
    ("language_id", identified),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("tokenization", encoded),
]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    ids = dropped.select("doc_id").checkpoint()  # worked out once, then checked for size and joined
    return docs.join(bounded_broadcast(ids), "doc_id", "left_anti").select(docs.columns)


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs, folder = read_documents(spark, tables_dir), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
