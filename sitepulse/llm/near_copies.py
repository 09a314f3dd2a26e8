"""Near copies of documents: SimHash fingerprints joined in binary tries.

A document's fingerprint has 64 bits, one for each bit that is set in most hashes
of its word shingles. Documents whose fingerprints differ in few bits are linked,
and linked documents form groups.

One trie over the whole corpus would sit in one task. The 64 bits are cut into
blocks instead, two more than may differ: then at least two blocks are equal, and
for each choice of two blocks the fingerprints that share them form a trie of their
own. Tries are joined with themselves, many in one task. A trie with too many
fingerprints is dealt out as pairs of its parts. Equal fingerprints are merged
first, and each task reports one link for each fingerprint, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.batches import map_rows, read_documents
from sitepulse.llm.bit_trie import link_close
from sitepulse.llm.components import component_roots

SHINGLE_WORDS = 3
MAX_DIFFERING = 3
HASH_SEED = 42
TRIE_PRINTS = 1 << 16  # more fingerprints than this in one trie are dealt out in parts
TASK_ROWS = 1 << 19  # a task joins about this many trie rows at a time


def simhash(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, unsigned; zero if it has no word.

    Words are split at ASCII white space and A-Z is lower-cased. A text with fewer
    words than a shingle is one shingle. Repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_each)))) if len(words) >= words_each \
        else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], dtype=np.uint64)
    total = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                for part in np.array_split(hashes, len(hashes) // 1_000_000 + 1))
    return int.from_bytes(np.packbits(total * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print``: each document's fingerprint as a signed 64-bit number."""
    def make():
        def row(doc_id, text):
            value = simhash(text, words_each)
            return doc_id, value - (1 << 64) if value >> 63 else value
        return row

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), make, f"doc_id {kind}, print bigint")


def _block_choices(max_differing: int) -> list[int]:
    """Masks of two blocks each; fingerprints within the limit are equal under one of them."""
    bounds = [round(i * 64 / (max_differing + 2)) for i in range(max_differing + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def close_links(prints: DataFrame, max_differing: int = MAX_DIFFERING) -> DataFrame:
    """Links ``print, other`` that connect all distinct fingerprints within the limit.

    In each trie a fingerprint is linked to the smallest one that it reaches there.
    """
    keyed = prints.select("print", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(mask)) for mask in _block_choices(max_differing)])).alias("choice", "shared"))
    parts = (keyed.groupBy("choice", "shared").count().where(F.col("count") > TRIE_PRINTS)
             .select("choice", "shared", F.ceil(F.col("count") / TRIE_PRINTS).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    dealt = (keyed.join(parts, ["choice", "shared"], "left").fillna(1, ["parts"])
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("choice", "shared", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                     # sorted as unsigned numbers
                     F.col("print").bitwiseXOR(F.lit(-(1 << 63))).alias("print")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            *keys, value = columns
            value = value.view(np.uint64) ^ np.uint64(1 << 63)
            new = np.zeros(len(value), bool)
            for key in keys:
                new[1:] |= key[1:] != key[:-1]
            roots = link_close(value, np.cumsum(new), max_differing)
            moved = roots != np.arange(len(roots))
            return pa.RecordBatch.from_arrays([pa.array(value[moved].view(np.int64)),
                                               pa.array(value[roots[moved]].view(np.int64))], ["print", "other"])

        for batch in batches:
            held.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            if sum(len(columns[0]) for columns in held) < TASK_ROWS:
                continue
            rows = [np.concatenate(column) for column in zip(*held, strict=True)]
            last = np.ones(len(rows[0]), bool)
            for key in rows[:-1]:
                last &= key == key[-1]
            cut = int(np.argmax(last))  # the last trie may go on in the next batch
            held = [[column[cut:] for column in rows]]
            if cut:
                yield links([column[:cut] for column in rows])
        if held:
            yield links([np.concatenate(column) for column in zip(*held, strict=True)])

    return (dealt.repartition("choice", "shared", "a", "b").sortWithinPartitions("choice", "shared", "a", "b", "print")
            .mapInArrow(join, "print bigint, other bigint"))


def group_near_copies(docs: DataFrame, words_each: int = SHINGLE_WORDS,
                      max_differing: int = MAX_DIFFERING) -> DataFrame:
    """Per document ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own
    included. Texts without words, null ones too, have fingerprint zero and are
    linked like any other. Repeated rows get equal answers.
    """
    marked = fingerprints(docs, words_each).checkpoint()
    first = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = component_roots(close_links(first.select("print"), max_differing), "print", "other")
    rooted = (first.join(roots.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    components = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return (marked.join(components.select("print", "component_id"), "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by near-equal fingerprints of three-word shingles."""
    return group_near_copies(read_documents(spark, tables_dir))
