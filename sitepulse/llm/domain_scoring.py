"""Score documents by how much more a target corpus than the background predicts them.

Two models of words and of pairs of neighbouring words are counted on the target
documents and on all documents, over one vocabulary: every word of every document.
They have the same smoothing, and the background's counts are scaled to the size of
the target, so neither model gains from more data. A word's loss is the mean of its
own and of that after the word before it. A document's score is the mean over its
words of the target model's loss minus the background model's; a negative score
means target-like text.

The models grow with the corpus, so no task ever holds them. Every document sends its
words and pairs to the part of the model that they belong to, once and packed. There
they are counted, and the counts go back to the documents. Words and pairs that make
up a fixed share of the corpus would crowd a single part. There can't be many, so they
are counted beforehand, and all tasks know their losses.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitepulse.llm.batches import PART_ROWS, read_documents
from sitepulse.operators.joins import bounded_broadcast
from sitepulse.session import table_path

PRIOR = 4.0  # weight of an equal chance for all words, in words
FREQUENT = 500_000  # a word or pair is frequent if it is one in so many
SEARCHED = 5_000  # documents that are searched for frequent words and pairs
COUNTED = 1 << 21  # words and pairs that a task adds up or packs before it passes them on
MODEL_PART = 1 << 21  # words and pairs of the corpus for each part of the model

#: Scripts without spaces between words; each of their characters counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORDS = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]|[^\w\s]+")


def grams(text: str | None) -> np.ndarray:
    """Codes of the words of a text, even ones, and then of as many pairs, odd ones.

    The end of the text counts as a word, 0, which also stands before the first one.
    A text without words has no codes.
    """
    found = WORDS.findall((text or "").lower())
    if not found:
        return np.empty(0, np.int64)
    words = np.zeros(len(found) + 1, np.uint64)
    words[:-1] = [xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) for word in found]
    words &= np.uint64(2 ** 64 - 2)
    pairs = (np.roll(words, 1) * np.uint64(0x9E3779B97F4A7C15) + words) * np.uint64(0xD6E8FEB86659FD93)
    return np.concatenate([words, pairs ^ pairs >> np.uint64(32) | np.uint64(1)]).view(np.int64)


def pack(numbers: np.ndarray) -> bytes:
    """Small numbers, lowest bytes first, so that the zeros of the others take no space once compressed."""
    return numbers.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer() or b"", np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()


def find(known: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes are among the sorted ``known`` ones, and the places of those."""
    if not len(known):
        return np.zeros(len(codes), bool), np.empty(0, np.int64)
    place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    is_known = known[place] == codes
    return is_known, place[is_known]


def count_grams(docs: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """``code, is_known, seen, target`` over ``text`` and the boolean ``is_target``.

    With ``known``, sorted codes, only these and all words are counted.
    """
    def added_up(found: list[np.ndarray], in_target: list[np.ndarray]) -> pa.RecordBatch:
        codes, place, seen = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        target = np.bincount(place, np.concatenate(in_target), len(codes)).astype(np.int64)
        is_known = np.ones(len(codes), bool) if known is None else find(known, codes)[0]
        kept = is_known | (codes % 2 == 0)
        return pa.RecordBatch.from_arrays([pa.array(column[kept]) for column in (codes, is_known, seen, target)],
                                          ["code", "is_known", "seen", "target"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, in_target, size = [], [], 0
        for batch in batches:
            for text, is_target in zip(*batch.columns, strict=True):
                found.append(grams(text.as_py()))
                in_target.append(np.full(len(found[-1]), bool(is_target.as_py())))
                size += len(found[-1])
                if size >= COUNTED:
                    yield added_up(found, in_target)
                    found, in_target, size = [], [], 0
        if size:
            yield added_up(found, in_target)

    return (docs.select("text", "is_target").mapInArrow(run, "code bigint, is_known boolean, seen bigint, target bigint")
            .groupBy("code", "is_known").agg(F.sum("seen").alias("seen"), F.sum("target").alias("target")))


def frequent_grams(docs: DataFrame) -> np.ndarray:
    """Sorted codes that are frequent in some of the documents.

    They only decide where a word or pair is counted, never its count.
    """
    some = docs.sample(min(1.0, SEARCHED / max(1, docs.count())), seed=0)
    totals = Observation()
    counts = count_grams(some).observe(totals, F.sum(F.when(F.col("code") % 2 == 0, F.col("seen"))).alias("seen"))
    often = counts.where("seen > 1").select("code", "seen").toPandas()
    return np.sort(often["code"][often["seen"] >= (totals.get.get("seen") or 0) / FREQUENT].to_numpy(np.int64))


def loss(is_word: np.ndarray, counts: np.ndarray, size: float, vocabulary: int) -> np.ndarray:
    """What words and pairs add to the loss of their document, in bits.

    The chance of a word is its share of all words, and after another word the share of
    the pair in all pairs that begin with that word. The divisor of the second goes with
    the word that begins the pair, so each part needs one count only.
    """
    least = PRIOR / vocabulary
    share = np.log2(counts + least)
    return np.where(is_word, np.log2(counts + PRIOR) + np.log2(size + PRIOR) - share, -share) / 2


Losses = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def pack_grams(docs: DataFrame, known: np.ndarray, known_losses: tuple[np.ndarray, np.ndarray], parts: int) -> DataFrame:
    """A line for each document, and for each part of the model lines with the codes that belong there.

    Neighbouring documents make up a ``chunk``, named after the ``row`` of its first one. A
    document's line has its ``doc_id``, ``n_words`` and the losses of its known codes, ``own``
    in the target model and ``other`` in the background's. The other lines have packed ``codes``
    of a chunk, and for each code in ``owners`` its document's place in the chunk, doubled,
    plus 1 if that is a target document.
    """
    sent = docs.sparkSession.sparkContext.broadcast((known, *known_losses))
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = (f"part int, chunk bigint, row bigint, doc_id {kind}, n_words bigint, own double, other double, "
               "codes binary, owners binary")
    target = to_arrow_schema(StructType.fromDDL(columns))

    def batch_of(length: int, **values: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values[field.name], field.type) if field.name in values else pa.nulls(length, field.type)
             for field in target], schema=target)

    def packed(rows: list[int], doc_ids: list, in_target: list[int], found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        known, by_target, by_background = sent.value
        sizes, codes = np.array([len(each) for each in found]), np.concatenate(found)
        index = np.repeat(np.arange(len(rows), dtype=np.int32), sizes)
        is_known, place = find(known, codes)
        own, other = (np.bincount(index[is_known], losses[place], len(rows)) for losses in (by_target, by_background))
        yield batch_of(len(rows), part=np.array(rows) % parts, chunk=np.full(len(rows), rows[0]), row=rows, doc_id=doc_ids,
                       n_words=sizes // 2, own=own, other=other)
        codes, owners = codes[~is_known], (2 * index + np.array(in_target, np.int32)[index])[~is_known]
        part = (codes.view(np.uint64) >> np.uint64(33)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")  # the codes of a document stay together
        used, first = np.unique(part[order], return_index=True)
        if len(used):
            yield batch_of(len(used), part=used, chunk=np.full(len(used), rows[0]),
                           codes=[each.tobytes() for each in np.split(codes[order], first[1:])],
                           owners=[pack(each) for each in np.split(owners[order], first[1:])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in (batch.slice(at, PART_ROWS) for batch in batches for at in range(0, batch.num_rows, PART_ROWS)):
            for row, doc_id, text, is_target in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                held.append((row, doc_id, is_target, grams(text)))
                size += len(held[-1][-1])
                if size >= COUNTED:
                    yield from packed(*map(list, zip(*held, strict=True)))
                    held, size = [], 0
        if held:
            yield from packed(*map(list, zip(*held, strict=True)))

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                       F.coalesce("is_target", F.lit(False)).cast("int").alias("is_target")).mapInArrow(run, columns)


def count_packed(packed: DataFrame) -> DataFrame:
    """The lines of ``pack_grams`` with counts for codes: packed ``is_word``, ``seen`` and ``target``, in the same order."""
    schema = StructType([*(field for field in packed.schema if field.name not in ("part", "codes")),
                         *StructType.fromDDL("is_word binary, seen binary, target binary")])
    target = to_arrow_schema(schema)

    def run(part: pa.Table) -> pa.Table:
        found = [np.frombuffer(each.as_buffer() or b"", np.int64) for each in part["codes"]]
        in_target = np.concatenate([unpack(each) for each in part["owners"]]) & 1
        codes, place, seen = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        ends = np.cumsum([len(each) for each in found])[:-1]
        for name, counts in (("is_word", codes % 2 == 0), ("seen", seen), ("target", np.bincount(place, in_target, len(codes)))):
            part = part.append_column(name, pa.array([pack(each) for each in np.split(counts[place], ends)], pa.binary()))
        return part.select(target.names).cast(target)

    return packed.groupBy("part").applyInArrow(run, schema)


def add_up_losses(counted: DataFrame, losses: Losses) -> DataFrame:
    """``doc_id, n_words, own, other`` for each document, over all its words and pairs."""
    schema = StructType([counted.schema[name] for name in ("doc_id", "n_words", "own", "other")])
    target = to_arrow_schema(schema)

    def run(chunk: pa.Table) -> pa.Table:
        documents, lines = chunk.filter(chunk["row"].is_valid()), chunk.filter(chunk["row"].is_null())
        place = documents["row"].to_numpy() - documents["chunk"].to_numpy()
        sums = np.zeros((2, len(place)))
        for line in zip(*(lines[name] for name in ("owners", "is_word", "seen", "target")), strict=True):
            owners, is_word, seen, in_target = map(unpack, line)
            sums += [np.bincount(owners >> 1, each, len(place)) for each in losses(is_word == 1, seen, in_target)]
        own, other = (documents[name].to_numpy() + each[place] for name, each in zip(("own", "other"), sums, strict=True))
        return pa.table([documents["doc_id"], documents["n_words"], pa.array(own), pa.array(other)], names=target.names).cast(target)

    return counted.groupBy("chunk").applyInArrow(run, schema)


def score_documents(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` for each document.

    ``target_ids`` holds the ``doc_id`` of the target documents. Losses are bits for
    each word; the end of a text counts as one. Texts without words score 0. Without
    target text both models are equal and every score is 0. Repeated rows count each time.
    """
    marked = docs.select("doc_id", "text").join(
        bounded_broadcast(target_ids.select("doc_id").distinct()).withColumn("is_target", F.lit(True)), "doc_id", "left")
    is_word, totals = F.col("code") % 2 == 0, Observation()
    counts = count_grams(marked, frequent_grams(marked)).observe(
        totals, F.count_if(is_word).alias("vocabulary"), F.sum(F.when(is_word, F.col("seen"))).alias("seen"),
        F.sum(F.when(is_word, F.col("target"))).alias("target")).where("is_known").toPandas().sort_values("code")
    vocabulary, seen, target = (totals.get.get(name) or 0 for name in ("vocabulary", "seen", "target"))
    size, share = (target, target / seen) if target else (seen, 1.0)

    def losses(is_word: np.ndarray, seen: np.ndarray, in_target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (loss(is_word, in_target if target else seen, size, max(1, vocabulary)),
                loss(is_word, seen * share, size, max(1, vocabulary)))

    known = counts["code"].to_numpy(np.int64)
    known_losses = losses(known % 2 == 0, counts["seen"].to_numpy(np.int64), counts["target"].to_numpy(np.int64))
    packed = pack_grams(marked, known, known_losses, 1 + 2 * seen // MODEL_PART)
    return (add_up_losses(count_packed(packed), losses)
            .select("doc_id", "n_words", (F.col("own") / F.greatest("n_words", F.lit(1))).alias("target_loss"),
                    (F.col("other") / F.greatest("n_words", F.lit(1))).alias("background_loss"))
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))


def score_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents against those labelled as good and not toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return score_documents(read_documents(spark, tables_dir),
                           labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)))
