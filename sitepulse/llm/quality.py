"""Score the quality of documents with a factorisation machine, learned from labelled ones.

A document becomes a sparse vector: its words and signs, hashed; statistics of its
structure such as the shares of signs, capitals, repeated words and repeated lines, each
put into a bin; and numbers known beside the text. The machine has a weight for each
feature and a short vector for each, and the product of two features' vectors is the
weight of the pair. So it learns, say, that few different words are bad in a short text
only. The sum over all pairs is half of the squared sum less the sum of squares, which
takes time in proportion to the features, not the pairs.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.batches import flat_map_rows, map_rows, read_documents
from sitepulse.session import table_path

WORDS = 1 << 16  # hashed words and signs
BINS = 24  # of each statistic
RANK = 8  # length of a feature's vector
LABEL_ROWS = 4_000  # labelled documents of each kind that the machine learns from, about
METADATA = ("n_chars",)  # numeric columns beside the text
TOKEN = re.compile(r"\w+|[^\w\s]+")


def _share_bin(part: float, whole: float) -> int:
    """Bins that are narrow near 0 and near 1."""
    share = part / whole if whole else 0.0
    return round(min(11, 12 * share ** 0.5)) if share <= 0.5 else 23 - round(min(11, 12 * (1 - share) ** 0.5))


def _size_bin(size: float | None) -> int:
    """The binary order of magnitude; the last bin is for what is unknown."""
    return BINS - 1 if size is None or size != size else min(BINS - 2, int(max(0, size)).bit_length())


def statistics(text: str, tokens: Counter) -> list[int]:
    """The bin of each statistic of a text's structure."""
    words = sum(tokens.values())
    letters = sum(map(str.isalpha, text))
    lines = [line for line in text.split("\n") if line]
    signs = sum(len(token) * times for token, times in tokens.items() if not (token[0].isalnum() or token[0] == "_"))
    return [
        _size_bin(words),
        _size_bin(len(lines)),
        _size_bin(8 * words / max(1, len(lines))),
        _size_bin(4 * letters / max(1, words)),
        _share_bin(signs, len(text)),
        _share_bin(sum(map(str.isdigit, text)), len(text)),
        _share_bin(sum(map(str.isupper, text)), letters),
        _share_bin(len(tokens), words),
        _share_bin(max(tokens.values(), default=0), words),
        _share_bin(len(set(lines)), len(lines)),
    ]


def features(text: str | None, known: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a document's features; ``known`` holds the numbers beside its text."""
    text = text or ""
    tokens = Counter(TOKEN.findall(text))
    hashed: dict[int, int] = {}
    for token, times in tokens.items():
        place = zlib.crc32(token.lower().encode()) % WORDS
        hashed[place] = hashed.get(place, 0) + times
    weights = 1 + np.log(np.fromiter(hashed.values(), float, len(hashed)))
    bins = [*statistics(text, tokens), *map(_size_bin, known)]
    places = np.concatenate([np.fromiter(hashed, np.int64, len(hashed)), WORDS + np.arange(len(bins)) * BINS + bins])
    return places, np.concatenate([weights / (np.sqrt(weights @ weights) or 1), np.full(len(bins), 0.5)])


@dataclass
class QualityModel:
    """``single`` has a weight for each feature, ``pairs`` a vector for each."""

    bias: float
    single: np.ndarray
    pairs: np.ndarray

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        """The chance that the document is good."""
        parts = self.pairs[places] * values[:, None]
        sums = parts.sum(axis=0)
        total = self.bias + self.single[places] @ values + (sums @ sums - (parts * parts).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray, int, float]], size: int, rate: float = 0.1,
                shrink: float = 1e-5, passes: int = 6) -> QualityModel:
    """Learn from ``(places, values, label, weight)`` rows by gradient steps that shorten with use."""
    draw = np.random.default_rng(0)
    model = QualityModel(0.0, np.zeros(size), draw.normal(0, 0.05, (size, RANK)))
    used, used_pairs, used_bias = np.full(size, 1e-2), np.full((size, RANK), 1e-2), 1e-2
    for _ in range(passes):
        for at in draw.permutation(len(rows)):
            places, values, label, weight = rows[at]
            error = weight * (model.score(places, values) - label)
            own = model.pairs[places]
            sums = values @ own
            slope = error * values + shrink * model.single[places]
            slope_pairs = error * values[:, None] * (sums - own * values[:, None]) + shrink * own
            used[places] += slope ** 2
            used_pairs[places] += slope_pairs ** 2
            used_bias += error ** 2
            model.single[places] -= rate * slope / np.sqrt(used[places])
            model.pairs[places] -= rate * slope_pairs / np.sqrt(used_pairs[places])
            model.bias -= rate * error / used_bias ** 0.5
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = METADATA,
                  label_rows: int = LABEL_ROWS) -> QualityModel:
    """Learn from the documents that ``labels`` (``doc_id, quality``) marks as good (1) or bad (0).

    About ``label_rows`` labels of each kind are drawn by a hash of ``doc_id``. Each row
    then counts for as many as its kind has more than were drawn, so scores stay chances.
    Without labels every score is one half.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sizes = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    share = reduce(lambda rest, kind: F.when(F.col("quality") == kind, min(1.0, label_rows / sizes[kind])).otherwise(rest),
                   sizes, F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20)) / (1 << 20)
    drawn = known.where(draw < share)  # bounded by label_rows, so it can be sent to every task

    def vectors() -> Callable:
        def row(doc_id, quality, text, *numbers):
            places, values = features(text, numbers)
            return ((str(doc_id), quality, places.astype("<i4").tobytes(), values.tobytes()),)
        return row

    sample = flat_map_rows(
        docs.select("doc_id", "text", *metadata).join(F.broadcast(drawn), "doc_id").select("doc_id", "quality", "text", *metadata),
        vectors, "doc_id string, quality int, places binary, values binary").collect()
    common = max(max(1.0, size / label_rows) for size in sizes.values()) if sizes else 1.0
    rows = [(np.frombuffer(row["places"], "<i4"), np.frombuffer(row["values"]), row["quality"],
             max(1.0, sizes[row["quality"]] / label_rows) / common)
            for row in sorted(sample, key=lambda row: (row["doc_id"], row["quality"], row["places"]))]
    size = WORDS + (len(statistics("", Counter())) + len(metadata)) * BINS
    if not rows:
        return QualityModel(0.0, np.zeros(size), np.zeros((size, RANK)))
    return fit_machine(rows, size)


def score_quality(docs: DataFrame, model: QualityModel, metadata: tuple[str, ...] = METADATA) -> DataFrame:
    """``doc_id, score`` for each row, from its whole text and ``metadata``.

    A null text counts as empty and is scored like any other; unknown metadata has a
    feature of its own. Equal rows get equal scores.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text", *metadata),
                    lambda: lambda doc_id, text, *numbers: (doc_id, model.score(*features(text, numbers))),
                    f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by ``doc_id``, is kept from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def classify_quality(spark: SparkSession, tables_dir: str, least_score: float = 0.7) -> DataFrame:
    """Score every document; a quarter of them took no part in training."""
    docs, labels = read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels"))
    model = learn_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= least_score).cast("int").alias("predicted"))
