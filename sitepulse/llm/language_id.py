"""Language identification, learned from the documents' own labels.

A text becomes counts of its character sequences of one to three letters, weighted
by how few documents hold them (TF-IDF). A sparse multinomial logistic regression
learns the languages with the follow-the-regularised-leader rule and elastic-net
penalties. A temperature, fitted on rows the regression did not see, turns its
scores into probabilities.

Document frequencies cover all training documents. The regression is fitted on a
bounded sample of labelled rows; its bounds are parameters of ``learn_languages``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.batches import flat_map_rows, keep_rows, map_rows, read_documents

FEATURES = 1 << 15  # hashed character sequences
LANGUAGE_ROWS = 600  # labelled rows of each language that the regression learns from
MAX_LANGUAGES = 200  # the most frequent labels are learned
PASSES = 4
UNKNOWN = "und"


@cache
def lower_letters() -> np.ndarray:
    """The lower-case form of each code point that is a letter, 0 for all others."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(len(table)):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


class Letters:
    """Counts the letter sequences of a text."""

    def __init__(self):
        self.lower = lower_letters()

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """The features present and how often; None if the text has no letter."""
        codes = self.lower[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
        if not codes.any():
            return None
        single = codes * np.uint32(0x9E3779B1)
        double = (single[:-1] ^ codes[1:]) * np.uint32(0x85EBCA6B)
        triple = (double[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE35)
        inside = codes != 0  # a sequence needs a letter in second place, or in first
        hashes = np.concatenate([single[inside], double[inside[1:] | inside[:-1]], triple[inside[1:-1]]])
        counts = np.bincount(hashes >> np.uint32(17), minlength=FEATURES)
        present = np.flatnonzero(counts)
        return present, counts[present]


@dataclass
class LanguageModel:
    """``weights`` has a row for each language; ``rarity`` is the inverse document frequency."""

    languages: list[str]
    weights: np.ndarray
    rarity: np.ndarray
    temperature: float

    def vector(self, present: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.rarity[present]
        return values / (np.sqrt(values @ values) or 1)

    def predict(self, found: tuple[np.ndarray, np.ndarray] | None) -> tuple[str, float]:
        if found is None or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax(self.weights[:, found[0]] @ self.vector(*found) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(min(1.0, chances[best]))


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=0))
    return raised / raised.sum(axis=0)


def fit_regression(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rate: float = 0.5,
                   l1: float = 1e-3, l2: float = 1e-3, passes: int = PASSES) -> np.ndarray:
    """Follow the regularised leader over ``(features, values, class)`` rows.

    ``l1`` leaves weights of weak features at exactly zero; ``l2`` shrinks the others.
    """
    lead, squares = np.zeros((classes, FEATURES)), np.zeros((classes, FEATURES))

    def solved(lead: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return -np.sign(lead) * np.maximum(np.abs(lead) - l1, 0) / ((1 + np.sqrt(squares)) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for at in order.permutation(len(rows)):
            features, values, truth = rows[at]
            own_lead, own_squares = lead[:, features], squares[:, features]
            weights = solved(own_lead, own_squares)
            error = softmax(weights @ values)
            error[truth] -= 1
            slope = error[:, None] * values
            grown = own_squares + slope ** 2
            lead[:, features] = own_lead + slope - (np.sqrt(grown) - np.sqrt(own_squares)) / rate * weights
            squares[:, features] = grown
    return solved(lead, squares)


def fit_temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of ``scores`` (rows by classes) under which the true classes are likeliest.

    Each row counts a little for every class, as if one more row had been wrong, so
    that a sample without errors doesn't make every answer certain.
    """
    rows, classes = scores.shape
    wanted = np.full((classes, rows), 1 / (rows + 2) / classes)
    wanted[truth, np.arange(rows)] += 1 - 1 / (rows + 2)
    choices = np.geomspace(0.01, 100, 201)
    losses = [-(wanted * np.log(softmax(scores.T / t) + 1e-300)).sum() for t in choices]
    return float(choices[int(np.argmin(losses))])


def feature_documents(docs: DataFrame) -> DataFrame:
    """``feature, documents`` once for each task; ``FEATURES`` itself counts all documents with letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, documents = Letters(), np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = letters.count(text)
                if found is not None:
                    documents[found[0]] += 1
                    documents[FEATURES] += 1
        present = np.flatnonzero(documents)
        yield pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), pa.array(documents[present])],
                                         ["feature", "documents"])

    return docs.select("text").mapInArrow(run, "feature int, documents bigint")


def learn_languages(docs: DataFrame, language_rows: int = LANGUAGE_ROWS,
                    max_languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of ``docs``.

    About ``language_rows`` rows of each of the ``max_languages`` most frequent
    languages are drawn by a hash of ``doc_id``. A fifth of them only sets the
    temperature. Repeated rows are drawn together.
    Without labelled text the model answers ``und``.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in
             labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()}
    frequency = np.zeros(FEATURES + 1)
    for row in feature_documents(labelled).groupBy("feature").agg(F.sum("documents").alias("documents")).collect():
        frequency[row["feature"]] = row["documents"]
    rarity = np.log((1 + frequency[FEATURES]) / (1 + frequency[:FEATURES])) + 1

    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, language_rows / size))).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20)) / (1 << 20)
    drawn = labelled.where(draw < share)

    def vectors():
        letters = Letters()

        def row(doc_id, text, lang):
            found = letters.count(text)
            return () if found is None else ((str(doc_id), lang, found[0].astype("<i4").tobytes(),
                                              found[1].astype("<i4").tobytes()),)
        return row

    sample = sorted(flat_map_rows(drawn, vectors, "doc_id string, lang string, features binary, counts binary")
                    .collect(), key=lambda row: (row["doc_id"], row["lang"]))
    languages = sorted({row["lang"] for row in sample})
    model = LanguageModel(languages, np.zeros((len(languages), FEATURES)), rarity, 1.0)
    if not languages:
        return model
    rows = []
    for row in sample:
        features = np.frombuffer(row["features"], "<i4")
        rows.append((features, model.vector(features, np.frombuffer(row["counts"], "<i4")),
                     languages.index(row["lang"])))
    unseen = rows[::5] if len(rows) >= 5 * len(languages) else []
    model.weights = fit_regression([row for at, row in enumerate(rows) if at % 5 or not unseen], len(languages))
    if unseen:
        scores = np.array([model.weights[:, features] @ values for features, values, _ in unseen])
        model.temperature = fit_temperature(scores, np.array([truth for *_, truth in unseen]))
    return model


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by ``doc_id``, is kept from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row, from its whole text alone.

    A null text, or one without a letter, is ``und`` with score 0. Equal texts get
    equal answers; of equally likely languages the first by name is taken.
    """
    def make() -> Callable[..., tuple]:
        letters = Letters()
        return lambda doc_id, text: (doc_id, *model.predict(letters.count(text)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), make, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least_gain: float = 1.2) -> DataFrame:
    """The rows of ``docs`` in a known language.

    Rows without a letter go, and rows whose best language is hardly likelier than a
    guess among all languages (by less than ``least_gain`` times), as in a script that
    was never seen. A short text in a known language stays. A model that learned no
    language keeps every row.
    """
    if not model.languages:
        return docs

    least_score = min(1.0, least_gain / len(model.languages))

    def make() -> Callable[[str | None], bool]:
        letters = Letters()

        def keep(text):
            language, score = model.predict(letters.count(text))
            return language != UNKNOWN and score >= least_score
        return keep

    return keep_rows(docs, make)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of them took no part in training."""
    docs = read_documents(spark, tables_dir)
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                                 "lang_pred", "score")
