"""The texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.llm import quality


def text(draw, good):
    words = ["".join(draw.choice("abcdeimnorst") for _ in range(draw.randrange(2, 9))) for _ in range(draw.randrange(5, 90))]
    return " ".join(words) + "." if good else " | ".join(word.upper() for word in words)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw, folder = random.Random(2), str(tmp_path_factory.mktemp("quality"))
    docs = [(n, text(draw, n % 3 != 0)) for n in range(600)]
    docs = [(n, found, len(found)) for n, found in docs]
    docs += [(600, None, None), (601, "", 0), (602, "good words " * 100_000, -5), (None, "text", None), (5, docs[5][1], docs[5][2])]
    spark.createDataFrame(docs, "doc_id bigint, text string, n_chars bigint").withColumn(
        "quality", F.lit("clash")).withColumn("score", F.lit(9)).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int(n % 3 != 0), 0) for n in range(500)] + [(None, 1, 0), (600, None, None), (7, 1, 0), (9999, 0, 0)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pairs_equal_their_explicit_sum():
    draw = np.random.default_rng(0)
    model = quality.QualityModel(0.3, draw.normal(size=50), draw.normal(size=(50, 4)))
    places, values = np.array([3, 8, 20, 41]), draw.normal(size=4)
    total = 0.3 + sum(model.single[p] * v for p, v in zip(places, values)) + sum(
        model.pairs[places[a]] @ model.pairs[places[b]] * values[a] * values[b] for a in range(4) for b in range(a))
    assert model.score(places, values) == pytest.approx(1 / (1 + np.exp(-total)))


def test_pairs_are_learned():
    """Neither feature tells the label; only both together do."""
    rows = [(np.array([a, 2 + b]), np.ones(2), int(a == b), 1.0) for a in (0, 1) for b in (0, 1)] * 100
    model = quality.fit_machine(rows, 4)
    assert all((model.score(places, values) > 0.9) == bool(label) for places, values, label, _ in rows)


def test_classifies_documents_it_has_not_seen(spark, tables):
    found = quality.classify_quality(spark, tables).collect()
    assert len(found) == 605 and all(0 <= row.score <= 1 and row.predicted == int(row.score >= 0.7) for row in found)
    unseen = [row for row in found if row.doc_id is not None and row.doc_id < 600 and row.held_out]
    assert len(unseen) > 100 and np.mean([row.predicted == int(row.doc_id % 3 != 0) for row in unseen]) > 0.98
    assert len({row.score for row in found if row.doc_id == 5}) == 1
    again = {row.doc_id: row.score for row in quality.classify_quality(spark, tables).collect()}
    assert again == {row.doc_id: row.score for row in found}


def test_without_labels_or_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    nothing = quality.learn_quality(docs, labels.where("false"))
    assert {row.score for row in quality.score_quality(docs, nothing).collect()} == {0.5}
    assert quality.score_quality(docs.where("false"), quality.learn_quality(docs.where("false"), labels)).count() == 0


def test_held_out_accuracy_on_given_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    held = quality.classify_quality(spark, tables).where("held_out").join(
        spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    assert held.where("predicted = quality").count() > 0.98 * held.count()
