"""Secrets and other long strings here are random and made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from sitepulse.llm import secret_scan

RANDOM = random.Random(5)
WORDS = ["information", "understanding", "international", "documentation", "responsibility", "representative"]


def secret():
    return "".join(RANDOM.choice("0123456789abcdef") for _ in range(40))


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for doc_id in range(300):
        long_word = RANDOM.choice(WORDS) + RANDOM.choice(WORDS)
        card = "".join(RANDOM.choice("0123456789") for _ in range(16))
        rows.append((doc_id, f"the text has {long_word} and number {card} in it", "notes"))
        rows.append((1000 + doc_id, f'the text sets token = "{secret()}" for the service', "config"))
    rows += [(5000, None, None), (5001, "", "x"), (5002, "short words only", None), (5003, "word " * 50_000 + secret(), "config")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(4)


def test_candidates(docs):
    found = secret_scan.find_candidates(docs)
    assert found.count() == 300 * 3 + 1
    row = found.where("doc_id = 1000").first()
    assert (row.path, row["at"], row.second_before, row.word_before, row.word_after) == ("config", 5, "token", "=", "for")


def test_false_positives_go(docs):
    candidates = secret_scan.find_candidates(docs)
    labelled = candidates.where("doc_id % 2 = 0 and doc_id < 5000").selectExpr("*", "doc_id >= 1000 as is_secret")
    found = secret_scan.find_secrets(docs, labelled).collect()
    assert {r.doc_id for r in found if r.doc_id < 5000} == set(range(1000, 1300))
    value = docs.where("doc_id = 1001").first().text.split('"')[1]
    assert hashlib.sha256(value.encode()).hexdigest() in {r.value_sha256 for r in found}


def test_without_both_kinds_of_labels_all_stay(docs):
    labelled = secret_scan.find_candidates(docs).selectExpr("*", "true as is_secret")
    found = secret_scan.find_secrets(docs, labelled)
    assert found.count() == 901 and found.where("score is not null").count() == 0
    assert secret_scan.find_secrets(docs.where("false"), labelled.where("false")).count() == 0


def test_scan_after_an_observation(spark, tmp_path):
    """The signs label the findings; an observation made before must not keep the forest from its tasks."""
    rows = [(n, f'set API_KEY = "{secret()}" here' if n % 2 else f"about {WORDS[n % 6]}{WORDS[n % 5]} today", "notes")
            for n in range(200)]
    rows += [(None, None, None), (900, "", None), (901, f"password: {secret()}", None), (901, f"password: {secret()}", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    table.withColumn("value", F.lit("clash")).withColumn("label", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    seen = Observation("rows")
    table.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    assert seen.get["rows"] == 204
    found = [row.doc_id for row in secret_scan.scan_secrets(spark, str(tmp_path)).collect()]
    assert sorted(found) == [*range(1, 200, 2), 901, 901]


def test_signs(spark):
    key = secret()
    words = [("AWS_SECRET", "=", key, True), ("Password", ":", key, True), ("the", "key", "AKIA" + key[:16].upper(), True),
             ("the", "word", WORDS[0] + WORDS[1], False), ("the", "commit", key, None)]
    text = " ; ".join(" ".join(row[:3]) for row in words)
    found = secret_scan.label_by_signs(secret_scan.with_features(secret_scan.find_candidates(
        spark.createDataFrame([(1, text, "x")], "doc_id int, text string, source string")), ["the"]))
    assert [row.is_secret for row in found.orderBy("at").collect()] == [row[3] for row in words]
