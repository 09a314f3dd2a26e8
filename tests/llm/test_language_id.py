from __future__ import annotations

from pyspark.sql import functions as F

from sitepulse.llm import language_id


def test_held_out_accuracy(spark, sf001):
    found = language_id.identify_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    # made-up texts; the repeated rows are meant
    rows = [(1, "the house and the garden", "en"), (2, "das haus und der garten", "de")] * 20
    rows += [(3, None, "en"), (4, "", None), (5, "123 !?", "de"), (6, "the garden", None), (7, "HAUS " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3)
    model = language_id.learn_languages(docs)
    assert model.languages == ["de", "en"]
    found = {r.doc_id: r for r in language_id.predict_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 8)] == ["en", "de", "und", "und", "und", "en", "de"]
    assert found[3].score == 0 and 0.5 < found[1].score <= 1
    kept = language_id.keep_identified(docs, model)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {1, 2, 6, 7}
    unseen = spark.createDataFrame([(1, "これは日本語です", None), (2, "haus", None)], docs.schema)
    assert [r.doc_id for r in language_id.keep_identified(unseen, model).collect()] == [2]


def test_without_labels_nothing_is_learned(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id bigint, text string, lang string")
    for given in (docs, docs.where("false")):
        model = language_id.learn_languages(given)
        assert [tuple(r) for r in language_id.predict_languages(docs, model).collect()] == [(1, "und", 0.0)]
        assert language_id.keep_identified(docs, model).count() == 1


def test_a_quarter_is_held_out(spark):
    share = spark.range(4000).agg(F.avg(language_id.held_out(F.col("id")).cast("int"))).first()[0]
    assert 0.2 < share < 0.3
