"""The corpus pipeline on documents made up for the test."""

from __future__ import annotations

import corpus_pipeline

QUESTION = "How many apples does she keep if 5 of the 12 apples in the old basket are eaten by friends on one day?"


def words(seed, count=80):
    return " ".join(f"w{chr(97 + (seed * at * at + at) % 26)}{chr(97 + (seed + at * 7) % 26)}" for at in range(count))


def test_stages_keep_clean_documents(spark, tmp_path):
    rows = [(1, words(1), "en"), (2, words(1).replace(" ", "  "), "en"), (3, words(3), "en"), (4, words(3), "en"),
            (4, words(3), "en"), (5, f"{words(5)} {QUESTION}", "en"), (6, None, "en"), (7, "", None), (8, "12 34", "en"),
            (9, words(9), None), (9, words(9), None), (10, words(10, 20_000), "en"), (None, words(11), "en")]
    columns = "doc_id bigint, text string, lang string, source string, count int"
    docs = spark.createDataFrame([(*row, None, 1) for row in rows], columns)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert kept.columns == [*docs.columns, "piece_ids", "decoded"]
    found = kept.collect()
    assert sorted((r.doc_id or 0) for r in found) == [0, 2, 3, 9, 10]
    assert all(r.decoded == r.text and r.piece_ids for r in found)


def test_texts_that_share_an_id_are_kept(spark):
    rows = [(1, "one text", 1), (2, "one  text", 2), (1, "another text", 3), (3, "third", 4), (3, "th ird", 5),
            (4, "another text", 6), (None, "third", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, text_sha256 int")
    found = corpus_pipeline.without_exact_copies(spark, docs, "").collect()
    assert sorted(r.text_sha256 for r in found) == [2, 3, 5, 7]
    assert found[0].asDict().keys() == set(docs.columns)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
