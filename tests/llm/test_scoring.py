from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from sitepulse.llm import domain_scoring
from sitepulse.llm.domain_scoring import PRIOR, score_documents

ROWS = [(1, "the cat sat on the mat"), (2, "the cat ate the rat"), (3, "%%% $$$ ###"), (4, None), (5, ""), (6, "é" * 999),
        (2, "the cat ate the rat")]


def words_of(text):
    return [*re.findall(r"\w+|[^\w\s]+", text.lower()), None] if (text or "").strip() else []


def brute_force_loss(texts, text, vocabulary):
    """Mean loss in bits under counts of ``texts``, given as (text, weight)."""
    counts, size = Counter(), 0
    for known, weight in texts:
        words = words_of(known)
        size += weight * len(words)
        for before, word in zip([None, *words], words, strict=False):
            counts[word] += weight
            counts[before, word] += weight
    words, total, least = words_of(text), 0.0, PRIOR / vocabulary
    for before, word in zip([None, *words], words, strict=False):
        total -= math.log2((counts[word] + least) / (size + PRIOR)) / 2
        total -= math.log2((counts[before, word] + least) / (counts[before] + PRIOR)) / 2
    return total / len(words)


@pytest.mark.parametrize("frequent, counted", [(50_000, 1 << 20), (12, 7), (1, 1)])
def test_scores_equal_brute_force(spark, monkeypatch, frequent, counted):
    monkeypatch.setattr(domain_scoring, "FREQUENT", frequent)
    monkeypatch.setattr(domain_scoring, "COUNTED", counted)
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(3)
    target = spark.createDataFrame([(1,), (2,), (2,), (None,)], "doc_id bigint")
    found = score_documents(docs, target).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 2, 3, 4, 5, 6]
    wanted = [(text, 1) for doc_id, text in ROWS if doc_id in (1, 2)]
    share = sum(len(words_of(text)) for text, _ in wanted) / sum(len(words_of(text)) for _, text in ROWS)
    vocabulary = len({word for _, text in ROWS for word in words_of(text)})
    for row in found:
        text = dict(ROWS)[row.doc_id]
        if not text:
            assert row[1:] == (0, 0, 0, 0)
            continue
        own = brute_force_loss(wanted, text, vocabulary)
        other = brute_force_loss([(t, share) for _, t in ROWS], text, vocabulary)
        assert np.allclose([row.target_loss, row.background_loss, row.score], [own, other, own - other], atol=1e-6)


def test_documents_pass_on_their_words_packed(spark, monkeypatch):
    """Made-up texts of 200 words: a few lines for each part of the model, not one for each word."""
    texts = [(i, " ".join(f"word{i * 150 + n}" for n in range(200))) for i in range(20)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(1)
    none = np.empty(0, np.int64)
    packed = domain_scoring.pack_grams(docs.selectExpr("*", "doc_id = 1 as is_target"), none, (none, none), 3)
    assert packed.count() == 20 + 3
    whole = {r.doc_id: r.score for r in score_documents(docs, docs.where("doc_id = 1")).collect()}
    monkeypatch.setattr(domain_scoring, "MODEL_PART", 500)
    monkeypatch.setattr(domain_scoring, "COUNTED", 1_000)
    assert {r.doc_id: r.score for r in score_documents(docs, docs.where("doc_id = 1")).collect()} == pytest.approx(whole)


def test_word_use_tells_target_from_background(spark):
    """The same letters in the same words, in another order."""
    docs = spark.createDataFrame([(1, "red fox sees old dog"), (2, "old dog sees red fox"), (3, "red fox sees old dog"),
                                  (4, "old dog sees red fox")], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in score_documents(docs, docs.where("doc_id = 1")).collect()}
    assert scores[1] == pytest.approx(scores[3]) and scores[3] < scores[4]


def test_scripts_without_spaces_have_words():
    assert len(domain_scoring.grams("我喜欢猫。")) == 2 * 6 and len(domain_scoring.grams("two words")) == 2 * 3


def test_no_target_and_no_documents(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    none = docs.where("false")
    assert {r.score for r in score_documents(docs, none).collect()} == {0.0}
    assert score_documents(none, docs).count() == 0


def test_good_documents_score_lower(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scores = {r.doc_id: r.score for r in domain_scoring.score_by_quality(spark, sf001).collect()}
    good, bad = (np.array([scores[i] for i, quality in labels.items() if quality == kind]) for kind in (1, 0))
    assert (good[:, None] < bad[None, :]).mean() > 0.95
