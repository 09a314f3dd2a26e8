"""Benchmark search on questions made up for the tests."""

from __future__ import annotations

import random

import pytest

from sitepulse.llm.decontamination import Benchmark, find_benchmark_items, without_benchmark_items

QUESTION = ("Anna has 12 apples and gives 5 apples to her friend Tom. "
            "How many apples does she keep after 3 days if 5 of them are eaten?")


@pytest.fixture(scope="module")
def benchmark():
    return Benchmark([(1, QUESTION), (2, None), (3, ""), (4, "Too short."), (5, "1 2 3 4 5 6 7 8 9 10 11 12")])


def test_exact_copy_inside_a_document(benchmark):
    assert benchmark.find(f"Before it. {QUESTION} After it.") == [(1, 1.0, 0)]
    assert benchmark.find(QUESTION.upper())[0][0] == 1


def test_other_numbers_names_and_units(benchmark):
    changed = (QUESTION.replace("12", "17").replace("5", "9").replace("Tom", "Peter Smith").replace("3 days", "4 hours"))
    [(item, covered, places)] = benchmark.find(f"A riddle. {changed}")
    assert item == 1 and covered == 1 and places == 6


def test_inconsistent_places_are_no_match(benchmark):
    # the two fives of the question become different numbers, the other values one number
    changed = QUESTION.replace("12", "8").replace("gives 5", "gives 8").replace("3 days", "8 days").replace("if 5", "if 7")
    assert benchmark.find(changed) == []


def test_other_texts_are_clean(benchmark):
    assert benchmark.find("99 98 97 96 95 94 93 92 91 90 89 88 87") == []
    assert benchmark.find("Anna has 12 apples and gives 5 apples to her friend Tom. That was all.") == []
    assert benchmark.find(None) == benchmark.find("") == []


def test_items_that_say_little_are_found_by_their_exact_words(benchmark):
    assert benchmark.find("So:\n too  SHORT.\nIndeed") == [(4, 1.0, 0)]
    assert benchmark.find("This is too short. Indeed") == []
    assert benchmark.find("Count 1 2 3 4 5 6 7 8 9 10 11 12 now") == [(5, 1.0, 0)]
    assert benchmark.find("Count 1 2 3 4 5 6 7 8 99 98 97 96 now") == []


def test_scripts_without_spaces():
    question = "小明有12个苹果,他给了朋友5个苹果,还剩下多少个苹果?"
    known = Benchmark([(1, question)])
    assert known.find(f"前言。{question}后记。") == [(1, 1.0, 0)]
    assert known.find(question.replace("12", "30").replace("5", "7")) == [(1, 1.0, 2)]
    assert known.find("小明有一个苹果和两个梨,今天天气很好,我们去公园玩。") == []


def brute_force(text, question):
    """The best share of a question's words found in order, one after the other, at any place of a text."""
    said, wanted = text.lower().split(), question.lower().split()
    return max(sum(a == b for a, b in zip(said[at:at + len(wanted)], wanted)) for at in range(len(said))) / len(wanted)


def test_changed_words_equal_brute_force():
    """Texts of small letters only, so a template is its words."""
    rng = random.Random(4)
    words = [a + b + c for a in "bdfgklmnpr" for b in "aeiou" for c in "stx"]
    questions = {at: " ".join(rng.sample(words, 20)) for at in range(20)}
    known, hits = Benchmark(list(questions.items())), 0
    for _ in range(300):
        item = rng.randrange(20)
        said = questions[item].split()
        start = rng.randrange(13)
        for at in {rng.choice([*range(start), *range(start + 8, 20)]) for _ in range(rng.randrange(8))}:
            said[at] = "changed"  # eight words in a row stay
        text = " ".join([*rng.sample(words, 30), *said, *rng.sample(words, 30)])
        expected = {at for at, question in questions.items() if brute_force(text, question) >= 0.8}
        assert {found[0] for found in known.find(text)} == expected
        hits += len(expected)
    assert 50 < hits < 290


def test_tables(spark):
    docs = spark.createDataFrame([(1, f"x {QUESTION}", "a"), (1, f"x {QUESTION}", "a"), (2, None, "b"), (3, "clean", None),
                                  (4, "word " * 60_000 + QUESTION, "c")], "doc_id bigint, text string, item_id string")
    items = spark.createDataFrame([(7, QUESTION), (7, QUESTION), (8, QUESTION), (None, None)], "item_id bigint, text string")
    found = find_benchmark_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (1, 7), (1, 8), (1, 8), (4, 7), (4, 8)]
    assert {r.doc_id for r in without_benchmark_items(docs, items).collect()} == {2, 3}
    assert find_benchmark_items(docs, items.where("false")).count() == 0
    assert without_benchmark_items(docs, items.where("false")).count() == 5


def test_given_documents(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, items).collect()}
    texts = {r.item_id: r.text for r in items.collect() if r.text}
    held = {(d.doc_id, i) for d in docs.collect() for i, text in texts.items() if text in (d.text or "")}
    assert held and held <= found
