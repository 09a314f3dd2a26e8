"""Exact and near copies against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.llm import exact_copies, near_copies
from sitepulse.llm.bit_trie import link_close
from sitepulse.llm.components import component_roots

COLUMNS = "doc_id bigint, text string, key string, bucket int"
ODD = [(5, None, "x", 1), (3, "", None, 2), (9, " \t\n", "y", 3), (7, "a b c", "k", 4), (2, "ab c", "k", 4),
       (1, "a  bc ", "k", 4), (8, "A b c", "k", 4), (4, "a bc", "k", 4), (6, "x" * 300_000, "k", 4),
       (10, "x" * 300_000, "k", 4), (11, "ab c", "k", 4)]


def bare(text):
    return (text or "").translate(str.maketrans("", "", " \t\n\x0b\x0c\r"))


def expected_copies(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(bare(text), []).append((-len(text or ""), doc_id))
    return {doc_id: (min(group)[1], len(group), hashlib.sha256(text.encode()).hexdigest())
            for text, group in groups.items() for _, doc_id in group}


@pytest.mark.parametrize("capacity", [100_000, 2])
def test_exact_copies_equal_brute_force(spark, tmp_path, capacity):
    docs = spark.createDataFrame(ODD, COLUMNS).repartition(3)
    exact_copies.add_documents(docs, str(tmp_path), capacity)
    found = exact_copies.find_copies(docs, str(tmp_path)).collect()
    assert len(found) == len(ODD)
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == expected_copies(ODD)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a")], "doc_id bigint, text string")
    none, index = docs.where("false"), str(tmp_path / "some")
    assert exact_copies.find_copies(docs, index).count() == 0, "an index without documents"
    exact_copies.add_documents(none, index)
    assert exact_copies.find_copies(docs, index).count() == 0
    exact_copies.add_documents(docs, index)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies.find_copies(docs, index).collect()) == [
        (1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False)]
    assert near_copies.group_near_copies(none).count() == 0


def test_later_batches_equal_one_batch(spark, tmp_path):
    index, rng = str(tmp_path), random.Random(5)
    rows = [(at, " " * rng.randrange(3) + f"text {rng.randrange(60)}", None, 0) for at in range(200)] + ODD[2:5]
    rows = [(at, *row[1:]) for at, row in enumerate(rows)]
    for start, end in ((0, 90), (90, 200), (200, 203)):
        exact_copies.add_documents(spark.createDataFrame(rows[start:end], COLUMNS), index, capacity=8)
    found = exact_copies.find_copies(spark.createDataFrame(rows, COLUMNS), index).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == expected_copies(rows)
    directory = exact_copies.read_directory(spark, index)
    assert len(set(directory.slots)) > 8 and len(set(directory.folders.values())) > 1

    few = spark.createDataFrame([(1000, "text 7")], COLUMNS.partition(", key")[0])
    [answer] = exact_copies.find_copies(few, index).collect()
    assert not answer.kept and answer.text_sha256 == hashlib.sha256(b"text7").hexdigest()
    entries = exact_copies.read_buckets(spark, index, directory, {directory.slots[0]}, "bigint")
    assert len(entries.inputFiles()) >= 1
    read = {row[0] for row in entries.select(F.input_file_name()).distinct().collect()}
    assert len(read) == 1 and f"bucket={directory.slots[0]}/" in read.pop(), "only that bucket's file is read"


def grown(entries, capacity, max_depth):
    directory = exact_copies.Directory()
    directory.replace_buckets({0}, entries, capacity, "batch", max_depth)
    return directory


def test_directory_splits_only_overfull_buckets():
    entries = {0b000: 5, 0b001: 5, 0b010: 1, 0b111: 1}
    directory = grown(entries, capacity=6, max_depth=3)
    assert directory.depth == 3
    load = {}
    for slot, bucket in enumerate(directory.slots):
        load[bucket] = load.get(bucket, 0) + entries.get(slot, 0)
    assert max(load.values()) <= 6
    assert len(set(directory.slots[4:])) == 1, "the half that isn't full stays one bucket"
    assert grown({3: 100}, capacity=6, max_depth=3).depth == 3, "equal keys can't be split"
    full = directory.slots[0]
    directory.replace_buckets({full}, {0: 7}, 6, "later", 3)
    assert directory.slots[0] not in load and set(directory.slots[1:]) == set(load) - {full}
    assert directory.folders[directory.slots[0]] == "later" and directory.folders[directory.slots[7]] == "batch"


def test_largest_directory_grows_within_seconds():
    started = time.monotonic()
    assert len(set(grown(dict.fromkeys(range(1 << 16), 2), 2, 16).slots)) == 1 << 16
    assert time.monotonic() - started < 5


def brute_force_groups(prints, budget):
    label = np.arange(len(prints))
    near = [np.flatnonzero(np.bitwise_count(prints ^ value) <= budget) for value in prints]
    while True:
        lower = np.array([label[found].min() for found in near])
        if (lower == label).all():
            return label
        label = lower


@pytest.mark.parametrize("spread", [6, 12, 40])
def test_trie_join_links_like_brute_force(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(0, 1 << 63, 4, dtype=np.uint64)
    flips = [sum(1 << int(bit) for bit in set(rng.integers(0, 64, rng.integers(0, spread)))) for _ in range(600)]
    prints = np.unique(rng.choice(centres, 600) ^ np.array(flips, np.uint64))
    found = link_close(prints, np.zeros(len(prints), int), 3)
    assert (found == brute_force_groups(prints, 3)).all()


def test_trie_join_keeps_groups_apart():
    prints = np.array([1, 2, 1, 2, 1 << 40], np.uint64)
    assert link_close(prints, np.array([0, 0, 1, 1, 1]), 3).tolist() == [0, 0, 2, 2, 2]
    assert link_close(prints, np.array([0, 1, 2, 3, 4]), 3).tolist() == [0, 1, 2, 3, 4]
    assert link_close(np.empty(0, np.uint64), np.empty(0, int), 3).tolist() == []


@pytest.mark.parametrize("trie_prints", [1 << 16, 40])
def test_near_copies_equal_brute_force(spark, monkeypatch, trie_prints):
    monkeypatch.setattr(near_copies, "TRIE_PRINTS", trie_prints)
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    texts = [None, "", " ", "One", "one", "one two", "ONE  TWO", "É one", "é one"]
    for _ in range(250):
        words = list(base)
        words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words[:rng.choice([299, 300])]))
    rows = [(1000 - at, text) for at, text in enumerate(texts)]
    found = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    ids = np.array(sorted(doc_id for doc_id, _ in rows))
    prints = {doc_id: near_copies.simhash(text) for doc_id, text in rows}
    labels = brute_force_groups(np.array([prints[i] for i in ids.tolist()], np.uint64), 3)
    assert {r.doc_id: r.component_id for r in found} == dict(zip(ids.tolist(), ids[labels].tolist(), strict=True))
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{value:016x}" for i, value in prints.items()}
    assert prints[1000] == prints[999] == prints[998] == 0
    assert prints[997] == prints[996] and prints[993] != prints[992], "only A-Z is lower-cased"


def test_long_chains_form_one_component(spark):
    links = [(at, at + 1) for at in range(60)] + [(100, 101), (7, 7)]
    found = component_roots(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    assert {r.node: r.root for r in found} == {**{at: 0 for at in range(1, 61)}, 101: 100}
