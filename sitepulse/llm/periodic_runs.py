"""Find stretches of documents in which the same words come round again and again.

A run is a stretch of words that repeats itself with some period, at least twice and
over at least ``LEAST_WORDS`` words, and that no neighbouring word continues. Crawled
text is full of them: looping generators, lists filled by a template, pages pasted
several times.

Periods below ``SHORT`` are found by comparing the text with itself, shifted by each of
them. Longer ones are found by scale. A scale with a span of S words covers periods from
S to 2S. Each window of S words marks the smallest of its word sequences, and as two
windows one period apart hold the same words, they mark sequences one period apart. So
the equal marks at such a distance seed all runs of that scale. A seed is extended
to both sides by doubling. Sequences are numbered exactly, so no hash decides a result.

Documents are worked on together, as many as make a few hundred thousand words, with a
word between them that occurs nowhere else. Memory follows that number and the longest
document, never the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT = 8  # periods below this are compared directly
LEAST_WORDS = 12  # in a run
WORDS_AT_ONCE = 1 << 18  # documents are put together up to so many words
PAIRS_AT_ONCE = 1 << 20  # seeds that are extended together
MIXER = np.uint64(0x9E3779B97F4A7C15)  # odd, so it gives different numbers different places


def sequence_numbers(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Numbers for the sequences of 1, 2, 4, ... words from each place, up to ``longest`` words.

    Equal sequences have equal numbers. A sequence that would pass the end has a number of its own.
    """
    size, beyond = len(words), -1 - np.arange(len(words) + 1)
    levels = [np.append(words.astype(np.int64), beyond[-1])]
    length = 1
    while 2 * length <= longest:
        last, numbers = levels[-1], beyond.copy()
        inside = max(0, size - 2 * length + 1)
        numbers[:inside] = pd.factorize(last[:inside] * (size + 1) + last[length:length + inside])[0]
        levels.append(numbers)
        length *= 2
    return levels


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width`` values."""
    count, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:count], values[width - size:width - size + count])


def marked_places(numbers: np.ndarray, width: int) -> np.ndarray:
    """Places whose number is the smallest, in a mixed order, of some window of ``width`` places."""
    if len(numbers) < width:
        return np.zeros(0, np.int64)
    order = numbers.astype(np.uint64) * MIXER
    lowest = np.pad(_sliding(order, width, np.minimum), width - 1)
    return np.flatnonzero(_sliding(lowest, width, np.maximum) == order)


def seeds(numbers: np.ndarray, span: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(places, periods)`` of equal marks that lie ``span`` to ``2 * span - 1`` words apart.

    Where a short period fills a long stretch, its marks form a chain of equal steps. Two
    pairs of marks one step apart then belong to the same run, so only pairs with an end
    at the start of a chain are given.
    """
    marks = marked_places(numbers, span // 2 + 1)
    if not len(marks):
        return
    group, _ = pd.factorize(numbers[marks])
    marks, group = marks[np.bincount(group)[group] > 1], group[np.bincount(group)[group] > 1]
    if not len(marks):
        return
    order = np.argsort(group, kind="stable")  # by group, then place
    marks, group = marks[order], group[order]
    step = np.full(len(marks), np.iinfo(np.int64).max)
    same = group[1:] == group[:-1]
    step[1:][same] = (marks[1:] - marks[:-1])[same]
    least = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, step)
    begins = np.flatnonzero((step > span // 4) | (step != least[group]))
    apart = len(numbers) + 2 * span  # keeps groups out of each other's reach
    keys = group * apart + marks
    for low, high, sign in ((span, 2 * span, 1), (1 - 2 * span, 1 - span, -1)):
        first = np.searchsorted(keys, keys[begins] + low)
        found = np.searchsorted(keys, keys[begins] + high) - first
        ends = np.cumsum(found)
        at = 0
        while at < len(begins):
            done = ends[at - 1] if at else 0
            until = max(at + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
            counts = found[at:until]
            one = np.repeat(np.arange(at, until), counts)
            other = first[one] + np.arange(len(one)) - np.repeat(np.cumsum(counts) - counts, counts)
            here, there = marks[begins[one]], marks[other]
            yield np.minimum(here, there), sign * (there - here)
            at = until


def extend(levels: list[np.ndarray], places: np.ndarray, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one place of the stretch around each place that equals the words one period on."""
    size = len(levels[0]) - 1
    start, end = places.copy(), places.copy()
    top = len(levels) - 1
    for at in range(top, -1, -1):
        level, length, more = levels[at], 1 << at, True
        while more:
            on = (end + periods <= size) & (level[np.minimum(end, size)] == level[np.minimum(end + periods, size)])
            back = start - length
            before = (back >= 0) & (level[np.maximum(back, 0)] == level[np.maximum(back + periods, 0)])
            end[on] += length
            start[before] -= length
            more = at == top and bool(on.any() or before.any())  # only the longest sequences can fit twice
    return start, end


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """``start, length, period`` of every run of a sequence of numbers from 0, by start and period.

    ``longest`` bounds the length of a run where that is known.
    """
    size, found = len(words), []
    longest = size if longest is None else longest
    for period in range(1, min(SHORT, size)):
        equal = np.flatnonzero(np.diff(np.concatenate([[0], words[:-period] == words[period:], [0]])))
        start, end = equal[::2], equal[1::2]
        found.append(np.stack([start, end - start + period, np.full(len(start), period)], 1))
    levels = sequence_numbers(words, longest // 2)
    span, level = SHORT, (SHORT // 2).bit_length() - 1
    while 2 * span <= longest:
        for places, periods in seeds(levels[level][:max(0, size - span // 2 + 1)], span):
            start, end = extend(levels, places, periods)
            found.append(np.unique(np.stack([start, end - start + periods, periods], 1), axis=0))
        span, level = 2 * span, level + 1
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, 2 * runs[:, 2])]
    # A stretch also repeats with every multiple of its period; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` words lies in a run, after the run's first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _results(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs and collapsed text of each text, given as its words."""
    sizes = np.array([len(words) for words in texts])
    flat = pa.array([word for words in texts for word in words], pa.large_binary())
    known = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1  # each text is followed by a word of its own
    joined = np.arange(len(flat), len(flat) + len(flat) + len(texts))
    joined[np.arange(len(flat)) + np.repeat(np.arange(len(texts)), sizes)] = known
    runs = find_runs(pd.factorize(joined)[0], int(sizes.max(initial=0)))
    dropped = repeated_words(runs, len(joined))
    bounds = np.searchsorted(runs[:, 0], [*starts, len(joined)])
    for at, words in enumerate(texts):
        own = runs[bounds[at]:bounds[at + 1]] - [starts[at], 0, 0]
        if len(own):
            gone = dropped[starts[at]:starts[at] + len(words)]
            words = [word for word, drop in zip(words, gone, strict=True) if not drop]
        yield own, b" ".join(words)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``docs``, from its whole ``text``.

    Words are what lies between spaces, tabs and line ends. ``runs`` is an array of
    ``start, length, period`` in words, ordered by start and period. ``collapsed`` is the
    text with every run cut to its first period, its words joined by one space. A null or
    empty text has no words, no runs and an empty collapsed text. Repeated rows each get
    their result; other columns play no part.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def batch(ids: list[pa.Array], texts: list[list[bytes]]) -> pa.RecordBatch:
        results = list(_results(texts))
        rows = np.concatenate([runs for runs, _ in results])
        offsets = np.concatenate([[0], np.cumsum([len(runs) for runs, _ in results])])
        parts = pa.StructArray.from_arrays([pa.array(rows[:, column]) for column in range(3)], fields=list(run))
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(ids), pa.array([len(words) for words in texts], pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts),
             pa.array([text.decode() for _, text in results], pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for given in batches:
            for at in range(given.num_rows):
                text = given.column(1)[at].as_py()
                ids.append(given.column(0).slice(at, 1))
                texts.append((text or "").encode().split())  # of bytes, it splits at ASCII white space only
                held += len(texts[-1]) + 1
                if held >= WORDS_AT_ONCE:
                    yield batch(ids, texts)
                    ids, texts, held = [], [], 0
        if texts:
            yield batch(ids, texts)

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row for each of ``find_periodic_runs``: its longest run and digests of all runs and of the collapsed text.

    Of several runs of the greatest length, the first by start and period is named; its
    fields are null where a text has none.
    """
    longest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] > best["length"], run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("longest.start"), F.col("longest.length"),
        F.col("longest.period"), F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
