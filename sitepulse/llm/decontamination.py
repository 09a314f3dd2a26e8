"""Find benchmark questions in documents, also with other numbers, names and units.

Benchmark items and documents are turned into templates: words in lower case, and
typed placeholders for numbers, for the units that follow them, and for names
(capitalised words inside a sentence; neighbours count as one name). Windows of
template words are looked up in a hash table of the benchmark's windows. Around
each hit the item is laid over the document:

* enough of the item's template must be found there, and
* its placeholders must be filled consistently: one value of the item always stands
  for the same value in the document, and the other way round.

Items that say too little as a template are found by their exact words: those that are
mostly placeholders inside any text, very short ones as a line of their own. In scripts
without spaces each character is a word.

The benchmark is handled in blocks of bounded size, each against all documents, so
what is sent to the tasks doesn't grow with it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.batches import flat_map_rows, keep_rows, read_documents
from sitepulse.llm.domain_scoring import UNSPACED
from sitepulse.llm.remembered import Remembered
from sitepulse.session import table_path

WINDOW = 8  # template words
LEAST_WORDS = 5  # shorter items are found only as a line of their own
LEAST_COVERED = 0.8  # of an item's template
LEAST_CONSISTENT = 0.8  # of its placeholders
SHIFT = 5  # words that may be added or left out between two parts of one occurrence
BLOCK_ITEMS = 20_000

TOKENS = re.compile(rf"\d+(?:[.,:/]\d+)*|[^\W\d_{UNSPACED}]+|[{UNSPACED}]|[%€$£¥°]|[.!?\n]")
UNITS = frozenset("""% € $ £ ¥ ° mm cm m km g kg mg t l ml s min h inch inches feet miles pounds ounces gallons
metres meters kilometres kilometers grams kilograms litres liters seconds minutes hours days weeks months years
dollars euros cents degrees percent""".split())
WORD, CAPITALISED, NUMBER, UNIT, END = range(5)
PLACEHOLDERS = {CAPITALISED: 1, NUMBER: 2, UNIT: 3}


def _marked(token: str) -> int:
    """A hash of the token with its kind in the last three bits."""
    lower = token.lower()
    if token in ".!?\n":
        kind = END
    elif token[0].isdigit():
        kind = NUMBER
    elif lower in UNITS:
        kind = UNIT
    else:
        kind = CAPITALISED if token[0].isupper() and not token.isupper() else WORD
    return xxhash.xxh64_intdigest(lower) & ~7 | kind


class Templates:
    """Turns texts into templates."""

    def __init__(self):
        self.tokens = Remembered(_marked, 1_000_000)

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """``template`` holds word hashes and placeholders, ``values`` what fills each place."""
        tokens = TOKENS.findall(text or "")
        marked = np.fromiter(map(self.tokens.__getitem__, tokens), np.uint64, len(tokens))
        kinds = (marked & np.uint64(7)).astype(np.int8)
        starts = np.r_[True, kinds[:-1] == END][:len(kinds)]
        said = kinds != END
        marked, kinds, starts = marked[said] & ~np.uint64(7), kinds[said], starts[said]
        after_number = np.r_[False, kinds[:-1] == NUMBER][:len(kinds)]
        template = marked.copy()
        name = (kinds == CAPITALISED) & ~starts
        template[name] = PLACEHOLDERS[CAPITALISED]
        template[kinds == NUMBER] = PLACEHOLDERS[NUMBER]
        template[(kinds == UNIT) & after_number] = PLACEHOLDERS[UNIT]
        if name.any():
            first = np.flatnonzero(~(name & np.r_[False, name[:-1]]))
            return template[first], np.add.reduceat(marked, first)
        return template, marked


def window_hashes(template: np.ndarray, size: int) -> np.ndarray:
    count = max(0, len(template) - size + 1)
    total = np.zeros(count, np.uint64)
    for at in range(size):
        total = (total ^ template[at:at + count]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


class Benchmark:
    """Finds a block of benchmark items in texts."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.templates = Templates()
        self.items = []
        self.lines = defaultdict(list)
        windows = defaultdict(list)
        for item_id, text in items:
            template, values = self.templates.read(text)
            if len(template) < LEAST_WORDS:
                if len(template):
                    self.lines[plain(text)].append(item_id)
                continue
            size = min(WINDOW, len(template))
            words = np.convolve(template > max(PLACEHOLDERS.values()), np.ones(size, int), "valid")
            telling = words * 2 >= size  # placeholders alone would match any table of numbers
            exact = not telling.any()
            wanted = values if exact else template
            for at in np.flatnonzero(telling | exact).tolist():
                windows[size, exact].append((len(self.items), at))
            self.items.append((item_id, wanted, values, exact))
        self.windows = {}
        for (size, exact), places in windows.items():
            own = {item: window_hashes(self.items[item][1], size) for item, _ in places}
            hashes = np.array([own[item][at] for item, at in places], np.uint64)
            order = np.argsort(hashes, kind="stable")
            self.windows[size, exact] = hashes[order], [places[at] for at in order]

    def find(self, text: str | None) -> list[tuple[object, float, int]]:
        """``(item_id, covered, changed)`` for each item that the text holds.

        ``covered`` is the share of the item's template, ``changed`` counts the
        placeholders that are filled differently.
        """
        template, values = self.templates.read(text)
        shifts = defaultdict(set)
        for (size, exact), (hashes, places) in self.windows.items():
            own = window_hashes(values if exact else template, size)
            first = np.searchsorted(hashes, own)
            for at in np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == own):
                for place in range(first[at], np.searchsorted(hashes, own[at], "right")):
                    item, start = places[place]
                    shifts[item].add(int(at) - start)
        found = {}
        if self.lines:
            for line in (text or "").split("\n"):
                for item_id in self.lines.get(plain(line), ()):
                    found[item_id] = 1.0, 0
        for item, starts in shifts.items():
            item_id, wanted, wanted_values, exact = self.items[item]
            said = values if exact else template
            best = max(lay_over(said, values, wanted, wanted_values, group) for group in near(starts))
            if best[0] >= LEAST_COVERED:
                found[item_id] = max(found.get(item_id, (0.0, 0)), best)
        return [(item_id, covered, -unchanged) for item_id, (covered, unchanged) in found.items()]


def plain(line: str) -> str:
    return " ".join(line.lower().split())


def near(starts: set[int]) -> list[list[int]]:
    """Start positions in groups; neighbours in a group are at most ``SHIFT`` apart."""
    groups: list[list[int]] = []
    for start in sorted(starts):
        if groups and start - groups[-1][-1] <= SHIFT:
            groups[-1].append(start)
        else:
            groups.append([start])
    return groups


def lay_over(template: np.ndarray, values: np.ndarray, wanted: np.ndarray, wanted_values: np.ndarray,
             starts: list[int]) -> tuple[float, int]:
    """Share of the item found at ``starts``, and minus the number of changed placeholders.

    The share is 0 if the placeholders are filled inconsistently.
    """
    covered = np.zeros(len(wanted), bool)
    pairs = []
    for start in starts:
        low, high = max(0, -start), min(len(wanted), len(template) - start)
        same = np.zeros(len(wanted), bool)
        same[low:high] = template[start + low:start + high] == wanted[low:high]
        same &= ~covered
        covered |= same
        slots = np.flatnonzero(same & (wanted <= max(PLACEHOLDERS.values())))
        pairs += zip(wanted_values[slots].tolist(), values[slots + start].tolist(), strict=True)
    counts = Counter(pairs)
    for side in (0, 1):  # each value keeps its most frequent partner only
        partners: dict = {}
        for pair, count in counts.most_common():
            partners.setdefault(pair[side], (pair, count))
        counts = Counter(dict(partners.values()))
    if sum(counts.values()) < LEAST_CONSISTENT * len(pairs):
        return 0.0, 0
    return float(covered.mean()), -sum(a != b for a, b in pairs)


def benchmark_blocks(benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> list[Callable[[], Benchmark]]:
    """Makers of hash tables, each for about ``block_items`` items of ``item_id, text``."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    blocks = -(-items.count() // block_items)

    def block(at: int) -> Callable[[], Benchmark]:
        rows = [tuple(row) for row in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == at).collect()]
        return lambda: Benchmark(rows)

    return [block(at) for at in range(blocks)]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, covered, changed`` for each benchmark item that a document holds.

    Null and empty texts hold none, and an empty benchmark gives an empty result.
    Each of several equal items, and each of several equal documents, is reported.
    """
    columns = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
               f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, covered double, changed int")
    result = docs.sparkSession.createDataFrame([], columns)
    for block in benchmark_blocks(benchmark):
        def make(block=block):
            known = block()
            return lambda doc_id, text: [(doc_id, *found) for found in known.find(text)]
        result = result.unionByName(flat_map_rows(docs.select("doc_id", "text"), make, columns))
    return result


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    for block in benchmark_blocks(benchmark):
        def make(block=block):
            known = block()
            return lambda text: not known.find(text)
        docs = keep_rows(docs, make)
    return docs


def find_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report every benchmark item found in the documents."""
    return find_benchmark_items(read_documents(spark, tables_dir),
                                spark.read.parquet(table_path(tables_dir, "benchmark")))
