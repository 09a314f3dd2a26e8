"""Whiten embeddings: rotate them to their principal components and give each unit variance.

Entries are taken as whole numbers of 1/1024 above a fixed offset, so sums over any number
of rows are exact. The vectors are packed into blocks once. From then on only products of
their covariance with a few columns are needed, each of them one pass over the blocks; the
covariance itself is never formed. ``sitepulse.llm.eigenpairs`` finds the components from
these products. What reaches the driver is a few columns of numbers, whatever the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.eigenpairs import leading_eigenpairs
from sitepulse.session import new_run_dir, table_path

STEPS, OFFSET = 1024, 100_000  # an entry c becomes floor(STEPS * c) + OFFSET
LARGEST = 1 << 20  # entries from here on count as not finite; embeddings stay far below
BLOCK_VALUES = 1 << 20  # entries in a block, about


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (of doubles) of the rows to whiten.

    Vectors that are null or empty go, and those with an entry that is null, not finite or
    as large as ``LARGEST``. Vectors must have one length to be compared: the most frequent
    one, of several the shortest; others go.
    """
    entries = F.col("embedding").cast("array<double>")
    plain = F.forall(entries, lambda entry: F.coalesce(F.abs(entry) < LARGEST, F.lit(False)))
    fit = vectors.select("vec_id", entries.alias("embedding")).where(F.coalesce(plain & (F.size("embedding") > 0), F.lit(False)))
    top = fit.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return fit.where(F.size("embedding") == top["size"]) if top else fit


def fixed_point(column: pa.ListArray) -> np.ndarray:
    """The vectors of a column as whole numbers, one row for each."""
    entries = column.flatten().to_numpy(zero_copy_only=False)
    return (np.floor(STEPS * entries).astype(np.int64) + OFFSET).reshape(len(column), -1)


def pack(vectors: DataFrame, folder: str) -> DataFrame:
    """``vectors`` as a stored table of large blocks of whole numbers."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["block"])

        for batch in batches:
            if batch.num_rows:
                rows = fixed_point(batch.column(0)).astype("<i4")
                held.append(rows.tobytes())
                count += rows.size
            if count >= BLOCK_VALUES:
                yield packed()
                held, count = [], 0
        if held:
            yield packed()

    vectors.select("embedding").mapInArrow(blocks, "block binary").write.parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def summed(blocks: DataFrame, size: int, columns: int, part: Callable[[np.ndarray], np.ndarray],
           kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all blocks: a matrix of as many ``columns``, with a row for each row of ``part``.

    Each task adds up its own blocks first, and Spark adds up the tasks' rows.
    """
    names = [f"c{at}" for at in range(columns)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                found = part(np.frombuffer(block.as_buffer(), "<i4").reshape(-1, size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), *map(pa.array, total.T.copy())],
                                             ["at", *names])

    rows = blocks.mapInArrow(add, ", ".join(["at int", *(f"{name} {kind}" for name in names)]))
    found = rows.groupBy("at").agg(*(F.sum(name).alias(name) for name in names)).orderBy("at").collect()
    return np.array([row[1:] for row in found])


@dataclass
class Whitening:
    """``count`` rows with per-dimension ``sums``; ``directions`` has a column for each component.

    ``explained`` is each component's share of the whole variance. ``identity_error`` is the
    largest difference between the covariance of the whitened rows and the identity.
    """

    count: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.count) @ self.directions / np.sqrt(self.values)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """The sum over dimensions of ``(count * x - sum) ** 2``, exactly; None where 64 bits can't hold it."""
        apart = self.count * rows - self.sums
        fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        return [int(total) if fit else None for total, fit in zip((apart ** 2).sum(axis=1), fits, strict=True)]


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit on all rows of ``usable_vectors``; None if they are fewer than two different ones.

    Where the rows vary in fewer than ``components`` directions, there are only as many.
    """
    first = vectors.first()
    if first is None:
        return None
    size = len(first["embedding"])
    blocks = pack(vectors, new_run_dir(vectors.sparkSession, "whitening"))
    totals = summed(blocks, size, 2, lambda rows: np.stack(
        [rows.sum(axis=0, dtype=np.int64), np.full(size, len(rows), np.int64)], 1), "bigint")
    sums, count = totals[:, 0], int(totals[0, 1])
    mean = sums / count
    variance = summed(blocks, size, 1, lambda rows: ((rows - mean) ** 2).sum(axis=0)[:, None]).sum() / count
    if not variance:
        return None

    def product(columns: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ columns)
        return summed(blocks, size, columns.shape[1], part) / count

    values, directions = leading_eigenpairs(product, size, components)
    there = values > 1e-12 * variance
    found = Whitening(count, sums, values[there], directions[:, there], values[there] / variance, 0.0)
    width = int(there.sum())

    def moments(rows: np.ndarray) -> np.ndarray:
        white = found.project(rows)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    spread = summed(blocks, size, width, moments) / count
    found.identity_error = float(np.abs(spread[:-1] - np.outer(spread[-1], spread[-1]) - np.eye(width)).max())
    return found


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: a row for each vector and component.

    Components are numbered from 1 by falling variance. Rows that ``usable_vectors`` drops
    have no result, and nothing has if all vectors are equal. Repeated rows count and
    return as often as they are there; other columns play no part. ``deviation`` is null
    where it passes 64 bits.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    columns = (f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
               "identity_error double")
    usable = usable_vectors(vectors)
    fitted = fit_whitening(usable, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], columns)
    width = len(fitted.values)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            given = fixed_point(batch.column(1))
            each = np.repeat(np.arange(len(given)), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)),
                 pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(given))),
                 pa.array(np.full(len(each), fitted.count, np.int64)),
                 pa.array(fitted.deviations(given), pa.int64()).take(pa.array(each)),
                 pa.array(fitted.project(given).ravel()),
                 pa.array(np.tile(fitted.explained, len(given))),
                 pa.array(np.full(len(each), fitted.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(rows, columns)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all given embeddings to their first eight components."""
    return whiten(spark.read.parquet(table_path(tables_dir, "embeddings")))
