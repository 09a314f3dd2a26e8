"""Run a Python function over a table in Arrow batches, row order kept."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitepulse.session import table_path


PART_ROWS = 500  # Python values of so many rows are held at once


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(at, PART_ROWS)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def map_rows(table: DataFrame, make_rows: Callable[[], Callable[..., tuple]], columns: str) -> DataFrame:
    """One output row for each input row.

    ``make_rows`` runs once in each task and returns the function that turns an
    input row's values into an output tuple, so models and caches are built once.
    ``columns`` is the output schema as DDL.
    """
    def flat() -> Callable[..., Iterable[tuple]]:
        one = make_rows()
        return lambda *row: (one(*row),)

    return flat_map_rows(table, flat, columns)


def flat_map_rows(table: DataFrame, make_rows: Callable[[], Callable[..., Iterable[tuple]]],
                  columns: str) -> DataFrame:
    """Any number of output rows for each input row; otherwise like ``map_rows``."""
    target = to_arrow_schema(StructType.fromDDL(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of = make_rows()
        for batch in _parts(batches):
            yield _to_batch([found for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)
                             for found in rows_of(*row)], target)

    return table.mapInArrow(run, columns)


def add_columns(docs: DataFrame, make_values: Callable[[], Callable[[str | None], tuple]], columns: str) -> DataFrame:
    """``docs`` with the columns that a function makes of each ``text``; others stay as they are.

    ``make_values`` runs once in each task and returns the function. ``columns`` is DDL;
    columns of the same names are replaced.
    """
    added = StructType.fromDDL(columns)
    docs = docs.drop(*added.names)
    at, target = docs.columns.index("text"), to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values_of = make_values()
        for batch in _parts(batches):
            made = _to_batch([values_of(text) for text in batch.column(at).to_pylist()], target)
            yield pa.RecordBatch.from_arrays([*batch.columns, *made.columns], schema=pa.schema([*batch.schema, *target]))

    return docs.mapInArrow(run, StructType([*docs.schema, *added]))


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    values = zip(*rows, strict=True) if rows else ([] for _ in schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(column), type=field.type) for column, field in zip(values, schema, strict=True)], schema=schema)


def keep_rows(docs: DataFrame, make_test: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """The rows whose ``text`` passes a test; all columns and types stay as they are.

    ``make_test`` runs once in each task and returns the test.
    """
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = make_test()
        for batch in _parts(batches):
            yield batch.filter(pa.array([test(text) for text in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
