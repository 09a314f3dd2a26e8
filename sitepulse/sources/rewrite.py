"""Replace a whole stored table by rows read from it.

The new rows are staged next to the table before it is touched. If the job stops
while the table is being replaced, ``finish_rewrite`` completes it from the staged
copy, so no row is lost. This assumes a single writer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitepulse.sources import files


def _staging(path: str) -> str:
    return f"{path.rstrip('/')}_rewrites"


def _put(spark: SparkSession, staging: str, path: str, schema: StructType, partition_by: tuple[str, ...]) -> None:
    spark.read.schema(schema).parquet(staging).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    files.write_text(spark, f"{staging}/_APPLIED", "")


def finish_rewrite(spark: SparkSession, path: str, schema: StructType, partition_by: tuple[str, ...] = ()) -> None:
    """Complete a replacement whose staged copy is whole but which was interrupted."""
    for name in files.names_in(spark, _staging(path)):
        staging = f"{_staging(path)}/{name}"
        if files.exists(spark, f"{staging}/_SUCCESS") and not files.exists(spark, f"{staging}/_APPLIED"):
            _put(spark, staging, path, schema, partition_by)


def rewrite_table(spark: SparkSession, rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the table at ``path`` by ``rows``, which may be read from it."""
    staging = f"{_staging(path)}/{uuid.uuid4().hex}"
    rows.write.parquet(staging)
    _put(spark, staging, path, rows.schema, partition_by)
    files.remove_own(spark, staging)
