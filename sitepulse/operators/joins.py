"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT_SETTINGS


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_SETTINGS.broadcast_row_limit) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unmarked and joins by shuffle (adaptive execution may still broadcast it
    when its measured size is small).
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
