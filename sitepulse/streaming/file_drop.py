"""Ingest of wire lines dropped as text files into a folder.

The folder is read as a file stream with one text column; the checkpoint
remembers which files were read, so each file is consumed once, also across
restarts. Lines split on LF only: a carriage return stays part of the line,
as it can end a site name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from sitepulse.config import DEFAULT_SETTINGS, Settings
from sitepulse.operators.ingest import valid_records
from sitepulse.schemas import ACTIONS_VIEW
from sitepulse.session import session_setting
from sitepulse.sources import views
from sitepulse.streaming.speed_layer import await_done, running_action_counts, speed_paths, start_view_upserts

LINE = StructType([StructField("value", StringType())])
# Tasks that list the drop folder. Spark's default is one for each subfolder or file, up to 10,000.
LISTING = ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "32")


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the lines of text files landing in ``folder``."""
    files = max_files_per_trigger or DEFAULT_SETTINGS.max_files_per_trigger
    return (spark.readStream.schema(LINE).option("lineSep", "\n")
            .option("maxFilesPerTrigger", files).text(folder))


def run_file_drop_counts(spark: SparkSession, folder: str, root: str, *, available_now: bool = True,
                         max_files_per_trigger: int | None = None,
                         settings: Settings = DEFAULT_SETTINGS, timeout_s: int | None = None) -> DataFrame:
    """Per-site hourly action counts of the lines dropped into ``folder``,
    upserted into a speed actions view under ``root``; returns the view.

    Call again with the same ``root`` to pick up files added since: the
    checkpoint skips files already read.
    """
    paths = speed_paths(root)
    with session_setting(spark, *LISTING):
        events = valid_records(read_line_stream(spark, folder, max_files_per_trigger), keep=())
        query = start_view_upserts(spark, running_action_counts(events), paths,
                                   checkpoint=f"{paths['checkpoints']}/file_drop", available_now=available_now,
                                   settings=settings)
        if available_now:
            await_done(query, timeout_s)
    return views.read_view(spark, paths["actions"], ACTIONS_VIEW)
