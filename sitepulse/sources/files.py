"""Small filesystem operations through Hadoop's FileSystem API, so they work
on any storage Spark can write to (local disk, HDFS, object stores)."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small marker file holding ``text``."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a marker file in one step: readers see all of it or nothing."""
    fs, hpath = _fs_and_path(spark, path)
    _, part = _fs_and_path(spark, f"{path}.part-{uuid.uuid4().hex}")
    write_text(spark, part.toString(), text)
    fs.rename(part, hpath)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, sorted; none if it doesn't exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def parents_of(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders whose files match a glob pattern, sorted."""
    fs, hpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(hpath)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def checkpoint_query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query wrote into its checkpoint and keeps over restarts."""
    return json.loads(read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (staging)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a table folder a Spark write has committed to:
    it has a success marker or at least one visible (data or partition) entry."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")):
        return True
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def single_file_glob(path: str) -> str:
    """A glob that matches exactly the file ``path``.

    A file stream watches a folder or a glob; a glob over one existing file
    lets a single landed file be consumed as a stream.
    """
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"
