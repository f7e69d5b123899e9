"""File utilities for any file system that Spark supports (local, HDFS, object stores).

Intended for markers, reports and listings. Table data is always read and written by executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """Metadata for a file or directory in a listing."""

    path: str
    name: str
    size: int
    modified_ms: int


def join_path(base_path: str, *parts: str) -> str:
    """Append path components to a plain path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_entries(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> list[Entry]:
    """List entries matching a glob pattern, sorted by path; empty if the directory is missing."""
    fs, hadoop_path = _get_fs_and_path(
        spark, join_path(glob_escape(directory), pattern)
    )
    return _entries(fs.globStatus(hadoop_path) or [])


def list_files_recursive(spark: SparkSession, path: str) -> list[Entry]:
    """List files recursively, sorted by path. If ``path`` is a file, list only that file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    iterator = fs.listFiles(hadoop_path, True)
    statuses = []
    while iterator.hasNext():
        statuses.append(iterator.next())
    return _entries(statuses)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    if exists(spark, path):
        raise FileExistsError(path)
    write_text(spark, f"{path}.pending", text)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path.suffix(".pending"), hadoop_path):
        raise OSError(f"could not publish {path}")


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a new directory and return a cleanup function that deletes it.

    If the function is never called, the directory is deleted when the application exits.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


def _entries(statuses: Iterable) -> list[Entry]:
    entries = []
    for status in statuses:
        path = status.getPath()
        entries.append(
            Entry(
                path.toString(),
                path.getName(),
                status.getLen(),
                status.getModificationTime(),
            )
        )
    return sorted(entries, key=lambda entry: entry.path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
