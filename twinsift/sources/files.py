"""File utilities for any file system accessible to Spark."""

import json
from typing import Any

from pyspark.sql import SparkSession

# Maximum number of small, I/O-bound file operations to run concurrently.
MAX_CONCURRENT_FILES = 32


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def require_input(spark: SparkSession, path: str) -> None:
    """Raise a descriptive ``FileNotFoundError`` if a path, URI or glob pattern matches nothing."""
    if not path:
        raise FileNotFoundError("no input path was given")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) and not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"input not found: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the total size of a folder's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether a path or glob pattern equals ``folder`` or is nested under it."""
    resolved_paths = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, folder
    )
    qualified_path, qualified_folder = (
        fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved_paths
    )
    return f"{qualified_path}/".startswith(f"{qualified_folder.rstrip('/')}/")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller has just written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target path must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def emit_json(spark: SparkSession, record: dict[str, Any], path: str | None) -> None:
    """Write a JSON object to a file, or print it if no path is given."""
    text = json.dumps(record, indent=2)
    if path:
        write_text(spark, path, text + "\n")
    else:
        print(text)
