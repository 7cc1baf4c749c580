"""Lightweight metadata operations on any file system supported by the session's Hadoop configuration.

PySpark has no API for these, so this is the only module that calls into the JVM directly.
"""

import posixpath
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _matches(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def list_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Map each path that matches a glob pattern, relative to ``folder``, to its size in bytes."""
    depth = pattern.count("/") + 1
    statuses = _matches(spark, f"{folder}/{pattern}")
    return {
        "/".join(status.getPath().toString().split("/")[-depth:]): status.getLen()
        for status in statuses
    }


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def rename_once(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory idempotently. An existing target counts as done and is never overwritten."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path) and not fs.exists(target_path):
            raise OSError(f"Could not rename {source} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory if it exists. Use only on directories named and created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def find_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last name matching a glob pattern, without fetching the others from the JVM."""
    statuses = _matches(spark, pattern)
    return statuses[-1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
