"""Helpers for small metadata files on any Hadoop-compatible file system. Not for table data."""

import uuid
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which is independent of the working directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 file atomically. Raises ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.pending"
    fs, hadoop_path = resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_no_overwrite(spark, temp_path, path)


def rename_no_overwrite(spark: SparkSession, src_path: str, dest_path: str) -> None:
    """Rename a file or directory. Raises ``FileExistsError`` if the destination exists."""
    fs, hadoop_path = resolve_path(spark, dest_path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_path(spark, src_path)[1], hadoop_path
    ):
        raise FileExistsError(dest_path)
