"""File system helpers for any Hadoop-compatible storage that Spark can write to."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import SparkSession


class ManagedFolder:
    """A directory with a generated unique name. The library only deletes these and their contents."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"

    def remove(self, entry: str = "") -> None:
        """Recursively delete ``entry``, or the whole directory if no entry is given."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, f"{self.path}/{entry}")
        fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path, or any match of a glob pattern, exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> set[str]:
    """Return the immediate subdirectories of ``parent`` that contain ``file_name``."""
    return {
        path.removesuffix(f"/{file_name}")
        for path in glob_paths(spark, f"{parent}/*/{file_name}")
    }


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
