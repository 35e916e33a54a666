"""Hadoop file system helpers and small JSON state files for tracking job progress."""

from __future__ import annotations

import json
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolved the same way as by Spark's readers and writers."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def file_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark can access."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def source_file_column(df: DataFrame) -> Column | None:
    """Return the source file path column, or None if `df` is not read directly from files."""
    try:
        return df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return None


def remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    """Mark a temporary directory created by this application for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)


@dataclass(frozen=True)
class JsonStateFile:
    """A state file that stores a single JSON value."""

    spark: SparkSession
    path: str

    def write(self, value: Any) -> None:
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(json.dumps(value).encode())

    def read(self) -> Any:
        """Return the stored value, or None if the file is missing or only partially written."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        if not fs.exists(hadoop_path):
            return None
        with closing(fs.open(hadoop_path)) as stream:
            content = bytes(stream.readAllBytes())
        try:
            return json.loads(content)
        except json.JSONDecodeError:
            return None
