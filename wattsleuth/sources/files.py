"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

import json
from typing import Any

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its file system scheme."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of segments in `path`, counted from the file system root."""
    return locate(spark, qualify_path(spark, path))[1].depth()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory. Raise `OSError` if `target` exists or the rename fails."""
    file_system, hadoop_path = locate(spark, path)
    if exists(spark, target) or not file_system.rename(
        hadoop_path, locate(spark, target)[1]
    ):
        raise OSError(f"could not move {path} to {target}")


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise `FileNotFoundError` if `path` is missing. `what` describes it in the error message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no {what} at {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = locate(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Check by file extension whether `path` is a Parquet file or a (possibly partitioned) table."""
    if path.rstrip("/").endswith(".parquet") or has_glob_match(
        spark, f"{path}/*.parquet"
    ):
        return True
    partition_glob = f"{path}/*=*"
    return has_glob_match(spark, partition_glob) and is_parquet(spark, partition_glob)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return the size and modification time of a file or directory, for change detection."""
    file_system, hadoop_path = locate(spark, path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return f"{size_in_bytes(spark, path)} bytes at {modified_at}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fail if the file already exists."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    write_text(spark, path, json.dumps(content, indent=2, default=str) + "\n")


def read_json(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
