"""Atomically replace a model, export or table using versioned directories.

Each write goes to a new numbered directory under the target path and commits by writing a marker
file. Readers only use committed directories, so an interrupted job has no visible effect and can be
rerun. Nothing is renamed or deleted, which makes this safe on object stores and prevents data loss
from a mistyped output path. Assumes a single writer per path.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from wattsleuth.sources import files

COMPLETION_MARKER = "_COMPLETE"
VERSION_FOLDER_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]{8}")


class Version(NamedTuple):
    number: int
    folder: str


def iter_versions_newest_first(spark: SparkSession, path: str) -> Iterator[Version]:
    """Iterate over the committed versions at `path`, newest first."""
    matches = filter(
        None, map(VERSION_FOLDER_PATTERN.fullmatch, files.list_names(spark, path))
    )
    candidates = sorted(
        (Version(int(m[1]), f"{path}/{m[0]}") for m in matches), reverse=True
    )
    return (
        version
        for version in candidates
        if files.exists(spark, f"{version.folder}/{COMPLETION_MARKER}")
    )


def latest(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version at `path`, or None if there is none."""
    return next(iter_versions_newest_first(spark, path), None)


def get_current_version(
    spark: SparkSession, path: str, description: str = "output"
) -> Version:
    """Return the latest committed version at `path`. Raise `FileNotFoundError` if there is none."""
    version = latest(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete {description} at {path}")
    return version


def has_versions(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has a committed version. Cheap even with a million unrelated files."""
    return files.has_glob_match(spark, f"{path}/v[0-9]*-*/{COMPLETION_MARKER}")


def get_next_version_number(spark: SparkSession, path: str) -> int:
    version = latest(spark, path)
    return 0 if version is None else version.number + 1


@contextmanager
def replacing(
    spark: SparkSession, path: str, number: int | None = None
) -> Iterator[str]:
    """Yield a new directory that is committed as the current version if the block succeeds."""
    if number is None:
        number = get_next_version_number(spark, path)
    folder = f"{path}/v{number:06d}-{uuid.uuid4().hex[:8]}"
    yield folder
    files.write_text(spark, f"{folder}/{COMPLETION_MARKER}", "")
