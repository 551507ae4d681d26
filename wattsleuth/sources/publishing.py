"""Publish an export to the fixed path its consumers read, fully replacing the previous export.

The export is staged in a sibling directory, `_<name>.runs`, and then swapped with the previous
export, which is archived there. An interrupted job therefore leaves the previous export in place.
The path is briefly missing between the two renames, but never mixes rows from two runs. On storage
without directory renames, the renames are copies, and `_SUCCESS` alone does not prove that a copy
has finished. Assumes a single writer per path.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from wattsleuth.sources import files

# Holds an export's supporting tables and reports. Readers ignore underscore-prefixed names.
METADATA_DIR = "_details"
MANIFEST_PATH = f"{METADATA_DIR}/contents.json"


class UnexpectedFilesError(FileExistsError):
    """Raised when the path to be replaced contains files that are not part of an export."""


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that is moved to `path` if the block succeeds."""
    _check_no_unexpected_files(spark, path)
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir, archive_dir = (
        f"{parent}/_{name}.runs/{run_id}-{suffix}" for suffix in ("staged", "replaced")
    )
    yield staging_dir
    files.write_json(
        spark,
        f"{staging_dir}/{MANIFEST_PATH}",
        {"names": files.list_names(spark, staging_dir)},
    )

    _check_no_unexpected_files(spark, path)
    if has_previous_export := files.exists(spark, path):
        files.move(spark, path, archive_dir)
    try:
        files.move(spark, staging_dir, path)
    except BaseException:
        if has_previous_export:
            files.move(spark, archive_dir, path)
        raise


def require_export(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, f"{path}/{MANIFEST_PATH}"):
        raise FileNotFoundError(f"no complete export at {path}")


def _check_no_unexpected_files(spark: SparkSession, path: str) -> None:
    unexpected = set(files.list_names(spark, path))
    if METADATA_DIR in unexpected and files.exists(spark, f"{path}/{MANIFEST_PATH}"):
        unexpected -= {
            METADATA_DIR,
            *files.read_json(spark, f"{path}/{MANIFEST_PATH}")["names"],
        }
    if unexpected:
        raise UnexpectedFilesError(
            f"{path} is not replaced: {min(unexpected)} is no part of an export"
        )
