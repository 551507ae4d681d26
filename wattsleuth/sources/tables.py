"""Parquet tables updated in numbered batches, each committed atomically.

Each batch is stored as a version (see `versions`). Streaming jobs pass their own batch ID, which
makes writes idempotent: a batch replayed after a restart is detected and skipped.

Batches are compacted periodically. A table instance then deletes only the directories that it wrote
itself and that the previous compaction superseded, which gives readers time to finish. Directories
from earlier runs are never deleted.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number
from pyspark.sql.types import StructType

from wattsleuth.sources import files, scratch, versions
from wattsleuth.sources.versions import Version

DESCRIPTION = "_batch.json"
# A keyed table writes a full snapshot after this many batches, limiting how many a read must merge.
BATCHES_PER_SNAPSHOT = 16
# An append-only table compacts this many parts of one tier into a single part of the next tier.
PARTS_PER_MERGE = 8


@dataclass(frozen=True)
class BatchTable:
    """Base class for stored tables that handles writing, listing and reading batches."""

    spark: SparkSession
    path: str
    _written: set[str] = field(default_factory=set, init=False, compare=False)
    _superseded: set[str] = field(default_factory=set, init=False, compare=False)

    def exists(self, before: int | None = None) -> bool:
        """Return whether any batch is committed, considering only IDs below `before` if given."""
        return any(self._batches(before))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given batch is committed."""
        recent_versions = takewhile(
            lambda version: version.number >= batch_id, self._batches()
        )
        return any(version.number == batch_id for version in recent_versions)

    def _batches(self, before: int | None = None) -> Iterator[Version]:
        batches = versions.iter_versions_newest_first(self.spark, self.path)
        return (batch for batch in batches if before is None or batch.number < before)

    def _description(self, batch: Version) -> dict:
        return files.read_json(self.spark, f"{batch.folder}/{DESCRIPTION}")

    def _write(
        self,
        df: DataFrame,
        batch_id: int | None,
        is_snapshot: bool = False,
        partition_by: Sequence[str] = (),
        **extra_metadata: object,
    ) -> None:
        with versions.replacing(self.spark, self.path, batch_id) as folder:
            df.write.partitionBy(*partition_by).parquet(folder)
            self._written.add(folder)
            schema = df.drop(*partition_by).schema.jsonValue()
            metadata = {"is_snapshot": is_snapshot, "schema": schema, **extra_metadata}
            files.write_json(self.spark, f"{folder}/{DESCRIPTION}", metadata)

    def _supersede(self, folders: Sequence[str]) -> None:
        """Mark `folders` as superseded, and delete previously marked ones that this instance wrote."""
        for folder in self._written & self._superseded:
            file_system, hadoop_path = files.locate(self.spark, folder)
            file_system.delete(hadoop_path, True)
            self._written.remove(folder)
        self._superseded.clear()
        self._superseded.update(folders)

    def _since_snapshot(self, before: int | None = None) -> list[Version]:
        """Return the latest snapshot and all subsequent batches, newest first."""
        batches = []
        for batch in self._batches(before):
            batches.append(batch)
            if self._description(batch)["is_snapshot"]:
                break
        return batches

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        current_version = versions.get_current_version(self.spark, self.path, "table")
        schema = StructType.fromJson(self._description(current_version)["schema"])
        return self.spark.read.schema(schema).parquet(*folders)


class AppendTable(BatchTable):
    """An append-only table.

    Each batch lists the parts that precede it. Tiered compaction keeps both the part count and the
    write amplification logarithmic in the number of batches.
    """

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        if batch_id is not None and self.has_batch(batch_id):
            return
        parts = self._parts(batch_id)
        compacted_folders = []
        while (
            len(parts) >= PARTS_PER_MERGE and parts[-PARTS_PER_MERGE][1] == parts[-1][1]
        ):
            tier = parts[-1][1] + 1
            name = f"merged-{uuid.uuid4().hex}"
            folders = self._folders(parts[-PARTS_PER_MERGE:])
            self._scan(folders).write.parquet(f"{self.path}/{name}")
            self._written.add(f"{self.path}/{name}")
            parts[-PARTS_PER_MERGE:] = [(name, tier)]
            compacted_folders += folders
        self._write(df, batch_id, earlier_parts=parts)
        if compacted_folders:
            self._supersede(compacted_folders)

    def read(self, before: int | None = None) -> DataFrame:
        return self._scan(self._folders(self._parts(before)))

    def _parts(self, before: int | None) -> list[tuple[str, int]]:
        """Return the directory name and tier of each part of the table, oldest first."""
        latest_batch = next(self._batches(before), None)
        if latest_batch is None:
            return []
        earlier_parts = self._description(latest_batch).get("earlier_parts")
        if earlier_parts is None:
            raise ValueError(f"{self.path} is no table that batches are appended to")
        return [*earlier_parts, (latest_batch.folder.rpartition("/")[2], 0)]

    def _folders(self, parts: Sequence[tuple[str, int]]) -> list[str]:
        return [f"{self.path}/{name}" for name, _ in parts]


@dataclass(frozen=True)
class KeyedTable(BatchTable):
    """A merge-on-read table with one row per non-null key. A batch writes only changed rows."""

    key: Sequence[str]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        batch_id = versions.get_next_version_number(self.spark, self.path)
        self._write(
            _add_batch_metadata(df, batch_id, lit(False)), batch_id, is_snapshot=True
        )

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert `df`, which must have one row per key. Rows matching `delete_where` delete their key."""
        if batch_id is None:
            batch_id = versions.get_next_version_number(self.spark, self.path)
        elif self.has_batch(batch_id):
            return
        changes_df = _add_batch_metadata(
            df, batch_id, lit(False) if delete_where is None else delete_where
        )
        previous_batches = self._since_snapshot(batch_id)
        if len(previous_batches) < BATCHES_PER_SNAPSHOT:
            self._write(changes_df, batch_id, is_snapshot=not previous_batches)
            return
        snapshot_df, pending_df = self._layers(previous_batches)
        pending_df = pending_df.unionByName(scratch.materialize(changes_df))
        merged_df = self._overlay(snapshot_df, pending_df, keys_recur=True)
        self._write(merged_df.filter(~col("_deleted")), batch_id, is_snapshot=True)
        self._supersede([version.folder for version in previous_batches])

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before`.

        `only` filters to the keys of interest. It is applied first, so other rows are never merged.
        """
        batches = self._since_snapshot(before)
        snapshot_df, pending_df = self._layers(batches)
        df = only(snapshot_df)
        if len(batches) > 1:
            df = self._overlay(df, only(pending_df), keys_recur=len(batches) > 2)
        return _drop_tombstones_and_metadata(df)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        df = self._scan([next(self._batches(before=batch_id + 1)).folder])
        return _drop_tombstones_and_metadata(df.filter(col("_batch") == batch_id))

    def _layers(self, batches: Sequence[Version]) -> tuple[DataFrame, DataFrame]:
        """Return the latest snapshot and all subsequent changes."""
        folders = [batch.folder for batch in batches]
        return self._scan(folders[-1:]), self._scan(folders[:-1])

    def _overlay(
        self, snapshot_df: DataFrame, changes_df: DataFrame, keys_recur: bool
    ) -> DataFrame:
        """Return the latest row per key. The snapshot is not shuffled if the change set is small."""
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.key), list(self.key), "left_anti"
        )
        if keys_recur:
            recency_rank = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("_batch"))
            )
            changes_df = (
                changes_df.withColumn("_age", recency_rank)
                .filter(col("_age") == 1)
                .drop("_age")
            )
        return changes_df.unionByName(unchanged_df)


class MonthlyTable(BatchTable):
    """A table partitioned by `period`. A batch overwrites only the months it contains."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._write_months(df, is_snapshot=True)

    def replace_months(self, df: DataFrame) -> None:
        """Overwrite only the month partitions present in `df`."""
        self._write_months(df, is_snapshot=False)

    def read(self, months: Sequence[date] | None = None) -> DataFrame:
        """Read the entire table, or only the partitions for the given months."""
        partition_paths = {}
        for batch in self._since_snapshot():
            for name in files.list_names(self.spark, batch.folder):
                if name.startswith("month="):
                    partition_paths.setdefault(
                        name.removeprefix("month="), f"{batch.folder}/{name}"
                    )
        selected_months = (
            partition_paths if months is None else map(date.isoformat, months)
        )
        return self._scan(
            [
                partition_paths[month]
                for month in selected_months
                if month in partition_paths
            ]
        )

    def _write_months(self, df: DataFrame, is_snapshot: bool) -> None:
        month = coalesce(col("period").cast("string"), lit("none"))
        # Range partitioning keeps the file count per month low while still splitting large months.
        repartitioned_df = df.repartitionByRange("period", F.hash(*df.columns))
        self._write(
            repartitioned_df.withColumn("month", month),
            None,
            is_snapshot,
            partition_by=["month"],
        )


def _add_batch_metadata(df: DataFrame, batch_id: int, is_deleted: Column) -> DataFrame:
    return df.withColumns(
        {"_batch": lit(batch_id).cast("bigint"), "_deleted": is_deleted}
    )


def _drop_tombstones_and_metadata(df: DataFrame) -> DataFrame:
    return df.filter(~col("_deleted")).drop("_batch", "_deleted")
