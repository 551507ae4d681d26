"""Materialize intermediate results that are read more than once.

Results are written as tables to the cluster's shared checkpoint directory, so they survive
executor loss and later reads benefit from column pruning.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattsleuth.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    It is made the context's checkpoint folder too, which MLlib needs to cut its own lineage.
    Only a local session, where there is one machine, may leave it unset; it then gets a
    temporary folder that is removed at exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wattsleuth-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the active scratch scope or the shared checkpoint directory."""
    return (
        f"{_scope.get() or ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a new directory that is deleted on exit.

    DataFrames that depend on those results cannot be used after the block.
    """
    scope_dir = scratch_path(spark, "scope")
    file_system, hadoop_path = files.locate(spark, scope_dir)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system.delete(hadoop_path, True)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new Parquet table and return that table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage."""
    return store(rows, scratch_path(rows.sparkSession, "table"))


def fetch(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table. Raise `ValueError` if it exceeds `max_rows`."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{description}: more than the {max_rows} rows allowed")
    return table


def materialize_local(rows: DataFrame, max_rows: int, description: str) -> DataFrame:
    """Materialize a DataFrame known to be small as a local relation in the query plan."""
    return rows.sparkSession.createDataFrame(
        fetch(rows, max_rows, description), rows.schema
    )
