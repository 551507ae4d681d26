"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    sha2,
    shiftrightunsigned,
    split,
    substring,
    unhex,
    xxhash64,
)

from wattsleuth.operators.skew import SkewAwareLookup
from wattsleuth.sources import scratch

FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
INPUT_BYTES_PER_FILE = 4 << 20


def store(df: DataFrame, path: str, **options: int) -> DataFrame:
    """Write `df` as a new Parquet table, clean up its shuffle files, and read the table back."""
    spark = df.sparkSession
    cleanup_was_disabled = spark.conf.get(FREE_SHUFFLE_FILES).lower() != "true"
    spark.conf.set(FREE_SHUFFLE_FILES, "true")
    try:
        df.write.options(**options).parquet(path, compression="zstd")
    finally:
        if cleanup_was_disabled:
            spark.conf.set(FREE_SHUFFLE_FILES, "false")
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory so that it survives executor loss.

    Joins between checkpointed tables are plain shuffle joins, so adaptive query execution can split
    their skewed keys.
    """
    return store(df, scratch.scratch_path(df.sparkSession, "corpus"))


def compact_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, coalescing to a file count based on the size of its source tables.

    Shuffle partitions are sized for the full corpus. Without coalescing, a table of ids would be
    written as many small files, whose overhead in a loop exceeds the cost of the computation.
    """
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(plan_leaves.apply(i).stats().sizeInBytes()))
        for i in range(plan_leaves.size())
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return checkpoint(
        df.coalesce(min(max(parallelism, input_bytes // INPUT_BYTES_PER_FILE), 1 << 30))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize and measure a lookup table for a join to texts, and broadcast it if small."""
    lookup = SkewAwareLookup(df, df.columns[:1])
    return broadcast(lookup.table) if lookup.is_small else lookup.table


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def text_digest() -> Column:
    """Return a 128-bit hash of the document's text."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def uniform(*seed_cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*seed_cols), 11) / float(1 << 53)


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a numeric array literal that is a single plan node regardless of its length."""
    return split(lit(",".join(map(str, values))), ",").try_cast(
        f"array<{element_type}>"
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the named fields of `struct` as columns."""
    temp_col = unused_column_name(df)
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join on the first column of `lookup_df`, adding its row as a struct (null if unmatched)."""
    key_col = unused_column_name(df.withColumn(output_col, lit(None)))
    struct_df = lookup_df.select(
        lookup_df[0].alias(key_col), F.struct("*").alias(output_col)
    )
    return (
        df.withColumn(key_col, join_key).join(struct_df, key_col, "left").drop(key_col)
    )


def partition_and_sort_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort within partitions by `keys`, as `batches.rebatch_by_group` requires."""
    return df.repartition(*keys).sortWithinPartitions(*keys)
