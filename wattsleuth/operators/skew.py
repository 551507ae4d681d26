"""Skew-aware joins that handle hot keys by broadcasting or salting."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wattsleuth import settings
from wattsleuth.sources import files, scratch

# Maximum number of slices across a table's hot keys. This bounds the size of all hot-key
# metadata tables, regardless of data volume.
MAX_SLICES = 262_144
PROBES_PER_SLICE = 256
# Distinct from the train/test split seeds, so that sampling is independent of the holdout set.
PROBE_SEED = -1
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def has_key(key: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in key))


def compute_slice_size(spark: SparkSession, row_count: int) -> int:
    """Return the target rows per slice, reserving half of `MAX_SLICES` for sampling error."""
    return max(settings.SLICE_ROWS.of(spark), row_count // (MAX_SLICES // 2))


def sample_deterministically(
    df: DataFrame, identity: Sequence[str], downsample_factor: int
) -> DataFrame:
    """Take a reproducible sample of about 1 in `downsample_factor` rows for partition planning."""
    return df.filter(
        pmod(xxhash64(lit(PROBE_SEED), *identity), lit(downsample_factor)) == 0
    )


class SkewAwareLookup:
    """A lookup table with one row per key, for joining to data that may be heavily skewed.

    The table is materialized once and its size is measured. Small tables are broadcast; larger
    ones use a shuffle join with hot keys salted.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]):
        spark = table.sparkSession
        path = scratch.scratch_path(spark, "lookup")
        self.table = scratch.store(table, path)
        self.key = list(key)
        within_byte_limit = files.size_in_bytes(spark, path) <= MAX_BROADCAST_BYTES
        self.is_small = (
            within_byte_limit
            and self.table.count() <= settings.BROADCAST_ROWS.of(spark)
        )

    def join(
        self, df: DataFrame, how: str = "inner", identity: Sequence[str] = ("row_no",)
    ) -> DataFrame:
        """Join `df` to the lookup table. The `identity` columns identify rows within a key."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup can't be a {how} join")
        if self.is_small:
            return df.join(broadcast(self.table), self.key, how)

        # Give each hot key one salt per slice, and replicate its lookup row for every salt.
        salt_counts_df = broadcast(_compute_salt_counts(df, self.key, identity))
        num_salts = coalesce("_salts", lit(1))
        row_hash = xxhash64(*identity)
        row_salt = when(has_key(self.key), pmod(row_hash, num_salts)).otherwise(
            row_hash
        )
        all_salts = explode(sequence(lit(0), num_salts - 1))

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            return (
                side_df.join(salt_counts_df, self.key, "left")
                .withColumn("_salt", salt)
                .drop("_salts")
            )

        left_df = add_salt(df, row_salt)
        return left_df.join(
            add_salt(self.table, all_salts), [*self.key, "_salt"], how
        ).drop("_salt")

    def filter(self, df: DataFrame, identity: Sequence[str] = ("row_no",)) -> DataFrame:
        """Return the rows of `df` whose key exists in the lookup table (left semi join)."""
        return self.join(df, "left_semi", identity)


def _compute_salt_counts(
    df: DataFrame, join_key: list[str], identity: Sequence[str]
) -> DataFrame:
    """Return the keys estimated to fill at least two slices, with a salt count of one per slice."""
    slice_size = compute_slice_size(df.sparkSession, df.count())
    downsample_factor = max(1, slice_size // PROBES_PER_SLICE)
    hot_keys_df = (
        sample_deterministically(df, [join_key[0], *identity], downsample_factor)
        .filter(has_key(join_key))
        .groupBy(*join_key)
        .agg(floor(count("*") * downsample_factor / slice_size).alias("_salts"))
        .filter(col("_salts") > 1)
    )
    return scratch.materialize_local(hot_keys_df, MAX_SLICES, "heavy keys")
