"""Compute global ranks and prefix sums without moving all rows to a single partition."""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from wattsleuth.llm.frames import (
    checkpoint,
    constant_array,
    unused_column_name,
    text_or_empty,
)

# `monotonically_increasing_id` stores the row number in this many low bits and the partition id in
# the upper bits.
ROW_BITS = 33


class RankedRows(NamedTuple):
    rows: DataFrame
    total_weight: int


def document_order() -> list[Column]:
    """Return sort keys for ascending document id, with ties broken by a hash of the text."""
    return [asc_nulls_last("doc_id"), xxhash64(text_or_empty())]


def range_partition_and_sort(
    df: DataFrame, sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Range partition and sort `df`, spreading tied keys across partitions to avoid skew."""
    tiebreak_col = unused_column_name(df)
    partitioned_df = df.withColumn(
        tiebreak_col, monotonically_increasing_id()
    ).repartitionByRange(*sort_keys, tiebreak_col)
    return partitioned_df.drop(tiebreak_col).sortWithinPartitions(*sort_keys)


def with_global_rank(
    df: DataFrame,
    sort_keys: Sequence[Column | str],
    rank_col: str,
    weight: str | None = None,
    prefix: str = "start",
) -> RankedRows:
    """Add a zero-based `rank_col` and, if `weight` is given, its exclusive prefix sum as `prefix`.

    Ranks and sums are computed within each range partition and checkpointed, which fixes the
    partition boundaries. The totals, one row per partition, then give each partition's offset.
    """
    ranked_df = range_partition_and_sort(df, sort_keys).withColumn(
        rank_col, monotonically_increasing_id()
    )
    if weight:
        prefix_sum_udf = arrow_udf(_exclusive_prefix_sums, "long").asNondeterministic()
        ranked_df = ranked_df.withColumn(prefix, prefix_sum_udf(weight))
    ranked_df = checkpoint(ranked_df)

    partition_id = shiftright(rank_col, ROW_BITS).cast("int")
    partition_totals = (
        ranked_df.groupBy(partition_id)
        .agg(F.count("*"), F.sum(weight or lit(0)))
        .collect()
    )
    n_partitions = max((index for index, _, _ in partition_totals), default=0) + 1
    counts = [0] * n_partitions
    weights = [0] * n_partitions
    for index, count, total in partition_totals:
        counts[index], weights[index] = count, total

    def partition_offset(totals: list[int]) -> Column:
        return constant_array(accumulate(totals, initial=0), "long")[partition_id]

    columns = {
        rank_col: partition_offset(counts)
        + col(rank_col).bitwiseAND((1 << ROW_BITS) - 1)
    }
    if weight:
        columns[prefix] = partition_offset(weights) + col(prefix)
    return RankedRows(ranked_df.withColumns(columns), sum(weights))


def _exclusive_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    running_total = 0
    for batch in batches:
        weights = batch.to_numpy().astype(np.int64)
        yield pa.array(running_total + np.cumsum(weights) - weights)
        running_total += int(weights.sum())
