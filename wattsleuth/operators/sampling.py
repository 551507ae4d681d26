"""Exact stratified splits, folds and class weights, without shuffling the input rows.

Ranking rows within a class would send nearly the whole table to one task. Instead, a few histogram
passes find the boundary values at the target ranks, and each row is assigned by comparison with
those boundaries. With only two classes, the data collected to the driver is bounded.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, shiftright, when, xxhash64

from wattsleuth.operators.accounts import ACCOUNT_KEY, aggregate_by_account
from wattsleuth.operators.selection import label
from wattsleuth.operators.skew import SkewAwareLookup
from wattsleuth.sources import scratch

SEED = 42
TEST_FRACTION = 0.1
NUM_FOLDS = 5
HISTOGRAM_BITS = 11


class _Span(NamedTuple):
    """An inclusive value range from `low` to `high` within one class, with its row count."""

    label: int
    low: int
    high: int
    rows: int

    def bucket(self, value: Column) -> Column:
        """Return a row's histogram bucket, or null if the row is outside this span."""
        shift = max(0, (self.high - self.low).bit_length() - HISTOGRAM_BITS)
        in_range = (label() == self.label) & value.between(self.low, self.high)
        return when(in_range, shiftright(value, shift))

    def narrow(self, rank: int, buckets: Sequence["_Span"]) -> tuple["_Span", int]:
        """Locate this span's `rank` in ascending `buckets`; return the bucket and local rank."""
        for bucket in buckets:
            if bucket.label == self.label and self.low <= bucket.low <= self.high:
                if rank < bucket.rows:
                    return bucket, rank
                rank -= bucket.rows
        raise RuntimeError("the rows changed while they were being split")


def _collect_bucket_ranges(df: DataFrame, value: Column, bucket: Column) -> list[_Span]:
    """Collect one span per class and non-null bucket, in ascending order."""
    histogram_df = (
        df.filter(bucket.isNotNull())
        .groupBy(label().alias("label"), bucket.alias("bucket"))
        .agg(F.min(value), F.max(value), count("*"))
    )
    return sorted(_Span(*row) for row in histogram_df.drop("bucket").collect())


def _collect_class_ranges(df: DataFrame, value: Column) -> list[_Span]:
    return _collect_bucket_ranges(df, value, lit("all"))


def _find_values_at_ranks(
    df: DataFrame, value: Column, ranks: Sequence[tuple[_Span, int]]
) -> list[tuple[int, int]]:
    """Return (label, value) per class and zero-based rank. Values must be unique 64-bit ints."""
    while unresolved := {span for span, _ in ranks if span.low < span.high}:
        buckets = _collect_bucket_ranges(
            df, value, coalesce(*(span.bucket(value) for span in unresolved))
        )
        ranks = [
            span.narrow(rank, buckets) if span in unresolved else (span, rank)
            for span, rank in ranks
        ]
    return [(span.label, span.low) for span, _ in ranks]


def _test_size(row_count: int, test_share: float) -> int:
    if not 0 < test_share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    return math.ceil(row_count * Fraction(str(test_share)))


def allocate_holdout_sizes(
    class_sizes: Mapping[int, int], test_share: float = TEST_FRACTION
) -> dict[int, int]:
    """Return the test size per class, allocating training rows by the largest remainder method."""
    if singleton_classes := [
        class_id for class_id, size in class_sizes.items() if size == 1
    ]:
        raise ValueError(
            f"class {singleton_classes[0]} has only one row and can't be split"
        )
    total = sum(class_sizes.values())
    train_total = total - _test_size(total, test_share)
    train_sizes = {
        class_id: train_total * size // total for class_id, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda class_id: (-(train_total * class_sizes[class_id] % total), class_id),
    )
    for class_id in by_remainder[: train_total - sum(train_sizes.values())]:
        train_sizes[class_id] += 1
    return {
        class_id: size - train_sizes[class_id] for class_id, size in class_sizes.items()
    }


def allocate_fold_sizes(
    class_sizes: Sequence[int], num_folds: int = NUM_FOLDS
) -> list[list[int]]:
    """Return each class's fold sizes, allocating rows round-robin, one class after another."""
    offsets = accumulate(class_sizes, initial=0)
    return [
        [
            len(range((fold - offset) % num_folds, size, num_folds))
            for fold in range(num_folds)
        ]
        for offset, size in zip(offsets, class_sizes)
    ]


def _build_sample_predicate(
    df: DataFrame,
    id_col: str,
    seed: int,
    allocate_sizes: Callable[[dict[int, int]], dict[int, int]],
) -> Column:
    """Build a predicate that randomly samples exactly the allocated number of rows per class.

    For a given seed the hash is a bijection on 64-bit integers, so there are no ties.
    """
    row_hash = xxhash64(lit(seed), col(id_col).cast("bigint"))
    class_spans = _collect_class_ranges(df, row_hash)
    sample_sizes = allocate_sizes({span.label: span.rows for span in class_spans})
    cutoff_ranks = [
        (span, sample_sizes[span.label] - 1)
        for span in class_spans
        if sample_sizes[span.label]
    ]
    is_sampled = lit(False)
    for class_id, max_hash in _find_values_at_ranks(df, row_hash, cutoff_ranks):
        is_sampled |= (label() == class_id) & (row_hash <= max_hash)
    return is_sampled


def stratified_split(
    df: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `is_test`, marking a random holdout set with exact class proportions.

    The split depends only on the seed and each row's `row_no` and class, not on physical layout.
    """
    is_test = _build_sample_predicate(
        df, "row_no", seed, lambda sizes: allocate_holdout_sizes(sizes, test_share)
    )
    return df.withColumn("is_test", is_test)


def split_by_account(
    df: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `is_test` at the account level, stratified by whether the account has a violation.

    Rows with a null account always go to the training set.
    """
    accounts_df = scratch.materialize(
        aggregate_by_account(df, inspected=F.max(label()))
    )

    def allocate_sizes(class_sizes: dict[int, int]) -> dict[int, int]:
        return {
            class_id: _test_size(size, test_share)
            for class_id, size in class_sizes.items()
        }

    holdout_df = accounts_df.filter(
        _build_sample_predicate(accounts_df, "ca", seed, allocate_sizes)
    )
    lookup = SkewAwareLookup(
        holdout_df.select("ca", lit(True).alias("is_test")), ACCOUNT_KEY
    )
    return lookup.join(df, "left").fillna({"is_test": False})


def assign_stratified_folds(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add `fold`, splitting each class evenly into contiguous, unshuffled folds in file order."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    row_no = col("row_no")
    class_spans = sorted(_collect_class_ranges(df, row_no), key=lambda span: span.low)
    fold_starts = [
        (span, rank)
        for span, fold_sizes in zip(
            class_spans,
            allocate_fold_sizes([span.rows for span in class_spans], num_folds),
        )
        for rank in accumulate(fold_sizes)
        if rank < span.rows
    ]
    fold = lit(0)
    for class_id, first_row_no in _find_values_at_ranks(df, row_no, fold_starts):
        fold += ((label() == class_id) & (row_no >= first_row_no)).cast("int")
    return df.withColumn("fold", fold)


def count_rows_by_class(df: DataFrame) -> dict[int, int]:
    """Return the row count of each class present in `df`."""
    return dict(df.groupBy(label()).count().collect())


def class_weight(class_sizes: Mapping[int, int]) -> Column:
    """Return row weights that give each class equal total weight and sum to the row count."""
    weight = lit(None).cast("double")
    for class_id, size in class_sizes.items():
        balanced_weight = sum(class_sizes.values()) / (len(class_sizes) * size)
        weight = when(label() == class_id, balanced_weight).otherwise(weight)
    return weight


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add a `weight` column that balances the rare violation class against the majority class."""
    return df.withColumn("weight", class_weight(count_rows_by_class(df)))
