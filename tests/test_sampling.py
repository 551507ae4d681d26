"""Tests for exact train/test split sizes, fold sizes and class weights."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import sample_data
from tests.helpers import assert_same_rows, frame, physical_plan, typed, values
from wattsleuth.operators import sampling
from wattsleuth.plans import sampling as queries


def make_labelled_df(spark, labels, row_numbers=None):
    rows = zip(row_numbers or range(len(labels)), labels)
    return frame(spark, list(rows), "row_no bigint, inspected int")


@given(st.integers(2, 10**13), st.integers(2, 10**13))
def test_holdout_sizes_sum_to_target_and_preserve_class_proportions(
    num_negatives, num_positives
):
    holdout_sizes = sampling.allocate_holdout_sizes(
        {0: num_negatives, 1: num_positives}
    )
    total = num_negatives + num_positives
    assert sum(holdout_sizes.values()) == -(-total // 10)
    assert (
        2 * abs(holdout_sizes[1] * total - sum(holdout_sizes.values()) * num_positives)
        <= total
    )


def test_allocation_tie_assigns_training_row_to_negative_class():
    assert sampling.allocate_holdout_sizes({1: 5, 0: 5}) == {0: 0, 1: 1}
    assert sampling.allocate_holdout_sizes({0: 30}) == {0: 3}


@given(st.lists(st.integers(1, 300), min_size=1, max_size=2), st.integers(2, 7))
def test_fold_sizes_match_round_robin_assignment(class_sizes, num_folds):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    expected = [
        [labels[fold::num_folds].count(label) for fold in range(num_folds)]
        for label in range(len(class_sizes))
    ]
    assert sampling.allocate_fold_sizes(class_sizes, num_folds) == expected


def test_split_has_exact_class_counts_and_no_shuffle(spark):
    split_df = sampling.stratified_split(
        make_labelled_df(spark, [0] * 90 + [None] * 2 + [1] * 11)
    )
    assert Counter(map(bool, values(split_df.where("is_test"), "inspected"))) == {
        False: 10,
        True: 1,
    }
    assert "Exchange" not in physical_plan(split_df)


def test_split_is_uniform_and_depends_only_on_seed(spark):
    label = (col("id") % 25 == 0).cast("int").alias("inspected")
    labelled_df = spark.range(100_000).select(
        (col("id") * 2**20).alias("row_no"), label
    )
    split_df = sampling.stratified_split(labelled_df, 0.25)
    assert_same_rows(
        split_df, sampling.stratified_split(labelled_df.repartition(5), 0.25)
    )

    holdout_ids = set(values(split_df.where("is_test"), "row_no"))
    assert len(holdout_ids) == 25_000
    decile_counts = Counter(row_no // (10_000 * 2**20) for row_no in holdout_ids)
    assert all(abs(count - 2500) < 200 for count in decile_counts.values())
    other_seed_ids = values(
        sampling.stratified_split(labelled_df, 0.25, seed=7).where("is_test"), "row_no"
    )
    assert abs(len(holdout_ids.intersection(other_seed_ids)) - 6250) < 400


def test_split_rejects_single_row_class_and_invalid_test_share(spark):
    with pytest.raises(ValueError, match="class 1 has only one row"):
        sampling.stratified_split(make_labelled_df(spark, [0, 0, 0, 1]))
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.stratified_split(make_labelled_df(spark, [0, 0]), test_share=1)


def test_split_query_preserves_all_rows(spark, odd_dir):
    split_pdf = queries.stratified_split(spark, odd_dir).toPandas()
    assert len(split_pdf) == spark.read.parquet(f"{odd_dir}/readings.parquet").count()
    holdout_sizes = sampling.allocate_holdout_sizes(Counter(split_pdf.inspected))
    assert Counter(split_pdf[split_pdf.is_test].inspected) == holdout_sizes


def test_folds_are_assigned_in_file_order_across_full_bigint_range(spark):
    rng = random.Random(2)
    random_row_numbers = (rng.getrandbits(60) for _ in range(51))
    row_numbers = sorted([-(2**63), 2**63 - 1, *range(50), *random_row_numbers])
    labels = [0, *rng.sample([0] * 91 + [1] * 11, 102)]
    folds_df = sampling.assign_stratified_folds(
        make_labelled_df(spark, labels, row_numbers)
    )
    for label, fold_sizes in enumerate([[19, 19, 18, 18, 18], [2, 2, 3, 2, 2]]):
        expected = [fold for fold, size in enumerate(fold_sizes) for _ in range(size)]
        assert values(folds_df.where(col("inspected") == label), "fold") == expected


def test_class_with_fewer_rows_than_folds_skips_some_folds(spark):
    assert values(
        sampling.assign_stratified_folds(make_labelled_df(spark, [1, 0, 1, 1])), "fold"
    ) == [0, 3, 1, 2]


def test_split_by_account_holds_out_entire_accounts(spark):
    split_pdf = sampling.split_by_account(
        typed(spark, sample_data.readings(13, accounts=70))
    ).toPandas()
    assert not split_pdf[split_pdf.ca.isna()].is_test.any()
    accounts_pdf = split_pdf.groupby("ca").agg(
        held=("is_test", "mean"), caught=("inspected", "any")
    )
    assert set(accounts_pdf.held) == {0, 1}
    for _, group in accounts_pdf.groupby("caught"):
        assert group.held.sum() == math.ceil(len(group) / 10)


@pytest.mark.parametrize(
    ("labels", "weights"),
    [
        ([0] * 5 + [None] + [1] * 4, [10 / 12] * 6 + [1.25] * 4),
        ([1, 1], [1, 1]),
        ([], []),
    ],
)
def test_balanced_weights(spark, labels, weights):
    assert (
        values(
            sampling.with_balanced_weights(make_labelled_df(spark, labels)), "weight"
        )
        == weights
    )
