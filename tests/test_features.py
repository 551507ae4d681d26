"""Tests for features and account-level aggregates against hand-calculated values."""

import itertools
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import sample_data
from tests.helpers import assert_same_rows, physical_plan, typed, values
from tests.sample_data import INF, NAN
from wattsleuth.functions.periods import MonthRange
from wattsleuth.operators import accounts, cohort, features
from wattsleuth.operators.cohort import Cohort
from wattsleuth.operators.selection import filter_period, select_features
from wattsleuth.schema import ALL_FEATURES, BASIC_FEATURES, RATIO_FEATURES
from wattsleuth.sources.readings import load_readings

# Inputs: account, period, kWh and label. Expected: rolling mean, prior violations, recent
# violations, recent spikes, the account's month and violation counts, and the three ratios.
WORKED_EXAMPLE_ROWS = [
    (1, "202401", 100, 1, 100, 0, 1, 0, 8, 2, 0.975, 4.283018, 0),
    (1, "202402", 110, 0, 105, 1, 1, 0, 8, 2, 0.975, 4.283018, 0.1),
    (1, "202403", 90, 0, 100, 1, 1, 0, 8, 2, 0.975, 4.283018, 0.090909),
    (1, "202404", 100, 0, 100, 1, 1, 0, 8, 2, 0.975, 4.283018, 3.444444),
    (1, "202405", 400, 0, 160, 1, 1, 1, 8, 2, 0.975, 4.283018, 0.8),
    (1, "202406", 20, 1, 136.666667, 1, 2, 1, 8, 2, 0.975, 4.283018, 0.975),
    (1, "202407", 10, 0, 121.666667, 2, 1, 1, 8, 2, 0.975, 4.283018, 3.999998),
    (1, "202408", 100, 0, 120, 1, 1, 1, 8, 2, 0.975, 4.283018, 0),
    (2, "202401", 70, 1, 70, 0, 1, 0, 1, 1, 0, 0, 0),
    (3, "202401", 50, 0, 50, 0, 0, 0, 2, 0, 0, 0, 0),
    (3, "202402", 50, 0, 50, 0, 0, 0, 2, 0, 0, 0, 0),
    (4, "202401", 0, 0, 0, 0, 0, 0, 3, 1, 1, 0, 0),
    (4, "202402", 0, 1, 0, 0, 1, 0, 3, 1, 1, 0, 3_000_000),
    (4, "202403", 30, 0, 10, 1, 1, 0, 3, 1, 1, 0, 0),
    (5, "202401", 10, 0, 10, 0, 0, 0, 3, 0, 0.666666, 1.999998, 0),
    (5, "202402", NAN, None, 10, 0, 0, 0, 3, 0, 0.666666, 1.999998, 1.999998),
    (5, "202412", 30, 0, 20, 0, 0, 0, 3, 0, 0.666666, 1.999998, 0),
    (None, "202401", 10, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    (None, "202402", 90, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
]
ROLLING_FEATURES = BASIC_FEATURES[1:]


def make_reading_series(kwh_values, ca=1):
    return [(ca, f"{2000 + i}01", kwh, 0) for i, kwh in enumerate(kwh_values)]


@pytest.mark.parametrize(
    ("derive", "columns", "places"),
    [
        (features.basic_features, ROLLING_FEATURES, [4, 5]),
        (features.unlabelled_features, ROLLING_FEATURES, [4, 7]),
        (
            features.extended_features,
            [
                *ROLLING_FEATURES,
                "prior_violations",
                "month_counts",
                "violation_count",
                *RATIO_FEATURES,
            ],
            [4, 6, 5, 8, 9, 10, 11, 12],
        ),
    ],
)
def test_features_match_worked_example(spark, derive, columns, places):
    features_df = derive(typed(spark, [row[:4] for row in WORKED_EXAMPLE_ROWS]))
    expected = [[row[i] for i in places] for row in WORKED_EXAMPLE_ROWS]
    np.testing.assert_allclose(values(features_df, *columns), expected, atol=1e-6)


def test_basic_features_use_file_order_and_extended_features_use_period_order(spark):
    readings_df = typed(
        spark, [(1, "x", 90, 0), (1, "202402", 20, 0), (1, "202401", 10, 0)]
    )
    assert values(features.basic_features(readings_df), "kwh_mean_6months") == [
        90,
        55,
        40,
    ]
    assert values(features.extended_features(readings_df), "kwh_mean_6months") == [
        40,
        15,
        10,
    ]
    assert values(
        features.with_position_and_adjacent_usage(readings_df), "reading_no"
    ) == [3, 2, 1]


def test_window_width_is_configurable(spark):
    readings_df = typed(spark, [(1, "202401", kwh, 1) for kwh in (10, 20, INF, 40)])
    features_df = features.basic_features(readings_df, width=2)
    assert values(features_df, *BASIC_FEATURES) == [
        (10, 10, 0),
        (20, 15, 1),
        (0, 20, 2),
        (40, 40, 2),
    ]


def test_reading_at_threshold_is_not_a_spike_regardless_of_row_order(spark):
    pairs = [
        (0, 4),
        (0.1, 0.7),
        (100, 103),
        (999_950.25, 999_950.5),
        (-4, 0),
        (0.3, 0.3),
    ]
    permutations = [
        set(itertools.permutations([low, low, low, high])) for low, high in pairs
    ]
    rows = [
        row
        for ca, kwh in enumerate(itertools.chain(*permutations))
        for row in make_reading_series(kwh, ca)
    ]
    readings_df = typed(spark, rows)
    assert features.filter_spike_readings(readings_df).isEmpty()
    assert features.filter_spike_readings(readings_df, factor=1.4999).count() == 20


def test_long_constant_series_has_no_high_readings_or_spikes(spark):
    readings_df = spark.range(600_000).select(
        col("id").alias("row_no"),
        (col("id") % 20).alias("ca"),
        lit(date(2024, 1, 1)).alias("period"),
        (col("id") % 20 * 0.1 + 0.1).alias("kwh_total"),
        lit(0).alias("inspected"),
    )
    assert features.filter_spike_readings(readings_df).isEmpty()
    assert set(
        values(accounts.build_account_profile(readings_df), "kwh_high", by="ca")
    ) == {None}


def test_ratio_is_zero_when_denominator_is_zero(spark):
    readings_df = typed(
        spark,
        make_reading_series([-0.00001, -5, -7])
        + make_reading_series([-0.00001, 9, 9], ca=2),
    )
    ratios = values(features.extended_features(readings_df), *RATIO_FEATURES)
    assert (ratios[1][0], ratios[1][2], ratios[4][1]) == (0, 0, 0)


def test_rows_outside_month_range_do_not_affect_features(spark):
    in_range = [(1, "202401", 10, 0), (1, "202403", 30, 1)]
    out_of_range = [(1, "202312", 500, 1), (1, "202404", 700, 1), (1, None, 900, 1)]
    filtered_df = filter_period(
        typed(spark, in_range + out_of_range), MonthRange.parse("202401-202403")
    )
    expected_df = features.extended_features(typed(spark, in_range))
    assert_same_rows(features.extended_features(filtered_df), expected_df)


@pytest.mark.usefixtures("at_scale")
def test_point_in_time_features_ignore_future_rows(spark):
    readings_df = typed(spark, sample_data.readings(11))
    past_months = MonthRange.parse("100001-202312")
    actual_df = filter_period(features.point_in_time_features(readings_df), past_months)
    assert_same_rows(
        actual_df,
        features.point_in_time_features(filter_period(readings_df, past_months)),
    )


def test_missing_months_count_towards_calendar_window(spark):
    rows = [
        (1, "202312", 10, 1),
        (1, "202312", 20, 1),
        (1, "202401", None, 1),
        (1, "202403", 5, 0),
    ]
    features_df = features.compute_calendar_month_features(typed(spark, rows), months=2)
    expected = [(2, 15, 0), (2, 15, 0), (3, 15, 2), (1, 5, 1)]
    assert values(features_df, "rows_6months", *ROLLING_FEATURES) == expected


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "derive",
    [
        features.basic_features,
        features.unlabelled_features,
        features.extended_features,
        features.point_in_time_features,
        cohort.cohort_features,
    ],
)
def test_feature_plan_has_one_shuffle_one_sort_and_no_python_udfs(spark, derive):
    plan = physical_plan(derive(typed(spark, sample_data.readings(12))))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1
    assert "Python" not in plan


def test_select_features_raises_on_missing_columns(spark):
    with pytest.raises(ValueError, match="violation_count, month_counts"):
        select_features(
            features.basic_features(typed(spark, make_reading_series([1]))),
            ALL_FEATURES,
        )


def test_series_audit_counts_each_data_quality_issue(spark):
    periods = ["202403", "202401", "20243", "x", "202406"]
    rows = [(1, period, 1, 0) for period in periods] + [
        (2, "202401", 1, 0),
        (3, None, 1, 0),
    ]
    audit_df = accounts.audit_account_series(typed(spark, rows))
    audit_columns = (
        "undated_rows",
        "extra_rows",
        "missing_months",
        "late_rows",
        "is_regular",
    )
    expected = [(1, 1, 3, 1, False), (0, 0, 0, 0, True), (1, 0, 0, 0, False)]
    assert values(audit_df, *audit_columns, by="ca") == expected


@pytest.mark.parametrize(
    ("bounds", "members"), [("1-7", [1, 7]), ("0-1", [0, 1]), ("8-9", [8])]
)
def test_cohort_has_inclusive_bounds_and_excludes_null_accounts(spark, bounds, members):
    rows = [
        (ca, "202401", 1, 1 if i < ca else None)
        for ca in (0, 1, 7, 8)
        for i in range(9)
    ]
    readings_df = typed(spark, [*rows, (None, "202401", 1, 1)])
    target_cohort = Cohort.parse(bounds)
    assert (
        values(cohort.get_cohort_accounts(readings_df, target_cohort), "ca", by="ca")
        == members
    )
    assert values(
        cohort.filter_cohort_readings(readings_df, target_cohort), "ca"
    ) == sorted(members * 9)
    assert values(cohort.cohort_features(readings_df, target_cohort), "ca") == sorted(
        members * 9
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, configure, data_dir):
    configure("spark.sql.maxMetadataStringLength", 1000)
    readings_df = load_readings(spark, f"{data_dir}/readings.parquet")
    plan = physical_plan(cohort.get_cohort_accounts(readings_df))
    assert "EqualTo(inspected,1)" in plan
    assert "ReadSchema: struct<ca:bigint,inspected:int>" in plan
    plan = physical_plan(
        features.basic_features(readings_df).select("kwh_mean_6months")
    )
    assert "ReadSchema: struct<row_no:bigint,ca:bigint,kwh_total:double>" in plan
