"""Test analyses against hand-computed results and check query plans for redundant work."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    frame,
    physical_plan,
    typed,
    values,
)
from tests.test_node_models import SMALL_FOREST, make_catalogue
from wattsleuth.functions.periods import MonthRange
from wattsleuth.models import explain, sensitivity
from wattsleuth.operators import features, inspections, metrics, monitoring, selection
from wattsleuth.plans import evaluation, explanation, steps
from wattsleuth.sources import extracts
from wattsleuth.sources.readings import load_readings

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 1) for month in range(1, 6))
HEADER = "ca;period;kwh_total"


class RecentViolationStubModel:
    """Stub model that flags every row with a recent violation."""

    def score(self, df):
        return df.withColumn(
            "predicted", (col("violation_count_6months") > 0).cast("int")
        )


def make_lines_df(spark, **files):
    rows = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    return frame(spark, rows, extracts.LINE_SCHEMA)


def test_gap_ends_violation_episode(spark):
    rows = [
        (1, JANUARY, 1, 0),
        (1, FEBRUARY, 1, 0),
        (1, FEBRUARY, 1, 1),
        (1, MARCH, 1, 1),
    ]
    rows += [(1, APRIL, 0, 1), (1, MAY, 1, 0), (None, MAY, 1, 1)]
    scored_df = frame(spark, rows, "ca long, period date, inspected int, predicted int")
    assert sorted(inspections.find_violation_episodes(scored_df).collect()) == [
        (1, JANUARY, MARCH, 3, 2, 1),
        (1, MAY, MAY, 1, 0, None),
    ]


def test_matching_flags_to_inspections_classifies_each_outcome(spark):
    flag_rows = [
        (1, MAY, 1),
        (1, MAY, 0),
        (2, MAY, 1),
        (3, MAY, 0),
        (4, MAY, 0),
        (5, MAY, 1),
    ]
    inspection_rows = [
        (1, MAY, 0),
        (1, MAY, 1),
        (2, MAY, 0),
        (3, MAY, 1),
        (4, MAY, 0),
        (5, APRIL, 1),
    ]
    outcomes_df = inspections.match_flags_to_inspections(
        frame(spark, flag_rows, "ca long, period date, predicted int"),
        frame(spark, inspection_rows, "ca long, period date, inspected int"),
    )
    expected = ["confirmed", "false_alarm", "missed", "clear", "unchecked"]
    assert values(outcomes_df, "outcome", by="ca") == expected
    assert values(outcomes_df, "scored_rows", by="ca") == [2, 1, 1, 1, 1]


def test_feature_drift_reports_ks_statistic(spark):
    sample_dfs = (
        frame(spark, [(x,) for x in xs], "x int") for xs in ([1, 1, 3, 3], [3, 5, 5, 7])
    )
    (drift,) = monitoring.compute_feature_drift(*sample_dfs, ["x"]).collect()
    assert drift[1:] == pytest.approx((2, 5, 1, 2**0.5, 0.75))


def test_history_truncation_drops_violation_before_range(spark):
    readings_df = typed(
        spark, [(1, "202401", 1.0, 1), (1, "202402", 1.0, 0), (1, "202403", 1.0, 1)]
    )
    effect_df = sensitivity.compute_history_truncation_effect(
        readings_df, RecentViolationStubModel(), MonthRange(FEBRUARY, MAY)
    )
    assert sorted(effect_df.collect()) == [(FEBRUARY, 1, 0, 1, 1), (MARCH, 1, 1, 1, 0)]


def test_proxy_flags_start_at_spike_and_history_flags_start_after_violation(spark):
    series = [(10.0, 0), (10.0, 1), (10.0, 0), (90.0, 0), (10.0, 0)]
    readings_df = typed(spark, [(1, "202401", *row) for row in series])
    assert sorted(
        sensitivity.compute_spike_proxy_agreement(
            readings_df, RecentViolationStubModel()
        ).collect()
    ) == [
        (0, 0, 0, 1, 0.2),
        (0, 1, 0, 1, 0.2),
        (0, 1, 1, 2, 0.4),
        (1, 0, 0, 1, 0.2),
    ]


def test_computes_leaf_intervals_for_small_tree(spark):
    intervals_df = explain.compute_leaf_intervals(
        make_catalogue(spark, [(*n, 0) for n in SMALL_FOREST[:5]])
    )
    bounds_df = intervals_df.select("node_id", "feature", "lower_bound", "upper_bound")
    assert sorted(bounds_df.collect()) == [
        (1, "z", None, 0.5),
        (3, "x", None, 50),
        (3, "z", 0.5, None),
        (4, "x", 50, None),
        (4, "z", 0.5, None),
    ]


@pytest.fixture
def suspects(spark):
    rows = [(1, 1.0, 1), (1, 0.2, 0), (2, 0.5, 1), (3, 0.5, None), (4, 0.1, 0)]
    return frame(spark, rows, "ca long, probability double, inspected int")


def test_calibration_bins_include_lower_bound_and_probability_one(suspects):
    low_bin, high_bin = sorted(
        metrics.compute_probability_calibration(suspects, bands=2).collect()
    )
    assert (*low_bin, *high_bin) == pytest.approx(
        (0, 2, 0, 0.15, 0, 0.5, 3, 2, 2 / 3, 2 / 3)
    )


def test_cumulative_gains_prorate_ties_at_budget_cutoff(suspects):
    assert sorted(
        metrics.compute_cumulative_gains(suspects, [25, 50, 100]).collect()
    ) == [
        (25, 1, 1, 0.5, 2),
        (50, 2, 1.5, 0.75, 1.5),
        (100, 4, 2, 1, 1),
    ]


def test_counts_overlap_conflicts_in_row_count_consumption_and_violations(spark):
    earlier = typed(spark, [(ca, "202401", 10.0, 0) for ca in (1, 2, 3, 4, 5)])
    later = [
        (1, 10.0, 0),
        (2, 4.0, 0),
        (2, 6.0, 0),
        (3, None, 0),
        (4, 11.0, 1),
        (6, 1.0, 1),
    ]
    later = typed(spark, [(ca, "20241", kwh, label) for ca, kwh, label in later])
    assert monitoring.count_overlap_conflicts(earlier, later).collect() == [
        (JANUARY, 4, 1, 2, 1)
    ]


def test_joins_identifiers_to_stored_scores(spark, odd_dir):
    scores_df = frame(spark, [(2, 1), (9, 0)], "row_no long, predicted int")
    readings_df = typed(spark, [(7, "202401", 1.0, 0), (8, "202402", 1.0, 0)])
    joined_df = inspections.attach_identifiers(scores_df, readings_df, ["ca", "period"])
    assert sorted(joined_df.collect()) == [(2, 1, 8, FEBRUARY), (9, 0, None, None)]
    assert "Python" not in physical_plan(steps.attach_identifiers(spark, odd_dir))


def test_account_counts_include_total_row_without_valid_readings(spark):
    counts_df = monitoring.approx_account_counts(
        typed(spark, [(None, "202401", 1.0, 1)])
    )
    assert counts_df.collect() == [("all", 0, 0, 0)]


def test_integer_key_ignores_rejected_lines(spark, tmp_path):
    lines_df = make_lines_df(
        spark, good=[HEADER, "7.0;202401;1", "8;202401;1;extra"], bad=["ca", "9"]
    )
    lines_df.write.parquet(str(tmp_path / "extract_lines.parquet"))
    assert steps.integer_key(spark, str(tmp_path)).collect() == [("7.0", 7)]


@pytest.mark.parametrize(
    "derive", [features.basic_features, features.extended_features]
)
def test_features_can_be_partitioned_by_installation(spark, derive):
    rows = [(1, "202401", 10.0, 0), (1, "202402", 50.0, 0), (2, "202403", 30.0, 0)]
    readings_df = typed(spark, rows)
    installations_df = readings_df.withColumn(
        "installation", when(col("row_no") == 2, "b").otherwise("a")
    )
    assert values(
        derive(installations_df, key=["installation"]), "kwh_mean_6months"
    ) == [10, 50, 20]


def test_header_matching_with_duplicates_is_unchanged_at_scale(spark, configure):
    file_df = make_lines_df(spark, twice=[HEADER, "1;202401;1", "1;202401;1"])
    lines_df = file_df.union(file_df).union(
        make_lines_df(spark, once=[HEADER, "2;202401;2"])
    )
    broadcast_result = extracts.parse_lines(extracts.match_headers(lines_df)).toArrow()
    for name, value in LARGE_SCALE_CONF.items():
        configure(name, value)
    matched_df = extracts.match_headers(lines_df)
    assert_same_rows(extracts.parse_lines(matched_df), broadcast_result)
    assert (len(broadcast_result), extracts.read_readings(matched_df).count()) == (5, 3)


def test_only_files_with_duplicates_are_shuffled(spark, data_dir):
    lines_df = extracts.load_lines(spark, f"{data_dir}/extract_lines.parquet")
    plan = physical_plan(extracts.read_readings(extracts.match_headers(lines_df)))
    unshuffled, shuffled = plan.split("Exchange hashpartitioning")
    assert "NOT has_copies" in unshuffled and "EqualTo(has_copies,true)" in shuffled


def test_month_range_filter_is_pushed_down_for_typed_table(spark, configure, tmp_path):
    configure("spark.sql.maxMetadataStringLength", 1000)
    path = str(tmp_path / "typed.parquet")
    typed(spark, [(1, "202401", 1.0, 0)]).write.parquet(path)
    filtered_df = selection.filter_period(
        load_readings(spark, path), MonthRange(MARCH, MAY)
    )
    pushed_filters = physical_plan(filtered_df).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(period,2024-03-01), LessThanOrEqual(period,2024-05-01)"
        in pushed_filters
    )


def test_violation_episodes_filters_violations_before_scoring(spark, odd_dir):
    _, scoring_input_plan = physical_plan(
        evaluation.violation_episodes(spark, odd_dir)
    ).split("Arrow")
    assert re.search(r"Filter .*inspected", scoring_input_plan)


def test_flag_reasons_shares_one_leaf_lookup_across_contributions(spark, odd_dir):
    assert (
        physical_plan(explanation.flag_reasons(spark, odd_dir)).count("sum_over_trees(")
        == 2
    )
