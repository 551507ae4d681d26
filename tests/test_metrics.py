"""Tests for evaluation and monitoring metrics on small inputs, including edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, make_date, when

from tests.helpers import frame, physical_plan, values
from wattsleuth.operators import inspections, metrics, monitoring
from wattsleuth.plans import inputs
from wattsleuth.plans import monitoring as queries
from wattsleuth.schema import EXTENDED_FEATURES


def make_predictions_df(spark, tp=0, fp=0, fn=0, tn=0):
    rows = [(1, 1)] * tp + [(None, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    return frame(spark, rows, "inspected int, predicted int")


def report(scored_df):
    rows = metrics.build_classification_report(
        metrics.compute_confusion_counts(scored_df)
    ).collect()
    return {row.label: pytest.approx(row[1:], abs=1e-6) for row in rows}


def test_metrics_match_worked_example(spark):
    scored_df = make_predictions_df(spark, tp=3, fp=2, fn=1, tn=4)
    assert metrics.quality(scored_df).first() == (10, 3, 2, 1, 4, 0.7, 2 / 3, 0.75)
    assert report(scored_df) == {
        "0": (0.8, 0.666667, 0.727273, 6),
        "1": (0.6, 0.75, 0.666667, 4),
        "accuracy": (None, None, 0.7, 10),
        "macro avg": (0.7, 0.708333, 0.69697, 10),
        "weighted avg": (0.72, 0.7, 0.70303, 10),
    }


def test_recall_is_null_and_f1_is_zero_without_violations(spark):
    assert metrics.quality(make_predictions_df(spark, tn=2)).first()[-3:] == (
        1,
        0,
        None,
    )
    assert metrics.quality(make_predictions_df(spark)).first() == (
        0,
        0,
        0,
        0,
        0,
        None,
        0,
        None,
    )


def test_classification_report_lists_only_observed_classes(spark):
    assert report(make_predictions_df(spark)) == {}
    assert "1" not in report(make_predictions_df(spark, tn=2))
    assert report(make_predictions_df(spark, tn=2))["macro avg"] == (1, 1, 1, 2)
    assert report(make_predictions_df(spark, tn=1, fp=1))["1"] == (0, 0, 0, 0)


def test_cv_summary_uses_population_stddev(spark):
    folds_df = frame(
        spark, [(0.9,), (0.8,), (0.85,), (0.95,), (0.75,)], "accuracy double"
    )
    assert metrics.with_cv_summary(folds_df).first()[1:] == pytest.approx(
        (0.85, 0.070711), abs=1e-6
    )


@pytest.mark.parametrize(
    ("scores", "winners"), [((0.5, 0.5), ["z"]), ((0.4, 0.5), ["a"]), ((0.0, 0.0), [])]
)
def test_best_candidate_breaks_ties_by_order_and_requires_positive_f1(
    spark, scores, winners
):
    leaderboard_df = frame(spark, list(zip("za", scores)), "name string, f1 double")
    best_df = metrics.mark_best_candidate(leaderboard_df, "name", ["z", "a"]).where(
        "is_best"
    )
    assert values(best_df, "name", by="name") == winners


def test_ranking_metrics_match_pairwise_reference(spark):
    rng = random.Random(3)
    rows = [(int(rng.random() < 0.3), rng.randrange(20) / 20) for _ in range(200)]
    positive_scores, negative_scores = (
        [p for label, p in rows if label == class_id] for class_id in (1, 0)
    )
    auc = np.mean(
        [(p > q) + (p == q) / 2 for p in positive_scores for q in negative_scores]
    )
    avg_precision = np.mean(
        [np.mean([label for label, q in rows if q >= p]) for p in positive_scores]
    )
    scored_df = frame(spark, rows, "inspected int, probability double")
    expected = (200, len(positive_scores), auc, avg_precision)
    assert metrics.compute_ranking_metrics(scored_df).first() == pytest.approx(expected)
    assert metrics.compute_ranking_metrics(scored_df.where("inspected = 0")).first()[
        1:
    ] == (0, None, None)


def test_probability_at_threshold_is_not_flagged(spark):
    scored_df = frame(
        spark, [(1, 0.5000004), (1, 0.500001)], "inspected int, probability double"
    )
    sweep_df = metrics.threshold_sweep(scored_df, [45, 50, 55])
    expected = [(2, 1, 1), (1, 1, 0.5), (0, 0, 0)]
    assert (
        values(sweep_df, "flagged", "precision", "recall", by="cutoff_percent")
        == expected
    )


def test_shortlist_limit_is_applied_before_shuffle_by_route(spark):
    rows = [("route", ca, 0.9, 1) for ca in [*range(30, 0, -1), 17]]
    scored_df = frame(
        spark, rows, "mru string, ca bigint, probability double, predicted int"
    )
    shortlist_df = inspections.build_inspection_shortlist(scored_df, length=3)
    assert values(shortlist_df, "ca", by="place") == [17, 1, 2]
    assert "row_number(), 3, Partial" in physical_plan(shortlist_df)


def test_detection_rates_include_total_for_empty_input(spark):
    empty_df = frame(spark, [], "trsg string, mru string, ca bigint, predicted int")
    rates_df = inspections.compute_route_detection_rates(empty_df)
    assert rates_df.collect() == [("total", None, None, 0, 0, None, 0)]


def assert_ranks_are_close(quantiles_pdf, features_pdf):
    max_rank_error = 0.001 * len(features_pdf) + 1
    assert len(quantiles_pdf) == 99 * len(features_pdf.columns)
    assert set(quantiles_pdf.row_count) == {len(features_pdf)}
    for feature, group in quantiles_pdf.sort_values("percentile_no").groupby("feature"):
        sorted_values = np.sort(features_pdf[feature])
        target_ranks = group.percentile_no * len(features_pdf) / 100
        assert group.feature_value.is_monotonic_increasing
        assert group.feature_value.isin(sorted_values).all()
        assert (
            sorted_values.searchsorted(group.feature_value, "left")
            <= target_ranks + max_rank_error
        ).all()
        assert (
            sorted_values.searchsorted(group.feature_value, "right")
            >= target_ranks - max_rank_error
        ).all()


def test_approx_quantiles_stay_within_rank_error_across_many_partitions(spark):
    row_id = col("id")
    features_df = spark.range(0, 200_000, numPartitions=40).select(
        (row_id**3).alias("rising"),
        when(row_id % 3 > 0, row_id % 977).otherwise(0).alias("lumpy"),
    )
    quantiles_df = monitoring.approx_feature_quantiles(features_df, features_df.columns)
    assert_ranks_are_close(quantiles_df.toPandas(), features_df.toArrow().to_pandas())


def test_approx_quantiles_on_training_features(spark, odd_dir):
    features_pdf = (
        inputs.load_training_features(spark, odd_dir)
        .select(*EXTENDED_FEATURES)
        .toPandas()
    )
    assert_ranks_are_close(
        queries.approx_feature_quantiles(spark, odd_dir).toPandas(), features_pdf
    )


def assert_counts_are_close(estimates, readings_df):
    rows_by_span = {}
    for row in readings_df.dropna(subset=["ca", "period"]).toArrow().to_pylist():
        year = row["period"].year
        month = row["period"].month
        for span in (f"{year}{month:02d}", str(year), "all"):
            rows_by_span.setdefault(span, []).append(row)
    assert sorted(estimate.time_span for estimate in estimates) == sorted(rows_by_span)
    for span, row_count, account_count, violator_count in estimates:
        violators = {row["ca"] for row in rows_by_span[span] if row["inspected"] == 1}
        assert row_count == len(rows_by_span[span])
        assert account_count == pytest.approx(
            len({row["ca"] for row in rows_by_span[span]}), rel=0.05
        )
        assert violator_count == pytest.approx(len(violators), rel=0.05)


def test_approx_account_counts_on_edge_case_readings(spark, odd_dir):
    estimates = queries.approx_account_counts(spark, odd_dir).collect()
    assert_counts_are_close(estimates, inputs.readings(spark, odd_dir))


def test_approx_account_counts_at_high_cardinality(spark):
    row_id = col("id")
    readings_df = spark.range(150_000).select(
        (row_id % 70_001).alias("ca"),
        make_date(2023 + row_id % 2, 1 + row_id % 3, lit(1)).alias("period"),
        (row_id % 24 == 0).cast("int").alias("inspected"),
    )
    assert_counts_are_close(
        monitoring.approx_account_counts(readings_df).collect(), readings_df
    )
