"""Tests for training queries: predictions must beat a baseline, and other output must match exactly.

Ensembles are limited to a few trees to keep the suite fast.
"""

import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from tests.helpers import (
    assert_beats_all_positive_baseline,
    assert_same_rows,
    f1,
    run_sql,
)
from wattsleuth.models.training import BoostedTrees, Forest
from wattsleuth.operators.sampling import allocate_holdout_sizes
from wattsleuth.plans import features_sql, inputs_sql, scoring_sql, streams, training
from wattsleuth.schema import EXTENDED_FEATURES

TREES = 6
LABELLED_FEATURES = (
    f"SELECT * RENAME (inspected AS actual) FROM ({features_sql.BASIC_FEATURES})"
)
WELL_FORMED_SQL = inputs_sql.only(
    inputs_sql.LEGACY, "period IS NOT NULL OR coalesce(trim(period_text, ' '), '') = ''"
)
STRICT_COHORT_SQL = f"""
SELECT {inputs_sql.LEGACY_BASIC_COLUMNS}, inspected AS actual FROM {inputs_sql.with_basic_features(WELL_FORMED_SQL)}
WHERE ca IS NOT NULL QUALIFY sum(inspected) OVER (PARTITION BY ca) BETWEEN 1 AND 7
"""


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    def limit_trees(learner_cls, set_num_trees):
        build_estimator = learner_cls.estimator
        monkeypatch.setattr(
            learner_cls,
            "estimator",
            lambda *args: set_num_trees(build_estimator(*args), TREES),
        )

    limit_trees(Forest, RandomForestClassifier.setNumTrees)
    limit_trees(BoostedTrees, GBTClassifier.setMaxIter)


@pytest.fixture
def expected(odd_dir):
    return lambda sql: run_sql(odd_dir, sql)


def holdout_quotas_for_labels(labels):
    return allocate_holdout_sizes(dict(enumerate(np.bincount(labels).tolist())))


def assert_holdout_beats_baseline(scored_pdf):
    assert scored_pdf.predicted.notna().equals(scored_pdf.is_test)
    assert_beats_all_positive_baseline(scored_pdf[scored_pdf.is_test])


def assert_leaderboard_is_valid(leaderboard, labels=None):
    for row in leaderboard:
        num_correct = row.tp + row.test_rows - row.test_violations - row.fp
        expected_metrics = (num_correct / row.test_rows, row.tp / row.test_violations)
        assert (row.accuracy, row.recall) == pytest.approx(expected_metrics)
        assert row.f1 == pytest.approx(f1(row.tp, row.fp, row.test_violations))
        num_negatives = row.test_rows - row.test_violations
        assert row.f1 >= 2 * f1(row.test_violations, num_negatives, row.test_violations)
        if labels is not None:
            assert {
                0: num_negatives,
                1: row.test_violations,
            } == holdout_quotas_for_labels(labels)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (training.forest_experiment, LABELLED_FEATURES),
        (training.boosted_experiment, STRICT_COHORT_SQL),
    ],
    ids=["forest", "boosted"],
)
def test_holdout_experiments(spark, odd_dir, expected, query, sql):
    result_df = query(spark, odd_dir)
    assert_same_rows(result_df.drop("is_test", "predicted"), expected(sql))
    result_pdf = result_df.toPandas()
    assert result_pdf[
        result_pdf.is_test
    ].actual.value_counts().to_dict() == holdout_quotas_for_labels(result_pdf.actual)
    assert_holdout_beats_baseline(result_pdf)


def test_account_holdout_experiment(spark, odd_dir, expected):
    result_df = training.account_holdout_experiment(spark, odd_dir)
    assert_same_rows(
        result_df.drop("is_test", "predicted"), expected(LABELLED_FEATURES)
    )
    result_pdf = result_df.toPandas()
    assert set(result_pdf.groupby("inskey").is_test.nunique()) == {1}
    assert_holdout_beats_baseline(result_pdf)


def test_selects_model_with_highest_f1(spark, odd_dir, expected):
    features = expected(features_sql.EXTENDED_FEATURES)
    leaderboard = sorted(training.compare_feature_sets(spark, odd_dir).collect())
    assert_leaderboard_is_valid(leaderboard, features["inspected"])
    (best_row,) = (row for row in leaderboard if row.is_best)
    assert best_row == max(leaderboard, key=lambda row: row.f1)

    result_df = training.select_best_model(spark, odd_dir)
    labelled_df = result_df.withColumnRenamed("actual", "inspected")
    assert_same_rows(labelled_df.select(*features.column_names), features)
    result_pdf = result_df.toPandas()
    assert set(result_pdf.best_set) == {best_row.feature_set}
    assert result_pdf.groupby("actual").predicted.sum().tolist() == [
        best_row.fp,
        best_row.tp,
    ]
    assert_holdout_beats_baseline(result_pdf)


def test_compare_learners(spark, odd_dir, expected):
    leaderboard = training.compare_learners(spark, odd_dir).collect()
    assert [row.learner for row in leaderboard] == [
        "forest",
        "balanced_forest",
        "boosted",
    ]
    assert_leaderboard_is_valid(leaderboard, expected(LABELLED_FEATURES)["actual"])


def test_label_leakage_check(spark, odd_dir, expected):
    rows = expected(
        f"SELECT * FROM {inputs_sql.READINGS} ORDER BY period, row_no"
    ).to_pylist()
    label_histories = {}
    expected_counts = {"prior_only": 0, "with_own_label": 0}
    for row in rows:
        history = [] if row["ca"] is None else label_histories.setdefault(row["ca"], [])
        if row["inspected"] == 1:
            expected_counts["prior_only"] += not any(history[-6:])
            expected_counts["with_own_label"] += row["ca"] is None
        history.append(row["inspected"])
    leaderboard = training.label_leakage_check(spark, odd_dir).collect()
    assert {row.variant: row.unannounced for row in leaderboard} == expected_counts
    assert_leaderboard_is_valid(leaderboard, [row["inspected"] or 0 for row in rows])


def test_yearly_backtest(spark, odd_dir, expected):
    sql = f"SELECT year(period) AS year, inspected FROM {inputs_sql.READINGS}"
    readings_pdf = expected(sql).to_pandas()
    leaderboard = training.yearly_backtest(spark, odd_dir).collect()
    assert [row.test_year for row in leaderboard] == [2022, 2023, 2024]
    for row in leaderboard:
        test_pdf = readings_pdf[readings_pdf.year == row.test_year]
        assert (
            row.train_rows == readings_pdf.year.between(2020, row.test_year - 1).sum()
        )
        assert (row.test_rows, row.test_violations) == (
            len(test_pdf),
            test_pdf.inspected.sum(),
        )
    assert_leaderboard_is_valid(leaderboard)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (training.cross_validate_forest, LABELLED_FEATURES),
        (training.cross_validate_boosted, STRICT_COHORT_SQL),
    ],
    ids=["forest", "boosted"],
)
def test_cross_validation_beats_all_negative_baseline(
    spark, odd_dir, expected, query, sql
):
    labels = expected(sql)["actual"].to_numpy()
    folds_pdf = query(spark, odd_dir).toPandas()
    assert sorted(folds_pdf.fold) == [0, 1, 2, 3, 4]
    assert (folds_pdf.test_rows.sum(), folds_pdf.test_violations.sum()) == (
        len(labels),
        labels.sum(),
    )
    assert np.ptp(folds_pdf.test_rows) <= 1
    assert np.ptp(folds_pdf.test_violations) <= 1
    assert folds_pdf.mean_accuracy[0] > 1 - labels.mean()


def test_train_on_all(spark, odd_dir, expected):
    class_counts = np.bincount(expected(LABELLED_FEATURES)["actual"])
    normal_row, violation_row = sorted(training.train_on_all(spark, odd_dir).collect())
    for label, row in enumerate([normal_row, violation_row]):
        assert row[:4] == (
            label,
            class_counts[label],
            class_counts.sum() / (2 * class_counts[label]),
            TREES,
        )
    assert f1(violation_row.flagged, normal_row.flagged, class_counts[1]) >= 2 * f1(
        class_counts[1], *class_counts
    )


def test_train_period(spark, odd_dir, expected):
    class_counts = np.bincount(
        expected(features_sql.PERIOD_FEATURE_MATRIX)["inspected"]
    )
    (row,) = training.train_period(spark, odd_dir).collect()
    assert row[:3] == (class_counts.sum(), class_counts[1], TREES)
    assert row.accuracy == (row.tp + class_counts[0] - row.fp) / class_counts.sum()
    assert (
        row.f1
        == f1(row.tp, row.fp, class_counts[1])
        >= 2 * f1(class_counts[1], *class_counts)
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (training.train_then_score_period, scoring_sql.SCORE_PERIOD),
        (training.boost_then_score_cohort, scoring_sql.SCORE_COHORT),
    ],
    ids=["period", "cohort"],
)
def test_scoring_with_newly_saved_model(spark, odd_dir, expected, query, sql):
    result_df = query(spark, odd_dir)
    assert_same_rows(result_df.drop("predicted"), expected(sql).drop("predicted"))
    assert_beats_all_positive_baseline(result_df.toPandas())


def test_saved_model_scores_both_new_extracts(spark, odd_dir, expected):
    result_df = training.train_then_score_new_extracts(spark, odd_dir)
    union_sql = f"""
        SELECT 'pilot_readings' AS source_table, {inputs_sql.LEGACY_BASIC_COLUMNS}, inspected AS actual
        FROM {inputs_sql.with_basic_features(inputs_sql.PILOT)} UNION ALL
        SELECT 'unlabelled_readings', {inputs_sql.LEGACY_BASIC_COLUMNS}, NULL
        FROM {inputs_sql.with_unlabelled_features(inputs_sql.UNLABELLED)}"""
    assert_same_rows(result_df.drop("predicted"), expected(union_sql))
    assert_beats_all_positive_baseline(result_df.where("actual IS NOT NULL").toPandas())


def test_model_nodes_form_valid_trees_with_consistent_weights(spark, odd_dir):
    nodes = {row[:2]: row for row in training.model_nodes(spark, odd_dir).collect()}
    child_keys = []
    for node in nodes.values():
        assert min(node.w0, node.w1) >= 0 < node.w0 + node.w1
        if node.feature_index < 0:
            assert node[2:7] == (-1, None, None, -1, -1)
        else:
            left = nodes[node.tree_id, node.left_child]
            right = nodes[node.tree_id, node.right_child]
            assert node.feature == EXTENDED_FEATURES[node.feature_index]
            assert math.isfinite(node.threshold)
            assert (node.w0, node.w1) == (left.w0 + right.w0, left.w1 + right.w1)
            child_keys += [left[:2], right[:2]]
    assert sorted([*child_keys, *((tree_id, 0) for tree_id in range(TREES))]) == sorted(
        nodes
    )


def test_portable_model_parity(spark, odd_dir, expected):
    result_pdf = training.compare_native_and_portable_predictions(
        spark, odd_dir
    ).toPandas()
    assert sorted(result_pdf.row_no) == sorted(
        expected(scoring_sql.SCORE_PERIOD)["row_no"].to_pylist()
    )
    assert result_pdf.agrees.all()
    np.testing.assert_allclose(
        result_pdf.model_probability, result_pdf.table_probability, atol=1e-12
    )
    assert_beats_all_positive_baseline(result_pdf)


def test_later_batches_are_scored_by_retrained_models(spark, odd_dir, expected):
    result_df = streams.stream_score_with_retraining(spark, odd_dir)
    pilot_sql = inputs_sql.with_basic_features(inputs_sql.PILOT)
    features = expected(
        f"SELECT {inputs_sql.LEGACY_BASIC_COLUMNS}, inspected AS actual FROM {pilot_sql}"
    )
    assert_same_rows(result_df.select(*features.column_names), features)
    result_pdf = result_df.orderBy("row_no").toPandas()
    assert result_pdf.model_version.is_monotonic_increasing
    assert set(result_pdf.model_version) == {0, 1, 2}
    assert_beats_all_positive_baseline(result_pdf)
