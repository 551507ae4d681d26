"""Test forest training queries on the cell-based code path used for large tables."""

from datetime import date

import pytest
from pyspark.ml.classification import RandomForestClassifier

from tests.helpers import assert_beats_all_positive_baseline
from tests.test_training_queries import assert_leaderboard_is_valid
from wattsleuth.jobs.training import build_basic_matrix, train_period
from wattsleuth.models import experiments, store
from wattsleuth.models.training import BALANCED_FOREST, FOREST, Forest
from wattsleuth.operators import metrics
from wattsleuth.plans import inputs, streams, training
from wattsleuth.schema import EXTENDED_FEATURES
from wattsleuth.streaming.retraining import ModelRetrainer

TREES = 6


@pytest.fixture(autouse=True)
def on_cells(monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("fitted by row")
    )
    for learner in (FOREST, BALANCED_FOREST):
        monkeypatch.setitem(vars(learner), "merge_above", 0)
        monkeypatch.setitem(vars(learner), "trees", TREES)


def test_forest_experiment(spark, odd_dir):
    predictions = training.forest_experiment(spark, odd_dir).toPandas()
    assert predictions.predicted.notna().equals(predictions.is_test)
    assert_beats_all_positive_baseline(predictions[predictions.is_test])


def test_cross_validate_forest(spark, odd_dir):
    folds = training.cross_validate_forest(spark, odd_dir).toPandas()
    assert sorted(folds.fold) == [0, 1, 2, 3, 4]
    assert (
        folds.mean_accuracy[0] > 1 - folds.test_violations.sum() / folds.test_rows.sum()
    )


def test_stream_score_with_retraining(spark, odd_dir):
    predictions = (
        streams.stream_score_with_retraining(spark, odd_dir)
        .orderBy("row_no")
        .toPandas()
    )
    assert predictions.model_version.is_monotonic_increasing
    assert set(predictions.model_version) == {0, 1, 2}
    assert_beats_all_positive_baseline(predictions)


def test_yearly_backtest(spark, odd_dir):
    leaderboard = training.yearly_backtest(spark, odd_dir).collect()
    assert [row.test_year for row in leaderboard] == [2022, 2023, 2024]
    assert_leaderboard_is_valid(leaderboard)


def test_compare_feature_sets(spark, odd_dir):
    leaderboard = training.compare_feature_sets(spark, odd_dir).collect()
    assert [row.f1 for row in leaderboard if row.is_best] == [
        max(row.f1 for row in leaderboard)
    ]
    assert_leaderboard_is_valid(leaderboard)


def test_model_nodes(spark, odd_dir):
    nodes = {row[:2]: row for row in training.model_nodes(spark, odd_dir).collect()}
    referenced_keys = [(tree_id, 0) for tree_id in range(TREES)]
    for node in nodes.values():
        assert min(node.w0, node.w1) >= 0 < node.w0 + node.w1
        if node.feature_index >= 0:
            left, right = (
                nodes[node.tree_id, n] for n in (node.left_child, node.right_child)
            )
            assert (node.w0, node.w1) == (left.w0 + right.w0, left.w1 + right.w1)
            referenced_keys += [left[:2], right[:2]]
    assert sorted(referenced_keys) == sorted(nodes)


def test_saved_period_model_reproduces_reported_metrics(spark, odd_dir, tmp_path):
    result = train_period(spark, inputs.table_path(odd_dir, "readings"), str(tmp_path))
    scored_df = store.load_model(spark, str(tmp_path)).score(
        inputs.load_training_features(spark, odd_dir)
    )
    assert result.report == {
        **metrics.quality(scored_df).first().asDict(),
        "tree_count": TREES,
    }
    assert result.report["tp"] > 0


def test_retraining_stores_only_feature_matrix_and_packed_cells(
    spark, odd_dir, tmp_path, stored_columns
):
    features_df = build_basic_matrix(inputs.readings(spark, odd_dir, "legacy_readings"))
    assert ModelRetrainer(features_df, str(tmp_path)).run(features_df)["replaced"]
    assert stored_columns == [features_df.columns, ["_key0", "_rows"]]


def test_backtest_scans_readings_once(spark, odd_dir):
    readings_df = inputs.readings(spark, odd_dir)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    instrumented_df = readings_df.mapInArrow(count_rows, readings_df.schema)
    stumps = Forest(trees=2, max_depth=1, merge_above=0)
    leaderboard = experiments.yearly_backtest(
        instrumented_df, date(2020, 1, 1), [2023, 2022], stumps
    ).collect()
    assert rows_scanned.value == readings_df.count()
    assert [row.test_year for row in leaderboard] == [2023, 2022]
    for row in leaderboard:
        assert (
            row.test_rows
            == readings_df.where(f"year(period) = {row.test_year}").count()
        )
        train_df = readings_df.where(
            f"year(period) BETWEEN 2020 AND {row.test_year - 1}"
        )
        assert row.train_rows == train_df.count()


def test_exported_forest_is_trained_without_identifiers(spark, odd_dir, stored_columns):
    training.model_nodes(spark, odd_dir)
    assert stored_columns[0] == ["row_no", *EXTENDED_FEATURES, "inspected"]
