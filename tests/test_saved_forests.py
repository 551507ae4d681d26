"""Tests for scoring with saved random forests and for the data read by streaming retraining."""

import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tests.helpers import assert_same_rows, physical_plan, values
from wattsleuth import settings
from wattsleuth.models import score_table, store
from wattsleuth.models.training import Forest, fit, prepare_training_rows
from wattsleuth.plans import inputs
from wattsleuth.schema import BASIC_FEATURES
from wattsleuth.streaming import jobs
from wattsleuth.streaming.backfill import split_by_row_order
from wattsleuth.streaming.retraining import LatestModelScorer

FEATURES = ["x", "y", "constant"]
ROW_FOREST = Forest(trees=12, max_depth=5, balanced=True)


@pytest.fixture(scope="module")
def rows(spark):
    x, y, noise = (pmod(xxhash64(lit(name), "id"), lit(30)) for name in "xyz")
    label = (2 * x + y + noise > 85).cast("int")
    columns = {"x": x, "y": y, "constant": lit(7), "inspected": label}
    return spark.range(3000).withColumns(columns).withColumnRenamed("id", "row_no")


@pytest.fixture(
    scope="module", params=[ROW_FOREST.merge_above, 0], ids=["by row", "on cells"]
)
def saved(request, spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("forest"))
    store.save_model(
        spark, fit(rows, FEATURES, replace(ROW_FOREST, merge_above=request.param)), path
    )
    return path


@pytest.fixture(scope="module")
def edges(spark):
    """Return rows at and just above every possible split threshold, plus out-of-range values."""
    thresholds = np.arange(-0.5, 30)
    boundary_values = np.concatenate(
        [thresholds, np.nextafter(thresholds, np.inf), [-np.inf, np.inf]]
    )
    x, y = (axis.ravel() for axis in np.meshgrid(boundary_values, boundary_values))
    return spark.createDataFrame(
        pa.table({"row_no": range(len(x)), "x": x, "y": y, "constant": y})
    )


def load_unindexed_model(spark, path):
    return replace(store.load_model(spark, path), indexed=None)


def forbid_mllib_transform(monkeypatch):
    monkeypatch.setattr(
        PipelineModel, "transform", lambda *_: pytest.fail("walked the trees")
    )


def test_latest_model_lookup_scores_match_mllib(spark, saved, edges, monkeypatch):
    expected = values(
        load_unindexed_model(spark, saved).score(edges), "probability", "predicted"
    )
    forbid_mllib_transform(monkeypatch)
    assert (
        values(LatestModelScorer(spark, saved).score(edges), "probability", "predicted")
        == expected
    )
    assert {predicted for _, predicted in expected} == {0, 1}


def test_oversized_score_table_falls_back_to_leaf_scoring(
    spark, saved, edges, monkeypatch
):
    expected = load_unindexed_model(spark, saved).score(edges)
    forbid_mllib_transform(monkeypatch)
    monkeypatch.setattr(score_table, "MAX_ENTRIES", 10)
    model = store.load_model(spark, saved)
    assert not isinstance(model.indexed, score_table.ScoreTable)
    assert_same_rows(model.score(edges), expected)


@pytest.mark.parametrize("max_entries", [10, score_table.MAX_ENTRIES])
def test_saved_forest_rejects_missing_values(
    spark, saved, rows, max_entries, monkeypatch
):
    monkeypatch.setattr(score_table, "MAX_ENTRIES", max_entries)
    model = store.load_model(spark, saved)
    for missing_value in (None, float("nan")):
        y = when(col("row_no") == 5, lit(missing_value)).otherwise(col("y"))
        with pytest.raises(Exception, match="lacks a value for the feature y"):
            model.score(rows.withColumn("y", y)).collect()


def test_forest_over_node_limit_is_not_truncated(spark, saved, edges, configure):
    expected = store.load_model(spark, saved).score(edges)
    configure(settings.MODEL_NODES.name, 20)
    assert_same_rows(store.load_model(spark, saved).score(edges), expected)


def test_scoring_ignores_trees_with_empty_bootstrap_samples(spark, rows, tmp_path):
    violation_df = rows.filter("row_no = 1").withColumn("inspected", lit(1))
    store.save_model(
        spark,
        fit(violation_df, FEATURES, replace(ROW_FOREST, merge_above=0)),
        str(tmp_path),
    )
    assert (
        store.load_catalogue(spark, str(tmp_path)).nodes.filter("w0 + w1 = 0").count()
        > 0
    )
    assert set(
        values(store.load_model(spark, str(tmp_path)).score(rows), "probability")
    ) == {1}


def test_training_on_all_rows_skips_sampling(spark):
    df = spark.range(100).selectExpr("id AS row_no", "int(id % 5 = 0) AS inspected")
    assert "Filter" not in physical_plan(prepare_training_rows(df, ROW_FOREST))


def test_retraining_prunes_account_and_month_columns(
    spark, odd_dir, tmp_path, stored_columns
):
    paths = (
        inputs.table_path(odd_dir, "legacy_readings"),
        f"{tmp_path}/model",
        f"{tmp_path}/out",
    )
    jobs.retrain_on_stream(spark, *paths, Forest(trees=2, max_depth=1))
    assert stored_columns[0] == ["row_no", *BASIC_FEATURES, "inspected"]


def test_split_by_row_order_pushes_down_range_filters(spark, odd_dir):
    readings_df = inputs.readings(spark, odd_dir, "pilot_readings")
    for batch_df in split_by_row_order(readings_df, count=4):
        assert re.search(
            r"PushedFilters: \[[^]]*Than\w*\(row_no", physical_plan(batch_df)
        )
    assert [
        batch_df.count() for batch_df in split_by_row_order(readings_df.limit(0))
    ] == [0, 0, 0]
