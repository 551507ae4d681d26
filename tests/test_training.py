"""Tests for fitting, saving and exporting models."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from tests import sample_data
from tests.helpers import (
    assert_beats_all_positive_baseline,
    assert_same_rows,
    frame,
    typed,
    values,
)
from wattsleuth.jobs.training import build_basic_matrix
from wattsleuth.models import experiments, explain, store
from wattsleuth.models.training import (
    BoostedTrees,
    Forest,
    compute_feature_grids,
    fit,
    prepare_training_rows,
    quantize_features,
    aggregate_training_rows,
)
from wattsleuth.operators.sampling import assign_stratified_folds, stratified_split
from wattsleuth.schema import BASIC_FEATURES

SMALL_FOREST = Forest(trees=8, max_depth=6, balanced=True)
SMALL_BOOSTER = BoostedTrees(trees=4, max_depth=3)


@pytest.fixture(scope="module")
def matrix(spark):
    return build_basic_matrix(typed(spark, sample_data.readings(31, accounts=80)))


@pytest.fixture(scope="module")
def forest(matrix):
    return fit(matrix, BASIC_FEATURES, SMALL_FOREST)


def test_default_hyperparameters(spark):
    forest = Forest().estimator(7)
    booster = BoostedTrees().estimator(3)
    assert (forest.getNumTrees(), forest.getFeatureSubsetStrategy()) == (100, "2")
    assert forest.getSeed() == booster.getSeed() == 42
    assert (booster.getMaxIter(), booster.getMaxDepth(), booster.getStepSize()) == (
        100,
        6,
        0.3,
    )


def test_quantized_rows_aggregate_at_nearest_grid_point(spark):
    x_values = [-9, 0, 5, 5.001, 10, 10, 20, 99]
    schema = "row_no int, x double, y int, inspected int"
    df = frame(spark, [(row_no, x, 7, 0) for row_no, x in enumerate(x_values)], schema)
    grids = {"x": np.array([0.0, 10, 30]), "y": np.array([7.0])}
    aggregated_df = aggregate_training_rows(
        quantize_features(df.withColumn("weight", lit(1.0)), grids), ["x", "y"]
    )
    assert values(aggregated_df, "x", "y", "weight", by="x") == [
        (0, 7, 3),
        (10, 7, 4),
        (30, 7, 1),
    ]


def test_feature_grids_use_distinct_values_or_quantiles(spark):
    df = spark.range(401).selectExpr(
        "1e6 + id % 3 AS few", "id - 9 AS wide", "1e9 + id AS close"
    )
    grids = compute_feature_grids(df, df.columns, bins=6)
    assert (grids["few"] - 1e6).tolist() == [0, 1, 2]
    assert [*grids["wide"] + 9] == [*grids["close"] - 1e9] == [0, 100, 200, 300, 400]


@pytest.mark.parametrize(
    "learner", [Forest(8, max_depth=1), BoostedTrees(1, max_depth=1)], ids=str
)
def test_model_learns_rare_feature_value(spark, learner):
    is_rare = (col("id") % 400_000 == 7).cast("int")
    noise = {name: xxhash64(lit(name), "id") % 1000 for name in ("y", "z")}
    df = spark.range(1_000_000).withColumns(
        {"x": is_rare, "inspected": is_rare, **noise}
    )
    model = fit(df.withColumnRenamed("id", "row_no"), ["x", "y", "z"], learner)
    scores = values(model.score(df.where("x = 1 OR id < 3")), "probability", by="x")
    assert max(scores[:3]) + 0.1 < min(scores[3:])


@pytest.mark.parametrize("balanced", [False, True])
def test_downsampling_preserves_minority_rows_and_class_weights(spark, balanced):
    df = spark.range(100_000).selectExpr(
        "id AS row_no", "int(id % 200 = 0) AS inspected"
    )

    def get_class_totals(**params):
        training_df = prepare_training_rows(df, Forest(balanced=balanced, **params))
        totals_df = training_df.groupBy("inspected").agg(
            count("*").alias("rows"), F.sum("weight")
        )
        return list(zip(*values(totals_df, "rows", "sum(weight)", by="inspected")))

    (counts, weights), (all_counts, all_weights) = get_class_totals(
        max_rows=10_000
    ), get_class_totals(max_rows=0)
    assert all_counts == (99_500, 500)
    assert counts == (pytest.approx(9500, rel=0.03), 500)
    assert weights == pytest.approx(all_weights, rel=0.03)
    assert (
        get_class_totals(max_rows=10_000)[0]
        == counts
        != get_class_totals(max_rows=10_000, seed=1)[0]
    )


def test_boosting_on_aggregated_rows_matches_raw_rows(spark):
    row_id = col("id")
    x, y = row_id % 13, row_id % 7
    label = ((x * 3 + y + pmod(xxhash64(row_id), lit(20))) > 38).cast("int")
    df = spark.range(5000).select(
        row_id.alias("row_no"), x.alias("x"), y.alias("y"), label.alias("inspected")
    )
    model = fit(df, ["x", "y"], SMALL_BOOSTER)
    training_df = model.pipeline.stages[0].transform(df)
    training_df = training_df.withColumns(
        {"_label": col("inspected"), "_weight": lit(1.0)}
    )
    reference_df = SMALL_BOOSTER.estimator(2).fit(training_df).transform(training_df)
    expected = [vector[1] for vector in values(reference_df, "probability")]
    np.testing.assert_allclose(values(model.score(df), "probability"), expected)


@pytest.mark.parametrize(
    "learner", [Forest(trees=8), SMALL_FOREST, SMALL_BOOSTER], ids=str
)
def test_model_beats_baseline_on_holdout_set(matrix, learner):
    split_df = stratified_split(matrix)
    model = fit(split_df.where(~col("is_test")), BASIC_FEATURES, learner)
    scored_df = model.score(split_df.where("is_test")).withColumnRenamed(
        "inspected", "actual"
    )
    assert (model.tree_count, model.features) == (learner.trees, BASIC_FEATURES)
    assert_beats_all_positive_baseline(scored_df.toPandas())


def test_fit_is_independent_of_partitioning(matrix, forest):
    refitted_model = fit(matrix.repartition(5), BASIC_FEATURES, SMALL_FOREST)
    assert_same_rows(refitted_model.score(matrix), forest.score(matrix))


def test_single_class_yields_constant_model_and_empty_input_raises(matrix):
    model = fit(matrix.where("inspected = 0"), BASIC_FEATURES, SMALL_FOREST)
    assert set(values(model.score(matrix), "probability", "predicted")) == {(0, 0)}
    with pytest.raises(ValueError, match="no rows to train on"):
        fit(matrix.limit(0), BASIC_FEATURES, SMALL_FOREST)


def test_newly_fitted_model_scores_in_session_with_observation(matrix, forest):
    matrix.observe(Observation(), count("*")).count()
    assert forest.score(matrix).where("predicted = 1").count() > 0


def test_save_overwrites_previous_model_and_preserves_scores(
    spark, matrix, forest, tmp_path
):
    path = str(tmp_path)
    booster = fit(matrix, BASIC_FEATURES[::-1], SMALL_BOOSTER)
    for model in (forest, booster):
        store.save_model(spark, model, path)
        loaded_model = store.load_model(spark, path)
        assert loaded_model.features == model.features
        assert_same_rows(loaded_model.score(matrix), model.score(matrix))


def test_load_rejects_missing_or_partially_written_model(spark, forest, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete model"):
        store.load_model(spark, str(tmp_path))
    incomplete_dir = tmp_path / "v000000-0123abcd"
    forest.pipeline.save(str(incomplete_dir / store.PIPELINE_DIR))
    for path in (tmp_path, incomplete_dir):
        with pytest.raises(FileNotFoundError, match="no complete model"):
            store.load_model(spark, str(path))


def test_exported_forest_matches_trained_model(spark, matrix, forest, tmp_path):
    path = str(tmp_path)
    store.save_model(spark, forest, path)
    catalogue = store.load_catalogue(spark, store.export_model(spark, path))
    exported_model = store.load_export(spark, path, BASIC_FEATURES)
    assert_same_rows(exported_model.score(matrix), forest.score(matrix))

    importances = values(
        explain.compute_feature_importances(catalogue), "importance", by="feature_index"
    )
    np.testing.assert_allclose(
        importances, forest.pipeline.stages[-1].featureImportances.toArray()
    )
    with pytest.raises(ValueError, match="the export takes"):
        store.load_export(spark, path, BASIC_FEATURES[::-1])


def test_cross_validation_matches_per_fold_fits(matrix):
    fold_metrics_df = experiments.cross_validate(
        matrix, BASIC_FEATURES, SMALL_FOREST, folds=3
    )
    folds_df = assign_stratified_folds(matrix, 3)
    expected = []
    for fold in range(3):
        model = fit(folds_df.where(col("fold") != fold), BASIC_FEATURES, SMALL_FOREST)
        scored_pdf = model.score(folds_df.where(col("fold") == fold)).toPandas()
        num_correct = (scored_pdf.inspected == scored_pdf.predicted).sum()
        expected.append(
            [
                fold,
                len(scored_pdf),
                scored_pdf.inspected.sum(),
                num_correct,
                num_correct / len(scored_pdf),
            ]
        )
    accuracies = [row[-1] for row in expected]
    summary = [np.mean(accuracies), np.std(accuracies)]
    np.testing.assert_allclose(
        sorted(fold_metrics_df.collect()), [row + summary for row in expected]
    )
