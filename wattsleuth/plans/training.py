"""Queries that train models. These have no SQL equivalent, so they are tested on holdout data."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wattsleuth.jobs import explanation, scoring, studies, training
from wattsleuth.jobs.results import JobResult
from wattsleuth.models import sensitivity, store
from wattsleuth.plans.inputs import (
    select_export_columns,
    select_basic_predictions,
    load_scoring_features,
    table_path,
)
from wattsleuth.schema import ALL_FEATURES
from wattsleuth.sources import exports
from wattsleuth.sources.scratch import scratch_path


def forest_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on 90% of the readings and predict on the remaining 10%."""
    extract_path = table_path(data_dir, "legacy_readings")
    result = training.forest_experiment(
        spark, extract_path, *_create_model_and_output_paths(spark)
    )
    return select_basic_predictions(result.table, "is_test", "predicted")


def boosted_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on 90% of the cohort and predict on the remaining 10%."""
    extract_path = table_path(data_dir, "legacy_readings")
    paths = _create_model_and_output_paths(spark)
    result = training.boosted_experiment(
        spark, extract_path, *paths, set_aside_malformed=True
    )
    return select_basic_predictions(result.table, "is_test", "predicted")


def account_holdout_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a balanced forest and predict on the 10% of accounts held out entirely."""
    extract_path = table_path(data_dir, "legacy_readings")
    result = training.account_holdout_experiment(
        spark, extract_path, scratch_path(spark, "output")
    )
    return select_basic_predictions(result.table, "is_test", "predicted")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout predictions of the better of two seven-feature forests."""
    extract_path = table_path(data_dir, "readings")
    predictions_df = training.select_best_model(
        spark, extract_path, *_create_model_and_output_paths(spark)
    ).table
    result_columns = (
        col("inspected").alias("actual"),
        "is_test",
        "best_set",
        "predicted",
    )
    return predictions_df.select(
        "row_no", "office_code", "ca", "period", *ALL_FEATURES, *result_columns
    )


def train_on_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the production forest on all readings and return flagged counts per class."""
    extract_path = table_path(data_dir, "legacy_readings")
    class_summary_df = training.train_on_all(
        spark, extract_path, scratch_path(spark, "model")
    ).table
    return class_summary_df.select(
        "inspected", "row_count", "weight", "tree_count", "flagged"
    )


def train_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the seven-feature forest on five years of readings and return its training metrics."""
    extract_path = table_path(data_dir, "readings")
    metrics_df = training.train_period(
        spark, extract_path, scratch_path(spark, "model")
    ).table
    violations = (col("tp") + col("fn")).alias("violations")
    return metrics_df.select(
        "row_count", violations, "tree_count", "tp", "fp", "accuracy", "f1"
    )


def train_then_score_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then score the recent months using only the saved model."""
    model_path, output_path = _create_model_and_output_paths(spark)
    training.train_period(
        spark, table_path(data_dir, "readings"), model_path, resume=True
    )
    result = scoring.score_period(
        spark, table_path(data_dir, "recent_readings"), model_path, output_path
    )
    return select_export_columns(result.table, exports.DATED_LAYOUT)


def train_then_score_new_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a production forest, then score the pilot and unlabelled extracts with it."""
    model_path = scratch_path(spark, "model")
    training.train_on_all(spark, table_path(data_dir, "legacy_readings"), model_path)

    def score_table(table_name: str, job: Callable[..., JobResult]) -> DataFrame:
        result = job(
            spark,
            table_path(data_dir, table_name),
            model_path,
            scratch_path(spark, "output"),
        )
        return result.table.withColumn("source_table", lit(table_name))

    pilot_df = score_table("pilot_readings", scoring.score_labelled)
    unlabelled_df = score_table("unlabelled_readings", scoring.score_unlabelled)
    combined_df = pilot_df.unionByName(unlabelled_df, allowMissingColumns=True)
    predictions_df = select_basic_predictions(combined_df, "predicted", "source_table")
    return predictions_df.select(
        "source_table", *predictions_df.drop("source_table").columns
    )


def boost_then_score_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a boosted model, then reload it to score the full cohort."""
    extract_path, (model_path, output_path) = table_path(
        data_dir, "legacy_readings"
    ), _create_model_and_output_paths(spark)
    training.boosted_experiment(
        spark,
        extract_path,
        model_path,
        output_path,
        set_aside_malformed=True,
        cross_validate=False,
    )
    result = scoring.score_cohort(
        spark, extract_path, model_path, scratch_path(spark, "output")
    )
    return select_basic_predictions(result.table, "predicted")


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-feature forest's accuracy on five stratified folds, with mean and stddev."""
    extract_path = table_path(data_dir, "legacy_readings")
    return studies.cross_validate_forest(
        spark, extract_path, scratch_path(spark, "output")
    ).table


def cross_validate_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's accuracy on five stratified cohort folds, with the mean."""
    extract_path = table_path(data_dir, "legacy_readings")
    output_path = scratch_path(spark, "output")
    fold_metrics_df = studies.cross_validate_boosted(
        spark, extract_path, output_path, set_aside_malformed=True
    ).table
    return fold_metrics_df.drop("accuracy_deviation")


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the two seven-feature sets on the same holdout."""
    extract_path = table_path(data_dir, "readings")
    return studies.compare_feature_sets(
        spark, extract_path, scratch_path(spark, "output")
    ).table


def compare_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the unweighted forest, the balanced forest and boosted trees."""
    extract_path = table_path(data_dir, "legacy_readings")
    return studies.compare_learners(
        spark, extract_path, scratch_path(spark, "output")
    ).table


def label_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how leakage of a row's own label affects the seven-feature forest's metrics."""
    extract_path = table_path(data_dir, "readings")
    return studies.label_leakage_check(
        spark, extract_path, scratch_path(spark, "output")
    ).table


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest period training year by year, evaluating each model on the following year."""
    extract_path = table_path(data_dir, "readings")
    return studies.yearly_backtest(
        spark, extract_path, scratch_path(spark, "output")
    ).table


def model_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a seven-feature forest, then export it as a node table."""
    nodes_df = explanation.export_model(
        spark, _train_period_model(spark, data_dir)
    ).table
    threshold = when(col("feature_index") >= 0, col("threshold")).alias("threshold")
    split_columns = ("feature_index", "feature", threshold, "left_child", "right_child")
    return nodes_df.select("tree_id", "node_id", *split_columns, "w0", "w1")


def compare_native_and_portable_predictions(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare predictions from a trained forest and its exported node table on the recent months."""
    model_path = _train_period_model(spark, data_dir)
    store.export_model(spark, model_path)
    # Compare the export with native MLlib scoring, not with an index built from the same nodes.
    native_model = replace(store.load_model(spark, model_path), indexed=None)
    exported_model = store.load_export(spark, model_path, native_model.features)
    parity_df = sensitivity.check_export_parity(
        load_scoring_features(spark, data_dir), native_model, exported_model
    )
    result_columns = ("model_probability", "table_probability", "agrees", "predicted")
    return parity_df.select(
        "row_no", "ca", "period", col("inspected").alias("actual"), *result_columns
    )


def _create_model_and_output_paths(spark: SparkSession) -> tuple[str, str]:
    return scratch_path(spark, "model"), scratch_path(spark, "output")


def _train_period_model(spark: SparkSession, data_dir: str) -> str:
    extract_path = table_path(data_dir, "readings")
    return training.train_period(
        spark, extract_path, scratch_path(spark, "model")
    ).folder
