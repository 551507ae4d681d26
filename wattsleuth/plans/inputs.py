"""Table loaders and scoring helpers shared across queries.

A data directory contains the following Parquet tables:

- `readings` and `recent_readings`: the training extract and a later extract that overlaps it;
- `legacy_readings`, `pilot_readings` and `unlabelled_readings`: a training extract, an evaluation
  extract and an extract without inspection results, all with legacy column names;
- `extract_lines`: raw extract files, one row per line;
- `saved_models` and `tree_nodes`: a model catalogue, so the directory is also a valid model path.

Queries write models, exports and tables to new directories under the shared checkpoint directory.
To set the output path, call the underlying job directly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wattsleuth.functions.periods import SCORING_MONTHS, TRAINING_MONTHS
from wattsleuth.models.store import load_model
from wattsleuth.operators.features import (
    basic_features,
    extended_features,
    unlabelled_features,
)
from wattsleuth.operators.selection import filter_period
from wattsleuth.schema import BASIC_FEATURES, with_legacy_column_names
from wattsleuth.sources.exports import ExportLayout, prediction_table
from wattsleuth.sources.readings import load_readings

BASIC_FOREST = "basic_forest"
EXTENDED_FOREST = "extended_forest"
TOTAL_FOREST = "total_forest"
COHORT_BOOSTER = "cohort_booster"


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def readings(
    spark: SparkSession, data_dir: str, table_name: str = "readings"
) -> DataFrame:
    """Load one of the five extracts as typed readings."""
    return load_readings(
        spark,
        table_path(data_dir, table_name),
        labelled=table_name != "unlabelled_readings",
    )


def load_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the training extract to the training period, then compute extended features."""
    return extended_features(filter_period(readings(spark, data_dir), TRAINING_MONTHS))


def load_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the recent extract to the scoring period, then compute extended features."""
    recent_df = readings(spark, data_dir, "recent_readings")
    return extended_features(filter_period(recent_df, SCORING_MONTHS))


def predict_scoring_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the output of `load_scoring_features` with the saved extended (seven-feature) forest."""
    return load_model(spark, data_dir, EXTENDED_FOREST).score(
        load_scoring_features(spark, data_dir)
    )


def predict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full training extract with the saved extended (seven-feature) forest."""
    model = load_model(spark, data_dir, EXTENDED_FOREST)
    return model.score(extended_features(readings(spark, data_dir)))


def predict_pilot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the pilot extract with the saved basic (three-feature) forest."""
    model = load_model(spark, data_dir, BASIC_FOREST)
    return model.score(basic_features(readings(spark, data_dir, "pilot_readings")))


def predict_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled extract with the saved basic (three-feature) forest."""
    model = load_model(spark, data_dir, BASIC_FOREST)
    return model.score(
        unlabelled_features(readings(spark, data_dir, "unlabelled_readings"))
    )


def select_export_columns(scored_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Select `row_no` and the export layout's columns, with lowercase column names."""
    export_df = prediction_table(scored_df, layout, keep=["row_no"])
    return export_df.toDF(*map(str.lower, export_df.columns))


def select_basic_predictions(
    scored_df: DataFrame, *output_columns: str | Column
) -> DataFrame:
    """Select the keys, basic features, label and `output_columns`, using legacy column names."""
    actual = col("inspected").alias("actual")
    columns = ["row_no", "ca", "period", *BASIC_FEATURES, actual, *output_columns]
    return with_legacy_column_names(scored_df.select(*columns))
