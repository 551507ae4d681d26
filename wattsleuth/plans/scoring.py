"""Queries that score readings with the saved models and report on the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattsleuth.functions.periods import format_period
from wattsleuth.jobs import scoring
from wattsleuth.operators import inspections
from wattsleuth.plans import inputs
from wattsleuth.plans.inputs import (
    BASIC_FOREST,
    COHORT_BOOSTER,
    EXTENDED_FOREST,
    table_path,
)
from wattsleuth.schema import with_legacy_column_names
from wattsleuth.sources import exports
from wattsleuth.sources.scratch import scratch_path


def score_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the pilot extract with the saved three-feature forest and export the predictions."""
    extract_path = table_path(data_dir, "pilot_readings")
    output_path = scratch_path(spark, "output")
    result = scoring.score_labelled(
        spark, extract_path, data_dir, output_path, BASIC_FOREST
    )
    return inputs.select_export_columns(result.table, exports.LABELLED_LAYOUT)


def score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled readings with the three-feature forest and export the predictions."""
    return inputs.select_export_columns(
        _score_and_store_flags(spark, data_dir), exports.UNLABELLED_LAYOUT
    )


def score_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score seven months of the recent extract with the seven-feature forest and export them."""
    extract_path = table_path(data_dir, "recent_readings")
    output_path = scratch_path(spark, "output")
    result = scoring.score_period(
        spark, extract_path, data_dir, output_path, EXTENDED_FOREST
    )
    return inputs.select_export_columns(result.table, exports.DATED_LAYOUT)


def score_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the violator cohort's readings with the saved boosted model and export them."""
    extract_path = table_path(data_dir, "legacy_readings")
    output_path = scratch_path(spark, "output")
    result = scoring.score_cohort(
        spark, extract_path, data_dir, output_path, COHORT_BOOSTER
    )
    return inputs.select_basic_predictions(result.table, "predicted")


def score_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw extract file independently, without labels, and export it separately."""
    lines_path = table_path(data_dir, "extract_lines")
    output_path = scratch_path(spark, "output")
    scored_df = scoring.score_extract_files(
        spark, lines_path, data_dir, output_path, BASIC_FOREST
    ).table
    period = format_period(col("period")).alias("period")
    return scored_df.select(
        "file_name", "line_no", "trsg", "ca", period, "kwh_total", "predicted", "mru"
    )


def score_from_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reading's label and both class probabilities from a forest's node table."""
    return inputs.predict_history(spark, data_dir).select(
        "row_no",
        "ca",
        "period",
        (1 - col("probability")).alias("probability_0"),
        col("probability").alias("probability_1"),
        "predicted",
    )


def inspection_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten highest-risk accounts per meter-reading route as CSV."""
    shortlist_df = inspections.build_inspection_shortlist(
        inputs.predict_unlabelled(spark, data_dir)
    )
    output_path = scratch_path(spark, "output")
    return scoring.publish_shortlist(
        with_legacy_column_names(shortlist_df), output_path
    ).table


def route_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of unlabelled readings flagged per route, per district and overall."""
    return inspections.compute_route_detection_rates(
        inputs.predict_unlabelled(spark, data_dir)
    )


def flags_against_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored flags for unlabelled readings to the pilot inspection results."""
    pilot_df = inputs.readings(spark, data_dir, "pilot_readings")
    outcomes_df = inspections.match_flags_to_inspections(
        _score_and_store_flags(spark, data_dir), pilot_df
    )
    return with_legacy_column_names(outcomes_df)


def _score_and_store_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    extract_path = table_path(data_dir, "unlabelled_readings")
    output_path = scratch_path(spark, "output")
    return scoring.score_unlabelled(
        spark, extract_path, data_dir, output_path, BASIC_FOREST
    ).table
