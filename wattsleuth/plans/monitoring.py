"""Queries that monitor model input data."""

from pyspark.sql import DataFrame, SparkSession

from wattsleuth.operators import monitoring
from wattsleuth.plans.inputs import (
    readings,
    load_scoring_features,
    load_training_features,
)
from wattsleuth.schema import EXTENDED_FEATURES


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring periods."""
    training_df = load_training_features(spark, data_dir)
    scoring_df = load_scoring_features(spark, data_dir)
    return monitoring.compute_feature_drift(training_df, scoring_df, EXTENDED_FEATURES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the seven training features."""
    return monitoring.approx_feature_quantiles(
        load_training_features(spark, data_dir), EXTENDED_FEATURES
    )


def approx_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of all and violating accounts per month, per year and overall."""
    return monitoring.approx_account_counts(readings(spark, data_dir))


def overlap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per month whose data conflicts between the training and recent extracts."""
    recent_df = readings(spark, data_dir, "recent_readings")
    return monitoring.count_overlap_conflicts(readings(spark, data_dir), recent_df)
