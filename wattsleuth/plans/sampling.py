"""Queries that split and weight readings for training."""

from pyspark.sql import DataFrame, SparkSession

from wattsleuth.functions.periods import TRAINING_MONTHS
from wattsleuth.operators import sampling
from wattsleuth.operators.selection import filter_period, label
from wattsleuth.plans.inputs import readings


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a random 10% of the readings as the test set, preserving exact class proportions."""
    return sampling.stratified_split(_select_labels(readings(spark, data_dir)))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a fold for unshuffled, stratified five-fold cross-validation."""
    return sampling.assign_stratified_folds(
        _select_labels(readings(spark, data_dir, "legacy_readings"))
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the readings in the training months."""
    training_df = filter_period(readings(spark, data_dir), TRAINING_MONTHS)
    return sampling.with_balanced_weights(_select_labels(training_df))


def _select_labels(df: DataFrame) -> DataFrame:
    return df.select("row_no", label().alias("inspected"))
