"""Queries that derive features for each reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wattsleuth.functions.periods import TRAINING_MONTHS
from wattsleuth.jobs.feature_tables import FeatureTable, build_feature_matrix
from wattsleuth.operators import features
from wattsleuth.operators.selection import select_features
from wattsleuth.plans.inputs import readings, table_path
from wattsleuth.schema import ALL_FEATURES, BASIC_FEATURES, with_legacy_column_names
from wattsleuth.sources.scratch import scratch_path

READING_ID_COLUMNS = ("row_no", "ca", "period")


def order_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each account's readings by month and add the previous and next consumption."""
    ordered_df = features.with_position_and_adjacent_usage(readings(spark, data_dir))
    return ordered_df.select(
        *READING_ID_COLUMNS, "kwh_total", "reading_no", "kwh_prev", "kwh_next"
    )


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basic training set: consumption, its rolling mean and prior violation count."""
    features_df = features.basic_features(readings(spark, data_dir, "legacy_readings"))
    return with_legacy_column_names(select_features(features_df, BASIC_FEATURES))


def unlabelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute basic features for unlabelled readings, using recent spikes as a violation proxy."""
    features_df = features.unlabelled_features(
        readings(spark, data_dir, "unlabelled_readings")
    )
    return with_legacy_column_names(
        features_df.select(*READING_ID_COLUMNS, *BASIC_FEATURES, "spike")
    )


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means and violation counts, account totals and consumption ratios."""
    return select_features(
        features.extended_features(readings(spark, data_dir)), ALL_FEATURES
    )


def period_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the seven-feature matrix for the training period."""
    extract_path = table_path(data_dir, "readings")
    return build_feature_matrix(
        spark, extract_path, scratch_path(spark, "matrix")
    ).table


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table up to the last training month, then refresh it with later readings."""
    readings_df = readings(spark, data_dir)
    is_after_training = coalesce(col("period") > TRAINING_MONTHS.last, lit(False))
    table = FeatureTable(spark, scratch_path(spark, "features"))
    table.start(readings_df.filter(~is_after_training))
    table.refresh(readings_df.filter(is_after_training))
    return table.read().select(
        *READING_ID_COLUMNS, *ALL_FEATURES, "inspected", "row_change"
    )


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's abnormally high readings with its mean and standard deviation."""
    spikes_df = features.filter_spike_readings(readings(spark, data_dir))
    return spikes_df.select(
        *READING_ID_COLUMNS, "kwh_total", "kwh_mean", "kwh_deviation"
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features without future rows or the current row's label, to avoid data leakage."""
    features_df = features.point_in_time_features(readings(spark, data_dir))
    cumulative_columns = ("violation_count", "month_counts", "kwh_max_min_ratio")
    return select_features(features_df, [*BASIC_FEATURES, *cumulative_columns])


def calendar_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling features over a window of six calendar months instead of six rows."""
    features_df = features.compute_calendar_month_features(readings(spark, data_dir))
    return features_df.select(
        *READING_ID_COLUMNS,
        "rows_6months",
        "kwh_mean_6months",
        "violation_count_6months"
    )
