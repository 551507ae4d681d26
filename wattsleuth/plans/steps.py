"""Individual job steps exposed as queries, for debugging unexpected values.

Unlike the feature queries, these return values before zero-filling, so null means unknown.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattsleuth.functions import numbers, periods, usage
from wattsleuth.models.store import load_model
from wattsleuth.operators import (
    accounts,
    cohort,
    features,
    inspections,
    metrics,
    selection,
)
from wattsleuth.operators.accounts import ACCOUNT_KEY, FILE_ORDER, MONTH_ORDER
from wattsleuth.operators.series import Series
from wattsleuth.plans import inputs
from wattsleuth.plans.inputs import readings
from wattsleuth.schema import TOTAL_FEATURES
from wattsleuth.sources import exports, extracts, scratch


def parse_period_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months that boosted training sees: rows with a malformed period are set aside first."""
    period_text = col("period_text")
    valid_df = readings(spark, data_dir, "legacy_readings").filter(
        ~periods.is_malformed_period(period_text)
    )
    return valid_df.select(
        "row_no", periods.parse_period_strict(period_text).alias("period")
    )


def format_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each period in the recent extract as it appears in exports."""
    formatted_period = periods.format_period(col("period")).alias("period")
    return readings(spark, data_dir, "recent_readings").select(
        "row_no", formatted_period
    )


def integer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct account key string in the raw extracts with its parsed value."""
    lines_df = extracts.load_lines(spark, inputs.table_path(data_dir, "extract_lines"))
    parsable_df = extracts.filter_parsable_lines(extracts.match_headers(lines_df))
    raw_keys_df = parsable_df.select(col("ca").alias("key_text")).distinct()
    return raw_keys_df.withColumn("ca", numbers.integer_key(col("key_text")))


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the recent extract to the scoring months."""
    recent_df = readings(spark, data_dir, "recent_readings")
    filtered_df = selection.filter_period(recent_df, periods.SCORING_MONTHS)
    return filtered_df.select("row_no", "ca", "period", "kwh_total", "inspected")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing consumption and labels with 0, as is done for model input."""
    fill_columns = ["kwh_total", "inspected"]
    return selection.fill_missing(
        readings(spark, data_dir).select("row_no", *fill_columns), fill_columns
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring months' feature matrix using the total violation count feature set."""
    return selection.select_features(
        inputs.load_scoring_features(spark, data_dir), TOTAL_FEATURES
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average consumption over the current and five preceding readings, in month order."""
    return _compute_window_features(
        readings(spark, data_dir), MONTH_ORDER, kwh_mean_6months=features.rolling_mean
    )


def prior_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations over the six preceding readings, in file order."""
    return _compute_window_features(
        readings(spark, data_dir), FILE_ORDER, violations=features.prior_violations
    )


def recent_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations over the current and five preceding readings, in month order."""
    return _compute_window_features(
        readings(spark, data_dir), MONTH_ORDER, violations=features.recent_violations
    )


def previous_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumption of the account's previous reading, in month order."""
    return _compute_window_features(
        readings(spark, data_dir), MONTH_ORDER, kwh_prev=features.previous_usage
    )


def next_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumption of the account's next reading, in month order."""
    return _compute_window_features(
        readings(spark, data_dir), MONTH_ORDER, kwh_next=features.next_usage
    )


def neighbour_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative difference in consumption between the previous and next readings."""

    def diff_ratio(series: Series) -> Column:
        return usage.neighbour_ratio(
            features.previous_usage(series), features.next_usage(series)
        )

    return _compute_window_features(
        readings(spark, data_dir), MONTH_ORDER, kwh_prev_next_diff_ratio=diff_ratio
    )


def spike_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unlabelled reading's spike flag, with the mean and standard deviation used."""
    flagged_df = _load_spike_series(spark, data_dir).rows()
    return flagged_df.select(
        "row_no", "ca", "kwh_total", "kwh_mean", "kwh_deviation", "spike"
    )


def rolling_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spikes over the current and five preceding unlabelled readings, in file order."""
    series = _load_spike_series(spark, data_dir)
    spike_counts = series.with_columns(spikes=features.rolling_spike_count(series))
    return spike_counts.rows().select("row_no", "ca", "spikes")


def month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its account's count of non-null periods."""
    totals = _totals(readings(spark, data_dir), month_counts=accounts.month_counts())
    return totals.rows().select("row_no", "ca", "month_counts")


def total_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the violation count over its account's full history."""
    totals = _totals(
        readings(spark, data_dir), violation_count=accounts.total_violations()
    )
    return totals.rows().select("row_no", "ca", "violation_count")


def usage_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its account's minimum and maximum consumption."""
    totals = _totals(readings(spark, data_dir), **accounts.usage_min_max())
    return totals.rows().select("row_no", "ca", "kwh_min", "kwh_max")


def range_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's consumption range as a fraction of its maximum."""
    ratio = usage.range_ratio(F.max("kwh_total"), F.min("kwh_total"))
    return accounts.aggregate_by_account(
        readings(spark, data_dir), kwh_max_min_ratio=ratio
    )


def high_low_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its account's high and low means and their relative difference."""
    min_max_aggregates = accounts.usage_min_max()
    series = _totals(
        readings(spark, data_dir), kwh_mean=accounts.usage_mean(), **min_max_aggregates
    )
    means_df = series.with_totals(**accounts.usage_high_low_means()).rows()
    ratios_df = means_df.withColumns(accounts.usage_ratios())
    return ratios_df.select(
        "row_no", "ca", "kwh_high", "kwh_low", "kwh_mean_high_vs_low_ratio"
    )


def cohort_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts in the training extract with one to seven violations."""
    return cohort.get_cohort_accounts(readings(spark, data_dir))


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all pilot readings with the saved boosted model, regardless of cohort membership."""
    model = load_model(spark, data_dir, inputs.COHORT_BOOSTER)
    scored_df = model.score(
        features.basic_features(readings(spark, data_dir, "pilot_readings"))
    )
    return scored_df.select("row_no", "probability", "predicted")


def attach_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join account, period and district onto stored scores by `row_no`."""
    scores_df = scratch.store(
        score(spark, data_dir), scratch.scratch_path(spark, "scores")
    )
    pilot_df = readings(spark, data_dir, "pilot_readings")
    return inspections.attach_identifiers(scores_df, pilot_df, ["ca", "period", "trsg"])


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored pilot extract in the holdout export layout, with periods as dates."""
    return inputs.select_export_columns(
        inputs.predict_pilot(spark, data_dir), exports.HOLDOUT_LAYOUT
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly accuracy on the pilot extract."""
    return _compute_monthly_confusion_counts(spark, data_dir).select(
        "period", metrics.accuracy().alias("accuracy")
    )


def detected_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly recall for the violation class on the pilot extract."""
    recall = metrics.recall_score().alias("recall")
    return _compute_monthly_confusion_counts(spark, data_dir).select("period", recall)


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly F1 score for the violation class on the pilot extract."""
    return _compute_monthly_confusion_counts(spark, data_dir).select(
        "period", metrics.f1_score().alias("f1")
    )


def _compute_window_features(
    df: DataFrame, order_by: Sequence[str], **feature_fns: Callable[[Series], Column]
) -> DataFrame:
    series = Series.of(df, ACCOUNT_KEY, order_by, reach=features.WINDOW_SIZE)
    feature_series = series.with_columns(
        **{name: fn(series) for name, fn in feature_fns.items()}
    )
    return feature_series.rows().select("row_no", "ca", *feature_fns)


def _totals(df: DataFrame, **aggregates: Column) -> Series:
    return Series.of(df, ACCOUNT_KEY, FILE_ORDER).with_totals(**aggregates)


def _load_spike_series(spark: SparkSession, data_dir: str) -> Series:
    unlabelled_df = readings(spark, data_dir, "unlabelled_readings")
    return features.with_spikes(
        Series.of(unlabelled_df, ACCOUNT_KEY, FILE_ORDER, reach=features.WINDOW_SIZE)
    )


def _compute_monthly_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_confusion_counts(
        inputs.predict_pilot(spark, data_dir), ["period"]
    )
