"""Model evaluation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattsleuth.functions.periods import SCORING_MONTHS
from wattsleuth.jobs.scoring import promote_best_model
from wattsleuth.models import sensitivity
from wattsleuth.models.store import load_model
from wattsleuth.operators import inspections, metrics, selection
from wattsleuth.operators.cohort import cohort_features
from wattsleuth.operators.features import basic_features, unlabelled_features
from wattsleuth.operators.monitoring import OFFICE_MONTH_KEY
from wattsleuth.operators.skew import has_key
from wattsleuth.plans import inputs
from wattsleuth.plans.inputs import (
    BASIC_FOREST,
    COHORT_BOOSTER,
    EXTENDED_FOREST,
    TOTAL_FOREST,
)
from wattsleuth.schema import BASIC_FEATURES, with_legacy_column_names
from wattsleuth.sources.scratch import scratch_path


def period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extended forest's scoring-period confusion counts, accuracy, F1 and recall."""
    return metrics.quality(inputs.predict_scoring_range(spark, data_dir))


def office_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the extended forest per branch office and month to find where it underperforms."""
    keyed_df = inputs.predict_history(spark, data_dir).filter(has_key(OFFICE_MONTH_KEY))
    metric_columns = ("row_count", "tp", "fp", "fn", "accuracy", "recall", "f1")
    return metrics.quality(keyed_df, OFFICE_MONTH_KEY).select(
        *OFFICE_MONTH_KEY, *metric_columns
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support for the basic forest on pilot data."""
    counts_df = metrics.compute_confusion_counts(inputs.predict_pilot(spark, data_dir))
    return metrics.build_classification_report(counts_df)


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classification report for the boosted model on the violator cohort."""
    model = load_model(spark, data_dir, COHORT_BOOSTER)
    scored_df = model.score(
        cohort_features(inputs.readings(spark, data_dir, "legacy_readings"))
    )
    return metrics.build_classification_report(
        metrics.compute_confusion_counts(scored_df)
    )


def detection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged unlabelled readings and accounts to estimate the inspection workload."""
    return metrics.compute_detection_rate(inputs.predict_unlabelled(spark, data_dir))


def positive_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual pilot violations with their probability and whether they were detected."""
    violations_df = _score_pilot_violations(spark, data_dir)
    is_detected = (col("predicted") == 1).alias("caught")
    return with_legacy_column_names(
        violations_df.select(
            "row_no", "ca", "period", *BASIC_FEATURES, "probability", is_detected
        )
    )


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both seven-feature forests on the scoring period and promote the better one."""
    extract_path = inputs.table_path(data_dir, "recent_readings")
    best_model_path = scratch_path(spark, "model")
    result = promote_best_model(
        spark, extract_path, data_dir, best_model_path, [EXTENDED_FOREST, TOTAL_FOREST]
    )
    return result.table.select("model_name", "tp", "fp", "fn", "f1", "is_best")


def violation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive violation months in pilot data, with their detection delay."""
    return with_legacy_column_names(
        inspections.find_violation_episodes(_score_pilot_violations(spark, data_dir))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flagged counts, precision and recall on pilot data per probability threshold."""
    return metrics.threshold_sweep(inputs.predict_pilot(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision for the basic forest on pilot data."""
    return metrics.compute_ranking_metrics(inputs.predict_pilot(spark, data_dir))


def spike_stand_in_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions from the spike proxy and from violation history on labelled data."""
    model = load_model(spark, data_dir, BASIC_FOREST)
    pilot_df = inputs.readings(spark, data_dir, "pilot_readings")
    return sensitivity.compute_spike_proxy_agreement(pilot_df, model)


def history_cut_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per month that change when history is truncated to the scoring period."""
    model = load_model(spark, data_dir, EXTENDED_FOREST)
    recent_df = inputs.readings(spark, data_dir, "recent_readings")
    return sensitivity.compute_history_truncation_effect(
        recent_df, model, SCORING_MONTHS
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the basic forest's probabilities with observed violation rates in pilot data."""
    return metrics.compute_probability_calibration(
        inputs.predict_pilot(spark, data_dir)
    )


def inspection_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains per inspection budget, ranking pilot accounts without labels."""
    model = load_model(spark, data_dir, BASIC_FOREST)
    pilot_df = inputs.readings(spark, data_dir, "pilot_readings")
    return metrics.compute_cumulative_gains(model.score(unlabelled_features(pilot_df)))


def _score_pilot_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over all pilot readings, then score only the violations."""
    features_df = basic_features(inputs.readings(spark, data_dir, "pilot_readings"))
    return load_model(spark, data_dir, BASIC_FOREST).score(
        selection.filter_positive_cases(features_df)
    )
