"""Model evaluation jobs that run on any extract and report metrics without saving a model."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattsleuth.functions.periods import TRAINING_MONTHS
from wattsleuth.jobs.results import JobResult, write_report
from wattsleuth.jobs.training import (
    build_basic_matrix,
    build_cohort_matrix,
    build_extended_matrix,
)
from wattsleuth.models import experiments
from wattsleuth.models.training import BALANCED_FOREST, BOOSTED, FOREST, Learner
from wattsleuth.operators.cohort import VIOLATOR_COHORT, Cohort
from wattsleuth.operators.sampling import NUM_FOLDS, stratified_split
from wattsleuth.schema import BASIC_FEATURES, EXTENDED_FEATURES, FEATURE_SETS
from wattsleuth.sources import scratch, versions
from wattsleuth.sources.readings import load_readings

LEARNERS = {"forest": FOREST, "balanced_forest": BALANCED_FOREST, "boosted": BOOSTED}
BACKTEST_YEARS = (2022, 2023, 2024)


def cross_validate_forest(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    learner: Learner = FOREST,
    folds: int = NUM_FOLDS,
) -> JobResult:
    """Measure the three-feature forest's accuracy and its spread by stratified cross-validation."""
    matrix_df = build_basic_matrix(load_readings(spark, input_path))
    return _publish_trials(
        experiments.cross_validate(matrix_df, BASIC_FEATURES, learner, folds),
        output_path,
    )


def cross_validate_boosted(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    learner: Learner = BOOSTED,
    folds: int = NUM_FOLDS,
    cohort: Cohort = VIOLATOR_COHORT,
    set_aside_malformed: bool = False,
) -> JobResult:
    """Measure boosted model accuracy on the violator cohort by stratified cross-validation."""
    matrix_df = build_cohort_matrix(
        load_readings(spark, input_path), cohort, set_aside_malformed
    )
    return _publish_trials(
        experiments.cross_validate(matrix_df, BASIC_FEATURES, learner, folds),
        output_path,
    )


def compare_learners(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Evaluate the unweighted forest, balanced forest and boosted trees on the same holdout set."""
    split = stratified_split(build_basic_matrix(load_readings(spark, input_path)))
    return _publish_trials(
        experiments.compare_learners(split, BASIC_FEATURES, LEARNERS), output_path
    )


def compare_feature_sets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    learner: Learner = BALANCED_FOREST,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> JobResult:
    """Train one forest per feature set and evaluate each on the same holdout set."""
    readings_df = load_readings(spark, input_path)
    matrix_df = build_extended_matrix(
        readings_df, *feature_sets.values(), keep=["row_no"]
    )
    leaderboard_df, _ = experiments.compare_feature_sets(
        stratified_split(matrix_df), feature_sets, learner
    )
    return _publish_trials(leaderboard_df, output_path)


def label_leakage_check(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    learner: Learner = BALANCED_FOREST,
) -> JobResult:
    """Measure how much leakage of a row's own label inflates the seven-feature forest's metrics."""
    readings_df = load_readings(spark, input_path)
    split = stratified_split(
        build_extended_matrix(readings_df, EXTENDED_FEATURES, ["prior_violations"])
    )
    return _publish_trials(experiments.check_label_leakage(split, learner), output_path)


def yearly_backtest(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    learner: Learner = BALANCED_FOREST,
    first_year: int = TRAINING_MONTHS.first.year,
    test_years: Sequence[int] = BACKTEST_YEARS,
) -> JobResult:
    """Run a walk-forward backtest, evaluating each test year after training on the prior years."""
    readings_df = load_readings(spark, input_path)
    start_date = date(first_year, 1, 1)
    return _publish_trials(
        experiments.yearly_backtest(readings_df, start_date, test_years, learner),
        output_path,
    )


def _publish_trials(trials_df: DataFrame, output_path: str) -> JobResult:
    """Write the trial results, one row per fitted model, as a table and a report."""
    spark = trials_df.sparkSession
    with versions.replacing(spark, output_path) as output_dir:
        stored_df = scratch.store(trials_df.coalesce(1), f"{output_dir}/trials.parquet")
        report = {"trials": [trial.asDict() for trial in stored_df.collect()]}
        write_report(spark, output_dir, report)
    return JobResult(stored_df, report, output_dir)
