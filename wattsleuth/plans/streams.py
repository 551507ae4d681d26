"""Queries that backfill a streaming job from a stored table and return its output table.

The input is split into several batches, and the job is stopped and restarted between them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattsleuth.jobs.training import build_basic_matrix
from wattsleuth.models.store import load_model
from wattsleuth.plans.inputs import (
    BASIC_FOREST,
    select_basic_predictions,
    readings,
    table_path,
)
from wattsleuth.schema import with_legacy_column_names
from wattsleuth.sources.extracts import load_lines
from wattsleuth.sources.scratch import scratch_path
from wattsleuth.streaming.backfill import (
    backfill,
    split_by_file,
    split_by_row_order,
    split_shuffled,
)
from wattsleuth.streaming.ingest import ExtractIngest
from wattsleuth.streaming.retraining import ModelRetrainer, ScoringWithRetraining
from wattsleuth.streaming.scoring import DetectionRates, LabelledScoring
from wattsleuth.streaming.totals import AccountProfiles, CohortMembers, MonthlyTotals


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming extract files as typed readings, deduplicating redelivered lines."""
    job = ExtractIngest(spark, scratch_path(spark, "stream"))
    backfill(
        split_by_file(load_lines(spark, table_path(data_dir, "extract_lines"))),
        job.start,
    )
    return job.readings.read()


def stream_account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each account's running statistics and spike threshold."""
    job = AccountProfiles(spark, scratch_path(spark, "stream"))
    backfill(split_shuffled(readings(spark, data_dir)), job.start)
    return job.table.read()


def stream_cohort_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the violator cohort: accounts with one to seven violations so far."""
    job = CohortMembers(spark, scratch_path(spark, "stream"))
    backfill(split_shuffled(readings(spark, data_dir, "legacy_readings")), job.start)
    return with_legacy_column_names(job.table.read().drop("in_cohort"))


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per office and billing month, including rows that arrive months late."""
    job = MonthlyTotals(spark, scratch_path(spark, "stream"))
    backfill(split_shuffled(readings(spark, data_dir)), job.start, job.start_quarantine)
    return job.table.read()


def stream_score_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pilot readings on arrival, keeping account history as state across batches."""
    model = load_model(spark, data_dir, BASIC_FOREST)
    job = LabelledScoring(spark, scratch_path(spark, "stream"), model.score)
    backfill(split_by_row_order(readings(spark, data_dir, "pilot_readings")), job.start)
    return select_basic_predictions(job.predictions.read(), "predicted")


def stream_detection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly counts of flagged unlabelled readings as spike thresholds change."""
    model = load_model(spark, data_dir, BASIC_FOREST)
    job = DetectionRates(spark, scratch_path(spark, "stream"), model.score)
    backfill(
        split_shuffled(readings(spark, data_dir, "unlabelled_readings")), job.start
    )
    return with_legacy_column_names(job.months.read())


def stream_score_with_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pilot reading with the latest forest available when it arrives.

    The initial forest is trained on the legacy extract only. While a batch is being scored, the
    next `model_version` is trained on that extract plus the inspection results of earlier batches.
    """
    matrix = build_basic_matrix(
        readings(spark, data_dir, "legacy_readings"), keep=["row_no"]
    )
    retrainer = ModelRetrainer(matrix, scratch_path(spark, "model"))
    job = ScoringWithRetraining(spark, scratch_path(spark, "stream"), retrainer)

    def start_after_retraining(stream_df: DataFrame) -> StreamingQuery:
        # Backfill batches arrive back to back, not months apart, so wait for retraining to finish.
        job.await_retraining()
        return job.start(stream_df)

    backfill(
        split_by_row_order(readings(spark, data_dir, "pilot_readings"), count=4),
        start_after_retraining,
    )
    job.await_retraining()
    return select_basic_predictions(
        job.predictions.read(), "probability", "predicted", "model_version"
    )
