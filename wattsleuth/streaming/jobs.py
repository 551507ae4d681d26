"""Entry points for the streaming jobs.

Each job monitors the `input_path` directory and stores its checkpoint and tables under
`table_path`. Given a trigger interval in `every`, such as "10 minutes", it runs until stopped.
Otherwise, it processes all available data and returns.
"""

from pyspark.sql import SparkSession

from wattsleuth.jobs.results import JobResult
from wattsleuth.jobs.training import build_basic_matrix
from wattsleuth.models import store
from wattsleuth.models.training import BALANCED_FOREST, Learner
from wattsleuth.operators.cohort import VIOLATOR_COHORT, Cohort
from wattsleuth.sources import files
from wattsleuth.sources.readings import load_readings
from wattsleuth.sources.tables import AppendTable, KeyedTable
from wattsleuth.streaming.batches import await_all, load_readings_stream
from wattsleuth.streaming.ingest import ExtractIngest
from wattsleuth.streaming.retraining import (
    MAX_F1_DROP,
    LatestModelScorer,
    ModelRetrainer,
    ScoringWithRetraining,
)
from wattsleuth.streaming.scoring import DetectionRates, LabelledScoring
from wattsleuth.streaming.totals import AccountProfiles, CohortMembers, MonthlyTotals


def stream_ingest(
    spark: SparkSession, input_path: str, table_path: str, every: str | None = None
) -> JobResult:
    """Ingest each raw extract file exactly once as it arrives."""
    files.require_exists(spark, input_path, "landing folder")
    job = ExtractIngest(spark, table_path)
    await_all(job.watch(input_path, every))
    return _build_job_result(job.readings)


def stream_account_profiles(
    spark: SparkSession, input_path: str, table_path: str, every: str | None = None
) -> JobResult:
    """Incrementally update each account's running statistics and spike threshold."""
    job = AccountProfiles(spark, table_path)
    await_all(job.start(load_readings_stream(spark, input_path), every))
    return _build_job_result(job.table)


def stream_cohort(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    cohort: Cohort = VIOLATOR_COHORT,
    every: str | None = None,
) -> JobResult:
    """Update violator cohort membership as inspection results arrive."""
    job = CohortMembers(spark, table_path, cohort)
    await_all(job.start(load_readings_stream(spark, input_path), every))
    return _build_job_result(job.table)


def stream_monthly_totals(
    spark: SparkSession, input_path: str, table_path: str, every: str | None = None
) -> JobResult:
    """Incrementally update the totals per office and billing month."""
    job = MonthlyTotals(spark, table_path)
    readings = load_readings_stream(spark, input_path)
    await_all(job.start(readings, every), job.start_quarantine(readings, every))
    return _build_job_result(job.table)


def stream_score_labelled(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    table_path: str,
    model_name: str | None = None,
    follow_retraining: bool = False,
    every: str | None = None,
) -> JobResult:
    """Score incoming readings with a fixed model, or the latest one if `follow_retraining`."""
    model = store.load_model(spark, model_path, model_name)
    score = (
        LatestModelScorer(spark, model_path).score if follow_retraining else model.score
    )
    job = LabelledScoring(spark, table_path, score)
    await_all(job.start(load_readings_stream(spark, input_path), every))
    return _build_job_result(job.predictions)


def stream_detection_rates(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    table_path: str,
    model_name: str | None = None,
    every: str | None = None,
) -> JobResult:
    """Incrementally update predictions and monthly detection counts for unlabelled readings."""
    job = DetectionRates(
        spark, table_path, store.load_model(spark, model_path, model_name).score
    )
    await_all(job.start(load_readings_stream(spark, input_path, labelled=False), every))
    return _build_job_result(job.months)


def retrain_on_stream(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    table_path: str,
    learner: Learner = BALANCED_FOREST,
    min_new_results: int = 1,
    max_f1_drop: float = MAX_F1_DROP,
) -> JobResult:
    """Retrain the saved model on an extract plus the labelled output of a scoring stream."""
    scoring_job = LabelledScoring(
        spark, table_path, LatestModelScorer(spark, model_path).score
    )
    feature_matrix = build_basic_matrix(
        load_readings(spark, input_path), keep=["row_no"]
    )
    retrainer = ModelRetrainer(
        feature_matrix, model_path, learner, min_new_results, max_f1_drop
    )
    report = retrainer.run(
        scoring_job.predictions.read() if scoring_job.predictions.exists() else None
    )
    return JobResult(None, report, store.resolve_model_dir(spark, model_path))


def stream_score_with_retraining(
    spark: SparkSession,
    input_path: str,
    training_path: str,
    model_path: str,
    table_path: str,
    learner: Learner = BALANCED_FOREST,
    min_new_results: int = 1,
    max_f1_drop: float = MAX_F1_DROP,
    every: str | None = None,
) -> JobResult:
    """Score incoming readings while continually retraining the model in the same application."""
    readings = load_readings_stream(spark, input_path)
    feature_matrix = build_basic_matrix(
        load_readings(spark, training_path), keep=["row_no"]
    )
    retrainer = ModelRetrainer(
        feature_matrix, model_path, learner, min_new_results, max_f1_drop
    )
    job = ScoringWithRetraining(spark, table_path, retrainer)
    await_all(job.start(readings, every))
    job.await_retraining()
    return _build_job_result(job.predictions)


def _build_job_result(table: AppendTable | KeyedTable) -> JobResult:
    df = table.read() if table.exists() else None
    return JobResult(df, {"rows_stored": 0 if df is None else df.count()}, table.path)
