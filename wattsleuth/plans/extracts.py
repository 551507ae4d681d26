"""Queries that ingest, validate and store extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattsleuth.functions.periods import format_period, period_status
from wattsleuth.jobs import history, ingest
from wattsleuth.plans.inputs import readings, table_path
from wattsleuth.sources import extracts
from wattsleuth.sources.scratch import scratch_path


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw extracts into one typed table, accepting legacy or current columns in any order."""
    lines_path = table_path(data_dir, "extract_lines")
    return ingest.ingest_extracts(
        spark, lines_path, scratch_path(spark, "readings")
    ).table


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine dropped or partially parsed lines with the failure reason and raw text."""
    lines_path = table_path(data_dir, "extract_lines")
    return ingest.quarantine_bad_lines(
        spark, lines_path, scratch_path(spark, "quarantine")
    ).table


def validate_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each extract file for training. A single invalid line rejects the whole file."""
    lines_df = extracts.load_lines(spark, table_path(data_dir, "extract_lines"))
    return extracts.get_file_statuses(extracts.match_headers(lines_df))


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's period as raw text, a date and `yyyyMM`, with its parse status."""
    return readings(spark, data_dir).select(
        "row_no",
        "period_text",
        "period",
        format_period(col("period")).alias("period_yyyymm"),
        period_status(col("period_text")).alias("status"),
    )


def merge_recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the history table from the training extract, then upsert the recent extract."""
    history_path = scratch_path(spark, "history")
    quarantine_path = scratch_path(spark, "quarantine")
    history.start_history(
        spark, table_path(data_dir, "readings"), history_path, "readings"
    )
    recent_path = table_path(data_dir, "recent_readings")
    return history.merge_readings(
        spark, recent_path, history_path, quarantine_path, "recent_readings"
    ).table
