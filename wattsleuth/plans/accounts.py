"""Account-level and violator cohort queries."""

from pyspark.sql import DataFrame, SparkSession

from wattsleuth.operators import accounts, cohort
from wattsleuth.plans.inputs import readings
from wattsleuth.schema import with_legacy_column_names


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account in one row: history length, violations, min/max, high vs. low use."""
    return accounts.build_account_profile(readings(spark, data_dir))


def series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each account for duplicate, missing and out-of-order monthly readings."""
    return accounts.audit_account_series(readings(spark, data_dir))


def violations_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per account and flag membership in the violator cohort."""
    legacy_df = readings(spark, data_dir, "legacy_readings")
    return with_legacy_column_names(cohort.count_violations_per_account(legacy_df))


def cohort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full reading history of accounts with one to seven violations."""
    cohort_df = cohort.filter_cohort_readings(readings(spark, data_dir))
    return cohort_df.select(
        "row_no", "office_code", "ca", "period", "kwh_total", "inspected"
    )
