"""DuckDB reference SQL for the final results of `streams`, computed in batch over all rows."""

from wattsleuth.plans import inputs_sql as sql
from wattsleuth.plans.accounts_sql import VIOLATIONS_PER_ACCOUNT
from wattsleuth.plans.extracts_sql import READ_READINGS

STREAM_INGEST_READINGS = READ_READINGS

STREAM_ACCOUNT_PROFILE = f"""
SELECT ca, count(period) AS month_counts, max(period) AS last_month,
       {sql.VIOLATION_COUNT} AS violation_count, min(kwh_total) AS kwh_min, max(kwh_total) AS kwh_max,
       avg(kwh_total) AS kwh_mean, kwh_mean + 1.5 * stddev_samp(kwh_total) AS spike_limit,
       {sql.safe_ratio("kwh_max - kwh_min", "kwh_max")} AS kwh_max_min_ratio
FROM {sql.READINGS} WHERE ca IS NOT NULL GROUP BY ca
"""

STREAM_COHORT_ACCOUNTS = f"""
SELECT inskey, row_count, violations FROM ({VIOLATIONS_PER_ACCOUNT}) WHERE in_cohort
"""

STREAM_MONTHLY_TOTALS = f"""
SELECT office_code, period, count(*) AS row_count, count(*) - count(kwh_total) AS missing_kwh,
       coalesce(sum(kwh_total), 0) AS kwh_sum, {sql.VIOLATION_COUNT} AS violations
FROM {sql.READINGS} WHERE office_code IS NOT NULL AND period IS NOT NULL GROUP BY ALL
"""

STREAM_SCORE_LABELLED = f"""
SELECT {sql.LEGACY_BASIC_COLUMNS}, inspected AS actual, predicted FROM {sql.SCORED_PILOT}
"""

STREAM_DETECTION_RATE = f"""
SELECT period AS period2, count(*) AS row_count, {sql.FLAGGED_COUNT} AS flagged,
       100 * flagged / row_count AS flagged_percent
FROM {sql.SCORED_UNLABELLED} WHERE period IS NOT NULL GROUP BY period
"""
