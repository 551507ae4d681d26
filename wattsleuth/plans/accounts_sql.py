"""DuckDB reference SQL for the queries in `accounts`."""

from wattsleuth.plans.inputs_sql import (
    LEGACY,
    READINGS,
    VIOLATION_COUNT,
    build_account_profiles,
)

ACCOUNT_PROFILE = f"SELECT * FROM {build_account_profiles(READINGS)}"

SERIES_AUDIT = f"""
SELECT ca, count(*) AS row_count, count(*) - count(period) AS undated_rows,
       min(period) AS first_month, max(period) AS last_month,
       count(period) - count(DISTINCT period) AS extra_rows,
       coalesce(datediff('month', first_month, last_month) + 1 - count(DISTINCT period), 0)
           AS missing_months,
       count(*) FILTER (period < latest) AS late_rows,
       undated_rows = 0 AND extra_rows = 0 AND missing_months = 0 AND late_rows = 0 AS is_regular
FROM (
    SELECT *, max(period) OVER (PARTITION BY ca ORDER BY row_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM {READINGS} WHERE ca IS NOT NULL
) GROUP BY ca
"""

VIOLATIONS_PER_ACCOUNT = f"""
SELECT ca AS inskey, count(*) AS row_count, {VIOLATION_COUNT} AS violations,
       violations BETWEEN 1 AND 7 AS in_cohort
FROM {LEGACY} WHERE ca IS NOT NULL GROUP BY ca
"""

COHORT_READINGS = f"""
SELECT row_no, office_code, ca, period, kwh_total, inspected FROM {READINGS} WHERE ca IS NOT NULL
QUALIFY {VIOLATION_COUNT} OVER (PARTITION BY ca) BETWEEN 1 AND 7
"""
