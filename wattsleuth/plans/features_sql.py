"""DuckDB SQL equivalents of the queries in `features`."""

from wattsleuth.plans import inputs_sql as sql
from wattsleuth.plans.inputs_sql import READINGS, VIOLATION_COUNT

ORDER_READINGS = f"""
SELECT row_no, ca, period, kwh_total,
       if(ca IS NULL, NULL, row_number() OVER months) AS reading_no,
       if(ca IS NULL, NULL, lag(kwh_total) OVER months) AS kwh_prev,
       if(ca IS NULL, NULL, lead(kwh_total) OVER months) AS kwh_next
FROM {READINGS} WINDOW months AS (PARTITION BY ca ORDER BY period NULLS LAST, row_no)
"""

BASIC_FEATURES = f"SELECT {sql.LEGACY_BASIC_COLUMNS}, inspected FROM {sql.with_basic_features(sql.LEGACY)}"

UNLABELLED_FEATURES = f"SELECT {sql.LEGACY_BASIC_COLUMNS}, spike FROM {sql.with_unlabelled_features(sql.UNLABELLED)}"

EXTENDED_FEATURES = f"""
SELECT row_no, ca, period, {sql.BASIC_COLUMNS}, violation_count, month_counts, {sql.RATIO_COLUMNS}, inspected
FROM {sql.with_extended_features(READINGS)}
"""

PERIOD_FEATURE_MATRIX = f"""
SELECT row_no, ca, period, {sql.EXTENDED_COLUMNS}, inspected FROM {sql.TRAINING_RANGE}
"""

REFRESH_FEATURE_TABLE = f"""
SELECT *, CASE WHEN period >= DATE '2025-01-01' THEN 'inserted'
               WHEN ca IS NOT NULL AND max(period) OVER (PARTITION BY ca) >= DATE '2025-01-01'
                   THEN 'refreshed'
               ELSE 'kept' END AS row_change
FROM ({EXTENDED_FEATURES})
"""

SPIKE_READINGS = f"""
SELECT row_no, ca, period, kwh_total, kwh_mean, kwh_deviation
FROM {sql.spikes(READINGS)} WHERE spike = 1
"""

POINT_IN_TIME_FEATURES = f"""
SELECT row_no, ca, period, coalesce(r.kwh_total, 0) AS kwh_total,
       coalesce(avg(r.kwh_total) OVER (months ROWS 5 PRECEDING), 0) AS kwh_mean_6months,
       {VIOLATION_COUNT} OVER (months ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
           AS violation_count_6months,
       {VIOLATION_COUNT} OVER (months ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS violation_count,
       row_number() OVER months AS month_counts,
       coalesce((max(r.kwh_total) OVER months - min(r.kwh_total) OVER months)
                / nullif(max(r.kwh_total) OVER months + 1e-5, 0), 0) AS kwh_max_min_ratio,
       coalesce(inspected, 0) AS inspected
FROM {READINGS} r WHERE ca IS NOT NULL AND period IS NOT NULL
WINDOW months AS (PARTITION BY ca ORDER BY period, row_no)
"""

CALENDAR_MONTH_FEATURES = f"""
SELECT row_no, ca, period, count(*) OVER (calendar RANGE 5 PRECEDING) AS rows_6months,
       coalesce(avg(kwh_total) OVER (calendar RANGE 5 PRECEDING), 0) AS kwh_mean_6months,
       {VIOLATION_COUNT} OVER (calendar RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING)
           AS violation_count_6months
FROM {READINGS} WHERE ca IS NOT NULL AND period IS NOT NULL
WINDOW calendar AS (PARTITION BY ca ORDER BY year(period) * 12 + month(period))
"""
