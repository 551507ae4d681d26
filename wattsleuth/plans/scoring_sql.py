"""DuckDB reference SQL for the queries in `scoring`."""

from wattsleuth.plans import inputs_sql as sql
from wattsleuth.plans.extracts_sql import READ_READINGS
from wattsleuth.plans.inputs_sql import FLAGGED_COUNT, SCORED_UNLABELLED, YYYYMM

SCORE_LABELLED = f"""
SELECT row_no, kwh_total AS kwh_tot, kwh_mean_6months, violation_count_6months, trsg, ca AS inskey,
       {YYYYMM} AS period2, inspected AS actual, predicted
FROM {sql.SCORED_PILOT}
"""

SCORE_UNLABELLED = f"""
SELECT row_no, trsg, ca AS inskey, {YYYYMM} AS period2, kwh_total AS kwh_tot, predicted, mru
FROM {SCORED_UNLABELLED}
"""

SCORE_PERIOD = f"""
SELECT row_no, trsg, ca, installation, mru, kwh_total, {YYYYMM} AS period, inspected AS actual,
       predicted
FROM {sql.SCORED_RANGE}
"""

SCORE_COHORT = f"SELECT {sql.LEGACY_BASIC_COLUMNS}, inspected AS actual, predicted FROM {sql.SCORED_COHORT}"

FEATURES_PER_FILE = sql.with_unlabelled_features(
    f"({READ_READINGS})", "file_name, ca", "line_no"
)

SCORE_EXTRACT_FILES = f"""
SELECT file_name, line_no, trsg, ca, {YYYYMM} AS period, kwh_total, predicted, mru
FROM {sql.with_predictions(FEATURES_PER_FILE, "basic_forest", sql.BASIC_COLUMNS)}
"""

SCORE_FROM_NODES = f"""
SELECT row_no, ca, period, 1 - probability AS probability_0, probability AS probability_1, predicted
FROM {sql.SCORED_HISTORY}
"""

INSPECTION_SHORTLIST = f"""
SELECT mru,
       row_number() OVER (PARTITION BY mru ORDER BY top_probability DESC, flagged DESC, ca)::INTEGER
           AS place,
       ca AS inskey, top_probability, flagged
FROM (
    SELECT mru, ca, round(max(probability), 6) AS top_probability, count(*) AS flagged
    FROM {SCORED_UNLABELLED} WHERE predicted = 1 AND mru IS NOT NULL AND ca IS NOT NULL
    GROUP BY mru, ca
) QUALIFY place <= 10
"""

ROUTE_DETECTION_RATES = f"""
SELECT CASE grouping(trsg, mru) WHEN 0 THEN 'route' WHEN 1 THEN 'district' ELSE 'total' END
           AS grain,
       trsg, mru, count(*) AS row_count, {FLAGGED_COUNT} AS flagged,
       100 * flagged / nullif(row_count, 0) AS flagged_percent,
       count(DISTINCT ca) FILTER (predicted = 1) AS flagged_accounts
FROM {SCORED_UNLABELLED} GROUP BY ROLLUP (trsg, mru)
"""

FLAGS_AGAINST_INSPECTIONS = f"""
SELECT ca AS inskey, period AS period2, scored_rows, predicted, inspected,
       coalesce(['clear', 'missed', 'false_alarm', 'confirmed'][2 * predicted + inspected + 1],
                'unchecked') AS outcome
FROM (
    SELECT ca, period, count(*) AS scored_rows, max(predicted) AS predicted
    FROM {SCORED_UNLABELLED} WHERE ca IS NOT NULL AND period IS NOT NULL GROUP BY ca, period
) LEFT JOIN (
    SELECT ca, period, max(inspected) AS inspected FROM {sql.PILOT} GROUP BY ca, period
) USING (ca, period)
"""
