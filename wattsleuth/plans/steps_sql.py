"""DuckDB reference SQL for the queries in `steps`."""

from wattsleuth.plans import inputs_sql as sql
from wattsleuth.plans.evaluation_sql import (
    CONFUSION_AGGREGATES,
    F1,
    RECALL,
    ACCURACY_EXPR,
)
from wattsleuth.plans.extracts_sql import PARSED_LINES
from wattsleuth.plans.inputs_sql import READINGS, SCORED_PILOT, VIOLATION_COUNT


def _build_window_query(relation: str, **expressions: str) -> str:
    columns = ", ".join(
        f"if(ca IS NULL, NULL, {expr}) AS {alias}"
        for alias, expr in expressions.items()
    )
    return f"""
    SELECT row_no, ca, {columns} FROM {relation}
    WINDOW account AS (PARTITION BY ca), lines AS (PARTITION BY ca ORDER BY row_no),
           months AS (PARTITION BY ca ORDER BY period NULLS LAST, row_no)
    """


PARSE_PERIOD_STRICT = f"""
SELECT row_no, period FROM {sql.LEGACY}
WHERE period IS NOT NULL OR coalesce(trim(period_text, ' '), '') = ''
"""

FORMAT_PERIOD = f"SELECT row_no, {sql.YYYYMM} AS period FROM {sql.RECENT}"

INTEGER_KEY = f"""
SELECT DISTINCT key_text, ca FROM {PARSED_LINES} WHERE usable AND is_data AND extra <= 0
"""

FILTER_PERIOD = f"""
SELECT row_no, ca, period, kwh_total, inspected FROM {sql.RECENT} WHERE {sql.SCORING_MONTHS_FILTER}
"""

FILL_MISSING = f"""
SELECT row_no, coalesce(kwh_total, 0) AS kwh_total, coalesce(inspected, 0) AS inspected
FROM {READINGS}
"""

SELECT_FEATURES = f"SELECT row_no, ca, period, {sql.TOTAL_VIOLATION_FEATURE_COLUMNS}, inspected FROM {sql.SCORING_RANGE}"

ROLLING_MEAN = _build_window_query(
    READINGS, kwh_mean_6months="avg(kwh_total) OVER (months ROWS 5 PRECEDING)"
)

PRIOR_VIOLATIONS = _build_window_query(
    READINGS,
    violations="(sum(inspected) OVER (lines ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))::BIGINT",
)

RECENT_VIOLATIONS = _build_window_query(
    READINGS, violations="(sum(inspected) OVER (months ROWS 5 PRECEDING))::BIGINT"
)

PREVIOUS_USAGE = _build_window_query(READINGS, kwh_prev="lag(kwh_total) OVER months")

NEXT_USAGE = _build_window_query(READINGS, kwh_next="lead(kwh_total) OVER months")

NEIGHBOUR_RATIO = f"""
SELECT row_no, p.ca,
       abs(kwh_prev - kwh_next) / nullif(kwh_prev + 1e-5, 0) AS kwh_prev_next_diff_ratio
FROM ({PREVIOUS_USAGE}) p JOIN ({NEXT_USAGE}) USING (row_no)
"""

SPIKE_FLAG = f"""
SELECT row_no, ca, kwh_total, if(ca IS NULL, NULL, kwh_mean) AS kwh_mean,
       if(ca IS NULL, NULL, kwh_deviation) AS kwh_deviation, if(ca IS NULL, NULL, spike) AS spike
FROM {sql.spikes(sql.UNLABELLED)}
"""

ROLLING_SPIKES = _build_window_query(
    sql.spikes(sql.UNLABELLED),
    spikes="(sum(spike) OVER (lines ROWS 5 PRECEDING))::BIGINT",
)

MONTH_COUNTS = _build_window_query(READINGS, month_counts="count(period) OVER account")

TOTAL_VIOLATIONS = _build_window_query(
    READINGS, violation_count=f"{VIOLATION_COUNT} OVER account"
)

USAGE_EXTREMES = _build_window_query(
    READINGS,
    kwh_min="min(kwh_total) OVER account",
    kwh_max="max(kwh_total) OVER account",
)

RANGE_RATIO = f"""
SELECT ca, (kwh_max - kwh_min) / nullif(kwh_max + 1e-5, 0) AS kwh_max_min_ratio
FROM {sql.build_account_profiles(READINGS)}
"""

HIGH_LOW_RATIO = f"""
SELECT row_no, ca, kwh_high, kwh_low,
       abs(kwh_high - kwh_low) / nullif(nullif(kwh_low, 0) + 1e-5, 0) AS kwh_mean_high_vs_low_ratio
FROM {READINGS} LEFT JOIN {sql.build_account_profiles(READINGS)} USING (ca)
"""

COHORT_ACCOUNTS = f"""
SELECT ca, {VIOLATION_COUNT} AS violations FROM readings WHERE ca IS NOT NULL
GROUP BY ca HAVING violations BETWEEN 1 AND 7
"""

BOOSTER_SCORED_PILOT = sql.with_predictions(
    sql.with_basic_features(sql.PILOT), "cohort_booster", sql.BASIC_COLUMNS
)

SCORE = f"SELECT row_no, probability, predicted FROM {BOOSTER_SCORED_PILOT}"

ATTACH_IDENTIFIERS = f"SELECT row_no, probability, predicted, ca, period, trsg FROM {BOOSTER_SCORED_PILOT}"

PREDICTION_TABLE = f"""
SELECT row_no, kwh_total AS kwh_tot, kwh_mean_6months, violation_count_6months, ca AS inskey,
       period AS period2, inspected AS actual, predicted
FROM {SCORED_PILOT}
"""

MONTHLY_CONFUSION_COUNTS = (
    f"(SELECT period, {CONFUSION_AGGREGATES} FROM {SCORED_PILOT} GROUP BY period)"
)

ACCURACY = (
    f"SELECT period, {ACCURACY_EXPR} AS accuracy FROM {SCORED_PILOT} GROUP BY period"
)

DETECTED_ACCURACY = f"SELECT period, {RECALL} FROM {MONTHLY_CONFUSION_COUNTS}"

F1_SCORE = f"SELECT period, {F1} FROM {MONTHLY_CONFUSION_COUNTS}"
