"""DuckDB SQL equivalents of the queries in `evaluation`."""

from wattsleuth.plans import inputs_sql as sql
from wattsleuth.plans.inputs_sql import SCORED_PILOT, SCORED_RANGE, VIOLATION_COUNT

CONFUSION_AGGREGATES = """count(*) FILTER (inspected = 1 AND predicted = 1) AS tp,
    count(*) FILTER (inspected = 0 AND predicted = 1) AS fp,
    count(*) FILTER (inspected = 1 AND predicted = 0) AS fn"""
ACCURACY_EXPR = "avg((inspected = predicted)::INTEGER)"
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"
RECALL = "tp / nullif(tp + fn, 0) AS recall"


def _build_report_query(scored_relation: str) -> str:
    return f"""
    WITH scored AS MATERIALIZED {scored_relation}, counts AS (
        SELECT class, count(*) FILTER (inspected = predicted) AS hits,
               count(*) FILTER (predicted = class) AS claimed,
               count(*) FILTER (inspected = class) AS support
        FROM (SELECT *, unnest(list_distinct([inspected, predicted])) AS class FROM scored)
        GROUP BY class
    ), classes AS (
        SELECT class::VARCHAR AS label, coalesce(hits / nullif(claimed, 0), 0) AS precision,
               coalesce(hits / nullif(support, 0), 0) AS recall,
               2 * hits / (claimed + support) AS f1, support
        FROM counts
    )
    SELECT * FROM classes
    UNION ALL
    SELECT 'accuracy', NULL, NULL, {ACCURACY_EXPR}, count(*) FROM scored HAVING count(*) > 0
    UNION ALL
    SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes HAVING count(*) > 0
    UNION ALL
    SELECT 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
           weighted_avg(f1, support), sum(support)::BIGINT
    FROM classes HAVING count(*) > 0
    """


PERIOD_METRICS = f"""
SELECT count(*) AS row_count, {CONFUSION_AGGREGATES}, row_count - tp - fp - fn AS tn,
       {ACCURACY_EXPR} AS accuracy, {F1}, {RECALL}
FROM {SCORED_RANGE}
"""

OFFICE_MONTHLY_METRICS = f"""
SELECT office_code, period, count(*) AS row_count, {CONFUSION_AGGREGATES}, {ACCURACY_EXPR} AS accuracy,
       {RECALL}, {F1}
FROM {sql.SCORED_HISTORY} WHERE office_code IS NOT NULL AND period IS NOT NULL
GROUP BY office_code, period
"""

CLASSIFICATION_REPORT = _build_report_query(SCORED_PILOT)

COHORT_REPORT = _build_report_query(sql.SCORED_COHORT)

DETECTION_RATE = f"""
SELECT count(*) AS row_count, {sql.FLAGGED_COUNT} AS flagged,
       100 * flagged / nullif(row_count, 0) AS flagged_percent,
       count(DISTINCT ca) FILTER (predicted = 1) AS flagged_accounts
FROM {sql.SCORED_UNLABELLED}
"""

POSITIVE_CASES = f"""
SELECT {sql.LEGACY_BASIC_COLUMNS}, probability, probability > 0.5 AS caught
FROM {SCORED_PILOT} WHERE inspected = 1
"""

BEST_CANDIDATE = f"""
SELECT *, f1 > 0 AND row_number() OVER (ORDER BY f1 DESC, model_name) = 1 AS is_best
FROM (
    SELECT 'extended_forest' AS model_name, {CONFUSION_AGGREGATES}, {F1} FROM {SCORED_RANGE}
    UNION ALL
    SELECT 'total_forest', {CONFUSION_AGGREGATES}, {F1}
    FROM {sql.with_predictions(sql.SCORING_RANGE, "total_forest", sql.TOTAL_VIOLATION_FEATURE_COLUMNS)}
)
"""

VIOLATION_EPISODES = f"""
WITH months AS (
    SELECT ca, period, max(predicted) AS caught,
           period - INTERVAL 1 MONTH
               IS DISTINCT FROM lag(period) OVER (PARTITION BY ca ORDER BY period) AS opens
    FROM {SCORED_PILOT} WHERE inspected = 1 AND ca IS NOT NULL AND period IS NOT NULL
    GROUP BY ca, period
)
SELECT ca AS inskey, first_month, max(period) AS last_month, count(*)::INTEGER AS month_count,
       sum(caught)::INTEGER AS caught_months,
       datediff('month', first_month, min(period) FILTER (caught = 1))::INTEGER AS delay_months
FROM (
    SELECT *, max(period) FILTER (opens) OVER (PARTITION BY ca ORDER BY period) AS first_month
    FROM months
) GROUP BY ca, first_month
"""

THRESHOLD_SWEEP = f"""
SELECT *, coalesce(tp / nullif(flagged, 0), 0) AS precision,
       coalesce(tp / nullif(violations, 0), 0) AS recall,
       coalesce(2 * tp / nullif(flagged + violations, 0), 0) AS f1
FROM (
    SELECT cutoff::INTEGER AS cutoff_percent, count(row_no) AS flagged, {VIOLATION_COUNT} AS tp,
           (SELECT {VIOLATION_COUNT} FROM pilot_readings) AS violations
    FROM range(5, 100, 5) cutoffs(cutoff)
    LEFT JOIN {SCORED_PILOT} ON round(probability, 6) > cutoff / 100
    GROUP BY cutoff
)
"""

RANKING_QUALITY = f"""
SELECT count(*) AS row_count, {VIOLATION_COUNT} AS violations,
       (sum(mid_rank) FILTER (inspected = 1) - violations * (violations + 1) / 2)
           / nullif(violations * (row_count - violations), 0) AS roc_auc,
       avg(share_from_here) FILTER (inspected = 1) AS average_precision
FROM (
    SELECT inspected, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(inspected) OVER (ORDER BY round(probability, 6) DESC) AS share_from_here
    FROM {SCORED_PILOT} WINDOW rising AS (ORDER BY round(probability, 6))
)
"""

SCORED_PILOT_WITH_SPIKE_PROXY = sql.with_predictions(
    sql.with_unlabelled_features(sql.PILOT), "basic_forest", sql.BASIC_COLUMNS
)

SPIKE_STAND_IN_AGREEMENT = f"""
SELECT history.inspected AS actual, history.predicted AS with_history,
       spikes.predicted AS with_spikes, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM pilot_readings) AS row_share
FROM {SCORED_PILOT} history
JOIN {SCORED_PILOT_WITH_SPIKE_PROXY} spikes USING (row_no)
GROUP BY 1, 2, 3
"""

RANGE_WITH_FULL_HISTORY = sql.only(
    sql.with_extended_features(sql.RECENT), sql.SCORING_MONTHS_FILTER
)

HISTORY_CUT_EFFECT = f"""
SELECT cut.period, count(*) AS row_count, count(*) FILTER (cut.predicted = 1) AS flagged_cut,
       count(*) FILTER (whole.predicted = 1) AS flagged_full,
       count(*) FILTER (cut.predicted <> whole.predicted) AS changed
FROM {SCORED_RANGE} cut
JOIN {sql.with_predictions(RANGE_WITH_FULL_HISTORY, "extended_forest", sql.EXTENDED_COLUMNS)} whole USING (row_no)
GROUP BY cut.period
"""

PROBABILITY_CALIBRATION = f"""
SELECT least(floor(round(probability, 6) * 10), 9) / 10 AS band_start, count(*) AS row_count,
       {VIOLATION_COUNT} AS violations, avg(probability) AS mean_probability,
       avg(inspected) AS violation_share
FROM {SCORED_PILOT} GROUP BY band_start
"""

INSPECTION_GAINS = f"""
WITH suspects AS (
    SELECT round(max(probability), 6) AS level, max(inspected) AS violator
    FROM {SCORED_PILOT_WITH_SPIKE_PROXY} WHERE ca IS NOT NULL GROUP BY ca
), queue AS (
    SELECT row_number() OVER (ORDER BY level DESC) AS turn, count(*) OVER () AS accounts,
           avg(violator) OVER (PARTITION BY level) AS chance
    FROM suspects
)
SELECT budget_percent, ceil(accounts * budget_percent / 100)::BIGINT AS visits,
       sum(chance) FILTER (100 * (turn - 1) < accounts * budget_percent) AS violators_found,
       violators_found / nullif(sum(chance), 0) AS share_found,
       share_found * accounts / visits AS lift
FROM (SELECT *, unnest([1, 2, 5, 10, 20, 50, 100]) AS budget_percent FROM queue)
GROUP BY budget_percent, accounts
"""
