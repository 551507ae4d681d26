"""DuckDB reference SQL for the queries in `monitoring`, excluding the approximate ones."""

from wattsleuth.plans import inputs_sql as sql
from wattsleuth.plans.inputs_sql import EXTENDED_COLUMNS, SCORING_RANGE, TRAINING_RANGE

FEATURE_DRIFT = f"""
WITH long AS (
    UNPIVOT (
        SELECT true AS trains, {EXTENDED_COLUMNS} FROM {TRAINING_RANGE}
        UNION ALL
        SELECT false, {EXTENDED_COLUMNS} FROM {SCORING_RANGE}
    ) ON {EXTENDED_COLUMNS} INTO NAME feature VALUE x
)
SELECT feature, avg(x) FILTER (trains) AS train_mean, avg(x) FILTER (NOT trains) AS score_mean,
       stddev_pop(x) FILTER (trains) AS train_deviation,
       stddev_pop(x) FILTER (NOT trains) AS score_deviation, max(gap) AS ks_distance
FROM long JOIN (
    SELECT feature, x, abs(sum(train) OVER so_far / nullif(sum(train) OVER whole, 0)
                           - sum(score) OVER so_far / nullif(sum(score) OVER whole, 0)) AS gap
    FROM (SELECT feature, x, count_if(trains) AS train, count_if(NOT trains) AS score
          FROM long GROUP BY feature, x)
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x)
) USING (feature, x)
RIGHT JOIN (SELECT unnest(string_split('{EXTENDED_COLUMNS}', ', ')) AS feature) USING (feature)
GROUP BY feature
"""

ACCOUNT_MONTHS = f"""
SELECT ca, period, count(*) AS n, round(sum(kwh_total), 3) AS kwh, {sql.VIOLATION_COUNT} AS violations
"""

OVERLAP_CONFLICTS = f"""
SELECT period, count(*) AS shared_accounts, count(*) FILTER (a.n <> b.n) AS rows_differ,
       count(*) FILTER (a.kwh IS DISTINCT FROM b.kwh) AS kwh_differ,
       count(*) FILTER (a.violations <> b.violations) AS violations_differ
FROM ({ACCOUNT_MONTHS} FROM {sql.READINGS} GROUP BY ca, period) a
JOIN ({ACCOUNT_MONTHS} FROM {sql.RECENT} GROUP BY ca, period) b USING (ca, period)
GROUP BY period
"""
