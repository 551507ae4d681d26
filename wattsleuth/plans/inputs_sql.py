"""Shared DuckDB SQL fragments, kept simple by using windows over entire accounts and recursive
tree traversal. Each relation is a parenthesised subquery.
"""

PERIOD_PATTERN = r"([1-9][0-9]{3})(0?[1-9]|1[0-2])(\.0)?"
TRAINING_MONTHS_FILTER = "period BETWEEN DATE '2020-01-01' AND DATE '2024-12-01'"
SCORING_MONTHS_FILTER = "period BETWEEN DATE '2024-09-01' AND DATE '2025-03-01'"
YYYYMM = "strftime(period, '%Y%m')"
VIOLATION_COUNT = "count(*) FILTER (inspected = 1)"
FLAGGED_COUNT = "count(*) FILTER (predicted = 1)"

BASIC_COLUMNS = "kwh_total, kwh_mean_6months, violation_count_6months"
RATIO_COLUMNS = (
    "kwh_max_min_ratio, kwh_mean_high_vs_low_ratio, kwh_prev_next_diff_ratio"
)
EXTENDED_COLUMNS = f"{BASIC_COLUMNS}, month_counts, {RATIO_COLUMNS}"
TOTAL_VIOLATION_FEATURE_COLUMNS = (
    f"kwh_total, kwh_mean_6months, violation_count, month_counts, {RATIO_COLUMNS}"
)
LEGACY_BASIC_COLUMNS = (
    "row_no, ca AS inskey, period AS period2, kwh_total AS kwh_tot, kwh_mean_6months, "
    "violation_count_6months"
)


def month(text_expr: str) -> str:
    year_expr, month_expr = (
        f"TRY_CAST(regexp_extract({text_expr}, '^ *{PERIOD_PATTERN} *$', {group}) AS INTEGER)"
        for group in (1, 2)
    )
    return f"make_date({year_expr}, {month_expr}, 1)"


def safe_ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator} + 1e-5, 0), 0)"


def typed(
    table_name: str, extra_columns: str, core_columns: str = "ca, period, kwh_total"
) -> str:
    key_column, period_column, kwh_column = core_columns.split(", ")
    return f"""(
        SELECT row_no, {key_column} AS ca, {period_column} AS period_text, {month(f"t.{period_column}")} AS period,
               CASE WHEN isfinite({kwh_column}) THEN {kwh_column} END AS kwh_total, {extra_columns}
        FROM {table_name} t)"""


def only(relation: str, condition: str) -> str:
    return f"(SELECT * FROM {relation} WHERE {condition})"


def with_basic_features(relation: str) -> str:
    return f"""(
        SELECT * REPLACE (coalesce(kwh_total, 0) AS kwh_total, coalesce(inspected, 0) AS inspected),
               if(ca IS NULL, 0, coalesce(avg(kwh_total) OVER recent, 0)) AS kwh_mean_6months,
               if(ca IS NULL, 0, {VIOLATION_COUNT} OVER earlier) AS violation_count_6months
        FROM {relation}
        WINDOW recent AS (PARTITION BY ca ORDER BY row_no ROWS 5 PRECEDING),
               earlier AS (PARTITION BY ca ORDER BY row_no
                           ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))"""


def spikes(relation: str, partition_by: str = "ca") -> str:
    return f"""(
        SELECT *, coalesce(ca IS NOT NULL
                           AND round((kwh_total - kwh_mean) / nullif(kwh_deviation, 0), 9) > 1.5,
                           false)::INTEGER AS spike
        FROM (SELECT *, avg(kwh_total) OVER account AS kwh_mean,
                     stddev_samp(kwh_total) OVER account AS kwh_deviation
              FROM {relation} WINDOW account AS (PARTITION BY {partition_by})))"""


def with_unlabelled_features(
    relation: str, partition_by: str = "ca", order_by: str = "row_no"
) -> str:
    return f"""(
        SELECT * REPLACE (coalesce(kwh_total, 0) AS kwh_total),
               if(ca IS NULL, 0, coalesce(avg(kwh_total) OVER recent, 0)) AS kwh_mean_6months,
               count(*) FILTER (spike = 1) OVER recent AS violation_count_6months
        FROM {spikes(relation, partition_by)}
        WINDOW recent AS (PARTITION BY {partition_by} ORDER BY {order_by} ROWS 5 PRECEDING))"""


def build_account_profiles(relation: str) -> str:
    return f"""(
        SELECT ca, count(period) AS month_counts, {VIOLATION_COUNT} AS violation_count,
               min(kwh_total) AS kwh_min, max(kwh_total) AS kwh_max, avg(kwh_total) AS kwh_mean,
               avg(kwh_total) FILTER (kwh_total > centre) AS kwh_high,
               avg(kwh_total) FILTER (kwh_total <= centre) AS kwh_low,
               {safe_ratio("kwh_max - kwh_min", "kwh_max")} AS kwh_max_min_ratio,
               {safe_ratio("abs(kwh_high - kwh_low)", "nullif(kwh_low, 0)")}
                   AS kwh_mean_high_vs_low_ratio
        FROM (SELECT *, avg(kwh_total) OVER (PARTITION BY ca) AS centre FROM {relation})
        WHERE ca IS NOT NULL GROUP BY ca)"""


def with_extended_features(relation: str) -> str:
    prev_next_diff = "abs(lag(kwh_total) OVER months - lead(kwh_total) OVER months)"
    return f"""(
        SELECT * REPLACE (coalesce(kwh_total, 0) AS kwh_total, coalesce(inspected, 0) AS inspected,
                          coalesce(month_counts, 0) AS month_counts,
                          coalesce(violation_count, 0) AS violation_count,
                          coalesce(kwh_max_min_ratio, 0) AS kwh_max_min_ratio,
                          coalesce(kwh_mean_high_vs_low_ratio, 0) AS kwh_mean_high_vs_low_ratio),
               if(ca IS NULL, 0, coalesce(avg(kwh_total) OVER recent, 0)) AS kwh_mean_6months,
               if(ca IS NULL, 0, {VIOLATION_COUNT} OVER recent) AS violation_count_6months,
               if(ca IS NULL, 0, {safe_ratio(prev_next_diff, "lag(kwh_total) OVER months")})
                   AS kwh_prev_next_diff_ratio
        FROM {relation} LEFT JOIN {build_account_profiles(relation)} USING (ca)
        WINDOW months AS (PARTITION BY ca ORDER BY period NULLS LAST, row_no),
               recent AS (PARTITION BY ca ORDER BY period NULLS LAST, row_no ROWS 5 PRECEDING))"""


ROOT_NODES = """(
    SELECT * FROM tree_nodes ANTI JOIN (
        SELECT model_name, tree_id, unnest([left_child, right_child]) AS node_id
        FROM tree_nodes WHERE feature_index >= 0
    ) USING (model_name, tree_id, node_id))"""


def visits(relation: str, model_name: str, feature_columns: str) -> str:
    """Build a subquery with one row per distinct feature vector (`inputs`) and decision path node.

    Each row includes the parent node's split feature and positive-class probability.
    """
    return f"""(
        WITH RECURSIVE nodes AS (
            SELECT *, w1 / (w0 + w1) AS share FROM tree_nodes WHERE model_name = '{model_name}'
        ), walk AS (
            SELECT inputs, tree_id, node_id, NULL::INTEGER AS tested, NULL::DOUBLE AS parent_share
            FROM (SELECT DISTINCT '{model_name}' AS model_name, [{feature_columns}]::DOUBLE[] AS inputs
                  FROM {relation})
            JOIN {ROOT_NODES} USING (model_name)
            UNION ALL
            SELECT inputs, tree_id,
                   if(inputs[feature_index + 1] <= threshold, left_child, right_child),
                   feature_index, share
            FROM walk JOIN nodes USING (tree_id, node_id) WHERE feature_index >= 0
        )
        SELECT * FROM walk JOIN nodes USING (tree_id, node_id))"""


def with_predictions(relation: str, model_name: str, feature_columns: str) -> str:
    return f"""(
        SELECT r.*, probability, predicted FROM {relation} r JOIN (
            SELECT inputs, base_margin + sum(leaf_value) AS margin,
                   if(model_kind = 'forest', avg(share), 1 / (1 + exp(-margin))) AS probability,
                   if(model_kind = 'forest', probability > 0.5, margin > 0)::INTEGER AS predicted
            FROM {visits(relation, model_name, feature_columns)} JOIN saved_models USING (model_name)
            WHERE feature_index < 0 GROUP BY inputs, model_kind, base_margin
        ) ON inputs = [{feature_columns}]::DOUBLE[])"""


LEGACY_COLUMN_NAMES = "inskey, period2, kwh_tot"
READINGS = typed("readings", "inspected, office_code")
RECENT = typed("recent_readings", "inspected, trsg, installation, mru")
LEGACY = typed("legacy_readings", "inspected", LEGACY_COLUMN_NAMES)
PILOT = typed("pilot_readings", "inspected, id AS trsg", LEGACY_COLUMN_NAMES)
UNLABELLED = typed("unlabelled_readings", "trsg, mru", LEGACY_COLUMN_NAMES)

TRAINING_RANGE = with_extended_features(only(READINGS, TRAINING_MONTHS_FILTER))
SCORING_RANGE = with_extended_features(only(RECENT, SCORING_MONTHS_FILTER))
IN_COHORT = f"ca IN (SELECT ca FROM {LEGACY} GROUP BY ca HAVING {VIOLATION_COUNT} BETWEEN 1 AND 7)"

SCORED_RANGE = with_predictions(SCORING_RANGE, "extended_forest", EXTENDED_COLUMNS)
SCORED_HISTORY = with_predictions(
    with_extended_features(READINGS), "extended_forest", EXTENDED_COLUMNS
)
SCORED_PILOT = with_predictions(
    with_basic_features(PILOT), "basic_forest", BASIC_COLUMNS
)
SCORED_UNLABELLED = with_predictions(
    with_unlabelled_features(UNLABELLED), "basic_forest", BASIC_COLUMNS
)
SCORED_COHORT = with_predictions(
    only(with_basic_features(LEGACY), IN_COHORT), "cohort_booster", BASIC_COLUMNS
)
