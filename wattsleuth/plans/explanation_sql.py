"""DuckDB SQL equivalents of the queries in `explanation`."""

from wattsleuth.plans import inputs_sql as sql

FEATURE_NAME_EXPR = (
    "coalesce(feature_names[feature_index + 1], 'Feature_' || feature_index)"
)

LEAF_PATHS = f"""(
    WITH RECURSIVE paths AS (
        SELECT model_name, tree_id, node_id,
               []::STRUCT(feature_index INTEGER, feature VARCHAR, sign VARCHAR, threshold DOUBLE)[]
                   AS steps
        FROM {sql.ROOT_NODES}
        UNION ALL
        SELECT model_name, tree_id, if(sign = '<=', left_child, right_child),
               list_append(steps, struct_pack(feature_index, feature, sign, threshold))
        FROM paths JOIN (
            SELECT *, {FEATURE_NAME_EXPR} AS feature, unnest(['<=', '>']) AS sign
            FROM tree_nodes JOIN saved_models USING (model_name) WHERE feature_index >= 0
        ) USING (model_name, tree_id, node_id)
    )
    SELECT paths.*, (w1 > w0)::INTEGER AS predicted
    FROM paths JOIN tree_nodes USING (model_name, tree_id, node_id) WHERE feature_index < 0)"""

FEATURE_IMPORTANCES = f"""
WITH nodes AS (
    SELECT *, 2 * w0 * w1 / (w0 + w1) AS impurity FROM tree_nodes
), gains AS (
    SELECT s.model_name, s.tree_id, s.feature_index, s.impurity - l.impurity - r.impurity AS gain,
           sum(gain) OVER (PARTITION BY s.model_name, s.tree_id) AS tree_gain
    FROM nodes s
    JOIN nodes l ON (l.model_name, l.tree_id, l.node_id) = (s.model_name, s.tree_id, s.left_child)
    JOIN nodes r ON (r.model_name, r.tree_id, r.node_id) = (s.model_name, s.tree_id, s.right_child)
    WHERE s.feature_index >= 0 QUALIFY tree_gain > 0
), shares AS (
    SELECT *, gain / tree_gain / count(DISTINCT tree_id) OVER (PARTITION BY model_name) AS share
    FROM gains
)
SELECT model_name, feature_index, {FEATURE_NAME_EXPR} AS feature, coalesce(sum(share), 0) AS importance
FROM (
    SELECT *, unnest(range(feature_count))::INTEGER AS feature_index
    FROM saved_models WHERE model_kind = 'forest'
) LEFT JOIN shares USING (model_name, feature_index) GROUP BY ALL
"""

SPLIT_COUNTS = f"""
SELECT model_name, feature_index, feature, splits,
       row_number() OVER (PARTITION BY model_name ORDER BY splits DESC, first_use)::INTEGER
           AS split_rank
FROM (
    SELECT model_name, feature_index, {FEATURE_NAME_EXPR} AS feature, count(*) AS splits,
           min([tree_id, node_id]) AS first_use
    FROM tree_nodes JOIN saved_models USING (model_name) WHERE feature_index >= 0 GROUP BY ALL
)
"""

EXPLAIN_MODEL = f"""
SELECT feature_index, feature, importance, coalesce(splits, 0) AS splits, split_rank
FROM ({FEATURE_IMPORTANCES}) LEFT JOIN ({SPLIT_COUNTS}) USING (model_name, feature_index, feature)
WHERE model_name = 'extended_forest'
"""

TREE_RULES = f"""
SELECT model_name, node_id, len(steps)::INTEGER AS depth,
       coalesce(array_to_string(list_transform(
           steps, lambda s: concat_ws(' ', s.feature, s.sign, s.threshold::DECIMAL(38, 2))
       ), ' and '), '') AS rule_text,
       predicted
FROM {LEAF_PATHS} JOIN saved_models USING (model_name) WHERE model_kind = 'forest'
QUALIFY tree_id = min(tree_id) OVER (PARTITION BY model_name)
"""

LEAF_INTERVALS = f"""
SELECT model_name, tree_id, node_id, feature_index, feature,
       max(threshold) FILTER (sign = '>') AS lower_bound,
       min(threshold) FILTER (sign = '<=') AS upper_bound
FROM (SELECT model_name, tree_id, node_id, unnest(steps, recursive := true) FROM {LEAF_PATHS})
GROUP BY ALL
"""

LEAF_COVERAGE = f"""
SELECT tree_id, node_id, (w1 > w0)::INTEGER AS predicted, count(inspected) AS row_count,
       {sql.VIOLATION_COUNT} AS violations, avg(inspected) AS violation_share
FROM tree_nodes LEFT JOIN (
    SELECT tree_id, node_id, inspected
    FROM {sql.visits(sql.TRAINING_RANGE, "extended_forest", sql.EXTENDED_COLUMNS)}
    JOIN {sql.TRAINING_RANGE} ON inputs = [{sql.EXTENDED_COLUMNS}]::DOUBLE[] WHERE feature_index < 0
) USING (tree_id, node_id)
WHERE model_name = 'extended_forest' AND feature_index < 0 GROUP BY tree_id, node_id, w0, w1
"""

FLAG_REASONS = f"""
SELECT row_no, ca AS inskey, probability, baseline, from_kwh, from_mean, from_spikes,
       (SELECT feature_names FROM saved_models WHERE model_name = 'basic_forest')[
           list_position([from_kwh, from_mean, from_spikes],
                         greatest(from_kwh, from_mean, from_spikes))
       ] AS main_feature
FROM {sql.with_unlabelled_features(sql.UNLABELLED)} JOIN (
    SELECT inputs, avg(share) FILTER (feature_index < 0) AS probability,
           avg(share) FILTER (tested IS NULL) AS baseline,
           count(*) FILTER (tested IS NULL) AS trees,
           sum(if(tested = 0, share - parent_share, 0)) / trees AS from_kwh,
           sum(if(tested = 1, share - parent_share, 0)) / trees AS from_mean,
           sum(if(tested = 2, share - parent_share, 0)) / trees AS from_spikes
    FROM {sql.visits(sql.with_unlabelled_features(sql.UNLABELLED), "basic_forest", sql.BASIC_COLUMNS)} GROUP BY inputs
) ON inputs = [{sql.BASIC_COLUMNS}]::DOUBLE[] WHERE probability > 0.5
"""
