"""Compute feature importances, decision rules and prediction explanations from node tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    desc,
    element_at,
    explode,
    format_string,
    inline,
    lit,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from wattsleuth.functions.usage import ROUNDING_TOLERANCE
from wattsleuth.models.catalogue import Catalogue
from wattsleuth.models.node_model import NodeModel
from wattsleuth.sources import scratch

TREE_KEY = ["model_name", "tree_id"]
NODE_KEY = [*TREE_KEY, "node_id"]
FEATURE_KEY = ["model_name", "feature_index"]
# Number of self-joins between checks for whether every path has reached its root.
JOINS_PER_PASS = 4


def compute_feature_importances(catalogue: Catalogue) -> DataFrame:
    """Compute each forest feature's share of Gini gain, averaged over trees with positive gain."""
    forests = catalogue.forests()
    impurity = 2 * col("w0") * col("w1") / (col("w0") + col("w1"))
    # Each of a split's two edges gets half of the parent's impurity and all of its child's.
    edges_df = forests.splits().select(
        *TREE_KEY,
        "feature_index",
        (impurity / 2).alias("before"),
        explode(array("left_child", "right_child")).alias("node_id"),
    )
    gains_df = (
        edges_df.join(
            forests.nodes.select(*NODE_KEY, impurity.alias("after")), NODE_KEY
        )
        .groupBy(*TREE_KEY, "feature_index")
        .agg(
            F.sum(col("before") - col("after")).alias("gain"),
            F.sum("before").alias("scale"),
        )
    )
    tree_window = Window.partitionBy(*TREE_KEY)
    tree_gain = F.sum("gain").over(tree_window)
    share = when(
        tree_gain > ROUNDING_TOLERANCE * F.sum("scale").over(tree_window),
        try_divide("gain", tree_gain),
    )
    shares_df = (
        gains_df.withColumn("share", share)
        .groupBy(*FEATURE_KEY)
        .agg(F.sum("share").alias("share"))
    )
    # Shares sum to 1 per tree, so a model's total is its number of trees with positive gain.
    importance = try_divide(
        "share", F.sum("share").over(Window.partitionBy("model_name"))
    )
    return (
        forests.features()
        .join(shares_df, FEATURE_KEY, "left")
        .select(
            *FEATURE_KEY, "feature", coalesce(importance, lit(0.0)).alias("importance")
        )
    )


def count_feature_splits(catalogue: Catalogue) -> DataFrame:
    """Count the nodes that split on each used feature and record the first such node."""
    counts_df = (
        catalogue.splits()
        .groupBy(*FEATURE_KEY)
        .agg(
            count("*").alias("splits"),
            F.min(struct("tree_id", "node_id")).alias("first_use"),
        )
    )
    return catalogue.name_features(counts_df)


def rank_split_features(counts_df: DataFrame) -> DataFrame:
    """Rank `count_feature_splits` rows per model, most splits first, breaking ties by first use."""
    rank_window = Window.partitionBy("model_name").orderBy(desc("splits"), "first_use")
    rank = row_number().over(rank_window).alias("split_rank")
    return counts_df.select(*FEATURE_KEY, "feature", "splits", rank)


def summarize_features(catalogue: Catalogue) -> DataFrame:
    """Return importance, split count and split rank per forest feature, including unused ones."""
    ranks_df = rank_split_features(count_feature_splits(catalogue)).drop("feature")
    return (
        compute_feature_importances(catalogue)
        .join(ranks_df, FEATURE_KEY, "left")
        .fillna({"splits": 0})
    )


def build_leaf_paths(catalogue: Catalogue) -> DataFrame:
    """Return each leaf with its predicted class and `path`, the split conditions from the root.

    Each path starts as the edge from the node's parent. Each pass prepends the paths of the
    ancestors reached so far, multiplying path length, so the pass count is logarithmic in depth.
    """

    def build_edge(child_col: str, goes_left: bool) -> Column:
        step = struct(
            "feature_index", "feature", "threshold", lit(goes_left).alias("left")
        )
        endpoints = (col(child_col).alias("node_id"), col("node_id").alias("top"))
        return struct(*endpoints, array(step).alias("path"))

    child_edges = array(
        build_edge("left_child", True), build_edge("right_child", False)
    )
    edges_df = catalogue.name_features(catalogue.splits()).select(
        *TREE_KEY, inline(child_edges)
    )
    # `top` is the ancestor where the path starts, and null once that is known to be the root.
    paths_df = catalogue.nodes.select(*NODE_KEY).join(edges_df, NODE_KEY, "left")
    paths_df = scratch.materialize(
        paths_df.withColumn("path", coalesce("path", array()))
    )
    while not paths_df.filter(col("top").isNotNull()).isEmpty():
        ancestors_df = paths_df.toDF(*TREE_KEY, "top", "next_top", "path_above")
        for _ in range(JOINS_PER_PASS):
            extended_path = coalesce(concat("path_above", "path"), "path")
            paths_df = paths_df.join(ancestors_df, [*TREE_KEY, "top"], "left").select(
                *NODE_KEY, col("next_top").alias("top"), extended_path.alias("path")
            )
        paths_df = scratch.materialize(paths_df)
    return catalogue.leaves().select(*NODE_KEY, "predicted").join(paths_df, NODE_KEY)


def extract_tree_rules(catalogue: Catalogue) -> DataFrame:
    """Return one readable rule per leaf, such as `kwh_total <= 50.00 and month_counts > 6.50`."""

    def format_condition(step: Column) -> Column:
        op = when(step["left"], "<=").otherwise(">")
        return format_string(
            "%s %s %.2f", step["feature"], op, F.round(step["threshold"], 2)
        )

    rule_text = array_join(transform("path", format_condition), " and ")
    return build_leaf_paths(catalogue).select(
        *NODE_KEY,
        size("path").alias("depth"),
        rule_text.alias("rule_text"),
        "predicted",
    )


def compute_leaf_intervals(catalogue: Catalogue) -> DataFrame:
    """Reduce each leaf's rule to one `(lower_bound, upper_bound]` interval per split feature."""
    goes_left = col("left")
    threshold = col("threshold")
    return (
        build_leaf_paths(catalogue)
        .select(*NODE_KEY, inline("path"))
        .groupBy(*NODE_KEY, "feature_index", "feature")
        .agg(
            F.max(when(~goes_left, threshold)).alias("lower_bound"),
            F.min(when(goes_left, threshold)).alias("upper_bound"),
        )
    )


def compute_leaf_coverage(
    catalogue: Catalogue, model_name: str, df: DataFrame
) -> DataFrame:
    """Count rows and violations per leaf of the given model, including leaves with no rows."""
    leaves_df = (
        catalogue.only(model_name).leaves().select("tree_id", "node_id", "predicted")
    )
    return (
        leaves_df.join(
            catalogue.model(model_name).leaf_counts(df), ["tree_id", "node_id"], "left"
        )
        .fillna({"row_count": 0, "violations": 0})
        .withColumn("violation_share", try_divide("violations", "row_count"))
    )


def explain_flagged_rows(
    forest: NodeModel, df: DataFrame, contribution_cols: Sequence[str]
) -> DataFrame:
    """Return flagged rows with the probability split into a baseline and feature contributions.

    `main_feature` is the feature with the largest contribution. Ties go to the first feature.
    """
    flagged_df = forest.score(df).filter(col("predicted") == 1)
    contributions = array(*contribution_cols)
    max_position = array_position(contributions, array_max(contributions)).cast("int")
    return forest.with_credits(flagged_df, contribution_cols).withColumns(
        {
            "baseline": lit(forest.baseline()),
            "main_feature": element_at(lit(list(forest.features)), max_position),
        }
    )
