"""Tests for scoring and explainability of models stored as node tables."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import sample_data
from tests.helpers import assert_same_rows, frame, physical_plan, values
from tests.sample_data import INF, NAN
from wattsleuth import settings
from wattsleuth.models import explain, sensitivity
from wattsleuth.models.catalogue import MODEL_SCHEMA, NODE_SCHEMA, Catalogue
from wattsleuth.operators import metrics
from wattsleuth.plans import explanation
from wattsleuth.plans.inputs import load_scoring_features
from wattsleuth.sources import scratch

# A forest small enough to verify by hand: tree, node, feature, threshold, children, class weights.
SMALL_FOREST = [
    (0, 0, 2, 0.5, 1, 2, 6, 4),
    (0, 1, -1, 0, -1, -1, 4, 0),
    (0, 2, 0, 50, 3, 4, 2, 4),
    (0, 3, -1, 0, -1, -1, 0, 3),
    (0, 4, -1, 0, -1, -1, 2, 1),
    (1, 0, 0, 60.125, 1, 2, 5, 5),
    (1, 1, -1, 0, -1, -1, 1, 4),
    (1, 2, -1, 0, -1, -1, 4, 1),
]


def make_catalogue(spark, nodes, kind="forest", names=("x", "y", "z")):
    return Catalogue(
        frame(spark, [("model", kind, 3, list(names), -0.25)], MODEL_SCHEMA),
        frame(spark, [("model", *node) for node in nodes], NODE_SCHEMA),
    )


def make_points_df(spark, rows):
    numbered_rows = [(row_no, *row, row_no % 2) for row_no, row in enumerate(rows)]
    return frame(
        spark, numbered_rows, "row_no int, x double, y double, z double, inspected int"
    )


@pytest.fixture
def small(spark):
    return make_catalogue(spark, [(*node, 0) for node in SMALL_FOREST])


def test_small_forest_probabilities_and_feature_contributions(spark, small):
    points_df = make_points_df(spark, [(50, 0, 1), (55, 0, 1), (100, 0, 1), (40, 0, 0)])
    predictions = values(small.model().score(points_df), "probability", "predicted")
    np.testing.assert_allclose(
        predictions, [(0.9, 1), (17 / 30, 1), (8 / 30, 0), (0.4, 0)]
    )

    explanations_df = explain.explain_flagged_rows(
        small.model(), points_df, ["from_x", "from_y", "from_z"]
    )
    contributions = values(explanations_df, "baseline", "from_x", "from_y", "from_z")
    np.testing.assert_allclose(
        contributions, [(0.45, 19 / 60, 0, 8 / 60), (0.45, -1 / 60, 0, 8 / 60)]
    )
    assert values(explanations_df, "main_feature") == ["x", "z"]


def test_small_forest_feature_summary_and_rules(small):
    summary_columns = ("importance", "splits", "split_rank")
    summary = values(explain.summarize_features(small), *summary_columns, by="feature")
    assert summary == [
        (pytest.approx(9 / 13), 2, 1),
        (0, 0, None),
        (pytest.approx(4 / 13), 1, 2),
    ]
    assert sorted(row[1:] for row in explain.extract_tree_rules(small).collect()) == [
        (0, 1, 1, "z <= 0.50", 0),
        (0, 3, 2, "z > 0.50 and x <= 50.00", 1),
        (0, 4, 2, "z > 0.50 and x > 50.00", 0),
        (1, 1, 1, "x <= 60.13", 1),
        (1, 2, 1, "x > 60.13", 0),
    ]


def test_probability_of_exactly_half_predicts_negative_class(spark):
    tied_model = make_catalogue(spark, [(0, 0, -1, 0, -1, -1, 2, 2, 0)]).model()
    scored_df = tied_model.score(make_points_df(spark, [(1, 2, 3)]))
    assert values(scored_df, "probability", "predicted") == [(0.5, 0)]


def walk(nodes, row):
    nodes_by_id, node = {node[0]: node for node in nodes}, nodes[-1]
    while node[1] >= 0:
        node = nodes_by_id[node[3] if row[node[1]] <= node[2] else node[4]]
    return node


def test_scores_and_leaf_counts_match_reference_tree_traversal(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 600)
    rng = random.Random(5)
    shapes = [
        (1, False),
        (64, False),
        (65, False),
        (300, True),
        *[(3, False)] * 115,
        (700, False),
    ]
    trees = [
        sample_data.tree(rng, 3, num_leaves, is_chain)
        for num_leaves, is_chain in shapes
    ]
    nodes = [(tree_id, *node) for tree_id, tree in enumerate(trees) for node in tree]
    rows = [
        (rng.randrange(600), rng.randrange(600), rng.randrange(24) / 8)
        for _ in range(700)
    ]
    rows += [(NAN, 0, 0), (-INF, INF, NAN), (599, 599, 3)]
    leaves_by_row = [[walk(tree, row) for tree in trees] for row in rows]
    points_df = make_points_df(spark, rows).coalesce(1)

    forest, booster = (
        make_catalogue(spark, nodes, kind).model() for kind in ("forest", "boosted")
    )
    probabilities = [
        np.mean([leaf[6] / (leaf[5] + leaf[6]) for leaf in leaves])
        for leaves in leaves_by_row
    ]
    np.testing.assert_allclose(
        values(forest.score(points_df), "probability"), probabilities
    )
    margins = [-0.25 + sum(leaf[7] for leaf in leaves) for leaves in leaves_by_row]
    assert values(booster.score(points_df), "predicted") == [
        int(margin > 0) for margin in margins
    ]

    labels_by_leaf = {}
    for row_no, leaves in enumerate(leaves_by_row):
        for tree_id, leaf in enumerate(leaves):
            labels_by_leaf.setdefault((tree_id, leaf[0]), []).append(row_no % 2)
    expected = [
        (*leaf, len(labels), sum(labels)) for leaf, labels in labels_by_leaf.items()
    ]
    assert sorted(forest.leaf_counts(points_df).collect()) == sorted(expected)


def test_rule_extraction_handles_deep_trees(spark):
    deep_tree = sample_data.tree(random.Random(6), 3, 140, chain=True)
    rules_df = explain.extract_tree_rules(
        make_catalogue(spark, [(0, *node) for node in deep_tree])
    )
    assert values(rules_df, "depth", by="depth") == [*range(1, 140), 139]


def test_filtering_on_prediction_evaluates_scoring_udf_once(spark, small):
    flagged_df = (
        small.model()
        .score(make_points_df(spark, [(1, 2, 3)]))
        .filter(col("predicted") == 1)
    )
    assert physical_plan(flagged_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in physical_plan(flagged_df)


def test_invalid_models_are_rejected(spark, configure, small):
    nodes = [(*node, 0) for node in SMALL_FOREST]
    with pytest.raises(LookupError, match="no model other"):
        small.model("other")
    with pytest.raises(ValueError, match="lack these features: w, Feature_2"):
        make_catalogue(spark, nodes, names=["x", "w"]).model().score(
            make_points_df(spark, [(1, 2, 3)])
        )
    with pytest.raises(ValueError, match="whole binary trees"):
        make_catalogue(spark, nodes[:-1]).model()
    configure(settings.MODEL_NODES.name, 4)
    with pytest.raises(
        ValueError, match="the nodes of a tree: more than the 4 rows allowed"
    ):
        small.model().score(make_points_df(spark, [(1, 2, 3)]))


def test_model_over_node_limit_is_partitioned_without_changing_results(
    spark, configure
):
    rng = random.Random(8)
    nodes = [
        (tree_id, *node)
        for tree_id in range(7)
        for node in sample_data.tree(rng, 3, 10)
    ]
    points_df = make_points_df(
        spark, [(rng.randrange(600), rng.randrange(600), 1) for _ in range(200)]
    )
    unpartitioned = make_catalogue(spark, nodes).model()
    configure(settings.MODEL_NODES.name, 60)
    partitioned = make_catalogue(spark, nodes).model()
    assert (
        len(unpartitioned.parts),
        len(partitioned.parts),
        partitioned.tree_count,
    ) == (1, 3, 7)
    assert_same_rows(partitioned.score(points_df), unpartitioned.score(points_df))
    assert_same_rows(
        partitioned.leaf_counts(points_df), unpartitioned.leaf_counts(points_df)
    )
    assert_same_rows(
        *(
            explain.explain_flagged_rows(model, points_df, "abc")
            for model in (partitioned, unpartitioned)
        )
    )


def test_permutation_uses_each_row_once_with_no_fixed_points(spark):
    df = spark.range(5000).select(col("id").alias("row_no"))
    permuted_ids = values(
        sensitivity.with_permuted_columns(df, ["row_no"]), "donor.row_no"
    )
    assert sorted(permuted_ids) == list(range(5000))
    assert all(permuted_id != row_id for row_id, permuted_id in enumerate(permuted_ids))
    assert abs(np.corrcoef(permuted_ids, range(5000))[0, 1]) < 0.05


def test_permutation_importance_matches_per_feature_rescoring(spark, data_dir):
    forest = Catalogue.read(spark, data_dir).model("extended_forest")
    features_df = load_scoring_features(spark, data_dir)
    permuted_df = scratch.materialize(
        sensitivity.with_permuted_columns(features_df, forest.features)
    )

    def compute_f1(df):
        return metrics.quality(forest.score(df)).first().f1

    baseline_f1 = compute_f1(permuted_df)
    expected = {
        c: baseline_f1 - compute_f1(permuted_df.withColumn(c, col("donor")[c]))
        for c in forest.features
    }
    importance_df = explanation.permutation_importance(spark, data_dir)
    assert dict(
        importance_df.select("feature", "importance").collect()
    ) == pytest.approx(expected)
    assert max(expected, key=expected.get) == "violation_count_6months"
