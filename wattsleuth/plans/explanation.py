"""Queries that explain the saved models."""

from pyspark.sql import DataFrame, SparkSession

from wattsleuth.jobs import explanation
from wattsleuth.models import explain, sensitivity
from wattsleuth.models.catalogue import Catalogue
from wattsleuth.operators.features import unlabelled_features
from wattsleuth.plans.inputs import (
    BASIC_FOREST,
    EXTENDED_FOREST,
    readings,
    load_scoring_features,
    load_training_features,
)
from wattsleuth.schema import with_legacy_column_names
from wattsleuth.sources import exports, scratch
from wattsleuth.sources.publishing import publishing


def explain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the extended forest's feature usage and export its first tree's rules as text."""
    output_path = scratch.scratch_path(spark, "output")
    result = explanation.explain_model(spark, data_dir, output_path, EXTENDED_FOREST)
    return result.table.drop("model_name")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved forest's feature importances from its tree nodes."""
    return explain.compute_feature_importances(Catalogue.read(spark, data_dir))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by split count."""
    return explain.rank_split_features(
        explain.count_feature_splits(Catalogue.read(spark, data_dir))
    )


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rule per leaf of each saved forest's first tree and export the rules as text."""
    first_trees = Catalogue.read(spark, data_dir).forests().first_trees()
    rules_df = explain.extract_tree_rules(first_trees).drop("tree_id")
    with publishing(spark, scratch.scratch_path(spark, "output")) as output_dir:
        exports.write_rules(rules_df, output_dir)
    return rules_df


def leaf_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of each split feature for every leaf of every saved model."""
    return explain.compute_leaf_intervals(Catalogue.read(spark, data_dir))


def leaf_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training readings and violations in each leaf of the extended forest."""
    catalogue = Catalogue.read(spark, data_dir)
    return explain.compute_leaf_coverage(
        catalogue, EXTENDED_FOREST, load_training_features(spark, data_dir)
    )


def flag_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each flagged unlabelled reading's probability into feature contributions."""
    forest = Catalogue.read(spark, data_dir).model(BASIC_FOREST)
    features_df = unlabelled_features(readings(spark, data_dir, "unlabelled_readings"))
    contribution_columns = ("from_kwh", "from_mean", "from_spikes")
    explained_df = explain.explain_flagged_rows(
        forest, features_df, contribution_columns
    )
    return with_legacy_column_names(
        explained_df.select(
            "row_no",
            "ca",
            "probability",
            "baseline",
            *contribution_columns,
            "main_feature"
        )
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extended forest's scoring-period F1 drop when each feature is permuted."""
    forest = Catalogue.read(spark, data_dir).model(EXTENDED_FOREST)
    return sensitivity.compute_permutation_importance(
        load_scoring_features(spark, data_dir), forest
    )
