"""Models stored as two plain tables that any system can inspect and score with.

`saved_models` has a row per model and `tree_nodes` a row per node. A node with `feature_index` -1
is a leaf. At split nodes, values at or below `threshold` go to `left_child`. `w0` and `w1` are the
training weights of the two classes at the node.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    format_string,
    get,
    lit,
    posexplode,
    transform,
)

from wattsleuth import settings
from wattsleuth.models.leaf_index import LeafIndex
from wattsleuth.models.node_model import NodeModel
from wattsleuth.sources import files, scratch

MAX_TREES = 1_000_000
MODELS_TABLE = "saved_models.parquet"
NODES_TABLE = "tree_nodes.parquet"
MODEL_SCHEMA = (
    "model_name string, model_kind string, feature_count int, feature_names array<string>, "
    "base_margin double"
)
NODE_SCHEMA = (
    "model_name string, tree_id bigint, node_id bigint, feature_index int, threshold double, "
    "left_child bigint, right_child bigint, w0 double, w1 double, leaf_value double"
)


@dataclass(frozen=True)
class Catalogue:
    """A collection of models and their tree nodes."""

    models: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Catalogue":
        """Read the model and node tables from the directory at `path`."""
        for table in (MODELS_TABLE, NODES_TABLE):
            files.require_exists(spark, f"{path}/{table}", "model table")
        return cls(
            spark.read.schema(MODEL_SCHEMA).parquet(f"{path}/{MODELS_TABLE}"),
            spark.read.schema(NODE_SCHEMA).parquet(f"{path}/{NODES_TABLE}"),
        )

    def write(self, path: str) -> None:
        self.models.write.parquet(f"{path}/{MODELS_TABLE}")
        self.nodes.write.parquet(f"{path}/{NODES_TABLE}")

    def only(self, name: str) -> "Catalogue":
        matches_name = col("model_name") == name
        return Catalogue(
            self.models.where(matches_name), self.nodes.where(matches_name)
        )

    def forests(self) -> "Catalogue":
        forests_df = self.models.where(col("model_kind") == "forest")
        return Catalogue(
            forests_df, self.nodes.join(forests_df, "model_name", "left_semi")
        )

    def first_trees(self) -> "Catalogue":
        min_ids_df = self.nodes.groupBy("model_name").agg(
            F.min("tree_id").alias("tree_id")
        )
        return Catalogue(
            self.models, self.nodes.join(min_ids_df, min_ids_df.columns, "left_semi")
        )

    def splits(self) -> DataFrame:
        return self.nodes.where(col("feature_index") >= 0)

    def leaves(self) -> DataFrame:
        """Return the leaf nodes with the higher-weight class as `predicted` (0 on a tie)."""
        predicted = (col("w1") > col("w0")).cast("int")
        return self.nodes.where(col("feature_index") < 0).withColumn(
            "predicted", predicted
        )

    def features(self) -> DataFrame:
        """Return one row per model and feature, with `feature_index` and its name, `feature`."""
        exploded_features = posexplode(_input_names()).alias("feature_index", "feature")
        return self.models.select("model_name", exploded_features)

    def name_features(self, df: DataFrame) -> DataFrame:
        """Add `feature` by joining on `model_name` and `feature_index`; null for leaves."""
        return df.join(self.features(), ["model_name", "feature_index"], "left")

    def model(self, name: str | None = None) -> NodeModel:
        """Load the named model for scoring, or the only model if `name` is omitted."""
        selected = self if name is None else self.only(name)
        entries = selected.models.withColumn("inputs", _input_names()).take(2)
        if not entries:
            raise LookupError(f"the catalogue has no model {name or 'at all'}")
        if len(entries) > 1:
            raise LookupError("the catalogue has several models; name the one to use")
        entry = entries[0]
        n_trees, loaders = _partition_trees(
            self.only(entry.model_name).nodes, entry.feature_count
        )
        return NodeModel(
            entry.model_kind, tuple(entry.inputs), entry.base_margin, n_trees, loaders
        )


def _partition_trees(
    nodes_df: DataFrame, n_features: int
) -> tuple[int, list[Callable[[], LeafIndex]]]:
    """Return a model's tree count and loaders for batches of trees that each fit in a task."""
    max_nodes = settings.MODEL_NODES.of(nodes_df.sparkSession)
    nodes_table = nodes_df.limit(max_nodes + 1).toArrow()
    if not nodes_table.num_rows:
        raise LookupError("the catalogue has no trees for the model")
    if nodes_table.num_rows <= max_nodes:
        leaf_index = LeafIndex(nodes_table.to_pandas(), n_features)
        return len(leaf_index.roots), [lambda: leaf_index]

    def load_trees(first_id: int, last_id: int) -> LeafIndex:
        batch_df = nodes_df.where(col("tree_id").between(first_id, last_id))
        return LeafIndex(
            scratch.fetch(batch_df, max_nodes, "the nodes of a tree").to_pandas(),
            n_features,
        )

    tree_sizes = scratch.fetch(
        nodes_df.groupBy("tree_id").count(), MAX_TREES, "the model's trees"
    )
    batches, remaining_capacity = [], 0
    for tree in tree_sizes.sort_by("tree_id").to_pylist():
        if tree["count"] > remaining_capacity:
            batches.append([])
            remaining_capacity = max_nodes
        batches[-1].append(tree["tree_id"])
        remaining_capacity -= tree["count"]
    return tree_sizes.num_rows, [
        partial(load_trees, batch[0], batch[-1]) for batch in batches
    ]


def _input_names() -> Column:
    """Return a model's feature names as an array column, using `Feature_<index>` where missing."""

    def get_feature_name(_: Column, index: Column) -> Column:
        return coalesce(get("feature_names", index), format_string("Feature_%d", index))

    return transform(array_repeat(lit(0), col("feature_count")), get_feature_name)
