"""Save, load and export models.

Model paths are versioned (see `sources.versions`), so saving replaces the previous model atomically
and a partially written model is never loaded. Each version holds an MLlib pipeline or a catalogue.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, get, greatest, lit

from wattsleuth import settings
from wattsleuth.models.catalogue import MODELS_TABLE, Catalogue
from wattsleuth.models.leaf_index import LeafIndex
from wattsleuth.models.node_model import NodeModel
from wattsleuth.models.score_table import ScoreTable
from wattsleuth.models.training import TrainedModel
from wattsleuth.sources import files, versions

PIPELINE_DIR = "mllib"
MODEL_CARD_FILE = "model.json"
EXPORT_DIR = "export"
EXPORTED_MODEL_NAME = "trained_forest"

Model = TrainedModel | NodeModel


def save_model(
    spark: SparkSession, model: TrainedModel, path: str, **metadata: object
) -> str:
    """Save `model` as the current version at `path` and return the version folder.

    The model card records the features, the tree count and any extra `metadata`.
    """
    with versions.replacing(spark, path) as folder:
        model.pipeline.save(f"{folder}/{PIPELINE_DIR}")
        model_card = {
            "features": model.features,
            "tree_count": model.tree_count,
            **metadata,
        }
        files.write_json(spark, f"{folder}/{MODEL_CARD_FILE}", model_card)
    return folder


def save_catalogue(catalogue: Catalogue, path: str) -> str:
    """Save `catalogue` as the current version at `path` and return the version folder."""
    with versions.replacing(catalogue.models.sparkSession, path) as folder:
        catalogue.write(folder)
    return folder


def resolve_model_dir(spark: SparkSession, path: str) -> str:
    """Return `path` if it is a catalogue or version folder, else its current version's folder."""
    is_version = versions.VERSION_FOLDER_PATTERN.fullmatch(
        path.rstrip("/").rpartition("/")[2]
    )
    if files.exists(
        spark, f"{path}/{versions.COMPLETION_MARKER if is_version else MODELS_TABLE}"
    ):
        return path
    return versions.get_current_version(spark, path, "model").folder


def load_model_card(spark: SparkSession, path: str) -> dict:
    """Return the model card of the trained model at `path`, or an empty dict if there is none."""
    version = versions.latest(spark, path)
    if version is None or not _has_model_card(spark, version.folder):
        return {}
    return files.read_json(spark, f"{version.folder}/{MODEL_CARD_FILE}")


def load_model(spark: SparkSession, path: str, name: str | None = None) -> Model:
    """Load the model at `path`. `name` selects one from a multi-model catalogue."""
    folder = resolve_model_dir(spark, path)
    if _has_model_card(spark, folder):
        return TrainedModel(
            PipelineModel.load(f"{folder}/{PIPELINE_DIR}"),
            _load_indexed_forest(spark, folder),
        )
    return Catalogue.read(spark, folder).model(name)


def load_catalogue(spark: SparkSession, path: str) -> Catalogue:
    """Load the models at `path` as a catalogue, regardless of their storage format."""
    folder = resolve_model_dir(spark, path)
    loader = (
        _load_forest_catalogue if _has_model_card(spark, folder) else Catalogue.read
    )
    return loader(spark, folder)


def export_model(spark: SparkSession, path: str) -> str:
    """Export the forest at `path` as a catalogue in its `EXPORT_DIR` and return the new folder."""
    folder = resolve_model_dir(spark, path)
    return save_catalogue(load_catalogue(spark, folder), f"{folder}/{EXPORT_DIR}")


def load_export(spark: SparkSession, path: str, features: Sequence[str]) -> NodeModel:
    """Load the export of the model at `path`. Raise ValueError unless `features` match exactly."""
    exported = load_catalogue(
        spark, f"{resolve_model_dir(spark, path)}/{EXPORT_DIR}"
    ).model()
    if exported.features != tuple(features):
        raise ValueError(
            f"the export takes {exported.features}, but the model {tuple(features)}"
        )
    return exported


def _has_model_card(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/{MODEL_CARD_FILE}")


def _list_forest_stages(spark: SparkSession, folder: str) -> list[str]:
    stages_dir = f"{folder}/{PIPELINE_DIR}/stages"
    return [
        f"{stages_dir}/{name}"
        for name in files.list_names(spark, stages_dir)
        if "RandomForest" in name
    ]


def _load_indexed_forest(
    spark: SparkSession, folder: str
) -> NodeModel | ScoreTable | None:
    """Load a forest as an index that avoids per-row tree traversal. Return None if unsupported."""
    if not _list_forest_stages(spark, folder):
        return None
    catalogue = _load_forest_catalogue(spark, folder)
    max_nodes = settings.MODEL_NODES.of(spark)
    nodes = catalogue.nodes.limit(max_nodes + 1).toArrow().to_pandas()
    # A tree with an empty bootstrap sample casts no vote, which only MLlib's scoring handles.
    if len(nodes) > max_nodes or not (nodes.w0 + nodes.w1).all():
        return None
    features = tuple(files.read_json(spark, f"{folder}/{MODEL_CARD_FILE}")["features"])
    leaf_index = LeafIndex(nodes, len(features))
    return ScoreTable.of(leaf_index, features) or NodeModel(
        "forest",
        features,
        0.0,
        len(leaf_index.roots),
        [lambda: leaf_index],
        refuses_missing=True,
    )


def _load_forest_catalogue(spark: SparkSession, folder: str) -> Catalogue:
    """Load an MLlib forest as a catalogue. Its nodes are in Parquet, so a projection is enough."""
    forest_dirs = _list_forest_stages(spark, folder)
    if not forest_dirs:
        raise ValueError(f"the model at {folder} is no forest")
    features = files.read_json(spark, f"{folder}/{MODEL_CARD_FILE}")["features"]
    model_name = lit(EXPORTED_MODEL_NAME).alias("model_name")
    models_df = spark.range(1, numPartitions=1).select(
        model_name,
        lit("forest").alias("model_kind"),
        lit(len(features)).alias("feature_count"),
        lit(features).alias("feature_names"),
        lit(0.0).alias("base_margin"),
    )
    node = col("nodeData")
    threshold = get(node["split"]["leftCategoriesOrThreshold"], 0)
    # MLlib derives a right child's weights by subtraction, so they can be slightly negative.
    weights = (
        greatest(node["impurityStats"][k], lit(0.0)).alias(f"w{k}") for k in (0, 1)
    )
    nodes_df = spark.read.parquet(f"{forest_dirs[0]}/data").select(
        model_name,
        col("treeID").cast("bigint").alias("tree_id"),
        node["id"].cast("bigint").alias("node_id"),
        node["split"]["featureIndex"].alias("feature_index"),
        coalesce(threshold, lit(0.0)).alias("threshold"),
        node["leftChild"].cast("bigint").alias("left_child"),
        node["rightChild"].cast("bigint").alias("right_child"),
        *weights,
        lit(0.0).alias("leaf_value"),
    )
    return Catalogue(models_df, nodes_df)
