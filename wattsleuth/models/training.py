"""Train random forests and gradient-boosted trees with MLlib.

Each feature is quantized to a grid computed from all training rows, so rows on the same grid points
can be aggregated into *cells*. Boosting makes hundreds of passes and does not subsample, so it
trains on weighted cells, which produce the same trees. Forests are bagged by row, for which MLlib
keeps state per row and tree in memory. Large forest fits are therefore delegated to `cell_forest`,
which bags the rows within cells.

A learner's `max_rows` limits the number of labelled rows used for training. 0 disables the limit
and is the default for forests. Counts, metrics and scores always cover every row.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    get,
    lit,
    log2,
    posexplode,
    shiftrightunsigned,
    signum,
    when,
    xxhash64,
)

from wattsleuth import settings
from wattsleuth.functions.usage import ROUNDING_TOLERANCE
from wattsleuth.models.cell_forest import to_mllib_model, grow_forest, aggregate_cells
from wattsleuth.models.leaf_index import LeafIndex
from wattsleuth.models.node_model import NodeModel
from wattsleuth.models.score_table import ScoreTable
from wattsleuth.operators.sampling import SEED, count_rows_by_class, class_weight
from wattsleuth.operators.selection import label, require_features
from wattsleuth.sources import scratch

MAX_ROWS = 5_000_000
AGGREGATION_ROW_THRESHOLD = 500_000
MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 50_000
MAX_BINS_LIMIT = math.isqrt(2**31 - 1)
# Quantiles come from a histogram with this many buckets for each of a double's 2,098 powers of two.
STEPS_PER_OCTAVE = 512
MAX_STEPS = 2 * 2_098 * STEPS_PER_OCTAVE + 1
ESTIMATOR_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "weightCol": "_weight",
}
# Declaring both classes makes every model output two probabilities, even if trained on one class.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

Result = TypeVar("Result")


@dataclass(frozen=True)
class Forest:
    """Random forest parameters. If `balanced`, both classes get equal total weight in training.

    Above `merge_above` rows, training runs on cells: the same algorithm with different random draws.
    """

    trees: int = 100
    max_depth: int = 10
    balanced: bool = False
    bins: int = 128
    seed: int = SEED
    max_rows: int = 0
    merge_above: int = AGGREGATION_ROW_THRESHOLD

    def estimator(self, feature_count: int) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            maxBins=self.bins,
            featureSubsetStrategy=str(math.isqrt(feature_count)),
            cacheNodeIds=True,
            seed=self.seed,
            **ESTIMATOR_COLUMN_PARAMS,
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Parameters for gradient-boosted trees with logistic loss."""

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    balanced: bool = False
    bins: int = 128
    seed: int = SEED
    max_rows: int = MAX_ROWS

    def estimator(self, feature_count: int) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            maxBins=self.bins,
            stepSize=self.learning_rate,
            seed=self.seed,
            **ESTIMATOR_COLUMN_PARAMS,
        )


Learner = Forest | BoostedTrees
FOREST = Forest()
BALANCED_FOREST = Forest(balanced=True)
BOOSTED = BoostedTrees()


@dataclass(frozen=True)
class TrainedModel:
    """A fitted MLlib pipeline: an assembler, which records the feature order, and a tree ensemble.

    A forest that was loaded or trained on cells also has an `indexed` form for faster bulk scoring.
    """

    pipeline: PipelineModel
    indexed: NodeModel | ScoreTable | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.pipeline.stages[0].getInputCols())

    @property
    def tree_count(self) -> int:
        return self.pipeline.stages[-1].getNumTrees

    def score(self, df: DataFrame) -> DataFrame:
        """Add the violation `probability` and `predicted` (1 where the probability exceeds 0.5)."""
        require_features(df, self.features)
        probability = vector_to_array(col("probability"))[1].alias("probability")
        unscored_df = df.drop("probability")
        if self.indexed is not None:
            return self.indexed.score(unscored_df)
        scored_df = self.pipeline.transform(unscored_df).select(
            *unscored_df.columns, probability
        )
        return scored_df.withColumn("predicted", (col("probability") > 0.5).cast("int"))


def fit(rows: DataFrame, features: Sequence[str], learner: Learner) -> TrainedModel:
    """Train a model to predict `inspected` from `features`. `rows` should be materialized.

    The model depends only on the data and the learner, not on partitioning or row order.
    """
    require_features(rows, features)
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=ESTIMATOR_COLUMN_PARAMS["featuresCol"]
    )
    with scratch.scratch_scope(rows.sparkSession):
        train_df = prepare_training_rows(
            rows.select("row_no", *features, "inspected"), learner
        )
        grids = compute_feature_grids(train_df, features, learner.bins)
        if isinstance(learner, Forest):
            class_sizes, class_weights = _get_class_sizes_and_weights(train_df)
            if class_sizes.sum() > learner.merge_above:
                estimator = learner.estimator(len(features))
                return _fit_aggregated_forest(
                    train_df, grids, class_weights, assembler, estimator
                )
        train_df = quantize_features(train_df, grids)
        if isinstance(learner, BoostedTrees):
            train_df = aggregate_training_rows(train_df, features)
        train_df = scratch.materialize(train_df)
        row_count = train_df.count()
        examples_df = _repartition_deterministically(train_df, row_count).select(
            *features,
            label()
            .cast("double")
            .alias(ESTIMATOR_COLUMN_PARAMS["labelCol"], metadata=BINARY_LABEL_METADATA),
            col("weight").alias(ESTIMATOR_COLUMN_PARAMS["weightCol"]),
        )
        # MLlib samples `maxBins` squared rows to find splits, so raise it to cover every row.
        # This costs nothing, because the grids determine how many bins are actually used.
        max_bins = min(max(learner.bins, math.isqrt(row_count) + 1), MAX_BINS_LIMIT)
        ensemble = (
            learner.estimator(len(features))
            .setMaxBins(max_bins)
            .fit(assembler.transform(examples_df))
        )
    # Copying drops the training summary, which would serialize the session into scoring tasks.
    return TrainedModel(PipelineModel([assembler, ensemble.copy()]))


def prepare_training_rows(rows: DataFrame, learner: Learner) -> DataFrame:
    """Select the training rows for `learner` and add their `weight`.

    Inputs above `max_rows` are downsampled to about that size by a seeded hash, with half taken
    from the minority class if it has enough rows. Rows are reweighted so that each class keeps the
    total weight it would have had without sampling.
    """
    class_sizes = count_rows_by_class(rows)
    if not class_sizes:
        raise ValueError("there are no rows to train on")
    row_budget = learner.max_rows or math.inf
    fractions = {0: 1.0, 1: 1.0}
    for i, class_label in enumerate(sorted(class_sizes, key=class_sizes.get)):
        sample_size = min(class_sizes[class_label], row_budget / (len(class_sizes) - i))
        row_budget, fractions[class_label] = (
            row_budget - sample_size,
            sample_size / class_sizes[class_label],
        )

    fraction = when(label() == 1, fractions[1]).otherwise(fractions[0])
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit("fit"), lit(learner.seed), "row_no"), 11)
        / 2**53
    )
    weight = (class_weight(class_sizes) if learner.balanced else lit(1)) / fraction
    if min(fractions.values()) < 1:
        rows = rows.where(uniform_hash < fraction)
    # Weights rounded to single precision sum exactly, so pure nodes are detected correctly.
    return rows.withColumn("weight", weight.cast("float").cast("double"))


def aggregate_training_rows(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Group rows by feature values and label, summing their `weight`."""
    return rows.groupBy(*features, label().alias("inspected")).agg(
        F.sum("weight").alias("weight")
    )


def quantize_features(rows: DataFrame, grids: Mapping[str, np.ndarray]) -> DataFrame:
    """Replace each feature value with its nearest grid point.

    MLlib splits midway between adjacent values, which is exactly where the nearest grid point
    changes. Trees trained on quantized values therefore route the original rows the same way.
    """
    quantized_cols = {name: get(lit(grid), col(name)) for name, grid in grids.items()}
    return encode_grid_indices(rows, grids).withColumns(quantized_cols)


def encode_grid_indices(rows: DataFrame, grids: Mapping[str, np.ndarray]) -> DataFrame:
    """Replace each feature value with the zero-based index of its nearest grid point."""
    # A value exactly on a boundary goes to the lower bin, as it does at a tree's split threshold.
    boundaries = {
        name: np.nextafter((grid[:-1] + grid[1:]) / 2, np.inf).tolist()
        for name, grid in grids.items()
        if len(grid) > 1
    }
    for name, inner_splits in boundaries.items():
        splits = [-math.inf, *inner_splits, math.inf]
        rows = Bucketizer(
            splits=splits, inputCol=name, outputCol=f"_bin_{name}"
        ).transform(rows)

    def get_grid_index(name: str) -> Column:
        return col(f"_bin_{name}").cast("int") if name in boundaries else lit(0)

    bin_cols = (f"_bin_{name}" for name in boundaries)
    return rows.withColumns({name: get_grid_index(name) for name in grids}).drop(
        *bin_cols
    )


def compute_feature_grids(
    rows: DataFrame, features: Sequence[str], bins: int
) -> dict[str, np.ndarray]:
    """Return fewer than `bins` sorted values per feature: all distinct values, or else quantiles."""
    value = col("value")
    bucket_key = signum(value), floor(log2(F.abs(value)) * STEPS_PER_OCTAVE)
    values_df = rows.select(posexplode(array(*features).cast("array<double>"))).toDF(
        "at", "value"
    )
    buckets_df = values_df.groupBy("at", *bucket_key).agg(
        F.min(value).alias("low"), F.max(value).alias("high"), count("*").alias("rows")
    )
    histograms = (
        scratch.fetch(buckets_df, len(features) * MAX_STEPS, "steps")
        .sort_by("low")
        .to_pandas()
    )
    grids = {}
    for i, name in enumerate(features):
        low, high, counts = histograms[histograms["at"] == i][
            ["low", "high", "rows"]
        ].values.T
        grid = low
        if len(grid) < bins and (high > low).any():
            grid = np.sort(
                rows.select(name).distinct().limit(bins).toArrow()[name]
            ).astype(float)
        if len(grid) >= bins:
            # Assume values are evenly spaced between each bucket's minimum and maximum.
            ranks = np.column_stack(
                [counts.cumsum() - counts, counts.cumsum() - 1]
            ).ravel()
            quantile_ranks = np.linspace(0, ranks[-1], bins - 1).round()
            grid = np.unique(
                np.interp(quantile_ranks, ranks, np.column_stack([low, high]).ravel())
            )
        # Deduplicate values that differ only by floating-point noise, so no boundary splits them.
        grids[name] = grid[
            np.diff(grid, prepend=-np.inf) > ROUNDING_TOLERANCE * np.abs(grid)
        ]
    return grids


def _get_class_sizes_and_weights(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and per-row `weight` of each class."""
    sizes, weights = np.zeros(2, np.int64), np.ones(2)
    for class_label, weight, size in rows.groupBy(label(), "weight").count().collect():
        sizes[class_label], weights[class_label] = size, weight
    return sizes, weights


def _fit_aggregated_forest(
    rows: DataFrame,
    grids: Mapping[str, np.ndarray],
    class_weights: np.ndarray,
    assembler: VectorAssembler,
    estimator: RandomForestClassifier,
) -> TrainedModel:
    spark = rows.sparkSession
    feature_count = len(grids)
    cells_df = aggregate_cells(encode_grid_indices(rows, grids), grids)
    nodes = grow_forest(scratch.materialize(cells_df), grids, class_weights, estimator)
    pipeline = PipelineModel(
        [assembler, to_mllib_model(spark, nodes, feature_count, estimator)]
    )
    # A tree with an empty bootstrap sample casts no vote, which only MLlib's scoring handles.
    if len(nodes) > settings.MODEL_NODES.of(spark) or not nodes.drawn.all():
        return TrainedModel(pipeline)
    tree_count = estimator.getNumTrees()
    index_factories = [partial(LeafIndex, nodes, feature_count)]
    return TrainedModel(
        pipeline, NodeModel("forest", tuple(grids), 0.0, tree_count, index_factories)
    )


def _repartition_deterministically(rows: DataFrame, row_count: int) -> DataFrame:
    """Partition and sort rows by their values only, because bagging is seeded per partition.

    Every task also emits statistics for every active node, so the partition count only doubles when
    the row count quadruples, until partitions reach `MAX_ROWS_PER_TASK`.
    """
    doublings = math.ceil(math.log(max(1, row_count / MIN_ROWS_PER_TASK), 4))
    num_partitions = max(2**doublings, math.ceil(row_count / MAX_ROWS_PER_TASK))
    return rows.repartition(num_partitions, *rows.columns).sortWithinPartitions(
        *rows.columns
    )


def run_in_parallel(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent fits concurrently, since a single fit leaves the cluster idle between jobs."""
    with ThreadPoolExecutor(settings.PARALLEL_FITS.of(spark)) as pool:
        targets = (inheritable_thread_target(spark)(task) for task in tasks)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
