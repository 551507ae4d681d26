"""Train a random forest on *cells*: groups of rows with the same label and feature bins.

Bagging samples each row Poisson(1) times per tree, so a cell of n rows is sampled Poisson(n) times.
MLlib can only sample a weighted cell as a whole, so here each tree level is a Spark aggregation:
tasks build histograms of sample counts per node, feature and bin, which are shuffled by tree and
summed. Only the best splits are collected to the driver. Split selection and pruning match MLlib.

The functions that run in tasks are closures, so executors need NumPy but not this package.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, takewhile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wattsleuth.operators.selection import label
from wattsleuth.sources import scratch

KEY_BITS = 63
# Target number of cells sampled per block, small enough to fit in the CPU cache.
BLOCK_CELLS = 65_536
BLOCKS_PER_TASK = 32
# Maximum nodes evaluated per tree in one pass, which bounds the histogram size at any depth.
NODES_PER_PASS = 512
# Bitmaps cost a bit per cell and node, so switch to per-cell traversal at the first wider level.
BITMAP_NODES = 31
# A cell goes to node `left` if its bin index is <= `cut`, and to node `left + 1` otherwise.
NODE = np.dtype(
    [(name, "i8") for name in ("feature", "cut", "left", "depth")]
    + [("gain", "f8"), ("drawn", "i8", 2), ("is_open", "?")]
)
NO_CUT = -1
# Cells of up to SMALL_CELL rows use a Poisson lookup table with LOTS entries per cell size,
# which is much faster than sampling the distribution directly.
SMALL_CELL, LOTS = 64, 2**16
SPLITS = "tree int, node long, feature long, cut long, gain double, drawn array<long>"


def aggregate_cells(df: DataFrame, grids: Mapping[str, np.ndarray]) -> DataFrame:
    """Group rows by label and feature bin indices, with each group's row count in `_rows`.

    The indices are bit-packed into a few `_key` columns to keep shuffled and sorted rows small.
    """
    # Nulls get the index one past the last bin.
    bin_indices = (coalesce(name, lit(len(grid))) for name, grid in grids.items())
    keys = {}
    for field, (key, shift, _) in zip([*bin_indices, label()], _key_layout(grids)):
        keys[key] = shiftleft(field.cast("long"), shift).bitwiseOR(keys.get(key, 0))
    grouped = df.groupBy(*(packed.alias(key) for key, packed in keys.items()))
    return grouped.agg(count("*").alias("_rows"))


def _key_layout(grids: Mapping[str, np.ndarray]) -> list[tuple[str, int, int]]:
    """Return the key column, bit shift and bit mask for each feature, then for the label."""
    bits = max(map(len, grids.values())).bit_length()
    positions = (divmod(field, KEY_BITS // bits) for field in range(len(grids) + 1))
    return [(f"_key{key}", position * bits, 2**bits - 1) for key, position in positions]


def grow_forest(
    cells: DataFrame,
    grids: Mapping[str, np.ndarray],
    weights: np.ndarray,
    estimator: RandomForestClassifier,
) -> pd.DataFrame:
    """Train the forest configured by `estimator` with row-level bagging and return its node table.

    `cells` is the output of `aggregate_cells` and should be materialized. `weights` holds the
    per-row weight of each class.
    """
    sc = cells.sparkSession.sparkContext
    tree_count = estimator.getNumTrees()
    seed = estimator.getSeed() % 2**64
    bins = max(map(len, grids.values()))
    subset_size = int(estimator.getFeatureSubsetStrategy())
    rng = np.random.default_rng(seed)

    def plan_pass(nodes: np.ndarray) -> dict:
        """Select a tree's next nodes to split, with their candidate features and routing tables."""
        depth = nodes["depth"][nodes["is_open"]].min()
        ids = np.flatnonzero(nodes["is_open"] & (nodes["depth"] == depth))[
            :NODES_PER_PASS
        ]
        features = np.sort(
            rng.random((len(ids), len(grids))).argsort()[:, :subset_size]
        )
        return {
            "ids": ids,
            "features": features,
            **_build_routing_tables(_paths_to_nodes(nodes, ids, bins), bins),
        }

    trees = [
        np.array([(0, NO_CUT, 0, 0, 0, (0, 0), True)], NODE) for _ in range(tree_count)
    ]
    blocks_df = _pack_blocks(cells, grids, bins, cells.count()).persist()
    try:
        while plans := {
            i: plan_pass(t) for i, t in enumerate(trees) if t["is_open"].any()
        }:
            plans_bc = sc.broadcast(plans)
            histograms_df = _sample_histograms(
                blocks_df, plans_bc, bins, seed, estimator.getBootstrap()
            )
            best_splits = (
                _find_best_splits(histograms_df, plans_bc, bins, weights)
                .toArrow()
                .sort_by("node")
                .to_pandas()
            )
            plans_bc.destroy()
            for tree_id, splits in best_splits.groupby("tree"):
                trees[tree_id] = _apply_splits(
                    trees[tree_id], splits, estimator.getMaxDepth()
                )
    finally:
        blocks_df.unpersist()
    return _build_node_table(
        [_prune_tree(tree, weights) for tree in trees], grids, weights
    )


def _pack_blocks(
    cells: DataFrame, grids: Mapping[str, np.ndarray], bins: int, cell_count: int
) -> DataFrame:
    """Pack cells into blocks, smallest cell first, and spread the blocks evenly over partitions.

    Each feature of a cell is encoded as `2 * bin_index + label`. Sampling is seeded per block,
    so a cell's block and its position in that block must depend only on the data.
    """
    layout = _key_layout(grids)

    def pack_block(block: pa.Table) -> pa.Table:
        *bin_indices, labels = (
            (block[key].to_numpy() >> shift) & mask for key, shift, mask in layout
        )
        codes = 2 * np.stack(bin_indices) + labels
        codes = codes.astype(np.min_scalar_type(2 * bins - 1))
        sizes = block["_rows"].to_numpy()
        order = np.lexsort([*codes, sizes])
        packed = {
            "codes": [codes[:, order].tobytes()],
            "sizes": [sizes[order].tobytes()],
        }
        return pa.table({"block": block["_block"][:1], **packed})

    num_blocks = math.ceil(cell_count / BLOCK_CELLS)
    num_cores = cells.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_blocks, num_cores * math.ceil(num_blocks / BLOCKS_PER_TASK / num_cores)
    )
    fields = [
        shiftright(key, shift).bitwiseAND(mask).cast("int")
        for key, shift, mask in layout
    ]
    values = (get(lit(grid), bin_idx) for grid, bin_idx in zip(grids.values(), fields))
    block_id = pmod(xxhash64(*values, fields[-1]), lit(num_blocks)).cast("int")
    return (
        cells.withColumn("_block", block_id)
        .groupBy("_block")
        .applyInArrow(pack_block, "block int, codes binary, sizes binary")
        .repartitionById(num_partitions, "block")
    )


def _paths_to_nodes(
    nodes: np.ndarray, ids: np.ndarray, bins: int
) -> list[tuple[np.ndarray, ...]]:
    """Return the paths from the root to the nodes in `ids`, level by level.

    Each level holds, per node, its parent's index in the previous level, its side (0 for left,
    1 for right) and its parent's split condition, encoded as `feature * bins + cut`.
    """
    splits = np.flatnonzero(nodes["cut"] != NO_CUT)
    parent_ids = np.zeros(len(nodes), int)
    parent_ids[nodes["left"][splits]] = parent_ids[nodes["left"][splits] + 1] = splits
    levels = []
    for _ in range(nodes["depth"][ids[0]]):
        parents = nodes[parent_ids[ids]]
        sides = ids - parents["left"]
        conditions = parents["feature"] * bins + parents["cut"]
        ids, parent_idx = np.unique(parent_ids[ids], return_inverse=True)
        levels.append((parent_idx, sides, conditions))
    return levels[::-1]


def _build_routing_tables(
    way: list[tuple[np.ndarray, ...]], bins: int
) -> dict[str, list]:
    """Split path levels into bitmap-routed top levels (`way`) and traversal tables (`walk`).

    Each traversal table holds, per parent node, the split feature, the highest code that goes left
    and the two children. Node indices are 1-based, with 0 for any node outside the paths.
    """
    bitmap_levels = list(takewhile(lambda level: len(level[0]) <= BITMAP_NODES, way))
    tables = []
    for parent_idx, sides, conditions in way[len(bitmap_levels) :]:
        features, cuts = np.zeros((2, parent_idx.max() + 2), int)
        features[parent_idx + 1], cuts[parent_idx + 1] = np.divmod(conditions, bins)
        children = np.zeros(2 * len(cuts), int)
        children[2 * (parent_idx + 1) + sides] = np.arange(1, len(parent_idx) + 1)
        tables.append(
            (
                features,
                (2 * cuts + 1).astype(np.min_scalar_type(2 * bins - 1)),
                children,
            )
        )
    return {"way": bitmap_levels, "walk": tables}


def _poisson_lookup_table() -> np.ndarray:
    """Return the number of lookup entries per cell size (from 1) and sample count (from 0)."""
    sizes = np.arange(1, SMALL_CELL + 1)[:, None]
    counts = np.arange(2 * SMALL_CELL)
    pmf = np.exp(counts * np.log(sizes) - sizes - np.log(counts.clip(min=1)).cumsum())
    return np.diff((pmf.cumsum(axis=1) * LOTS).round().astype(int), prepend=0)


def _sample_histograms(
    blocks_df: DataFrame, plans_bc: Broadcast, bins: int, seed: int, bootstrap: bool
) -> DataFrame:
    """Build a sparse histogram of sampled rows for each partition and tree.

    `slots` holds flattened (node, feature, bin, label) indices and `drawn` holds their counts.

    Each split condition has a bitmap of the block's matching cells, shared by all trees. ANDing
    the bitmaps along a node's path gives its cells. Below the top levels, only sampled cells still
    on a path are traversed, so the cost does not grow with the width of the tree.
    """
    frequencies = _poisson_lookup_table()
    code_dtype = np.min_scalar_type(2 * bins - 1)
    bitmap_levels = (level for plan in plans_bc.value.values() for level in plan["way"])
    bitmap_conditions = {
        cond for _, _, conditions in bitmap_levels for cond in conditions.tolist()
    }
    # All indices are in range, and wrapping is cheaper than bounds checking.
    take = partial(np.ndarray.take, mode="wrap")

    def route_by_bitmap(way: list, bitmaps: np.ndarray, num_cells: int) -> np.ndarray:
        """Return each cell's 1-based node index in the last level of `way`, or 0 if it has none."""
        node_masks = np.full((1, bitmaps.shape[2]), 255, np.uint8)
        for parent_idx, sides, conditions in way:
            node_masks = node_masks[parent_idx]
            node_masks &= bitmaps[sides, conditions]
        node_numbers = np.arange(1, len(node_masks) + 1)
        node_idx = np.zeros(num_cells, np.min_scalar_type(len(node_masks)))
        for bit in reversed(range(len(node_masks).bit_length())):
            bit_plane = np.bitwise_or.reduce(node_masks[(node_numbers >> bit) % 2 == 1])
            node_idx += node_idx + np.unpackbits(bit_plane, count=num_cells)
        return node_idx

    def accumulate_block(
        histograms: dict, block: dict, poisson_table: np.ndarray
    ) -> None:
        sizes = np.frombuffer(block["sizes"], np.int64)
        codes = np.frombuffer(block["codes"], code_dtype)
        columns = codes.reshape(-1, len(sizes))
        num_cells = len(sizes)
        bitmaps = np.empty((2, len(columns) * bins, math.ceil(num_cells / 8)), np.uint8)
        for cond in bitmap_conditions:
            left_mask = np.packbits(columns[cond // bins] <= 2 * (cond % bins) + 1)
            bitmaps[0, cond], bitmaps[1, cond] = left_mask, ~left_mask
        num_small = sizes.searchsorted(SMALL_CELL, "right")
        lookup_offsets = (sizes[:num_small] - 1) * LOTS
        zero_cutoffs = frequencies[sizes[:num_small] - 1, 0].astype("u2")

        def get_codes(
            features: np.ndarray, node_idx: np.ndarray, cell_idx: np.ndarray
        ) -> np.ndarray:
            """Return each cell's code for the feature assigned to its node."""
            offsets = take(features * num_cells, node_idx)
            offsets += cell_idx
            return take(codes, offsets)

        def traverse(
            tables: list, node_idx: np.ndarray, is_selected: np.ndarray
        ) -> tuple:
            """Return the selected cells that reach a target node and their 0-based node indices."""
            cell_idx = np.flatnonzero(is_selected)
            node_idx = take(node_idx, cell_idx).astype(np.intp)
            for features, max_left_codes, children in tables:
                goes_right = get_codes(features, node_idx, cell_idx) > take(
                    max_left_codes, node_idx
                )
                node_idx += node_idx
                node_idx += goes_right
                node_idx = take(children, node_idx)
            if tables:
                on_path = np.flatnonzero(node_idx > 0)
                cell_idx = take(cell_idx, on_path)
                node_idx = take(node_idx, on_path)
            node_idx -= 1
            return cell_idx, node_idx

        def sample_cells(tree_id: int, plan: dict) -> tuple[np.ndarray, ...]:
            """Return the cell indices, node indices and counts sampled into a tree's target nodes.

            A cell's sample count for a given tree is the same in every pass.
            """
            node_idx = route_by_bitmap(plan["way"], bitmaps, num_cells)
            is_selected = node_idx > 0
            if not bootstrap:
                cell_idx, node_idx = traverse(plan["walk"], node_idx, is_selected)
                return cell_idx, node_idx, take(sizes, cell_idx)
            rng = np.random.default_rng([seed, 1 + tree_id, block["block"]])
            random_ints = rng.bit_generator.random_raw(num_small // 4 + 1).view("u2")[
                :num_small
            ]
            is_selected[:num_small] &= random_ints >= zero_cutoffs
            cell_idx, node_idx = traverse(plan["walk"], node_idx, is_selected)
            small_end = cell_idx.searchsorted(num_small)
            lookup_idx = take(lookup_offsets, cell_idx[:small_end])
            lookup_idx += take(random_ints, cell_idx[:small_end])
            counts = np.empty(len(cell_idx), np.int64)
            counts[:small_end] = take(poisson_table, lookup_idx)
            if small_end < len(cell_idx):
                counts[small_end:] = rng.poisson(sizes[num_small:])[
                    cell_idx[small_end:] - num_small
                ]
            return cell_idx, node_idx, counts

        for tree_id, plan in plans_bc.value.items():
            cell_idx, node_idx, counts = sample_cells(tree_id, plan)
            node_offsets = node_idx * (plan["features"].shape[1] * bins * 2)
            for candidate_idx, features in enumerate(plan["features"].T):
                slots = node_offsets + get_codes(features, node_idx, cell_idx)
                np.add.at(
                    histograms[tree_id][candidate_idx * bins * 2 :], slots, counts
                )

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        poisson_table = np.concatenate(
            [np.arange(len(row), dtype="u1").repeat(row) for row in frequencies]
        )
        plans = plans_bc.value.items()
        histograms = {
            tree_id: np.zeros(plan["features"].size * bins * 2, "i8")
            for tree_id, plan in plans
        }
        for batch in batches:
            for block in batch.to_pylist():
                accumulate_block(histograms, block, poisson_table)
        for tree_id, counts in histograms.items():
            slots = np.flatnonzero(counts > 0).astype(np.int32)
            columns = [pa.array([tree_id], pa.int32()), [slots], [counts[slots]]]
            yield pa.record_batch(columns, ["tree", "slots", "drawn"])

    return blocks_df.mapInArrow(
        build_histograms, "tree int, slots array<int>, drawn array<long>"
    )


def _find_best_splits(
    histograms_df: DataFrame, plans_bc: Broadcast, bins: int, weights: np.ndarray
) -> DataFrame:
    """Find each node's best split by Gini `gain`, with counts per side and class in `drawn`."""

    def weighted_gini(counts: np.ndarray) -> np.ndarray:
        """Return the Gini impurity multiplied by the total sample weight."""
        normal = counts[..., 0] * weights[0]
        violations = counts[..., 1] * weights[1]
        return 2 * normal * violations / np.maximum(normal + violations, weights.min())

    def find_tree_splits(
        tree_id: int, partials: Iterator[pa.RecordBatch]
    ) -> pa.RecordBatch:
        ids = plans_bc.value[tree_id]["ids"]
        features = plans_bc.value[tree_id]["features"]
        histogram = np.zeros(features.size * bins * 2, np.int64)
        for row in partials:
            histogram[row["slots"].flatten().to_numpy()] += (
                row["drawn"].flatten().to_numpy()
            )
        left = histogram.reshape(-1, bins, 2).cumsum(axis=1).reshape(len(ids), -1, 2)
        parent = left[:, -1:]
        right = parent - left
        gains = weighted_gini(parent) - weighted_gini(left) - weighted_gini(right)
        node_idx = np.arange(len(ids))
        best_idx = gains.argmax(axis=1)
        splits = {
            "tree": np.full(len(ids), tree_id, np.int32),
            "node": ids,
            "feature": features[node_idx, best_idx // bins],
            "cut": best_idx % bins,
            "gain": gains[node_idx, best_idx]
            / np.maximum(parent[:, 0] @ weights, weights.min()),
            "drawn": np.hstack(
                [left[node_idx, best_idx], right[node_idx, best_idx]]
            ).tolist(),
        }
        return pa.record_batch(splits)

    def find_partition_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        for tree_id, partials in groupby(rows, lambda row: row["tree"][0].as_py()):
            yield find_tree_splits(tree_id, partials)

    num_partitions = min(
        len(plans_bc.value), histograms_df.sparkSession.sparkContext.defaultParallelism
    )
    by_tree_df = histograms_df.repartitionById(
        num_partitions, "tree"
    ).sortWithinPartitions("tree")
    return by_tree_df.mapInArrow(find_partition_splits, SPLITS)


def _apply_splits(
    nodes: np.ndarray, splits: pd.DataFrame, max_depth: int
) -> np.ndarray:
    """Close the evaluated nodes and add children for positive-gain splits, up to `max_depth`."""
    nodes = nodes.copy()
    child_counts = np.stack(splits.drawn).reshape(-1, 2, 2)
    nodes["is_open"][splits.node], nodes["drawn"][splits.node] = (
        False,
        child_counts.sum(axis=1),
    )
    is_valid = (splits.gain.to_numpy() > 0) & (nodes["depth"][splits.node] < max_depth)
    valid_splits = splits[is_valid]
    children = np.zeros(2 * len(valid_splits), NODE)
    children["cut"], children["left"] = NO_CUT, len(nodes) + np.arange(len(children))
    children["depth"] = nodes["depth"][valid_splits.node].repeat(2) + 1
    children["drawn"] = child_counts[is_valid].reshape(-1, 2)
    children["is_open"] = (children["depth"] < max_depth) & children["drawn"].all(
        axis=1
    )
    nodes["left"][valid_splits.node] = children["left"][::2]
    for name in ("feature", "cut", "gain"):
        nodes[name][valid_splits.node] = valid_splits[name]
    return np.concatenate([nodes, children])


def _prune_tree(nodes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Collapse sibling leaves that predict the same class into their parent, bottom-up."""
    nodes, keep_mask = nodes.copy(), np.ones(len(nodes), bool)
    predicted = (nodes["drawn"] * weights).argmax(axis=1)
    for depth in reversed(range(nodes["depth"].max())):
        is_leaf = nodes["cut"] == NO_CUT
        splits = np.flatnonzero(~is_leaf & (nodes["depth"] == depth))
        left = nodes["left"][splits]
        is_redundant = (
            is_leaf[left] & is_leaf[left + 1] & (predicted[left] == predicted[left + 1])
        )
        nodes["cut"][splits[is_redundant]], nodes["left"][splits[is_redundant]] = (
            NO_CUT,
            splits[is_redundant],
        )
        keep_mask[left[is_redundant]] = keep_mask[left[is_redundant] + 1] = False
    nodes["left"] = (keep_mask.cumsum() - 1)[nodes["left"]]
    return nodes[keep_mask]


def _build_node_table(
    trees: Sequence[np.ndarray], grids: Mapping[str, np.ndarray], weights: np.ndarray
) -> pd.DataFrame:
    nodes = np.concatenate(trees)
    is_split = nodes["cut"] != NO_CUT
    threshold = np.zeros(len(nodes))
    for feature_idx, grid in enumerate(grids.values()):
        mask = is_split & (nodes["feature"] == feature_idx)
        threshold[mask] = (grid[nodes["cut"][mask]] + grid[nodes["cut"][mask] + 1]) / 2
    columns = {
        "tree_id": np.repeat(np.arange(len(trees)), [len(tree) for tree in trees]),
        "node_id": np.concatenate([np.arange(len(tree)) for tree in trees]),
        "feature_index": np.where(is_split, nodes["feature"], -1),
        "threshold": threshold,
        "left_child": np.where(is_split, nodes["left"], -1),
        "right_child": np.where(is_split, nodes["left"] + 1, -1),
        **{
            f"w{class_id}": nodes["drawn"][:, class_id] * weights[class_id]
            for class_id in (0, 1)
        },
        "drawn": nodes["drawn"].sum(axis=1),
        "gain": np.where(is_split, nodes["gain"], -1),
    }
    return pd.DataFrame(columns)


def to_mllib_model(
    spark: SparkSession,
    nodes: pd.DataFrame,
    width: int,
    estimator: RandomForestClassifier,
) -> RandomForestClassificationModel:
    """Write `nodes` in MLlib's model format and load them as a forest with `width` features."""

    def build_metadata(model_type: str, params: dict, **extra_fields: int) -> str:
        fields = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            **extra_fields,
        }
        class_name = (
            f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        )
        return json.dumps(
            {"class": class_name, "paramMap": params, "defaultParamMap": {}, **fields}
        )

    w0, w1 = col("w0"), col("w1")
    threshold = when(col("feature_index") >= 0, array("threshold")).otherwise(array())
    split = struct(
        col("feature_index").cast("int").alias("featureIndex"),
        threshold.alias("leftCategoriesOrThreshold"),
        lit(-1).alias("numCategories"),
    )
    node = struct(
        col("node_id").cast("int").alias("id"),
        (w1 > w0).cast("double").alias("prediction"),
        coalesce(try_divide(2 * w0 * w1, (w0 + w1) ** 2), lit(0.0)).alias("impurity"),
        array(w0, w1).alias("impurityStats"),
        col("drawn").alias("rawCount"),
        "gain",
        col("left_child").cast("int").alias("leftChild"),
        col("right_child").cast("int").alias("rightChild"),
        split.alias("split"),
    )
    model_path = scratch.scratch_path(spark, "forest")
    tree_count = estimator.getNumTrees()
    spark.createDataFrame(pa.Table.from_pandas(nodes)).select(
        col("tree_id").cast("int").alias("treeID"), node.alias("nodeData")
    ).write.parquet(f"{model_path}/data")
    spark.range(tree_count, numPartitions=1).select(
        col("id").cast("int").alias("treeID"),
        lit(build_metadata("DecisionTree", {})).alias("metadata"),
        lit(1.0).alias("weights"),
    ).write.parquet(f"{model_path}/treesMetadata")
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    metadata = build_metadata(
        "RandomForest", params, numFeatures=width, numClasses=2, numTrees=tree_count
    )
    spark.range(1, numPartitions=1).select(lit(metadata)).write.text(
        f"{model_path}/metadata"
    )
    return RandomForestClassificationModel.load(model_path)
