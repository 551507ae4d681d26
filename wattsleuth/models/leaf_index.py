"""Assign rows to tree leaves with a bitmap index, one Arrow batch at a time.

A leaf is defined by one value range per feature. For each feature, every interval between
thresholds has a bitmap of the leaves that cover it. ANDing a row's bitmaps gives one set bit per
tree, which identifies the row's leaf (based on Lucchese et al., "QuickScorer", SIGIR 2015). This
is about ten times faster than traversing the trees with NumPy.

The functions that run in tasks are closures, so executors need NumPy but not this package.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StructField, StructType

WORD_BITS = 64
# Each word has one slot per bit, plus a final sentinel slot for "no bit set".
WORD_SLOTS = WORD_BITS + 1
# Bitmaps are built in blocks of this many words, which keeps their size linear in the model size.
BLOCK_WORDS = 128
# Rows scored per chunk, small enough for their bitmaps to fit in the CPU cache.
CHUNK_ROWS = 512

SlotFinder = Callable[[Sequence[pa.Array]], Iterator[tuple[slice, np.ndarray]]]


class LeafIndex:
    """A bitmap index over the leaf value ranges of a set of whole trees.

    `leaves` holds the leaf nodes with `share`, the weighted fraction of violations in each.
    `credits` holds each feature's contribution to that share along the path to each leaf.
    `lower` (exclusive) and `upper` (inclusive) hold each leaf's bounds per feature.
    """

    def __init__(self, nodes: pd.DataFrame, width: int):
        nodes = nodes.sort_values(["tree_id", "node_id"], ignore_index=True)
        nodes["share"] = nodes.w1 / (nodes.w0 + nodes.w1)
        roots, lower, upper, contributions = _trace_paths(nodes, width)
        is_leaf = (nodes.feature_index < 0).to_numpy()
        self.roots = nodes.iloc[roots]
        self.leaves = nodes[is_leaf]
        self.credits = contributions[is_leaf]
        self.lower = lower[is_leaf]
        self.upper = upper[is_leaf]
        self._slots, self._find = _index_leaves(self.leaves, self.lower, self.upper)
        self._slot_count = self._slots.max() + WORD_SLOTS

    def totals(
        self, feature_cols: Sequence[Column], leaf_values: Mapping[str, Sequence[float]]
    ) -> Column:
        """Return a struct column with each of `leaf_values` summed over a row's matching leaves."""
        find_slots, names = self._find, list(leaf_values)
        values = np.zeros((len(names), self._slot_count))
        values[:, self._slots] = list(leaf_values.values())

        @arrow_udf(StructType([StructField(name, DoubleType()) for name in names]))
        def sum_over_trees(*columns: pa.Array) -> pa.Array:
            totals = np.zeros((len(names), len(columns[0])))
            for chunk, matched_slots in find_slots(columns):
                for total, slot_values in zip(totals, values):
                    total[chunk] += slot_values.take(matched_slots).sum(axis=1)
            return pa.StructArray.from_arrays(list(totals), names)

        # Mark as nondeterministic, or filter pushdown on the score would evaluate the UDF twice.
        return sum_over_trees.asNondeterministic()(*feature_cols)

    def counts(self, labeled_df: DataFrame) -> DataFrame:
        """Count rows and violations per leaf within each partition.

        `labeled_df` must have the label column first, followed by the feature columns.
        """
        find_slots = self._find
        slots = self._slots
        slot_count = self._slot_count
        leaf_ids = {
            name: self.leaves[name].to_numpy() for name in ("tree_id", "node_id")
        }

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            row_counts, violation_counts = np.zeros((2, slot_count), np.int64)
            for batch in batches:
                is_violation = batch.column(0).to_numpy() == 1
                for chunk, matched_slots in find_slots(batch.columns[1:]):
                    np.add.at(row_counts, matched_slots.ravel(), 1)
                    np.add.at(
                        violation_counts, matched_slots[is_violation[chunk]].ravel(), 1
                    )
            counts = {
                "row_count": row_counts[slots],
                "violations": violation_counts[slots],
            }
            yield pa.record_batch({**leaf_ids, **counts}).filter(
                counts["row_count"] > 0
            )

        schema = "tree_id bigint, node_id bigint, row_count bigint, violations bigint"
        return labeled_df.mapInArrow(count_partition, schema)


def _trace_paths(nodes: pd.DataFrame, width: int) -> tuple[np.ndarray, ...]:
    """Return the root indices, plus the bounds and `share` contributions per node and feature."""
    node_index = pd.MultiIndex.from_frame(nodes[["tree_id", "node_id"]])
    left, right = (
        node_index.get_indexer(pd.MultiIndex.from_frame(nodes[["tree_id", child_col]]))
        for child_col in ("left_child", "right_child")
    )
    feature = nodes.feature_index.to_numpy()
    threshold = nodes.threshold.to_numpy()
    children = np.concatenate([left[feature >= 0], right[feature >= 0]])
    if (children < 0).any() or len(np.unique(children)) < len(children):
        raise ValueError("the node table does not hold whole binary trees")

    share = nodes.share.to_numpy()
    shape = (len(nodes), width)
    lower = np.full(shape, -np.inf)
    upper = np.full(shape, np.inf)
    contributions = np.zeros(shape)
    level = roots = np.setdiff1d(np.arange(len(nodes)), children)
    while len(splits := level[feature[level] >= 0]):
        feature_idx = feature[splits]
        for child in (left[splits], right[splits]):
            for inherited in (lower, upper, contributions):
                inherited[child] = inherited[splits]
            contributions[child, feature_idx] += share[child] - share[splits]
        upper[left[splits], feature_idx] = np.minimum(
            upper[splits, feature_idx], threshold[splits]
        )
        lower[right[splits], feature_idx] = np.maximum(
            lower[splits, feature_idx], threshold[splits]
        )
        level = np.concatenate([left[splits], right[splits]])
    return roots, lower, upper, contributions


def _index_leaves(
    leaves: pd.DataFrame, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, SlotFinder]:
    """Assign each leaf a slot, and return the slots with a function that maps rows to slots.

    Trees never share a word, so a row sets at most one bit per word. The slots yielded for a chunk
    use a shared buffer and are only valid until the next chunk is requested.
    """
    bit_idx = leaves.groupby("tree_id").cumcount().to_numpy() % WORD_BITS
    word_idx = np.cumsum(bit_idx == 0) - 1
    blocks = []
    for first_word in range(0, word_idx[-1] + 1, BLOCK_WORDS):
        in_block = (word_idx >= first_word) & (word_idx < first_word + BLOCK_WORDS)
        words = np.unique(word_idx[in_block])
        positions = (word_idx[in_block] - first_word) * WORD_BITS + bit_idx[in_block]
        feature_bitmaps = []
        for low, high in zip(lower[in_block].T, upper[in_block].T):
            thresholds = np.unique(np.concatenate([low[low > -np.inf], high, [np.inf]]))
            in_range = np.zeros((len(thresholds), len(words) * WORD_BITS), bool)
            in_range[:, positions] = (low < thresholds[:, None]) & (
                thresholds[:, None] <= high
            )
            feature_bitmaps.append(
                (
                    thresholds,
                    np.packbits(in_range, axis=1, bitorder="little").view("<u8"),
                )
            )
        blocks.append((words * WORD_SLOTS, feature_bitmaps))

    def find_slots(columns: Sequence[pa.Array]) -> Iterator[tuple[slice, np.ndarray]]:
        values = [column.to_numpy(zero_copy_only=False) for column in columns]
        for slot_offsets, feature_bitmaps in blocks:
            # Clipping puts missing values in the last interval, so they go right at every split.
            lookups = [
                (bitmaps, thresholds.searchsorted(value).clip(max=len(thresholds) - 1))
                for (thresholds, bitmaps), value in zip(feature_bitmaps, values)
            ]
            # Reuse buffers across chunks, since arrays of this size are expensive to allocate.
            buffers = np.empty((2, CHUNK_ROWS, len(slot_offsets)), "<u8")
            for start in range(0, len(values[0]), CHUNK_ROWS):
                chunk = slice(start, start + CHUNK_ROWS)
                matches, mask = buffers[:, : len(values[0]) - start]
                matches.fill(2**WORD_BITS - 1)
                for bitmaps, interval_idx in lookups:
                    matches &= bitmaps.take(
                        interval_idx[chunk], axis=0, out=mask, mode="clip"
                    )
                matches -= 1
                yield chunk, np.add(
                    slot_offsets, np.bitwise_count(matches), out=matches.view("<i8")
                )

    return word_idx * WORD_SLOTS + bit_idx, find_slots
