"""Score a forest with few features using one table lookup per row, regardless of tree size.

A forest's split thresholds divide each feature into bins, and rows that fall into the same bins
reach the same leaves. Fitted thresholds lie on grids, so with three features there are few enough
bin combinations to precompute every probability. Votes are summed the same way as in MLlib, so the
results are identical.

The UDF is a closure, so executors need NumPy but not this package.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from wattsleuth.models.leaf_index import LeafIndex
from wattsleuth.operators.selection import known_value

MAX_ENTRIES = 2**21


@dataclass(frozen=True, eq=False)
class ScoreTable:
    """Precomputed forest `probabilities`, one axis per feature. `cuts` holds upper bin edges."""

    features: tuple[str, ...]
    cuts: Sequence[np.ndarray]
    probabilities: np.ndarray

    @classmethod
    def of(cls, forest: LeafIndex, features: Sequence[str]) -> "ScoreTable | None":
        """Build the table for a whole forest, or return None if it would exceed `MAX_ENTRIES`."""
        bin_edges = [np.unique(upper_bounds) for upper_bounds in forest.upper.T]
        if math.prod(map(len, bin_edges)) > MAX_ENTRIES:
            return None
        feature_slices = (
            map(
                slice,
                edges.searchsorted(lower, "right"),
                edges.searchsorted(upper, "right"),
            )
            for edges, lower, upper in zip(bin_edges, forest.lower.T, forest.upper.T)
        )
        normal_votes, violation_votes = np.zeros((2, *map(len, bin_edges)))
        for leaf_region, w0, w1 in zip(
            zip(*feature_slices), forest.leaves.w0, forest.leaves.w1
        ):
            normal_votes[leaf_region] += w0 / (w0 + w1)
            violation_votes[leaf_region] += w1 / (w0 + w1)
        return cls(
            tuple(features),
            bin_edges,
            violation_votes / (normal_votes + violation_votes),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the violation `probability` and `predicted` (1 where the probability exceeds 0.5)."""
        bin_edges = self.cuts
        probabilities = self.probabilities

        @arrow_udf("double")
        def lookup_probability(*columns: pa.Array) -> pa.Array:
            values = (column.to_numpy() for column in columns)
            return pa.array(
                probabilities[tuple(map(np.searchsorted, bin_edges, values))]
            )

        inputs = map(known_value, self.features)
        # Mark the UDF nondeterministic, or pushing down a filter on the score evaluates it twice.
        scored_df = df.withColumn(
            "probability", lookup_probability.asNondeterministic()(*inputs)
        )
        return scored_df.withColumn("predicted", (col("probability") > 0.5).cast("int"))
