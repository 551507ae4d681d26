"""Score readings with a tree ensemble stored as a node table.

Joining rows to nodes would multiply the data by the number of trees at every level, and nested
`when` expressions for thousands of nodes exceed the JVM's code size limits. Instead, the trees are
sent to the executors and rows are scored without a shuffle. A model too large to send at once is
split into parts, with one pass over the data per part.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

from wattsleuth.models.leaf_index import LeafIndex
from wattsleuth.operators.selection import known_value, label, require_features
from wattsleuth.sources import scratch


@dataclass(frozen=True)
class NodeModel:
    """A forest or boosted model. Each callable in `parts` loads a subset of its trees.

    Missing values go right at every split, unless `refuses_missing` is set to reject them.
    """

    kind: str
    features: tuple[str, ...]
    base_margin: float
    tree_count: int
    parts: Sequence[Callable[[], LeafIndex]]
    refuses_missing: bool = False

    def score(self, df: DataFrame) -> DataFrame:
        """Add the violation `probability` and `predicted`, which is 1 if it exceeds 0.5."""
        if self.kind == "forest":
            value_col, probability = "share", col("_votes") / self.tree_count
            is_flagged = probability > 0.5
        else:
            value_col, margin = "leaf_value", col("_votes") + self.base_margin
            probability = 1 / (1 + exp(-margin))
            is_flagged = margin > 0
        votes_df = self._with_sums(
            df, lambda leaf_index: {"_votes": leaf_index.leaves[value_col]}
        )
        output_cols = {"probability": probability, "predicted": is_flagged.cast("int")}
        return votes_df.withColumns(output_cols).drop("_votes")

    def baseline(self) -> float:
        """Return a forest's prior violation probability, averaged over its root nodes."""
        return (
            sum(float(load().roots.share.sum()) for load in self.parts)
            / self.tree_count
        )

    def with_credits(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add each feature's contribution relative to a forest's `baseline`, as columns `names`."""
        totals_df = self._with_sums(
            df, lambda leaf_index: dict(zip(names, leaf_index.credits.T, strict=True))
        )
        return totals_df.withColumns(
            {name: col(name) / self.tree_count for name in names}
        )

    def leaf_counts(self, df: DataFrame) -> DataFrame:
        """Count rows and violations per leaf by summing per-partition counts."""
        labeled_df = df.select(label().alias("inspected"), *self._inputs(df))
        *loaders, load_last = self.parts
        count_dfs = [scratch.materialize(load().counts(labeled_df)) for load in loaders]
        return (
            reduce(DataFrame.unionByName, count_dfs, load_last().counts(labeled_df))
            .groupBy("tree_id", "node_id")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("violations").alias("violations"),
            )
        )

    def _inputs(self, df: DataFrame) -> list[Column]:
        require_features(df, self.features)
        if self.refuses_missing:
            return [known_value(name) for name in self.features]
        return [col(name).cast("double") for name in self.features]

    def _with_sums(
        self,
        df: DataFrame,
        get_leaf_values: Callable[[LeafIndex], Mapping[str, Sequence[float]]],
    ) -> DataFrame:
        """Add a column per named leaf value, summed over each row's leaves across all trees."""
        feature_cols = self._inputs(df)
        for part_idx, load in enumerate(self.parts):
            leaf_index = load()
            leaf_values = get_leaf_values(leaf_index)
            sums = {name: col("_sums")[name] for name in leaf_values}
            if part_idx > 0:
                df = scratch.materialize(df)
                sums = {name: col(name) + total for name, total in sums.items()}
            df = df.withColumn("_sums", leaf_index.totals(feature_cols, leaf_values))
            df = df.withColumns(sums).drop("_sums")
        return df
