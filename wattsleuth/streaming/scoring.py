"""Score readings as they arrive.

Account histories are stored in tables and combined with each micro-batch, which is then passed to
the batch feature operators. A per-key stateful function would cause skew by sending all of a
collective account's rows in a batch to one task, and would duplicate the feature logic.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    isnull,
    lit,
    row_number,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from wattsleuth.operators.accounts import ACCOUNT_KEY
from wattsleuth.operators.features import (
    WINDOW_SIZE,
    basic_features,
    unlabelled_features,
)
from wattsleuth.operators.metrics import flagged_percent
from wattsleuth.operators.skew import SkewAwareLookup
from wattsleuth.schema import BASIC_FEATURES
from wattsleuth.sources import scratch
from wattsleuth.sources.tables import AppendTable, KeyedTable
from wattsleuth.streaming.batches import for_each_batch

Scorer = Callable[[DataFrame], DataFrame]


def _read_account_history(
    table: KeyedTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Read `table` as it was before `batch_id`, filtered to the accounts in `batch_df`."""
    accounts = SkewAwareLookup(batch_df.select("ca").distinct(), ACCOUNT_KEY)
    return table.read(
        before=batch_id, only=lambda df: accounts.filter(df, identity=table.key)
    )


class LabelledScoring:
    """Scores each incoming row once and writes it to the append-only `predictions` table.

    Rows must arrive in ascending `row_no` order. The features use a six-row lookback window, so
    `tails` stores only the last six rows per account. `score` is a model's `score` method.
    """

    def __init__(self, spark: SparkSession, folder: str, score: Scorer):
        self.folder, self.score = folder, score
        self.predictions = AppendTable(spark, f"{folder}/predictions")
        self.tails = KeyedTable(spark, f"{folder}/tails", key=ACCOUNT_KEY)

    def start(self, readings: DataFrame, every: str | None = None) -> StreamingQuery:
        return for_each_batch(readings, self.apply, self.folder, every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score a micro-batch of readings and upsert each account's latest rows into `tails`."""
        tail_cols = ["row_no", "kwh_total", "inspected"]
        df = batch_df.select("ca", *tail_cols, "period", lit(True).alias("is_new"))
        if self.tails.exists(before=batch_id):
            history_df = _read_account_history(self.tails, batch_df, batch_id).select(
                "ca", inline("tail")
            )
            df = scratch.materialize(
                df.unionByName(history_df, allowMissingColumns=True)
            )

        features_df = basic_features(df).filter("is_new")
        scored_df = self.score(
            features_df.select("row_no", "ca", "period", *BASIC_FEATURES, "inspected")
        )
        self.predictions.append(scored_df, batch_id)

        # Spark also applies this per-account row limit before the shuffle.
        recency_rank = row_number().over(
            Window.partitionBy("ca").orderBy(desc("row_no"))
        )
        ranked_df = df.filter(col("ca").isNotNull()).withColumn("age", recency_rank)
        tail = collect_list(struct(*tail_cols)).alias("tail")
        self.tails.upsert(
            ranked_df.filter(col("age") <= WINDOW_SIZE).groupBy("ca").agg(tail),
            batch_id,
        )


class DetectionRates:
    """Maintains `predictions` for unlabelled readings and their monthly counts in `months`.

    A new reading changes its account's spike threshold, so every account in a batch is rescored
    over its full history, regardless of arrival order. Only new rows and changed predictions are
    written, and the monthly counts are updated incrementally from those changes.
    """

    def __init__(self, spark: SparkSession, folder: str, score: Scorer):
        self.folder, self.score = folder, score
        self.predictions = KeyedTable(spark, f"{folder}/predictions", key=["row_no"])
        self.months = KeyedTable(spark, f"{folder}/months", key=["period"])

    def start(self, readings: DataFrame, every: str | None = None) -> StreamingQuery:
        return for_each_batch(readings, self.apply, self.folder, every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score a micro-batch, upsert new and changed predictions and update the monthly counts."""
        self.predictions.upsert(self._revisions(batch_df, batch_id), batch_id)
        self.months.upsert(self._counts(batch_id), batch_id)

    def _revisions(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return new and changed predictions, with the prior value (null if new) in `replaces`."""
        reading_cols = ["row_no", "ca", "period", "kwh_total"]
        df = batch_df.select(*reading_cols, lit(None).cast("int").alias("replaces"))
        if self.predictions.exists(before=batch_id):
            history_df = _read_account_history(self.predictions, batch_df, batch_id)
            previous_df = history_df.select(
                *reading_cols, col("predicted").alias("replaces")
            )
            df = scratch.materialize(df.unionByName(previous_df))
        scored_df = self.score(
            unlabelled_features(df.withColumn("as_read", col("kwh_total")))
        )
        changed_df = scored_df.filter(~col("predicted").eqNullSafe(col("replaces")))
        raw_kwh_df = changed_df.withColumn("kwh_total", col("as_read"))
        return raw_kwh_df.select(*reading_cols, "predicted", "replaces")

    def _counts(self, batch_id: int) -> DataFrame:
        """Compute the monthly counts by adding a batch's deltas to the previous totals."""
        deltas_df = self.predictions.changes(batch_id).select(
            "period",
            isnull("replaces").cast("bigint").alias("row_count"),
            (col("predicted") - coalesce("replaces", lit(0))).alias("flagged"),
        )
        if self.months.exists(before=batch_id):
            deltas_df = deltas_df.unionByName(
                self.months.read(before=batch_id).select(*deltas_df.columns)
            )
        return (
            deltas_df.filter(col("period").isNotNull())
            .groupBy("period")
            .agg(
                F.sum("row_count").alias("row_count"), F.sum("flagged").alias("flagged")
            )
            .select("*", flagged_percent())
        )
