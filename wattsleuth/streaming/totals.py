"""Streaming aggregations whose running totals are upserted into tables for other jobs to query.

These reuse the batch operators. Spark partially aggregates each micro-batch before the shuffle,
so collective accounts do not cause skew. Only the totals that changed are written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wattsleuth.operators.accounts import ACCOUNT_KEY, build_incremental_profile
from wattsleuth.operators.cohort import (
    VIOLATOR_COHORT,
    Cohort,
    count_violations_per_account,
)
from wattsleuth.operators.monitoring import OFFICE_MONTH_KEY, compute_monthly_totals
from wattsleuth.operators.skew import has_key
from wattsleuth.sources.tables import AppendTable, KeyedTable
from wattsleuth.streaming.batches import for_each_batch

# Per-account state never expires, so store it on disk in RocksDB with changelog checkpointing.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class _StreamingAggregate:
    """A streaming aggregate whose changed rows are upserted into `table` after each batch."""

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]):
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/table", key)

    def _mirror(
        self,
        totals_df: DataFrame,
        every: str | None,
        delete_where: Column | None = None,
    ) -> StreamingQuery:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.table.has_batch(batch_id):
                # Already written, but the batch must still be computed to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.table.upsert(batch_df, batch_id, delete_where)

        for name, value in STATE_STORE_CONFIG.items():
            if totals_df.sparkSession.conf.get(name, None) is None:
                totals_df.sparkSession.conf.set(name, value)
        return for_each_batch(
            totals_df, upsert_batch, self.folder, every, output_mode="update"
        )


class AccountProfiles(_StreamingAggregate):
    """Maintains each account's running statistics and spike threshold."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ACCOUNT_KEY)

    def start(self, readings: DataFrame, every: str | None = None) -> StreamingQuery:
        return self._mirror(build_incremental_profile(readings), every)


class CohortMembers(_StreamingAggregate):
    """Maintains the violator cohort, adding and removing accounts as violations accumulate."""

    def __init__(
        self, spark: SparkSession, folder: str, cohort: Cohort = VIOLATOR_COHORT
    ):
        super().__init__(spark, folder, ACCOUNT_KEY)
        self.cohort = cohort

    def start(self, readings: DataFrame, every: str | None = None) -> StreamingQuery:
        totals_df = count_violations_per_account(readings, self.cohort)
        candidates_df = totals_df.filter(col("violations") >= self.cohort.fewest)
        return self._mirror(candidates_df, every, delete_where=~col("in_cohort"))


class MonthlyTotals(_StreamingAggregate):
    """Maintains totals per office and billing month, and quarantines rows missing either key."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, OFFICE_MONTH_KEY)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine/table")

    def start(self, readings: DataFrame, every: str | None = None) -> StreamingQuery:
        return self._mirror(compute_monthly_totals(readings), every)

    def start_quarantine(
        self, readings: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        invalid_df = readings.filter(~has_key(OFFICE_MONTH_KEY))
        return for_each_batch(
            invalid_df, self.quarantine.append, f"{self.folder}/quarantine", every
        )
