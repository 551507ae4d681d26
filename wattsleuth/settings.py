"""Tuning settings read from the Spark session. They affect work distribution, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark configuration entry with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Skewed keys with more than about twice this many rows are split across multiple tasks.
SLICE_ROWS = IntSetting("spark.wattsleuth.sliceRows", 25_000)
# Lookup tables above this row count use a salted shuffle join instead of a broadcast join.
BROADCAST_ROWS = IntSetting("spark.wattsleuth.broadcastRows", 500_000)
# Number of independent model fits, such as cross-validation folds, to run concurrently.
PARALLEL_FITS = IntSetting("spark.wattsleuth.parallelFits", 5)
# Maximum tree nodes sent to the executors at once. Larger models are applied in multiple passes.
MODEL_NODES = IntSetting("spark.wattsleuth.modelNodes", 1_000_000)
