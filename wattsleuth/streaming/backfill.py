"""Replay stored rows through a streaming job in multiple deliveries to simulate their arrival."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from wattsleuth.operators.skew import SkewAwareLookup
from wattsleuth.sources import scratch
from wattsleuth.streaming.batches import await_all

DEFAULT_DELIVERY_COUNT = 3


def backfill(
    deliveries: Sequence[DataFrame], *jobs: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Write each delivery to a landing directory in turn, running the jobs to completion after each."""
    spark = deliveries[0].sparkSession
    landing_path = scratch.scratch_path(spark, "landing")
    for delivery_df in deliveries:
        delivery_df.write.mode("append").parquet(landing_path)
        stream_df = spark.readStream.schema(delivery_df.schema).parquet(landing_path)
        await_all(*(start_job(stream_df) for start_job in jobs))


def split_by_key(
    df: DataFrame, key: Column, count: int = DEFAULT_DELIVERY_COUNT
) -> list[DataFrame]:
    """Split `df` into deliveries by an integer key. Rows with the same key share a delivery."""
    return [df.filter(pmod(key, lit(count)) == bucket) for bucket in range(count)]


def split_shuffled(
    df: DataFrame, count: int = DEFAULT_DELIVERY_COUNT
) -> list[DataFrame]:
    """Split `df` into deliveries by a hash of `row_no`, ignoring row order."""
    return split_by_key(df, xxhash64("row_no"), count)


def split_by_row_order(
    df: DataFrame, count: int = DEFAULT_DELIVERY_COUNT
) -> list[DataFrame]:
    """Split `df` into deliveries by ascending `row_no` range."""
    quantiles = [i / count for i in range(1, count)]
    boundaries = df.agg(percentile_approx("row_no", quantiles)).first()[0] or []
    if not boundaries:
        return split_by_key(df, lit(0), count)
    # Simple range predicates are pushed down, so the scan can skip rows from other deliveries.
    lower_bounds = [lit(True), *(col("row_no") > boundary for boundary in boundaries)]
    upper_bounds = [*(col("row_no") <= boundary for boundary in boundaries), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def split_by_file(
    lines_df: DataFrame, count: int = DEFAULT_DELIVERY_COUNT
) -> list[DataFrame]:
    """Split lines into deliveries of whole files. A file's duplicate goes to a different delivery."""
    line_counts_df = lines_df.groupBy("file_name", "line_no").count()
    file_counts_df = line_counts_df.groupBy("file_name").agg(
        F.min("count").alias("times")
    )
    duplicate_lookup = SkewAwareLookup(
        file_counts_df.filter(col("times") > 1), ["file_name"]
    )
    bucket = pmod(xxhash64("file_name"), lit(count))
    unique_df = duplicate_lookup.join(
        lines_df, "left_anti", identity=["line_no"]
    ).withColumn("lot", bucket)
    redelivered_df = duplicate_lookup.filter(lines_df, identity=["line_no"]).distinct()
    bucketed_df = unique_df.unionByName(
        redelivered_df.withColumn("lot", explode(array(bucket, bucket + 1)))
    )
    return [
        df.select(*lines_df.columns)
        for df in split_by_key(bucketed_df, col("lot"), count)
    ]
