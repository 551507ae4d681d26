"""Shared streaming helpers for reading the source and writing micro-batches to stored tables.

Each job keeps its checkpoint and tables in one directory, and resumes when restarted on that
directory. Spark replays an unfinished batch with the same ID and rows; tables skip IDs they have
already committed, and jobs read the table state from before the batch. This gives exactly-once
results regardless of when a job stops.

No job uses a watermark. Readings arrive months late and some have a mistyped year, so rows must not
be dropped as late data. Spark's state is per account or per office and month, never per reading.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattsleuth.sources import files, scratch
from wattsleuth.sources.readings import normalize_readings

POLL_SECONDS = 5


def load_readings_stream(
    spark: SparkSession, landing_path: str, labelled: bool = True
) -> DataFrame:
    """Stream typed readings from a Parquet landing directory. Schema inference needs an existing file."""
    files.require_exists(spark, landing_path, "landing folder")
    schema = spark.read.parquet(landing_path).schema
    return normalize_readings(
        spark.readStream.schema(schema).parquet(landing_path), labelled
    )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs every `trigger_interval` or, if None, processes available data and stops."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_in_scratch_scope)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
