"""Ingest each extract file exactly once as it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, substring_index, xxhash64
from pyspark.sql.streaming import StreamingQuery

from wattsleuth.sources import extracts, scratch
from wattsleuth.sources.tables import AppendTable, KeyedTable
from wattsleuth.streaming.batches import for_each_batch

FILES_PER_BATCH = 10_000


class ExtractIngest:
    """Appends typed rows to `readings`, and unusable files and lines with extra fields to `quarantine`.

    Files arrive whole, so a file-level `ledger` is enough to detect duplicate deliveries,
    however late they arrive. No per-line state is kept.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.readings = AppendTable(spark, f"{folder}/readings")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")
        self.ledger = KeyedTable(spark, f"{folder}/ledger", key=["delivery"])

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Ingest a stream of lines. Files must not be split across batches or renamed."""
        return for_each_batch(lines_df, self.apply, self.folder, every)

    def watch(self, landing_path: str, every: str | None = None) -> StreamingQuery:
        """Recursively ingest text files arriving under `landing_path`, named by their relative path.

        A file with the same base name and content as an earlier one is a duplicate, in any directory.
        """

        def ingest_files(batch_df: DataFrame, batch_id: int) -> None:
            # Only paths are streamed, at most FILES_PER_BATCH per batch. Contents are read in blocks.
            paths = [
                extracts.GLOB_CHARACTERS.sub(r"\\\g<0>", row.path)
                for row in batch_df.collect()
            ]
            if paths:
                lines_df = extracts.number_lines(
                    self.spark.read.text(paths), landing_path
                )
                headers_df = extracts.parse_file_headers(lines_df).join(
                    _deduplicate_files(lines_df), "file_name"
                )
                self._ingest(lines_df, headers_df, batch_id)

        file_stream_df = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH)
            .load(landing_path)
        )
        return for_each_batch(
            file_stream_df.select("path"), ingest_files, self.folder, every
        )

    def apply(self, lines_df: DataFrame, batch_id: int) -> None:
        """Ingest one batch of lines."""
        headers_df = extracts.parse_file_headers(lines_df).withColumn(
            "delivery", col("file_name")
        )
        self._ingest(lines_df, headers_df, batch_id)

    def _ingest(
        self, lines_df: DataFrame, headers_df: DataFrame, batch_id: int
    ) -> None:
        if self.ledger.exists(before=batch_id):
            headers_df = headers_df.join(
                self.ledger.read(before=batch_id), "delivery", "left_anti"
            )
        headers_df = scratch.materialize(headers_df)
        matched_df = extracts.match_headers(lines_df, headers_df)
        self.readings.append(extracts.read_readings(matched_df), batch_id)
        self.quarantine.append(extracts.get_skipped_lines(matched_df), batch_id)
        self.ledger.upsert(
            headers_df.select("delivery", "file_name", "is_usable"), batch_id
        )


def _deduplicate_files(lines_df: DataFrame) -> DataFrame:
    """Return the first file by name for each `delivery` key (base name plus content checksum)."""
    checksum = F.hex(bit_xor(xxhash64("line_no", "line_text")))
    delivery_key = concat_ws("#", substring_index("file_name", "/", -1), checksum)
    file_keys_df = lines_df.groupBy("file_name").agg(delivery_key.alias("delivery"))
    return file_keys_df.groupBy("delivery").agg(F.min("file_name").alias("file_name"))
