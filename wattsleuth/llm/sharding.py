"""Partition a corpus into contiguous shards of approximately equal byte size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, octet_length

from wattsleuth.llm.frames import constant_array, text_or_empty
from wattsleuth.llm.ordering import document_order, with_global_rank


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add `size`, `byte_offset`, `shard` and `slot` (the zero-based index within the shard).

    Documents are ordered by id and sized as their UTF-8 byte length plus one. The total byte range
    is split evenly, and each document is assigned to the shard containing its midpoint, so a shard
    deviates from its target size by at most the largest document. A document larger than the
    target size may leave a shard empty.

    Null or empty text has size 1, null ids sort last, ties on id are broken by a hash of the
    text, and each duplicate row gets its own slot. Other columns pass through.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sized = docs.withColumn("size", octet_length(text_or_empty()).cast("long") + 1)
    ranked, total_size = with_global_rank(
        sized, document_order(), "slot", weight="size", prefix="byte_offset"
    )

    twice_midpoint = (2 * col("byte_offset") + col("size")).cast("decimal(20,0)")
    shard = call_function(
        "div", twice_midpoint * num_shards, lit(2 * max(total_size, 1))
    )
    ranked = ranked.withColumn("shard", shard.cast("int"))

    min_ranks = dict(ranked.groupBy("shard").agg(F.min("slot")).collect())
    shard_offsets = constant_array(
        (min_ranks.get(idx, 0) for idx in range(num_shards)), "long"
    )
    return ranked.withColumn("slot", col("slot") - shard_offsets[col("shard")])


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Multiple tasks can write to each shard."""
    sharded = assign_shards(docs, num_shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)
