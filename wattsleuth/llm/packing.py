"""Pack tokenized documents into training sequences with little padding and few document splits."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from wattsleuth.llm.batches import (
    binary_from_offsets,
    lengths_to_offsets,
    ragged,
    iter_text_chunks,
)
from wattsleuth.llm.cutting_stock import Pattern, plan_patterns
from wattsleuth.llm.frames import checkpoint
from wattsleuth.llm.ordering import with_global_rank
from wattsleuth.llm.tokens import ENCODING_CHUNK, ID_TYPE, shared_encoder

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, text_hash long, token_ids binary"
SLOT_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_sequence")


@dataclass(frozen=True)
class Packing:
    """Packing result, held as two tables with the join key `piece`.

    `pieces` has `doc_id`, `start` (offset in the document), `length`, `doc_tokens` and `token_ids`
    (little-endian uint32). `placements` has `sequence_id` and `offset`, contiguous from 0.
    """

    pieces: DataFrame
    placements: DataFrame

    def placed_pieces(self) -> DataFrame:
        return self.pieces.join(self.placements, "piece").drop("piece")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    classes: int = 512,
) -> Packing:
    """Pack each document's tokens, followed by `end_id`, into sequences of `capacity` tokens.

    Only documents longer than a sequence are split, into full sequences and a remainder. Lengths
    are rounded up into at most `classes` size buckets, and the plan uses only their histogram; more
    buckets reduce padding but slow down planning. Pieces are then ranked by size, and each pattern
    is assigned a range of ranks. Token ids are not shuffled until sequences are requested.

    Null or empty text produces a piece containing only `end_id`. Every row is packed, even if its
    id is null or duplicated; ties in size are broken by id. Other columns are ignored, and empty
    input produces no sequences.
    """
    classes = min(classes, capacity)
    pieces = _tokenize_into_pieces(docs, tokenizer_path, end_id, capacity)
    size_bucket = ceil(col("length") * classes / capacity)
    bucketed_df = pieces.drop("token_ids").withColumn("size", size_bucket)
    patterns = plan_patterns(
        dict(bucketed_df.groupBy("size").count().collect()), classes
    )

    sort_keys = ["size", asc_nulls_last("doc_id"), "text_hash", "start"]
    sequence_window = Window.partitionBy("sequence_id").orderBy("rank")
    placements = (
        with_global_rank(bucketed_df, sort_keys, "rank")
        .rows.join(broadcast(_slots(docs.sparkSession, patterns)), "size")
        .filter("first_rank <= rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select("piece", "sequence_id", "offset")
    )
    return Packing(pieces.drop("text_hash"), placements)


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id`: padded `token_ids`, `doc_ids` and `lengths`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    padding = lit(np.full(capacity, pad_id, ID_TYPE).tobytes())
    token_ids = aggregate(
        "content.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    grouped_df = placed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("content")
    )
    return grouped_df.select(
        "sequence_id",
        substring(concat(token_ids, padding), 1, capacity * ID_TYPE.itemsize).alias(
            "token_ids"
        ),
        col("content.doc_id").alias("doc_ids"),
        col("content.length").alias("lengths"),
    )


def _tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    encode = shared_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, **ENCODING_CHUNK):
            token_ids, offsets = encode(chunk["text"], end_id)
            doc_lengths = np.diff(offsets)
            doc_indices, piece_indices = ragged(-(-doc_lengths // capacity))
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "text_hash": chunk["text_hash"].take(doc_indices),
                    "token_ids": binary_from_offsets(
                        token_ids, lengths_to_offsets(piece_lengths)
                    ),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    pieces = texts.mapInArrow(tokenize_and_split, PIECE_SCHEMA)
    return checkpoint(pieces.withColumn("piece", monotonically_increasing_id()))


def _slots(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Build a lookup table of rank ranges per pattern and size, bounded by the number of sizes."""
    allocations_by_size = defaultdict(list)
    next_sequence_id = 0
    for pattern in patterns:
        for size, count in pattern.counts.items():
            allocations_by_size[size].append((count, pattern.bins, next_sequence_id))
        next_sequence_id += pattern.bins
    slots, next_rank = [], 0
    for size in sorted(allocations_by_size):
        for count, bins, first_sequence in allocations_by_size[size]:
            slots.append(
                (size, next_rank, next_rank + count * bins, count, first_sequence)
            )
            next_rank += count * bins
    columns = np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(SLOT_COLUMNS, columns))))
