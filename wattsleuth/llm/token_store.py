"""A tokenized corpus on disk that can be read, counted and searched without a separate index.

`shards/` has one compressed Parquet file per shard, with a single row: the wavelet matrix of the
shard's token ids (`n_tokens`, `planes`, `ranks`) and its documents (`doc_ids`, `doc_offsets`).
Each task writes one partition (`part`) of consecutive shards; `part_start` is a shard's token
offset within it. `manifest/` is written last and has the token count of each partition. That is
enough to compute every shard's global offset, so reading a store never shuffles it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from wattsleuth.llm.batches import (
    binary_from_offsets,
    lengths_to_offsets,
    iter_text_chunks,
)
from wattsleuth.llm.frames import constant_array, store
from wattsleuth.llm.ordering import document_order, range_partition_and_sort
from wattsleuth.llm.tokens import ENCODING_CHUNK, ID_TYPE, shared_encoder
from wattsleuth.llm.wavelet import WaveletMatrix

SHARD_SCHEMA = (
    "part_start long, n_tokens long, planes binary, ranks binary, "
    "doc_ids array<long>, doc_offsets array<long>"
)
MANIFEST_SCHEMA = "part int, n_tokens long"


class Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    def locate(self, positions: np.ndarray) -> dict:
        """Map shard-local positions to corpus `position`, `doc_id` and `offset` columns."""
        doc_indices = np.searchsorted(self.doc_offsets, positions, "right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.doc_offsets[doc_indices],
        }


class TokenStore:
    """Reader for the token store at `path`. Every query maps over the shards."""

    def __init__(self, spark: SparkSession, path: str):
        part_sizes = dict(
            spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest").collect()
        )
        part_ids = range(max(part_sizes, default=0) + 1)
        self._part_offsets = lengths_to_offsets(
            [part_sizes.get(part, 0) for part in part_ids]
        )
        start = constant_array(self._part_offsets, "long")[col("part")] + col(
            "part_start"
        )
        shards_df = spark.read.schema(f"{SHARD_SCHEMA}, part int").parquet(
            f"{path}/shards"
        )
        self.shards = shards_df.withColumn("start", start)

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `token_ids` (little-endian uint32)."""

        def decode_documents(shard: Shard) -> Iterator[dict]:
            token_ids = shard.matrix.decode().astype(ID_TYPE)
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
                "token_ids": binary_from_offsets(token_ids, shard.doc_offsets),
            }

        return _map_shards(
            self.shards,
            decode_documents,
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the `token`, `doc_id` and `offset` at each in-range corpus `position`.

        Partitions that contain none of the positions are pruned from the scan.
        """
        requested = np.unique(np.array(positions, np.int64))
        part_ids = np.flatnonzero(
            np.diff(np.searchsorted(requested, self._part_offsets))
        )
        shards_df = self.shards.filter(col("part").isin(part_ids.tolist()))

        def read_tokens(shard: Shard) -> Iterator[dict]:
            low, high = np.searchsorted(
                requested, [shard.start, shard.start + shard.matrix.length]
            )
            local_positions = requested[low:high] - shard.start
            yield {
                "token": shard.matrix.access(local_positions),
                **shard.locate(local_positions),
            }

        return _map_shards(
            shards_df,
            read_tokens,
            "token long, position long, doc_id long, offset long",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return each requested `token` with its number of `occurrences`."""
        requested = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard) -> Iterator[dict]:
            token_counts = [shard.matrix.count(token) for token in requested.tolist()]
            yield {"token": requested, "found": np.array(token_counts, np.int64)}

        shard_counts_df = _map_shards(
            self.shards, count_tokens, "token long, found long"
        )
        return shard_counts_df.groupBy("token").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, tokens: Sequence[int]) -> DataFrame:
        """Return every `position` of each requested `token`, with its `doc_id` and `offset`."""
        requested = sorted(set(map(int, tokens)))

        def find_occurrences(shard: Shard) -> Iterator[dict]:
            for token in requested:
                local_positions = shard.matrix.occurrences(token)
                yield {
                    "token": np.full(len(local_positions), token),
                    **shard.locate(local_positions),
                }

        return _map_shards(
            self.shards,
            find_occurrences,
            "token long, position long, doc_id long, offset long",
        )


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 21,
) -> TokenStore:
    """Tokenize documents in id order, each followed by `end_id`, into a new store at `path`.

    A shard holds whole documents and is flushed once it reaches `shard_tokens` tokens, so a very
    long text produces an oversized shard. A null or empty text encodes to just `end_id`. Null ids
    sort last, ties on id are broken by a hash of the text, and duplicate rows are kept. Other
    columns are ignored, and empty input produces a store with no shards.
    """
    spark = docs_df.sparkSession
    encode = shared_encoder(spark, tokenizer_path)

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids = []
        token_arrays = []
        part_start = 0
        n_tokens = 0
        for chunk in iter_text_chunks(batches, **ENCODING_CHUNK):
            ids, offsets = encode(chunk["text"], end_id)
            for doc_id, tokens in zip(
                chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                doc_ids.append(doc_id)
                token_arrays.append(tokens)
                n_tokens += len(tokens)
                if n_tokens >= shard_tokens:
                    yield _build_shard_row(part_start, doc_ids, token_arrays)
                    doc_ids = []
                    token_arrays = []
                    part_start = part_start + n_tokens
                    n_tokens = 0
        if token_arrays:
            yield _build_shard_row(part_start, doc_ids, token_arrays)

    sorted_df = range_partition_and_sort(
        docs_df.select("doc_id", "text"), document_order()
    )
    encoded_df = sorted_df.mapInArrow(build_shards, SHARD_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    shards_df = store(encoded_df, f"{path}/shards", maxRecordsPerFile=1)
    store(
        shards_df.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")),
        f"{path}/manifest",
    )
    return TokenStore(spark, path)


def _map_shards(
    shards_df: DataFrame, shard_fn: Callable[[Shard], Iterator[dict]], schema: str
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from map(pa.record_batch, shard_fn(_open_shard(row)))

    return shards_df.mapInArrow(map_partition, schema)


def _build_shard_row(
    part_start: int, doc_ids: list[int | None], token_arrays: list[np.ndarray]
) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.concatenate(token_arrays))
    return pa.record_batch(
        {
            "part_start": [part_start],
            "n_tokens": [matrix.length],
            "planes": [matrix.planes.tobytes()],
            "ranks": [matrix.ranks.tobytes()],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_offsets": [
                lengths_to_offsets([len(tokens) for tokens in token_arrays])
            ],
        }
    )


def _open_shard(row: pa.StructScalar) -> Shard:
    matrix = WaveletMatrix.from_bytes(
        row["n_tokens"].as_py(), row["planes"].as_py(), row["ranks"].as_py()
    )
    doc_offsets = row["doc_offsets"].values.to_numpy()
    return Shard(row["start"].as_py(), row["doc_ids"].values, doc_offsets, matrix)
