"""Cluster near-duplicate embeddings by cosine similarity, prefiltering pairs on binary codes.

Large labels are first bucketed by random-hyperplane LSH. Each bucket is split into blocks, and each
pair of blocks forms a tile. Tiles are prefiltered using only the codes, so full vectors are shuffled
only for candidate matches. A tile emits match counts and a spanning forest rather than every pair.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wattsleuth.llm.batches import list_column, rebatch_by_group
from wattsleuth.llm.components import local_connected_components, with_component_ids
from wattsleuth.llm.frames import (
    checkpoint,
    partition_and_sort_by,
    join_lookup,
    unused_column_name,
)
from wattsleuth.llm.vector_codes import CODE_SCHEMA, Codes, Quantizer, unit_vectors

BUCKET_KEYS = ["space", "band", "key"]
TILE_KEYS = [*BUCKET_KEYS, "row", "column"]
# Up to this many blocks, an all-pairs comparison within a label shuffles fewer rows than LSH would.
MAX_UNSPLIT_BLOCKS = 8
# Approximate per-cosine speedup of a matrix multiplication over computing pairs individually.
MATMUL_SPEEDUP = 256


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Similarity threshold and partitioning settings for the near-duplicate search.

    `miss_rate` bounds the false negative rate for pairs exactly at the threshold; more similar
    pairs are missed less often. A task compares two blocks of about `block_rows` vectors at a time.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-6
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("the threshold and the miss rate must lie between 0 and 1")

    def band_keys(self, vectors: np.ndarray, num_planes: int) -> np.ndarray:
        """Return each vector's LSH bucket keys, using enough bands for similar pairs to collide."""
        if num_planes == 0:
            return np.zeros((len(vectors), 1), np.int64)
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** num_planes
        num_bands = math.ceil(
            math.log(self.miss_rate / 2) / math.log1p(-collision_prob)
        )
        normals = np.random.default_rng(self.seed + 1).normal(
            size=(vectors.shape[1], num_bands * num_planes)
        )
        sign_bits = (vectors @ normals > 0).reshape(len(vectors), num_bands, num_planes)
        return sign_bits @ (1 << np.arange(num_planes))


def find_near_duplicate_vectors(
    vectors: DataFrame, search: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Add `n_links`, `component_id` (the smallest `vec_id` in the connected component) and `kept`.

    Two rows match if they have the same `label`, the same `embedding` length, and a cosine
    similarity at or above the threshold in double precision. Rows with a null label never match,
    nor do vectors that are null, empty, all zero, or contain a null or non-finite element.

    Identical vectors are searched once but counted per row, so exact duplicates match each other.
    A row with a null id is kept only if all ids in its component are null. Other columns pass through.
    """
    distinct_vectors = checkpoint(
        vectors.filter(_is_valid_embedding())
        .groupBy("label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").cast("long").alias("first_id"))
        .withColumns({"digest": _vector_digest(), "length": size("embedding")})
        .withColumn("node", monotonically_increasing_id())
    )
    matches = _find_tile_matches(_encode(distinct_vectors, search), search)
    degrees = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = coalesce("partners", lit(0)) + col("copies") - 1
    lookup_df = checkpoint(
        with_component_ids(distinct_vectors.drop("embedding"), matches)
        .join(degrees, "node", "left")
        .select("digest", n_links.alias("n_links"), "component_id")
    )

    temp_col = unused_column_name(vectors)
    lookup_result = col(temp_col)
    vec_id = col("vec_id").cast("long")
    component_id = when(lookup_result.isNull(), vec_id).otherwise(
        lookup_result["component_id"]
    )
    columns = {
        "n_links": coalesce(lookup_result["n_links"], lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(vec_id),
    }
    return (
        join_lookup(vectors, _vector_digest(), lookup_df, temp_col)
        .withColumns(columns)
        .drop(temp_col)
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return coalesce(is_valid, lit(False))


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and embedding."""
    hash_inputs = _is_valid_embedding(), "label", "embedding"
    return struct(
        *(xxhash64(lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    )


def _encode(distinct_vectors: DataFrame, search: EmbeddingDedupConfig) -> DataFrame:
    """Add `space` (one id per label and length), the binary code columns and the LSH bucket `keys`."""
    num_blocks = col("count") / search.block_rows
    num_planes = when(
        num_blocks > MAX_UNSPLIT_BLOCKS, ceil(log2(num_blocks))
    ).otherwise(0)
    space_sizes = distinct_vectors.groupBy("label", "length").count()
    spaces = checkpoint(
        space_sizes.withColumns(
            {"planes": num_planes, "space": monotonically_increasing_id()}
        )
    )
    passthrough_cols = ["node", "space", "copies", "embedding"]
    df = distinct_vectors.join(spaces, ["label", "length"]).select(
        *passthrough_cols, "length", "planes"
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_quantizer = cache(partial(Quantizer, seed=search.seed))
        for batch in batches:
            sorted_batch = batch.sort_by(
                [("length", "ascending"), ("planes", "ascending")]
            )
            for chunk, groups in rebatch_by_group([sorted_batch], ["length", "planes"]):
                for group in groups:
                    vectors = unit_vectors(chunk["embedding"][group])
                    keys = search.band_keys(
                        vectors, chunk["planes"][group.start].as_py()
                    )
                    row_indices = np.repeat(np.arange(len(keys)), keys.shape[1])
                    columns = {name: chunk[name][group] for name in passthrough_cols}
                    columns.update(
                        get_quantizer(vectors.shape[1]).encode(vectors).columns()
                    )
                    columns.update(
                        keys=list_column(keys.ravel(), row_indices, len(keys))
                    )
                    yield pa.record_batch(columns)

    schema = f"{df.select(*passthrough_cols).schema.toDDL()}, {CODE_SCHEMA}, keys array<long>"
    return checkpoint(df.mapInArrow(encode_batches, schema))


def _find_tile_matches(
    encoded_df: DataFrame, search: EmbeddingDedupConfig
) -> DataFrame:
    """Return each matched `node` per tile, with its match count (`partners`) and local `root`."""

    def map_tiles(
        assignments: DataFrame, payloads: DataFrame, tile_fn: Callable, schema
    ) -> DataFrame:
        def process_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, tile_slices in rebatch_by_group(batches, TILE_KEYS):
                yield pa.concat_batches(
                    [
                        tile_fn(batch[rows].sort_by("node"), search)
                        for rows in tile_slices
                    ]
                )

        tiles = partition_and_sort_by(
            assignments.join(payloads.drop("space"), "node"), *TILE_KEYS
        )
        return checkpoint(tiles.mapInArrow(process_batches, schema))

    assignments = _assign_tiles(encoded_df, search.block_rows)
    candidates = map_tiles(
        assignments,
        encoded_df.drop("embedding", "copies"),
        _prefilter_tile,
        assignments.schema,
    )
    return map_tiles(
        candidates, encoded_df, _verify_tile, "node long, root long, partners long"
    )


def _assign_tiles(encoded_df: DataFrame, block_rows: int) -> DataFrame:
    """Assign each vector a `block` per bucket and replicate it to every tile that uses that block."""
    members = encoded_df.select(
        "node", "space", posexplode("keys").alias("band", "key")
    )
    bucket_sizes = members.groupBy(*BUCKET_KEYS).count().filter("count > 1")
    block_counts = checkpoint(
        bucket_sizes.select(
            *BUCKET_KEYS, ceil(col("count") / block_rows).alias("blocks")
        )
    )
    return (
        members.join(block_counts, BUCKET_KEYS)
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"row": least("block", "other"), "column": greatest("block", "other")}
        )
        .select(*TILE_KEYS, "block", "node")
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, search: EmbeddingDedupConfig
) -> tuple[np.ndarray, ...]:
    """Return a tile's left and right row indices, and the candidate pairs as indices into them."""
    band, row, column = (tile[name][0].as_py() for name in ("band", "row", "column"))
    codes = Codes.from_columns(tile)
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == row)
    right = np.flatnonzero(blocks == column)
    cutoffs = codes.cutoffs(search.threshold, search.miss_rate / 2).astype(np.float32)
    src, dst = np.nonzero(codes.estimates(left, right) >= cutoffs[left, None])
    # Deduplicate pairs: keep one ordering, and only in the first band where the pair collides.
    keep_mask = (src < dst) | (row != column)
    for keys in tile["keys"].flatten().to_numpy().reshape(len(tile), -1).T[:band]:
        src, dst = src[keep_mask], dst[keep_mask]
        keep_mask = keys[left[src]] != keys[right[dst]]
    return left, right, src[keep_mask], dst[keep_mask]


def _prefilter_tile(
    tile: pa.RecordBatch, search: EmbeddingDedupConfig
) -> pa.RecordBatch:
    left, right, src, dst = _find_candidate_pairs(tile, search)
    is_candidate = np.zeros(len(tile), bool)
    is_candidate[left[src]] = is_candidate[right[dst]] = True
    return tile.select([*TILE_KEYS, "block", "node"]).filter(is_candidate)


def _verify_tile(tile: pa.RecordBatch, search: EmbeddingDedupConfig) -> pa.RecordBatch:
    left, right, src, dst = _find_candidate_pairs(tile, search)
    vectors = unit_vectors(tile["embedding"])
    if len(src) * MATMUL_SPEEDUP > len(left) * len(right):
        similarities = (vectors[left] @ vectors[right].T)[src, dst]
    else:
        similarities = np.einsum("ij,ij->i", vectors[left[src]], vectors[right[dst]])
    is_match = similarities >= search.threshold
    src = left[src[is_match]]
    dst = right[dst[is_match]]

    num_rows = len(tile)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(src, copies[dst], num_rows) + np.bincount(
        dst, copies[src], num_rows
    )
    roots = nodes[local_connected_components(num_rows, src, dst)]
    matches = pa.record_batch(
        {"node": nodes, "root": roots, "partners": degrees.astype(np.int64)}
    )
    return matches.filter(degrees > 0)
