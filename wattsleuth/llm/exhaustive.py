"""Find connected components within groups of any size, without materializing all pairs.

A group that is too large for one task is split into blocks. A few anchor members are replicated to
every block, so a dense group is connected in one linear pass. Members outside its largest component
(the core) are then compared with all other members, block by block. Only pairs within the core are
skipped, since they are already connected.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wattsleuth.llm.batches import rebatch_by_group
from wattsleuth.llm.components import local_connected_components
from wattsleuth.llm.frames import compact_checkpoint, partition_and_sort_by

# Takes two payload columns and returns a boolean matrix of which row pairs match.
Matcher = Callable[[pa.Array, pa.Array], np.ndarray]
ANCHORS = 16
# Small blocks keep the first pass cheap, but tiling replicates the group once per block.
BLOCKS_PER_TILE_SIDE = 8


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return (`node`, `root`) edges that span the components formed by matches within each group.

    `members` has columns `group`, `node` and `load`, the fraction of a block that the node occupies.
    `payloads` has columns `node` and `payload`.
    """
    members = compact_checkpoint(members)
    # Cap the load: extra blocks do not help once a single member fills one side of a tile.
    capped_load = least("load", lit(BLOCKS_PER_TILE_SIDE))
    aggregates = count("*").alias("size"), ceil(F.sum(capped_load)).alias("blocks")
    group_sizes = compact_checkpoint(members.groupBy("group").agg(*aggregates))
    members = members.drop("load").join(group_sizes, "group")
    num_anchors = least(lit(ANCHORS), col("size") / col("blocks") / 4)
    is_anchor = (col("blocks") > 1) & (
        pmod(xxhash64("node", "group"), "size") < num_anchors
    )
    block_ids = when(col("is_anchor"), _all_buckets("blocks")).otherwise(
        array(_hash_bucket("blocks"))
    )
    assignments = members.withColumn("is_anchor", is_anchor).withColumn(
        "block", explode(block_ids)
    )
    first_pass = compact_checkpoint(
        partition_and_sort_by(
            assignments.drop("size").join(payloads, "node"), "group", "block"
        ).mapInArrow(
            partial(_match_within_blocks, matcher),
            "group long, blocks long, node long, root long",
        )
    )
    edges = first_pass.select("node", "root")
    multi_block_df = first_pass.filter(col("blocks") > 1)
    if multi_block_df.isEmpty():
        return edges
    flagged_df = compact_checkpoint(flag_outside_largest_component(multi_block_df))
    tiles = partition_and_sort_by(
        _build_non_core_tiles(flagged_df).join(payloads, "node"),
        "group",
        "row",
        "column",
    )
    return edges.union(
        tiles.mapInArrow(partial(_match_within_tiles, matcher), edges.schema)
    )


def flag_outside_largest_component(multi_block_df: DataFrame) -> DataFrame:
    """Return members of multi-component groups, setting `is_stray` outside the largest component.

    `multi_block_df` has columns `group`, `blocks`, `node` and `root`, with one row per node per block.
    """
    multi_block_df = multi_block_df.withColumn(
        "blocks", ceil(col("blocks") / BLOCKS_PER_TILE_SIDE)
    )
    component_sizes = multi_block_df.groupBy("group", "blocks", "root").count()
    non_core_fraction = 1 - F.max("count") / F.sum("count")
    cores = component_sizes.groupBy("group").agg(
        max_by("root", "count").alias("core"),
        ceil(F.max("blocks") * non_core_fraction).alias("stray_blocks"),
    )
    # Only anchors have multiple roots, and those roots are all anchors. Join last: an aggregation
    # after the join would reuse its partitioning by group and stop AQE from splitting a skewed one.
    return (
        multi_block_df.groupBy("group", "node", "blocks")
        .agg(collect_set("root").alias("roots"))
        .join(compact_checkpoint(cores.filter("stray_blocks > 0")), "group")
        .withColumn("is_stray", ~array_contains("roots", col("core")))
        .drop("roots", "core")
    )


def _hash_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("group", "node"), num_buckets_col)


def _all_buckets(num_buckets_col: str) -> Column:
    return sequence(lit(0), col(num_buckets_col) - 1)


def _build_non_core_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block of non-core members with every block in the same group."""

    def build_side(
        df: DataFrame, row: Column, column: Column, is_left: bool
    ) -> DataFrame:
        tile_cols = (
            row.alias("row"),
            column.alias("column"),
            lit(is_left).alias("is_left"),
        )
        return df.select("group", "node", *tile_cols)

    left = build_side(
        members.filter("is_stray"),
        _hash_bucket("stray_blocks"),
        explode(_all_buckets("blocks")),
        True,
    )
    return left.union(
        build_side(
            members,
            explode(_all_buckets("stray_blocks")),
            _hash_bucket("blocks"),
            False,
        )
    )


def _match_within_blocks(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, blocks in rebatch_by_group(batches, ["group", "block"]):
        nodes = batch["node"].to_numpy()
        payloads = batch["payload"]
        is_anchor = batch["is_anchor"].to_numpy(zero_copy_only=False)
        roots = nodes.copy()
        for block in blocks:
            adjacency = matcher(payloads[block], payloads[block])
            # All blocks in a group share the same anchors, so they select the same most central one.
            centrality = adjacency[:, is_anchor[block]].sum(axis=1) * is_anchor[block]
            order = np.lexsort((nodes[block], -centrality))
            root_indices = local_connected_components(
                len(order), *np.nonzero(adjacency[order][:, order])
            )
            roots[block][order] = nodes[block][order][root_indices]
        yield batch.select(["group", "blocks", "node"]).append_column(
            "root", pa.array(roots)
        )


def _match_within_tiles(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in rebatch_by_group(batches, ["group", "row", "column"]):
        for tile in tiles:
            rows = batch[tile].sort_by("node")
            is_left = rows["is_left"].to_numpy(zero_copy_only=False)
            left = np.flatnonzero(is_left)
            right = np.flatnonzero(~is_left)
            src, dst = matcher(
                rows["payload"].take(left), rows["payload"].take(right)
            ).nonzero()
            roots = local_connected_components(len(rows), left[src], right[dst])
            is_non_root = roots != np.arange(len(rows))
            nodes = rows["node"].to_numpy()
            yield pa.record_batch(
                {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
            )
