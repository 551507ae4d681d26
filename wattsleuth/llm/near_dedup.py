"""Cluster near-duplicate texts with a chosen-path join (Christiani, Pagh and Sivertsen, 2018).

Each tree starts with all texts in one branch. A branch selects a few MinHash functions and assigns
each text to one child per function based on its MinHash value, so two texts collide along an edge
with probability equal to their Jaccard similarity. Branches that are small, or so homogeneous that
splitting would multiply the work, are compared exhaustively. Independent trees increase recall.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from wattsleuth.llm.batches import (
    binary_to_matrix,
    matrix_to_binary,
    binary_from_offsets,
    iter_text_chunks,
    rebatch_by_group,
)
from wattsleuth.llm.components import local_connected_components, with_component_ids
from wattsleuth.llm.exhaustive import find_spanning_edges
from wattsleuth.llm.frames import (
    broadcast_if_small,
    compact_checkpoint,
    partition_and_sort_by,
    join_lookup,
    unused_column_name,
    text_digest,
    text_or_empty,
)
from wattsleuth.llm.shingles import (
    MINHASHES,
    similarity_stddev,
    estimated_similarity,
    compute_shingle_sets,
    minhash_signatures,
    similar_sets,
    pack_sketches,
)
from wattsleuth.llm.words import WORD_PATTERN

SUMMARY_SCHEMA = (
    "digest binary, doc_id long, n_shingles long, signature binary, sketch binary"
)


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity criteria and partitioning settings for the near-duplicate search.

    `recall` is the probability of finding a pair exactly at the threshold; it is higher for more
    similar pairs. Sketches are compared for up to `leaf_size` texts at a time, and full shingle
    sets in blocks of about `block_texts` texts or `block_shingles` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 1024
    block_texts: int = 96
    block_shingles: int = 1 << 17

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "needs a threshold in (0, 1], a recall in (0, 1) and some words"
            )

    @property
    def fan_out(self) -> int:
        """Edges per branch needed for a similar pair to be likely to collide at any depth."""
        return math.ceil(1.5 / self.threshold)

    @property
    def trees(self) -> int:
        """Number of trees needed to use at most half of the false negative budget, `1 - recall`."""
        miss_prob = 1e-12
        for _ in range(200):
            miss_prob = (1 - self.threshold * (1 - miss_prob)) ** self.fan_out
        return math.ceil(
            math.log((1 - self.recall) / 2) / math.log(max(miss_prob, 1e-12))
        )

    @property
    def sketch_cutoff(self) -> float:
        """Estimated similarity below which a pair is pruned, using half the false negative budget."""
        z_score = NormalDist().inv_cdf((1 + self.recall) / 2)
        return self.threshold - z_score * similarity_stddev(self.threshold)


def find_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id in the connected component) and `kept`.

    Two documents are connected if the Jaccard similarity of their word shingles meets the
    threshold, which is always verified on the full shingle sets of the whole texts. Identical texts
    are searched once. Null or blank text has no shingles and matches nothing. Each row is matched
    by its own text, so duplicate rows get identical results. A row with a null id is clustered as
    usual but kept only if no row in its component has an id. Other columns pass through.
    """
    cluster_col = unused_column_name(docs)
    clusters = _cluster_distinct_texts(docs, config).select(
        "digest", "n_shingles", "component_id"
    )
    n_shingles = col(cluster_col)["n_shingles"]
    component_id = when(n_shingles > 0, col(cluster_col)["component_id"]).otherwise(
        col("doc_id")
    )
    columns = {
        "n_shingles": coalesce(n_shingles, lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("doc_id")),
    }
    return (
        join_lookup(docs, text_digest(), clusters, cluster_col)
        .withColumns(columns)
        .drop(cluster_col)
    )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, deduplicated by id and text."""
    clusters = _cluster_distinct_texts(docs, config).select(
        "digest", "n_shingles", "component_id"
    )
    has_words = text_or_empty().rlike(WORD_PATTERN)
    blank_row_key = concat(text_digest(), to_json(struct("doc_id")).cast("binary"))
    dedup_key = when(has_words, text_digest()).otherwise(blank_row_key)

    # Partial aggregation drops exact duplicates before the shuffle; the join reuses the partitioning.
    first_row = min_by(struct("*"), struct(col("doc_id").isNull(), "doc_id"))
    deduplicated_df = docs.groupBy(dedup_key.alias("digest")).agg(
        first_row.alias("row")
    )
    is_kept = col("n_shingles").isNull() | col("component_id").eqNullSafe(
        col("row.doc_id")
    )
    return (
        deduplicated_df.join(clusters, "digest", "left").filter(is_kept).select("row.*")
    )


def _cluster_distinct_texts(docs: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return `digest`, `n_shingles` and `component_id` for each distinct text that has words."""
    texts = docs.select(
        text_digest().alias("digest"), col("doc_id").cast("long"), "text"
    )
    summaries = texts.mapInArrow(
        partial(_summarize, config.shingle_words), SUMMARY_SCHEMA
    )
    load = greatest(
        col("n_shingles") / config.block_shingles, lit(1 / config.block_texts)
    )
    signatures = compact_checkpoint(
        summaries.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature", "sketch")
        .agg(F.min("doc_id").alias("first_id"))
        .withColumns({"node": monotonically_increasing_id(), "load": load})
    )
    groups = _find_candidate_groups(signatures, config)
    matcher = partial(similar_sets, threshold=config.threshold)
    members = groups.join(signatures.select("node", "load"), "node")
    edges = find_spanning_edges(
        members, _compute_candidate_shingles(texts, signatures, groups, config), matcher
    )
    nodes = signatures.select("node", "first_id", "digest", "n_shingles")
    return compact_checkpoint(with_component_ids(nodes, edges).drop("node", "first_id"))


def _find_candidate_groups(
    signatures: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Expand all trees breadth-first and return candidate groups to verify on full shingle sets.

    Each group is keyed by its smallest node id, which merges groups found by different trees.
    """
    tree_ids = explode(sequence(lit(1), lit(config.trees)))
    frontier = signatures.select("node", "signature", tree_ids.alias("branch"))
    is_uniform = _mean_similarity() > 1 / config.fan_out
    leaves, uniform_groups = [], []
    while True:
        members = compact_checkpoint(_expand_branches(frontier, config.fan_out))
        branch_sizes = compact_checkpoint(
            members.groupBy("branch").count().filter("count > 1")
        )
        is_leaf = col("count") <= config.leaf_size
        leaves.append(members.join(branch_sizes.filter(is_leaf), "branch", "left_semi"))
        if branch_sizes.filter(~is_leaf).isEmpty():
            break
        large_branch_members = members.join(branch_sizes.filter(~is_leaf), "branch")
        branch_stats = compact_checkpoint(
            large_branch_members.join(
                signatures.select("node", _leading_bits().alias("bits")), "node"
            )
            .groupBy("branch")
            .agg(F.min("node").alias("group"), is_uniform.alias("is_uniform"))
        )
        uniform_groups.append(
            members.join(branch_stats.filter("is_uniform"), "branch").select(
                "group", "node"
            )
        )
        branches_to_split = branch_stats.filter("NOT is_uniform")
        if branches_to_split.isEmpty():
            break
        frontier = members.join(branches_to_split, "branch", "left_semi")
        frontier = frontier.join(signatures.select("node", "signature"), "node")

    leaf_sketches = reduce(DataFrame.union, leaves).join(
        signatures.select("node", "sketch"), "node"
    )
    compare = partial(_compare_sketches, config.sketch_cutoff)
    leaf_groups = partition_and_sort_by(leaf_sketches, "branch").mapInArrow(
        compare, "group long, node long"
    )
    return compact_checkpoint(
        reduce(DataFrame.union, uniform_groups, leaf_groups).distinct()
    )


def _expand_branches(members: DataFrame, fan_out: int) -> DataFrame:
    def child_branch_id(edge: int) -> Column:
        hash_index = pmod(xxhash64("branch", lit(edge)), lit(MINHASHES)).cast("int")
        minhash = substring("signature", 4 * hash_index + 1, 4)
        return xxhash64("branch", lit(edge), minhash)

    children = explode(array(*map(child_branch_id, range(fan_out))))
    return members.select(children.alias("branch"), "node")


def _leading_bits() -> Column:
    return conv(F.hex(substring("sketch", 1, 8)), 16, -10).cast("long")


def _mean_similarity() -> Column:
    """Estimate a group's mean pairwise similarity: more similar texts give more biased sketch bits."""
    return (
        expr(" + ".join(f"pow(2 * avg(getbit(bits, {i})) - 1, 2)" for i in range(64)))
        / 64
    )


def _compute_candidate_shingles(
    texts: DataFrame, signatures: DataFrame, groups: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Recompute shingle sets only for texts in a candidate group, once per distinct text."""
    width = config.shingle_words
    id_key = xxhash64("doc_id").alias("id_key")

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            payload = binary_from_offsets(*compute_shingle_sets(chunk["text"], width))
            yield pa.record_batch({"node": chunk["node"], "payload": payload})

    candidates = signatures.join(groups, "node", "left_semi").withColumnRenamed(
        "first_id", "doc_id"
    )
    lookup_df = broadcast_if_small(candidates.select("digest", id_key, "node"))
    candidate_texts = texts.select("digest", id_key, "text").join(
        lookup_df, ["digest", "id_key"]
    )
    distinct_texts = candidate_texts.select("node", "text").dropDuplicates(["node"])
    return compact_checkpoint(
        distinct_texts.mapInArrow(shingle_batches, "node long, payload binary")
    )


def _summarize(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingles, offsets = compute_shingle_sets(chunk["text"], width)
        signatures = minhash_signatures(shingles, offsets)
        yield pa.record_batch(
            {
                "digest": chunk["digest"],
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(offsets),
                "signature": matrix_to_binary(signatures),
                "sketch": matrix_to_binary(pack_sketches(signatures)),
            }
        )


def _compare_sketches(
    cutoff: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each leaf into connected components of similar sketches, dropping singletons."""
    for batch, leaves in rebatch_by_group(batches, ["branch"]):
        sketches = binary_to_matrix(batch["sketch"], np.uint8)
        nodes = batch["node"].to_numpy()
        roots = np.arange(len(batch))
        for leaf in leaves:
            is_similar = estimated_similarity(sketches[leaf]) >= cutoff
            if np.count_nonzero(is_similar) > len(is_similar):
                roots[leaf] = leaf.start + local_connected_components(
                    len(is_similar), *np.nonzero(is_similar)
                )
        min_node_ids = nodes.copy()
        np.minimum.at(min_node_ids, roots, nodes)
        groups = pa.record_batch({"group": min_node_ids[roots], "node": nodes})
        yield groups.filter(np.bincount(roots)[roots] > 1)
