"""Deduplicate word sequences with sharded Aho-Corasick automata, keeping the first occurrence.

Scanning the whole corpus in every shard would take quadratic time. Instead, documents are split
into overlapping excerpts, and each is routed to the only shard that can contain its passages:

1. Assign an anchor to every sliding window of words, and count anchors across the corpus.
2. Extract runs of windows with a repeated anchor as excerpts, and deduplicate the excerpts.
3. In each shard, verify which passages repeat, build an automaton, and scan the excerpts.
4. Join the matches back to every occurrence of their excerpt.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from wattsleuth.llm.batches import (
    as_bytes,
    chunks,
    list_column,
    ragged,
    struct_column,
    iter_text_chunks,
    rebatch_by_group,
)
from wattsleuth.llm.frames import (
    checkpoint,
    partition_and_sort_by,
    join_lookup,
    unused_column_name,
    text_digest,
    with_struct_fields,
)
from wattsleuth.llm.phrases import find_anchor_runs, extract_excerpts, locate_passages
from wattsleuth.llm.words import Words

NULL_ID_SORT_KEY = (1 << 63) - 1
RUNS_SCHEMA = (
    "digest binary, order long, runs array<struct<anchor:long,start:int,windows:int>>"
)
EXCERPT_SCHEMA = (
    "excerpt binary, route long, node long, order long, start long, words binary"
)
HIT_SCHEMA = (
    "excerpt binary, offset long, length long, first_order long, first_start long"
)
CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Substring deduplication settings. `window` is the minimum duplicate length in words.

    The other fields control partitioning and do not affect results. Each automaton handles about
    `shard_excerpts` excerpts, and anchors occurring more than `common_anchor` times are spread
    across shards to reduce skew.
    """

    window: int = 20
    shard_excerpts: int = 256
    common_anchor: int = 4096

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("a window needs at least one word")

    @property
    def anchor_words(self) -> int:
        """Anchor length: long enough to rarely repeat by chance, yet shared by many windows."""
        return max(1, 2 * self.window // 5)


def remove_duplicate_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove from `text` every word covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start position, and are all evaluated against the
    original input. Words are removed with their trailing whitespace; other text is unchanged.
    Adds `n_words`, `n_removed`, and `removed` (the end-exclusive ranges of removed words).

    Null, empty and short texts are unchanged, and null ids sort last. Rows with the same id are
    compared by position only, so duplicate rows get identical results and are not deduplicated
    against each other. Other columns pass through.
    """
    texts = docs.select(
        text_digest().alias("digest"), _doc_sort_key().alias("order"), "text"
    )
    unique_texts = _distinct_texts(texts, config)
    excerpts = _find_candidate_excerpts(texts, unique_texts, config)

    start = col("start") + col("offset")
    is_duplicate = (col("order") != col("first_order")) | (start != col("first_start"))
    span = struct(start.alias("start"), (start + col("length")).alias("end"))
    occurrences = excerpts.drop("words", "route").join(
        _find_passage_hits(excerpts, config), "excerpt"
    )
    spans = (
        occurrences.filter(is_duplicate)
        .groupBy("node")
        .agg(collect_list(span).alias("spans"))
    )
    span_lookup = checkpoint(
        unique_texts.join(spans, "node", "left").select("digest", "order", "spans")
    )

    lookup_col = unused_column_name(docs)
    full_span = array(struct(lit(0).alias("start"), lit(NULL_ID_SORT_KEY).alias("end")))
    spans_to_remove = when(
        _doc_sort_key() > col(lookup_col)["order"], full_span
    ).otherwise(col(lookup_col)["spans"])
    cleaned = arrow_udf(_remove_spans, CLEANED_SCHEMA).asNondeterministic()(
        "text", spans_to_remove
    )
    joined = join_lookup(docs, text_digest(), span_lookup, lookup_col)
    return with_struct_fields(
        joined, cleaned, ["text", "n_words", "n_removed", "removed"]
    ).drop(lookup_col)


def _doc_sort_key() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SORT_KEY))


def _distinct_texts(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return the first occurrence and anchor `runs` of each text with at least one full window.

    Later copies need no matching because all of their words are removed.
    """

    def find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            runs = find_anchor_runs(
                Words(chunk["text"]), config.window, config.anchor_words
            )
            text_idx = runs.pop("text")
            runs_array = list_column(struct_column(**runs), text_idx, len(chunk))
            yield chunk.select(["digest", "order"]).append_column("runs", runs_array)

    return checkpoint(
        texts.mapInArrow(find_runs, RUNS_SCHEMA)
        .filter(size("runs") > 0)
        .groupBy("digest")
        .agg(F.min("order").alias("order"), first("runs").alias("runs"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_candidate_excerpts(
    texts: DataFrame, unique_texts: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Return every excerpt of the distinct texts that may contain a duplicate window."""

    def extract_from_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            extract_excerpts(chunk, config.window)
            for chunk in iter_text_chunks(batches)
        )

    runs = unique_texts.select("node", inline("runs"))
    repeated_anchors = runs.groupBy("anchor").count().filter("count > 1")
    is_common = (col("count") > config.common_anchor).alias("is_common")
    candidate_runs = (
        runs.join(checkpoint(repeated_anchors.select("anchor", is_common)), "anchor")
        .groupBy("node")
        .agg(
            collect_list(struct("anchor", "start", "windows", "is_common")).alias(
                "runs"
            )
        )
        .join(unique_texts.drop("runs"), "node")
    )
    candidate_texts = texts.dropDuplicates(["digest", "order"]).join(
        checkpoint(candidate_runs), ["digest", "order"]
    )
    return checkpoint(
        candidate_texts.drop("digest").mapInArrow(extract_from_batches, EXCERPT_SCHEMA)
    )


def _find_passage_hits(excerpts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return every occurrence of a repeated passage in each distinct excerpt."""

    def match_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups in rebatch_by_group(batches, ["route"]):
            shard_start, hits = 0, []
            for group in groups:
                if (
                    group.stop - shard_start >= config.shard_excerpts
                    or group.stop == len(batch)
                ):
                    hits.append(
                        locate_passages(batch[shard_start : group.stop], config.window)
                    )
                    shard_start = group.stop
            yield pa.concat_batches(hits)

    unique_excerpts = excerpts.groupBy("excerpt", "route").agg(
        first("words", ignorenulls=True).alias("words"),
        count("*").alias("copies"),
        F.min(struct("order", "start")).alias("first"),
    )
    shards = partition_and_sort_by(
        unique_excerpts.select("excerpt", "route", "words", "copies", "first.*"),
        "route",
    )
    return checkpoint(shards.mapInArrow(match_passages, HIT_SCHEMA))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_remove_chunk_spans(texts[rows], spans[rows]) for rows in chunks(texts)]
    )


def _remove_chunk_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words, flat_spans = Words(texts), spans.flatten()
    text_idx, _ = ragged(spans.value_lengths().fill_null(0).to_numpy())
    starts = flat_spans.field("start").to_numpy()
    ends = np.minimum(flat_spans.field("end").to_numpy(), words.counts[text_idx])

    # Merge overlapping spans with a sweep over all words; a gap prevents merging across texts.
    bases = words.firsts + np.arange(len(texts))
    length = len(words.starts) + len(texts)
    start_counts, end_counts = (
        np.bincount(bases[text_idx] + pos, minlength=length) for pos in (starts, ends)
    )
    edges = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    text_idx = np.searchsorted(bases, edges[0::2], "right") - 1
    starts, ends = edges[0::2] - bases[text_idx], edges[1::2] - bases[text_idx]

    word_offsets = np.append(words.starts, len(words.data))
    byte_starts, byte_ends = (
        (
            word_offsets[words.firsts[text_idx] + pos] - words.text_offsets[text_idx]
        ).tolist()
        for pos in (starts, ends)
    )
    contents = as_bytes(texts).to_numpy(zero_copy_only=False)
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    for row in np.unique(text_idx):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        retained_ranges = zip(
            [0, *byte_ends[row_spans]], [*byte_starts[row_spans], None]
        )
        contents[row] = b"".join(
            contents[row][start:end] for start, end in retained_ranges
        )
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    return struct_column(
        text=pa.array(contents, pa.binary(), mask=is_null).view(pa.string()),
        n_words=words.counts,
        n_removed=np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64),
        removed=list_column(
            struct_column(start=starts, end=ends), text_idx, len(texts)
        ),
    )
