"""Executor-side batch operations for substring deduplication."""

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash

from wattsleuth.llm.batches import ragged
from wattsleuth.llm.words import Words, ngram_hashes


def find_anchor_runs(
    words: Words, window: int, anchor_words: int
) -> dict[str, np.ndarray]:
    """Group each text's consecutive sliding windows into runs that share an anchor.

    A window's anchor is its minimum-hash n-gram (winnowing), so identical windows have the same
    anchor regardless of position, and always belong to different runs.
    """
    min_hash = ngram_hashes(words.hashes(), anchor_words)
    min_pos = np.arange(len(min_hash))
    covered = 1
    ngrams_per_window = window - anchor_words + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_pos[:-step] = np.where(
            min_hash[step:] < min_hash[:-step], min_pos[step:], min_pos[:-step]
        )
        min_hash[:-step] = np.minimum(min_hash[step:], min_hash[:-step])
        covered += step
    text_idx, window_starts = words.windows(window)
    run_starts = np.flatnonzero(np.diff(min_pos[window_starts], prepend=-1))
    return {
        "text": text_idx[run_starts],
        "anchor": min_hash[window_starts[run_starts]].view(np.int64),
        "start": (
            window_starts[run_starts] - words.firsts[text_idx[run_starts]]
        ).astype(np.int32),
        "windows": np.diff(run_starts, append=len(window_starts)).astype(np.int32),
    }


def extract_excerpts(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Extract an excerpt for each candidate run, with a partition key in `route`.

    All occurrences of a window share the same key, normally the anchor. If an anchor is too
    frequent for one task, each window becomes a separate excerpt keyed by its own hash to reduce
    skew. `words` is populated only for the first copy of each excerpt in the chunk.
    """
    words = Words(chunk["text"])
    runs = chunk["runs"].flatten()
    anchor, start, window_counts, is_common = (
        runs.field(name).to_numpy(zero_copy_only=False)
        for name in ("anchor", "start", "windows", "is_common")
    )
    run_idx, run_offset = ragged(np.where(is_common, window_counts, 1))
    text_idx = ragged(chunk["runs"].value_lengths().to_numpy())[0][run_idx]
    start = start[run_idx] + run_offset
    is_common = is_common[run_idx]
    route = anchor[run_idx]
    word_start = words.firsts[text_idx] + start
    word_end = word_start + window + np.where(is_common, 0, window_counts[run_idx] - 1)
    if is_common.any():
        route[is_common] = ngram_hashes(words.hashes(), window)[
            word_start[is_common]
        ].view(np.int64)

    joined, space_offsets = words.joined()
    digests, contents, seen = [], [], set()
    for low, high in zip(
        space_offsets[word_start].tolist(), space_offsets[word_end].tolist()
    ):
        content = joined[low + 1 : high]
        digests.append(xxhash.xxh3_128_digest(content))
        contents.append(None if digests[-1] in seen else content)
        seen.add(digests[-1])
    return pa.record_batch(
        {
            "excerpt": pa.array(digests, pa.binary()),
            "route": route,
            "node": chunk["node"].take(text_idx),
            "order": chunk["order"].take(text_idx),
            "start": start,
            "words": pa.array(contents, pa.binary()),
        }
    )


def find_repeated_passages(
    words: Words, copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length, in words, of each repeated passage in the excerpts.

    Adjacent windows that always occur together are merged into one passage. Each repeated window
    therefore belongs to exactly one distinct passage and occurs exactly where that passage does.
    """
    hashes = words.hashes()

    def count_occurrences(width: int) -> np.ndarray:
        text_idx, window_starts = words.windows(width)
        _, ngram_ids = np.unique(
            ngram_hashes(hashes, width)[window_starts], return_inverse=True
        )
        counts = np.zeros(len(hashes) + 1)
        counts[window_starts] = np.bincount(ngram_ids, copies[text_idx])[ngram_ids]
        return counts

    window_counts = count_occurrences(window)
    extended_counts = count_occurrences(window + 1)
    joins_next = (extended_counts == window_counts) & (
        extended_counts == np.roll(window_counts, -1)
    )
    starts = np.flatnonzero((window_counts > 1) & ~np.roll(joins_next, 1))
    return starts, np.flatnonzero((window_counts > 1) & ~joins_next) - starts + window


def locate_passages(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Match a shard's repeated passages against its excerpts with an Aho-Corasick automaton.

    Returns one row per match, with the excerpt digest, the offset and length within the excerpt,
    and the position of the passage's first occurrence.
    """
    words = Words(shard["words"])
    joined, space_offsets = words.joined()
    haystack = joined.decode("latin-1")
    passage_starts, lengths = find_repeated_passages(
        words, shard["copies"].to_numpy(), window
    )
    bounds = zip(
        space_offsets[passage_starts].tolist(),
        space_offsets[passage_starts + lengths].tolist(),
    )
    passages = {haystack[low : high + 1]: idx for idx, (low, high) in enumerate(bounds)}

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage, idx in passages.items():
        automaton.add_word(passage, idx)
    automaton.make_automaton()
    hits = np.array(
        list(automaton.iter(haystack)) if passages else [], np.int64
    ).reshape(-1, 2)

    word_end = np.searchsorted(space_offsets, hits[:, 0])
    passage = hits[:, 1]
    excerpt = np.searchsorted(words.firsts, word_end) - 1
    offset = word_end - lengths[passage] - words.firsts[excerpt]
    in_bounds = offset >= 0
    excerpt = excerpt[in_bounds]
    offset = offset[in_bounds]
    passage = passage[in_bounds]

    order = shard["order"].to_numpy()[excerpt]
    start = shard["start"].to_numpy()[excerpt] + offset
    sort_idx = np.lexsort((start, order, passage))
    first_hit = sort_idx[np.searchsorted(passage[sort_idx], passage)]
    return pa.record_batch(
        {
            "excerpt": shard["excerpt"].take(excerpt),
            "offset": offset,
            "length": lengths[passage],
            "first_order": order[first_hit],
            "first_start": start[first_hit],
        }
    )
