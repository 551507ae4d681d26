"""Executor-side shingling, MinHash sketching, and exact and estimated Jaccard similarity."""

import numpy as np
import pyarrow as pa

from wattsleuth.llm.batches import flatten_bytes, lengths_to_offsets, ragged
from wattsleuth.llm.words import GOLDEN_GAMMA, LOWER_CASE, Words, ngram_hashes, mix

MINHASHES = 128
SKETCH_BITS_PER_HASH = 4
SKETCH_BITS = MINHASHES * SKETCH_BITS_PER_HASH
MATRIX_CELLS = 1 << 21


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with per-text offsets.

    ASCII letters are lowercased. A text with fewer than `width` words forms a single shingle, or
    none if it has no words.
    """
    words = Words(texts, LOWER_CASE)
    text_idx, _ = ragged(words.counts)
    # Zero padding keeps shingles from crossing text boundaries and completes those of short texts.
    padded = np.zeros(len(text_idx) + width * len(texts), np.uint64)
    padded[np.arange(len(text_idx)) + width * text_idx] = words.hashes()
    ngrams = ngram_hashes(padded, width)
    starts = words.firsts + width * np.arange(len(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    sets = [
        _distinct(ngrams[start : start + count]) for start, count in zip(starts, counts)
    ]
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash signature over `MINHASHES` permutations. Empty sets get zeros."""
    factors = (
        mix(np.arange(1, MINHASHES + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )
    values = shingles.astype(np.uint32)
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    signatures = np.zeros((len(is_nonempty), MINHASHES), np.uint32)
    signatures[is_nonempty] = np.transpose(
        [np.minimum.reduceat(values * factor, starts) for factor in factors]
    )
    return signatures


def pack_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack signatures into b-bit MinHash sketches: bit 0 of every hash, then bit 1, and so on."""
    rehashed = mix(signatures.astype(np.uint64)).astype(np.uint8)
    bits = np.hstack([rehashed >> shift & 1 for shift in range(SKETCH_BITS_PER_HASH)])
    return np.packbits(bits, axis=1)


def estimated_similarity(sketches: np.ndarray) -> np.ndarray:
    """Return an unbiased Jaccard similarity estimate for every pair of sketches."""
    signs = np.unpackbits(sketches, axis=1).astype(np.float32) * 2 - 1
    return signs @ signs.T / SKETCH_BITS


def similarity_stddev(similarity: float) -> float:
    """Return the standard deviation of `estimated_similarity` for a given true similarity."""
    return (
        similarity * (1 - similarity) / MINHASHES + (1 - similarity) / SKETCH_BITS
    ) ** 0.5


def similar_sets(left: pa.Array, right: pa.Array, threshold: float) -> np.ndarray:
    """Return a `left` x `right` mask of packed set pairs with Jaccard similarity >= `threshold`."""
    sides = [_sort_by_shingle(left)]
    sides.append(sides[0] if left.equals(right) else _sort_by_shingle(right))
    (left_shingles, _, left_sizes), (right_shingles, _, right_sizes) = sides
    if sides[0] is sides[1]:
        shared = _distinct(left_shingles[1:][left_shingles[1:] == left_shingles[:-1]])
    else:
        shared = np.intersect1d(
            _distinct(left_shingles), _distinct(right_shingles), True
        )

    intersection = np.zeros((len(left), len(right)))
    block_size = MATRIX_CELLS // max(len(left), len(right), 1) + 1
    for start in range(0, len(shared), block_size):
        lhs, rhs = (
            _incidence_matrix(*side, shared[start : start + block_size])
            for side in sides
        )
        intersection += lhs @ rhs.T
    if sides[0] is sides[1]:
        np.fill_diagonal(intersection, left_sizes)
    return (
        intersection / (left_sizes[:, None] + right_sizes - intersection) >= threshold
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _sort_by_shingle(sets: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all shingles in ascending order, the set index of each, and the set sizes."""
    data, offsets = flatten_bytes(sets)
    shingles = data.view(np.uint64)
    sizes = np.diff(offsets) // 8
    order = np.argsort(shingles)
    return shingles[order], np.repeat(np.arange(len(sizes)), sizes)[order], sizes


def _incidence_matrix(
    shingles: np.ndarray, set_idx: np.ndarray, sizes: np.ndarray, vocab: np.ndarray
) -> np.ndarray:
    """Build a binary set-by-shingle membership matrix. `vocab` must be sorted ascending."""
    span = slice(
        shingles.searchsorted(vocab[0]), shingles.searchsorted(vocab[-1], "right")
    )
    columns = np.searchsorted(vocab, shingles[span])
    in_vocab = vocab[columns] == shingles[span]
    matrix = np.zeros((len(sizes), len(vocab)), np.float32)
    matrix[set_idx[span][in_vocab], columns[in_vocab]] = 1
    return matrix
