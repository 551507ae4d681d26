"""Vectorized word splitting and hashing. Words are delimited by ASCII whitespace."""

import re

import numpy as np
import pyarrow as pa

from wattsleuth.llm.batches import lengths_to_offsets, flatten_padded_bytes, ragged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables. Both lowercase A-Z; LETTERS_ONLY also maps ASCII non-letters to spaces.
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
LETTERS_ONLY = np.frombuffer(
    re.sub(rb"[^a-z\x80-\xff]", b" ", LOWER_CASE.tobytes()), np.uint8
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the `dtype` value starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1)


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word, ignoring text boundaries."""
    padded = np.concatenate([word_hashes, np.zeros(ngram_size, np.uint64)])
    hashes = word_hashes.copy()
    for offset in range(1, ngram_size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    return mix(hashes)


class Words:
    """Flattened words of a batch of texts. Text i has `counts[i]` words from index `firsts[i]`."""

    def __init__(self, texts: pa.Array, byte_map: np.ndarray | None = None):
        data, self.text_offsets = flatten_padded_bytes(texts, b"", b" ")
        if byte_map is not None:
            data = byte_map.take(data)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.data = data
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        text_bounds = np.searchsorted(self.starts, self.text_offsets)
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed over eight-byte blocks."""
        block_counts = (self.ends - self.starts + 7) >> 3
        word_indices, block_indices = ragged(block_counts)
        offsets = self.starts[word_indices] + 8 * block_indices
        remaining = self.ends[word_indices] - offsets
        blocks = (
            sliding_byte_windows(self.data, "<u8")[offsets]
            & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        block_hashes = mix(blocks + remaining.astype(np.uint64) * GOLDEN_GAMMA)
        return np.add.reduceat(block_hashes, lengths_to_offsets(block_counts)[:-1])

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram within a single text."""
        text_indices, positions = ragged(np.maximum(self.counts - ngram_size + 1, 0))
        return text_indices, self.firsts[text_indices] + positions

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined and surrounded by single spaces, and those spaces' offsets."""
        lengths = self.ends - self.starts + 1
        gaps = self.starts - np.concatenate([[0], self.ends + 1])[:-1]
        run_lengths = np.column_stack([gaps, lengths]).ravel()
        mask = np.repeat(np.tile([False, True], len(lengths)), run_lengths)
        joined_bytes = np.concatenate(
            [np.zeros(1, np.uint8), self.data[: len(mask)][mask]]
        )
        space_offsets = lengths_to_offsets(lengths)
        joined_bytes[space_offsets] = 0x20
        return joined_bytes.tobytes(), space_offsets
