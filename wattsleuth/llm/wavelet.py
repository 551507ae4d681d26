"""The wavelet matrix (Claude, Navarro and Ordóñez, 2015): a self-indexing integer sequence.

Bit plane 0 holds the most significant bit of every value. The values are then stably sorted by that
bit, plane 1 holds their next bit, and so on. Rank queries map positions from one plane to the next.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS
LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


@dataclass(frozen=True)
class WaveletMatrix:
    """`planes` has shape (level, block, word); `ranks` counts the set bits before each block."""

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> "WaveletMatrix":
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        n_levels = max_value.bit_length()
        n_blocks = len(values) // BLOCK_BITS + 1
        planes = np.zeros((n_levels, n_blocks * BLOCK_BITS // 8), np.uint8)
        for level in range(n_levels):
            bits = values & (1 << (n_levels - 1 - level)) != 0
            packed = np.packbits(bits, bitorder="little")
            planes[level, : len(packed)] = packed
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        planes = planes.view("<u8").reshape(n_levels, n_blocks, BLOCK_WORDS)
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(values), planes, (popcounts.cumsum(axis=1) - popcounts).astype("<u4")
        )

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> "WaveletMatrix":
        n_blocks = length // BLOCK_BITS + 1
        words = np.frombuffer(planes, "<u8").reshape(-1, n_blocks, BLOCK_WORDS)
        return cls(length, words, np.frombuffer(ranks, "<u4").reshape(-1, n_blocks))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at `positions`."""
        values = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
            values = values << 1 | bits
            positions = self._descend(level, bits, positions)
        return values

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of `value` in `[start, stop)`."""
        return len(
            self._bottom_range(value, start, self.length if stop is None else stop)
        )

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of `value` in ascending order."""
        bottom_range = self._bottom_range(value, 0, self.length)
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = value >> shift & 1
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def decode(self) -> np.ndarray:
        """Decode all values. Inverting the sorts plane by plane is much faster than `access`."""
        dtype = np.min_scalar_type((1 << len(self.planes)) - 1)
        values = np.zeros(self.length, dtype)
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            )
            ones = np.flatnonzero(bits.view(bool))
            zeros = np.flatnonzero(~bits.view(bool))
            lower_bits, values = values, np.empty_like(values)
            values[zeros] = lower_bits[: len(zeros)]
            values[ones] = lower_bits[len(zeros) :] | (1 << shift)
        return values

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        masks = LOW_BIT_MASKS[
            np.clip(bit_offset[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64)
        ]
        local_rank = np.bitwise_count(self.planes[level, block] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self.ranks[level, block] + local_rank

    def _select(self, level: int, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the k-th `bit` (zero-based) for each k in `ordinals`."""
        ones = self.ranks[level].astype(np.int64)
        block_ranks = ones if bit else BLOCK_BITS * np.arange(len(ones)) - ones
        positions = (np.searchsorted(block_ranks, ordinals, "right") - 1) * BLOCK_BITS
        step = BLOCK_BITS
        while step := step // 2:
            ones = self._rank(level, positions + step)
            positions += step * ((ones if bit else positions + step - ones) <= ordinals)
        return positions

    def _zeros(self, level: int) -> int:
        return self.length - int(self._rank(level, np.array([self.length]))[0])

    def _descend(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones = self._rank(level, positions)
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _bottom_range(self, value: int, start: int, stop: int) -> range:
        """Map the occurrences of `value` in `[start, stop)` to their range after the last sort."""
        n_levels = len(self.planes)
        bounds = np.array([start, stop])
        if not 0 <= value < 1 << n_levels:
            return range(0)
        for level in range(n_levels):
            bounds = self._descend(level, value >> (n_levels - 1 - level) & 1, bounds)
        return range(*bounds)
