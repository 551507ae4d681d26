"""RaBitQ codes (Gao and Long, 2024): cosine similarity estimated from one bit per dimension.

A vector's code is its sign bits after a random rotation, stored with the cosine between code and
vector. Dividing by that factor makes the code's inner product with another vector an unbiased
estimate with a known error. The other vector is quantized to one byte per dimension with
stochastic rounding, which adds a small error but no bias.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wattsleuth.llm.batches import binary_to_matrix, matrix_to_binary

CODE_SCHEMA = "signs binary, factor double, levels binary, step double"
MAX_QUANTIZATION_LEVEL = 126


def unit_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize a column of vectors, which must be finite, nonzero and of equal dimension."""
    matrix = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    # Rescale first to avoid overflow or underflow when squaring the components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class Codes(NamedTuple):
    """RaBitQ codes, one row per vector. `levels` times `step` approximates the rotated vector."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    @classmethod
    def from_columns(cls, batch: pa.RecordBatch) -> "Codes":
        signs = binary_to_matrix(batch["signs"], np.uint8)
        levels = binary_to_matrix(batch["levels"], np.int8)
        return cls(signs, batch["factor"].to_numpy(), levels, batch["step"].to_numpy())

    def columns(self) -> dict:
        packed = {
            "signs": matrix_to_binary(self.signs),
            "levels": matrix_to_binary(self.levels),
        }
        return self._asdict() | packed

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise cosine similarities between the rows indexed by `left` and `right`."""
        signs = np.unpackbits(self.signs[left], axis=1).astype(np.float32) * 2 - 1
        products = signs @ self.levels[right].astype(np.float32).T
        products *= self.step[right].astype(np.float32)
        products /= (self.factor[left, None] * math.sqrt(signs.shape[1])).astype(
            np.float32
        )
        return products

    def cutoffs(self, cosine: float, miss_rate: float) -> np.ndarray:
        """Return each code's lower bound on the estimate for a pair with similarity `cosine`.

        The estimate falls below the bound with probability at most `miss_rate`.
        """
        distortion = np.maximum(1 / self.factor**2 - 1, 0)
        code_variance = distortion * (1 - cosine**2) / (self.levels.shape[1] - 1)
        rounding_variance = (0.5 / MAX_QUANTIZATION_LEVEL / self.factor) ** 2
        return cosine - np.sqrt(
            2 * math.log(1 / miss_rate) * (code_variance + rounding_variance)
        )


class Quantizer:
    """Randomly rotates and quantizes vectors of dimension `length`, padded to a multiple of 64."""

    def __init__(self, length: int, seed: int):
        rng = np.random.default_rng(seed)
        basis, upper = np.linalg.qr(rng.normal(size=(-(-length // 64) * 64, length)))
        self._rotation = (basis * np.sign(np.diag(upper))).T
        self._dither = rng.random(len(basis))

    def encode(self, normalized_vectors: np.ndarray) -> Codes:
        rotated = normalized_vectors @ self._rotation
        factor = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        step = np.abs(rotated).max(axis=1) / MAX_QUANTIZATION_LEVEL
        levels = np.floor(rotated / step[:, None] + self._dither).astype(np.int8)
        return Codes(np.packbits(rotated > 0, axis=1), factor, levels, step)
