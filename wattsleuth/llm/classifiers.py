"""Feature hashing, bounded sampling and training for small linear text classifiers."""

import math
import string
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    regexp_extract_all,
    translate,
    try_divide,
)

from wattsleuth.llm.batches import (
    binary_to_matrix,
    matrix_to_binary,
    flatten_padded_bytes,
    iter_text_chunks,
)
from wattsleuth.llm.frames import compact_checkpoint, uniform
from wattsleuth.llm.words import LETTERS_ONLY, Words, sliding_byte_windows
from wattsleuth.sources import scratch

MAX_CLASSES = 1024
MARKER_SIGNIFICANCE = 1e-4
# Rows per chunk for dense feature matrices.
FEATURE_ROWS = 256
# Odd 32-bit multipliers from xxHash, one for each n-gram length.
NGRAM_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)
ALL_BYTES = np.arange(256, dtype=np.uint8)

# Maps scores to per-example losses and their gradients with respect to the scores.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class Sample(NamedTuple):
    """A bounded sample of `label` and `text` rows, with per-class row counts before sampling."""

    rows: DataFrame
    totals: dict

    def fetch(self, featurize: Callable[[pa.Array], np.ndarray]) -> "Examples":
        """Featurize the texts on the executors and collect only labels and features to the driver."""

        def featurize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches, max_rows=FEATURE_ROWS):
                features = matrix_to_binary(featurize(chunk["text"]).astype(np.float16))
                yield chunk.select(["label"]).append_column("features", features)

        sorted_df = self.rows.orderBy("draw")
        table = sorted_df.mapInArrow(
            featurize_batches, "label string, features binary"
        ).toArrow()
        if not len(table):
            return Examples([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
        classes, labels = np.unique(table["label"].to_numpy(), return_inverse=True)
        matrices = [
            binary_to_matrix(chunk, np.float16)
            for chunk in table["features"].chunks
            if len(chunk)
        ]
        return Examples(
            classes.tolist(), labels, np.concatenate(matrices, dtype=np.float32)
        )


class Examples(NamedTuple):
    """Training examples with one `features` row per label. `labels` are indices into `classes`."""

    classes: list[str]
    labels: np.ndarray
    features: np.ndarray


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def ngram_features(
    texts: pa.Array, max_n: int, hash_bits: int, byte_map: np.ndarray = ALL_BYTES
) -> np.ndarray:
    """Compute hashed byte n-gram features over each full text, for n from 1 to `max_n` (at most 4).

    Features are square roots of relative frequencies, giving unit L2 norm regardless of text length.
    """
    data, offsets = flatten_padded_bytes(texts, b" ", b"    ")
    data = byte_map.take(data)
    # Skip n-grams that start with two spaces, so that none crosses into the next text.
    starts = np.flatnonzero((data[:-1] != 0x20) | (data[1:] != 0x20))
    ngrams = sliding_byte_windows(data, "<u4")[starts]
    row_offsets = np.repeat(
        np.arange(len(texts)) << hash_bits, np.diff(np.searchsorted(starts, offsets))
    )
    counts = np.zeros((len(texts), 1 << hash_bits), np.float32)
    for n, multiplier in enumerate(NGRAM_HASH_MULTIPLIERS[:max_n], 1):
        buckets = (ngrams & ((1 << 8 * n) - 1)) * multiplier >> (32 - hash_bits)
        counts += np.bincount(row_offsets + buckets, minlength=counts.size).reshape(
            counts.shape
        )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def marker_features(texts: pa.Array, marker_hashes: np.ndarray) -> np.ndarray:
    """Flag which marker words occur in each full text. `marker_hashes` must be sorted ascending."""
    features = np.zeros((len(texts), len(marker_hashes)), np.float32)
    if len(marker_hashes):
        words = Words(texts, LETTERS_ONLY)
        hashes = words.hashes()
        row_indices = np.repeat(np.arange(len(texts)), words.counts)
        marker_indices = marker_hashes.searchsorted(hashes).clip(
            max=len(marker_hashes) - 1
        )
        is_marker = marker_hashes[marker_indices] == hashes
        features[row_indices[is_marker], marker_indices[is_marker]] = 1
    return features


def select_marker_words(sample: Sample, max_words: int) -> list[str]:
    """Select up to `max_words` words that are significantly associated with the label.

    Words are tokenized as in `LETTERS_ONLY` and ranked by a chi-squared test on document frequency.
    """
    class_sizes = dict(sample.rows.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return []
    lower_case = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = array_distinct(regexp_extract_all(lower_case, lit(r"[a-z\P{ASCII}]+"), 0))
    grouped = sample.rows.select("label", explode(words).alias("word")).groupBy(
        "word", "label"
    )
    class_size = map_from_arrays(
        lit(list(class_sizes)), lit(list(class_sizes.values()))
    )[col("label")]
    num_docs = sum(class_sizes.values())
    doc_freq = F.sum("count") / num_docs
    between_class_ss = F.sum(col("count") ** 2 / class_size) - num_docs * doc_freq**2
    chi_squared = F.round(
        try_divide(between_class_ss, doc_freq * (1 - doc_freq)), 6
    ).alias("chi_squared")
    # Use the Laurent-Massart chi-squared tail bound as the significance threshold.
    dof = len(class_sizes) - 1
    neg_log_alpha = -math.log(MARKER_SIGNIFICANCE)
    threshold = dof + 2 * math.sqrt(dof * neg_log_alpha) + 2 * neg_log_alpha
    significant_words = (
        grouped.count()
        .groupBy("word")
        .agg(chi_squared)
        .filter(col("chi_squared") > threshold)
    )
    return [
        row.word
        for row in significant_words.orderBy(desc("chi_squared"), "word").head(
            max_words
        )
    ]


def draw_sample(examples: DataFrame, max_rows: int) -> Sample:
    """Draw a stratified sample of at most `max_rows` distinct (`label`, `text`) rows.

    Each class gets an equal quota. Rows are sampled by content hash, so the result is independent
    of ids and partitioning. Rows with a null label or text are ignored.
    """
    examples = examples.select(col("label").cast("string"), "text").dropna()
    counts_table = scratch.fetch(
        examples.groupBy("label").count(), MAX_CLASSES, "classes"
    )
    class_totals = dict(
        zip(counts_table["label"].to_pylist(), counts_table["count"].to_pylist())
    )
    counts_df = broadcast(examples.sparkSession.createDataFrame(counts_table))
    sample_key = uniform("label", "text") * col("count") * len(class_totals) / max_rows
    sampled_df = examples.join(counts_df, "label").select(
        "label", sample_key.alias("draw"), "text"
    )
    # Sampling yields roughly `max_rows` rows; drop the highest `draw` values to enforce the limit.
    sampled_df = compact_checkpoint(sampled_df.filter("draw < 1").distinct())
    cutoff_row = sampled_df.select("draw").orderBy("draw").offset(max_rows).first()
    return Sample(
        sampled_df.filter(col("draw") < (cutoff_row.draw if cutoff_row else 1)),
        class_totals,
    )


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def binary_loss(targets: np.ndarray) -> Loss:
    """Return a logistic loss that treats each column of +1/-1 `targets` independently."""

    def loss(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        losses = np.logaddexp(0, -targets * scores)
        return losses.sum(axis=1), targets * np.expm1(-losses)

    return loss


def softmax_loss(one_hot: np.ndarray) -> Loss:
    def loss(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        losses = np.logaddexp.reduce(scores, axis=1) - (scores * one_hot).sum(axis=1)
        return losses, softmax(scores) - one_hot

    return loss


def fit_linear(
    features: np.ndarray,
    sample_weights: np.ndarray,
    num_outputs: int,
    loss: Loss,
    l2_penalty: float,
) -> LinearModel:
    """Fit a linear model by minimizing the sample-weighted loss with L2 regularization."""
    sample_weights = sample_weights / sample_weights.sum()
    mean = sample_weights.astype(np.float32) @ features

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        losses, score_grad = loss(
            features @ weights.astype(np.float32) - mean @ weights + bias
        )
        score_grad = score_grad * sample_weights[:, None]
        weight_grad = (score_grad.T.astype(np.float32) @ features).T - np.outer(
            mean, score_grad.sum(axis=0)
        )
        value = sample_weights @ losses + l2_penalty * np.vdot(weights, weights) / 2
        return value, np.vstack(
            [weight_grad + l2_penalty * weights, score_grad.sum(axis=0)]
        )

    solution = _minimize(objective, np.zeros((features.shape[1] + 1, num_outputs)))
    return LinearModel(solution[:-1], solution[-1] - mean @ solution[:-1])


def _minimize(
    objective: Callable, params: np.ndarray, max_iter: int = 100
) -> np.ndarray:
    """Minimize `objective` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=10)
    value, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(np.vdot(s, direction) / np.vdot(s, y))
            direction = direction - alphas[-1] * y
        if history:
            s, y = history[-1]
            direction = direction * np.vdot(s, y) / np.vdot(y, y)
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction += s * (alpha - np.vdot(y, direction) / np.vdot(s, y))

        while True:
            expected_decrease = -np.vdot(gradient, direction)
            if expected_decrease < 1e-4 * value + 1e-9:
                return params
            new_value, new_gradient = objective(params + direction)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            direction = direction / 2
        if np.vdot(direction, new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        params = params + direction
        value = new_value
        gradient = new_gradient
    return params
