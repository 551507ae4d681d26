"""Identify languages with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a binary classifier over byte n-grams. Loss-weighted
decoding selects the language whose codeword has the lowest loss, weighting each bit by its
reliability for that language (Escalera, Pujol and Radeva, 2010). This tolerates a few bit errors.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from wattsleuth.llm.batches import as_bytes, chunks, struct_column
from wattsleuth.llm.classifiers import (
    FEATURE_ROWS,
    LinearModel,
    binary_loss,
    draw_sample,
    fit_linear,
    ngram_features,
    softmax,
)
from wattsleuth.llm.frames import unused_column_name, with_struct_fields
from wattsleuth.llm.words import LETTERS_ONLY

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier based on error-correcting output codes.

    `codewords` (+1 or -1) and `reliability` have one row per language and one column per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    bit_classifiers: LinearModel
    hash_bits: int

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Convert per-bit classifier scores to per-language probabilities."""
        positive_bit_loss = (
            np.logaddexp(0, -scores) @ (self.reliability * (self.codewords > 0)).T
        )
        negative_bit_loss = (
            np.logaddexp(0, scores) @ (self.reliability * (self.codewords < 0)).T
        )
        # Scale by 2 because any two codewords differ in about half of their bits.
        return softmax(-2 * (positive_bit_loss + negative_bit_loss))

    def judge(self, texts: pa.Array, min_margin: float) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        top_scores = np.zeros(len(texts))
        margins = np.zeros(len(texts))
        is_scorable = np.array(
            [bool(self.languages) and _has_letter(text) for text in as_bytes(texts)]
        )
        if is_scorable.any():
            features = _features(texts.filter(is_scorable), self.hash_bits)
            probs = self.decode(self.bit_classifiers.scores(features))
            sorted_probs = np.sort(np.column_stack([np.zeros(len(probs)), probs]))
            predictions[is_scorable] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            top_scores[is_scorable], margins[is_scorable] = (
                sorted_probs[:, -1],
                sorted_probs[:, -1] - sorted_probs[:, -2],
            )
        return struct_column(
            lang_pred=predictions,
            score=top_scores.round(9),
            ambiguous=~is_scorable | (margins < min_margin),
        )


def fit_languages(
    examples: DataFrame,
    max_examples: int = 4096,
    hash_bits: int = 12,
    penalty: float = 1e-5,
) -> LanguageModel:
    """Train on at most `max_examples` distinct rows that have both `text` and `lang`.

    Class weights are balanced, so rare languages count as much as common ones. A model trained on
    one language always predicts it, and a model trained on none marks every text as undetermined.
    """
    labelled_df = examples.filter(col("text").rlike(r"\p{L}")).selectExpr(
        "lang AS label", "text"
    )
    sample = draw_sample(labelled_df, max_examples).fetch(
        lambda texts: _features(texts, hash_bits)
    )
    codebook = codewords(len(sample.classes))
    if len(sample.classes) < 2:
        untrained = LinearModel(np.zeros((1 << hash_bits, 0)), np.zeros(0))
        return LanguageModel(
            sample.classes, codebook, np.zeros(codebook.shape), untrained, hash_bits
        )

    targets = codebook[sample.labels]
    class_counts = np.bincount(sample.labels)
    sample_weights = 1 / class_counts[sample.labels]
    model = fit_linear(
        sample.features,
        sample_weights,
        codebook.shape[1],
        binary_loss(targets),
        penalty,
    )
    scores = sample.features @ model.weights.astype(np.float32) + model.bias
    n_correct = np.ones(codebook.shape)
    np.add.at(n_correct, sample.labels, scores * targets > 0)
    return LanguageModel(
        sample.classes,
        codebook,
        n_correct / n_correct.sum(axis=1)[:, None],
        model,
        hash_bits,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.5
) -> DataFrame:
    """Classify each full `text` independently, adding `lang_pred`, `score` (0 to 1) and `ambiguous`.

    A text is ambiguous if its top two scores are within `min_margin`; exact ties go to the first
    language by name. Text that is null or has no letters is labelled `und` and ambiguous, with
    score 0. Identical texts get identical results, and other columns pass through.
    """
    return with_struct_fields(
        docs, _predict_language(model, min_margin), ["lang_pred", "score", "ambiguous"]
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_margin: float = 0.5,
) -> DataFrame:
    """Return the rows unambiguously classified as one of `languages`, with their columns unchanged.

    By default, any language the model was trained on is accepted.
    """
    prediction_col = unused_column_name(docs)
    is_allowed = (
        lit(True)
        if languages is None
        else col(prediction_col)["lang_pred"].isin(*languages)
    )
    classified_df = docs.withColumn(
        prediction_col, _predict_language(model, min_margin)
    )
    return classified_df.filter(is_allowed & ~col(prediction_col)["ambiguous"]).drop(
        prediction_col
    )


def codewords(n_classes: int) -> np.ndarray:
    """Return an exhaustive codebook for up to 6 classes, else the best separated of 200 random ones."""
    if n_classes <= 6:
        splits = np.arange(1, 1 << max(n_classes - 1, 0))
        return 1 - 2 * (splits >> np.arange(n_classes)[:, None] & 1)
    rng = np.random.default_rng(n_classes)
    balanced_splits = np.tile(
        1 - 2 * (np.arange(n_classes)[:, None] % 2),
        math.ceil(10 * math.log2(n_classes)),
    )
    candidates = (
        rng.permuted(balanced_splits, axis=0).astype(float) for _ in range(200)
    )
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(n_classes, 1)
        ].max(),
    )


def _predict_language(model: LanguageModel, min_margin: float) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        row_slices = chunks(texts, max_rows=FEATURE_ROWS)
        return pa.concat_arrays(
            [model.judge(texts[rows], min_margin) for rows in row_slices]
        )

    # Mark as nondeterministic so the optimizer does not inline the UDF into every use of its result.
    return arrow_udf(predict, PREDICTION_SCHEMA).asNondeterministic()("text")


def _features(texts: pa.Array, hash_bits: int) -> np.ndarray:
    return ngram_features(texts, 4, hash_bits, LETTERS_ONLY)


def _has_letter(text: pa.Scalar) -> bool:
    return any(map(str.isalpha, text.as_py().decode(errors="replace")))
