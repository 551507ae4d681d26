"""Resample a corpus towards target token proportions using predicted domains.

A classifier assigns each document a posterior over the domains, and its tokens are attributed to
the domains proportionally. Projected gradient descent then fits one sampling rate per document,
minimizing the squared error between the expected token totals and their targets.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    zip_with,
)

from wattsleuth.llm.batches import chunks, list_column, struct_column
from wattsleuth.llm.classifiers import (
    FEATURE_ROWS,
    LinearModel,
    draw_sample,
    fit_linear,
    ngram_features,
    marker_features,
    select_marker_words,
    softmax,
    softmax_loss,
)
from wattsleuth.llm.frames import (
    broadcast_if_small,
    checkpoint,
    constant_array,
    unused_column_name,
    text_or_empty,
    uniform,
    with_struct_fields,
)
from wattsleuth.llm.tokens import shared_encoder
from wattsleuth.llm.words import Words

# Scale of each marker word feature, relative to the unit-norm vector of byte n-gram features.
MARKER_WEIGHT = 0.2
# Line search multiples of the safe step size, all evaluated in a single pass over the data.
STEP_FACTORS = (1, 2, 4, 8, 16, 64, 256, 1024)


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression over domains. `markers` holds the marker word hashes, sorted ascending."""

    domains: list[str]
    markers: np.ndarray
    classifier: LinearModel | None

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        if self.classifier is None:
            return np.zeros((len(texts), 0))
        return softmax(self.classifier.scores(_features(texts, self.markers))).round(9)


@dataclass(frozen=True)
class Mixture:
    """Documents with sampling rates, plus the available, target and expected tokens per domain.

    `fitted` is the input with one extra struct column, which `rows` flattens.
    """

    fitted: DataFrame
    domains: list[str]
    available: np.ndarray
    targets: np.ndarray
    expected: np.ndarray

    @property
    def rows(self) -> DataFrame:
        """The input with `n_tokens`, `posteriors`, the predicted `domain`, `rate` and `copies`.

        Posteriors follow the order of `domains`. `copies` is the sampling rate after unbiased
        stochastic rounding.
        """
        fit_field = self.fitted.schema[-1]
        return with_struct_fields(
            self.fitted, col(fit_field.name), fit_field.dataType.names
        ).drop(fit_field.name)

    def sample(self) -> DataFrame:
        """Return each input row, unchanged, repeated `copies` times."""
        fit_col = self.fitted.columns[-1]
        repeats = array_repeat(lit(0), col(fit_col)["copies"].cast("int"))
        return self.fitted.withColumn(fit_col, explode(repeats)).drop(fit_col)


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    max_markers: int = 1024,
    penalty: float = 1e-5,
) -> DomainModel:
    """Train on at most `max_examples` documents that appear in `labels` (`doc_id`, `domain`).

    Labels with nulls are dropped and the rest are deduplicated. A document with several domains is
    an example of each. Examples are reweighted to match the class distribution of all labelled rows.
    """
    distinct_labels = (
        labels.select("doc_id", col("domain").alias("label")).dropna().distinct()
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast_if_small(distinct_labels), "doc_id"
    )
    sample = draw_sample(labelled_df, max_examples)
    markers = np.sort(
        Words(pa.array([" ".join(select_marker_words(sample, max_markers))])).hashes()
    )
    domains, class_ids, features = sample.fetch(lambda texts: _features(texts, markers))
    if not domains:
        return DomainModel([], markers, None)
    sample_weights = np.divide(
        [sample.totals[domain] for domain in domains], np.bincount(class_ids)
    )[class_ids]
    loss = softmax_loss(np.eye(len(domains))[class_ids])
    return DomainModel(
        domains,
        markers,
        fit_linear(features, sample_weights, len(domains), loss, penalty),
    )


def mix_domains(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    volume: float = 1.0,
    max_rate: float = 4.0,
    tokenizer_path: str | None = None,
    tolerance: float = 1e-3,
    max_passes: int = 50,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] that split `volume` times the corpus size by `weights`.

    Tokens are words unless a tokenizer is given. Weights are normalized over the model's domains;
    if none of them has a weight, every rate equals `volume`. Fitting converges when each domain's
    error is within `tolerance` as a fraction of the total target. Otherwise, the best fit found is
    returned.

    Null or empty text has no tokens, so it gets a rate but does not affect the fit. Duplicate rows
    are counted separately. Sampling is seeded by id and text, including nulls, so rows that match
    on both get the same number of copies. Other columns pass through.
    """
    if min(weights.values(), default=0) < 0 or not 0 <= volume <= max_rate:
        raise ValueError(
            "weights must not be negative, and the volume must be from 0 to max_rate"
        )
    fit_col = unused_column_name(docs)
    n_domains = len(model.domains)
    classify = _make_classifier(docs.sparkSession, model, tokenizer_path)
    classified_df = checkpoint(docs.withColumn(fit_col, classify("text")))
    predictions_df = classified_df.select(f"{fit_col}.*")
    (available,) = _expected_tokens(predictions_df, ["1.0D"], n_domains)
    domain_weights = np.array([weights.get(domain, 0.0) for domain in model.domains])
    expected = targets = volume * available
    if domain_weights.any():
        targets = volume * available.sum() * domain_weights / domain_weights.sum()

    # Normalize each squared error by its domain size. With documents weighted by token count, the
    # gradient is then dot(posteriors, error / domain_sizes), and a step size of 1 never overshoots.
    domain_sizes = np.maximum(np.maximum(available, targets), 1)
    steps = []
    for _ in range(max_passes):
        error = targets - expected
        if np.abs(error).max(initial=0) <= tolerance * targets.sum():
            break
        candidate_steps = [factor * error / domain_sizes for factor in STEP_FACTORS]
        rates_df = predictions_df.withColumn(
            "rate", _sampling_rate(col("posteriors"), steps, volume, max_rate)
        )
        totals = _expected_tokens(
            rates_df, [_step_sql(step, max_rate) for step in candidate_steps], n_domains
        )
        losses = ((targets - totals) ** 2 / domain_sizes).sum(axis=1)
        if losses.min() > (1 - tolerance) * (error**2 / domain_sizes).sum():
            break
        steps.append(candidate_steps[losses.argmin()])
        expected = totals[losses.argmin()]

    rate = _sampling_rate(col(fit_col)["posteriors"], steps, volume, max_rate)
    copies = floor(rate + uniform(lit("mix"), "doc_id", text_or_empty()))
    fit_struct = col(fit_col).withField("rate", rate).withField("copies", copies)
    return Mixture(
        classified_df.withColumn(fit_col, fit_struct),
        model.domains,
        available,
        targets,
        expected,
    )


def _features(texts: pa.Array, markers: np.ndarray) -> np.ndarray:
    """Concatenate marker word features (for topic) and byte bigram features (for format)."""
    return np.hstack(
        [MARKER_WEIGHT * marker_features(texts, markers), ngram_features(texts, 2, 10)]
    )


def _make_classifier(
    spark: SparkSession, model: DomainModel, tokenizer_path: str | None
) -> Callable[[str], Column]:
    encode = tokenizer_path and shared_encoder(spark, tokenizer_path)

    def classify_chunk(texts: pa.Array) -> pa.Array:
        posteriors = model.posteriors(texts)
        row_indices = np.repeat(np.arange(len(texts)), posteriors.shape[1])
        predicted_domains = [
            model.domains[row.argmax()] if len(row) else None for row in posteriors
        ]
        return struct_column(
            n_tokens=np.diff(encode(texts)[1]) if encode else Words(texts).counts,
            posteriors=list_column(posteriors.ravel(), row_indices, len(texts)),
            domain=pa.array(predicted_domains, pa.string()),
        )

    @arrow_udf("n_tokens long, posteriors array<double>, domain string")
    def classify(texts: pa.Array) -> pa.Array:
        row_slices = chunks(texts, max_rows=FEATURE_ROWS)
        return pa.concat_arrays([classify_chunk(texts[rows]) for rows in row_slices])

    return classify


def _sampling_rate(
    posteriors: Column, steps: list[np.ndarray], initial_rate: float, max_rate: float
) -> Column:
    """Compute a document's sampling rate by replaying the gradient steps taken so far.

    Each step holds one value per domain, so replaying them is cheaper than rewriting every rate.
    """
    if not steps:
        return lit(float(initial_rate))

    def apply_step(rate: Column, step: Column) -> Column:
        weighted_deltas = zip_with(
            posteriors, step, lambda posterior, delta: posterior * delta
        )
        updated_rate = aggregate(weighted_deltas, rate, lambda acc, delta: acc + delta)
        return least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))

    step_history = array(*(constant_array(step, "double") for step in steps))
    return aggregate(step_history, lit(float(initial_rate)), apply_step)


def _step_sql(step: np.ndarray, max_rate: float) -> str:
    """Build the SQL expression for the clipped sampling rate after one more gradient step."""
    delta_sql = " + ".join(
        f"posteriors[{i}] * {delta}D" for i, delta in enumerate(step)
    )
    return f"least(greatest(rate + {delta_sql}, 0D), {max_rate}D)"


def _expected_tokens(
    df: DataFrame, rate_exprs: list[str], n_domains: int
) -> np.ndarray:
    """Return the expected token count per domain for each SQL sampling rate expression."""
    sum_exprs = [
        f"coalesce(sum({rate} * n_tokens * posteriors[{i}]), 0D)"
        for rate in rate_exprs
        for i in range(n_domains)
    ]
    totals = df.selectExpr(*sum_exprs).first() if sum_exprs else []
    # Round to remove floating-point differences caused by task completion order.
    return np.reshape(totals, (len(rate_exprs), n_domains)).round(3)
