"""Evaluate learners and feature sets on holdout data.

Functions that fit models scan their input many times, so it should be materialized.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, inline, lit, struct

from wattsleuth.functions.periods import MonthRange
from wattsleuth.models.store import Model
from wattsleuth.models.training import (
    BALANCED_FOREST,
    Learner,
    TrainedModel,
    fit,
    run_in_parallel,
)
from wattsleuth.operators import metrics
from wattsleuth.operators.features import extended_features
from wattsleuth.operators.sampling import NUM_FOLDS, assign_stratified_folds
from wattsleuth.operators.selection import (
    filter_period,
    filter_positive_cases,
    select_features,
)
from wattsleuth.schema import EXTENDED_FEATURES, FEATURE_SETS
from wattsleuth.sources import scratch


@dataclass(frozen=True)
class Trial:
    """A fitted model and its holdout metrics, a single row from `metrics.quality`."""

    model: TrainedModel
    quality: DataFrame


def run_trial(split: DataFrame, features: Sequence[str], learner: Learner) -> Trial:
    """Fit on the rows where `is_test` is false and evaluate on those where it is true."""
    model = fit(split.filter(~F.col("is_test")), features, learner)
    metrics_df = metrics.quality(model.score(split.filter("is_test")))
    return Trial(model, scratch.materialize_local(metrics_df, 1, "holdout quality"))


def run_trials(
    split: DataFrame, candidates: Mapping[str, tuple[Sequence[str], Learner]]
) -> dict[str, Trial]:
    """Run one trial per named (features, learner) pair on the same train/test split."""
    tasks = (partial(run_trial, split, *candidate) for candidate in candidates.values())
    return dict(zip(candidates, run_in_parallel(split.sparkSession, tasks)))


def leaderboard(trials: Mapping[str | int, Trial], name_col: str) -> DataFrame:
    """Return one row of holdout metrics per trial, with the trial's name in `name_col`."""
    return _union_all(
        trial.quality.select(
            lit(trial_name).alias(name_col),
            F.col("row_count").alias("test_rows"),
            (F.col("tp") + F.col("fn")).alias("test_violations"),
            *("tp", "fp", "accuracy", "recall", "f1"),
        )
        for trial_name, trial in trials.items()
    )


def compare_learners(
    split: DataFrame, features: Sequence[str], learners: Mapping[str, Learner]
) -> DataFrame:
    """Return a leaderboard of the given learners, all trained on the same features."""
    candidates = {name: (features, learner) for name, learner in learners.items()}
    return leaderboard(run_trials(split, candidates), "learner")


def compare_feature_sets(
    split: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    learner: Learner = BALANCED_FOREST,
) -> tuple[DataFrame, dict[str, Trial]]:
    """Return a leaderboard of the feature sets with the best one marked, and their trials."""
    trials = run_trials(
        split, {name: (cols, learner) for name, cols in feature_sets.items()}
    )
    leaderboard_df = leaderboard(trials, "feature_set")
    return (
        metrics.mark_best_candidate(leaderboard_df, "feature_set", list(feature_sets)),
        trials,
    )


def compare_models(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Evaluate trained models on the same rows in a single pass and mark the best one."""
    for i, model in enumerate(models.values()):
        df = model.score(df).withColumnRenamed("predicted", f"predicted_{i}")
    entries = (
        struct(
            lit(name).alias("model_name"),
            *metrics.confusion_aggregates(f"predicted_{i}"),
        )
        for i, name in enumerate(models)
    )
    confusion_df = df.agg(array(*entries).alias("entries")).select(inline("entries"))
    leaderboard_df = confusion_df.withColumn("f1", metrics.f1_score())
    return metrics.mark_best_candidate(leaderboard_df, "model_name", list(models))


def check_label_leakage(
    split: DataFrame, learner: Learner = BALANCED_FOREST
) -> DataFrame:
    """Evaluate `extended_features` with and without a row's own label in its violation count.

    `unannounced` is the number of violations where the count is 0, so the feature gives no signal.
    """
    count_cols = {
        "with_own_label": "violation_count_6months",
        "prior_only": "prior_violations",
    }

    def get_features(count_col: str) -> list[str]:
        return [
            count_col if name == "violation_count_6months" else name
            for name in EXTENDED_FEATURES
        ]

    trials = run_trials(
        split,
        {variant: (get_features(col), learner) for variant, col in count_cols.items()},
    )
    zero_counts_df = (
        filter_positive_cases(split)
        .agg(
            *(
                count_if(F.col(col) == 0).alias(variant)
                for variant, col in count_cols.items()
            )
        )
        .unpivot([], list(count_cols), "variant", "unannounced")
    )
    return zero_counts_df.join(leaderboard(trials, "variant"), "variant")


def cross_validate(
    df: DataFrame, features: Sequence[str], learner: Learner, folds: int = NUM_FOLDS
) -> DataFrame:
    """Return stratified k-fold accuracy per fold, with its mean and standard deviation."""
    folds_df = assign_stratified_folds(df, folds)
    splits = (
        folds_df.withColumn("is_test", F.col("fold") == fold) for fold in range(folds)
    )
    tasks = (partial(run_trial, split, features, learner) for split in splits)
    metrics_df = leaderboard(
        dict(enumerate(run_in_parallel(df.sparkSession, tasks))), "fold"
    )
    correct = F.col("tp") + F.col("test_rows") - F.col("test_violations") - F.col("fp")
    return metrics.with_cv_summary(
        metrics_df.select(
            "fold", "test_rows", "test_violations", correct.alias("correct"), "accuracy"
        )
    )


def yearly_backtest(
    readings_df: DataFrame,
    first_month: date,
    test_years: Sequence[int],
    learner: Learner = BALANCED_FOREST,
) -> DataFrame:
    """Evaluate each test year with a model trained on all earlier readings since `first_month`.

    Features are computed separately for each range, as in period training and period scoring. Each
    range is scanned several times, so the readings are parsed and materialized once for all ranges.
    """
    months = MonthRange(first_month, date(max(test_years), 12, 1))
    parsed_df = scratch.materialize(
        select_features(filter_period(readings_df, months), ["kwh_total"])
    )

    def build_features(start: date, end_year: int, is_test: bool) -> DataFrame:
        df = extended_features(
            filter_period(parsed_df, MonthRange(start, date(end_year, 12, 1)))
        )
        return select_features(df, EXTENDED_FEATURES).withColumn(
            "is_test", lit(is_test)
        )

    def backtest_year(year: int) -> DataFrame:
        train_df = scratch.materialize(
            build_features(first_month, year - 1, is_test=False)
        )
        split = train_df.unionByName(
            build_features(date(year, 1, 1), year, is_test=True)
        )
        metrics_df = leaderboard(
            {year: run_trial(split, EXTENDED_FEATURES, learner)}, "test_year"
        )
        train_rows = lit(train_df.count()).cast("bigint").alias("train_rows")
        return metrics_df.select("test_year", train_rows, *metrics_df.columns[1:])

    tasks = (partial(backtest_year, year) for year in test_years)
    return _union_all(run_in_parallel(readings_df.sparkSession, tasks))


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
