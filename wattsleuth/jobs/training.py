"""Jobs that train, evaluate and save models from an extract."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattsleuth.functions.periods import (
    TRAINING_MONTHS,
    MonthRange,
    is_malformed_period,
)
from wattsleuth.jobs.results import JobResult, log, publish_scores
from wattsleuth.models import experiments, store
from wattsleuth.models.training import (
    BALANCED_FOREST,
    BOOSTED,
    FOREST,
    Learner,
    TrainedModel,
    fit,
    run_in_parallel,
)
from wattsleuth.operators import metrics
from wattsleuth.operators.cohort import VIOLATOR_COHORT, Cohort, cohort_features
from wattsleuth.operators.features import basic_features, extended_features
from wattsleuth.operators.sampling import (
    split_by_account,
    with_balanced_weights,
    stratified_split,
)
from wattsleuth.operators.selection import filter_period, select_features
from wattsleuth.schema import (
    ALL_FEATURES,
    BASIC_FEATURES,
    EXTENDED_FEATURES,
    FEATURE_SETS,
)
from wattsleuth.sources import exports, files, scratch
from wattsleuth.sources.extracts import InvalidExtractError
from wattsleuth.sources.readings import load_readings

ID_COLUMNS = ("row_no", "office_code", "ca", "period")
TRAINING_REPORT_SCHEMA = (
    "row_count bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, f1 double, "
    "recall double, tree_count int"
)


def build_basic_matrix(
    readings: DataFrame, keep: Sequence[str] = ("row_no", "ca", "period")
) -> DataFrame:
    """Build the three-feature training set, materialized because splitting and fitting rescan it."""
    return scratch.materialize(
        select_features(basic_features(readings), BASIC_FEATURES, keep)
    )


def build_extended_matrix(
    readings: DataFrame, *feature_sets: Sequence[str], keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Build a materialized training set with every second-generation feature in `feature_sets`.

    The columns in `keep` are sorted and stored with every row. Fitting only requires `row_no`.
    """
    features = list(dict.fromkeys(chain(*feature_sets)))
    return scratch.materialize(
        select_features(extended_features(readings), features, keep)
    )


def build_cohort_matrix(
    readings: DataFrame,
    cohort: Cohort = VIOLATOR_COHORT,
    set_aside_malformed: bool = False,
) -> DataFrame:
    """The cohort's training set. A malformed period is an error unless such rows are set aside."""
    is_malformed = is_malformed_period(col("period_text"))
    if not set_aside_malformed and (
        bad_row := readings.filter(is_malformed).orderBy("row_no").first()
    ):
        raise InvalidExtractError(
            f"row {bad_row.row_no} has the malformed period {bad_row.period_text!r}"
        )
    features = cohort_features(readings.filter(~is_malformed), cohort)
    return scratch.materialize(select_features(features, BASIC_FEATURES))


def forest_experiment(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    learner: Learner = FOREST,
) -> JobResult:
    """Train and evaluate a three-feature forest on a 90/10 split, and cross-validate it."""
    matrix = build_basic_matrix(load_readings(spark, input_path))
    return _run_holdout_experiment(matrix, learner, model_path, output_path)


def boosted_experiment(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    learner: Learner = BOOSTED,
    cohort: Cohort = VIOLATOR_COHORT,
    set_aside_malformed: bool = False,
    cross_validate: bool = True,
) -> JobResult:
    """Train boosted trees on 90% of the violator cohort, then evaluate and cross-validate them."""
    matrix = build_cohort_matrix(
        load_readings(spark, input_path), cohort, set_aside_malformed
    )
    return _run_holdout_experiment(
        matrix, learner, model_path, output_path, cross_validate
    )


def account_holdout_experiment(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    learner: Learner = BALANCED_FOREST,
) -> JobResult:
    """Evaluate the three-feature forest on accounts held out entirely from training."""
    split_df = split_by_account(build_basic_matrix(load_readings(spark, input_path)))
    model = fit(split_df.filter(~col("is_test")), BASIC_FEATURES, learner)
    return _publish_holdout(split_df, model, exports.HOLDOUT_LAYOUT, output_path)


def select_best_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    learner: Learner = BALANCED_FOREST,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> JobResult:
    """Train a forest per feature set on the same split, and save the one with the best holdout F1."""
    readings = load_readings(spark, input_path)
    split_df = stratified_split(
        build_extended_matrix(readings, ALL_FEATURES, *feature_sets.values())
    )
    leaderboard, trials = experiments.compare_feature_sets(
        split_df, feature_sets, learner
    )
    entries = [row.asDict() for row in leaderboard.collect()]
    best_set = next(
        (entry["feature_set"] for entry in entries if entry["is_best"]), None
    )
    if best_set is None:
        raise ValueError(
            "no feature set finds any violation in the holdout; nothing was saved"
        )

    model = trials[best_set].model
    store.save_model(spark, model, model_path, learner=learner, feature_set=best_set)
    layout = exports.build_best_model_layout(model.features)
    split_df = split_df.withColumn("best_set", lit(best_set))
    return _publish_holdout(
        split_df, model, layout, output_path, best_set=best_set, leaderboard=entries
    )


def train_on_all(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    learner: Learner = BALANCED_FOREST,
) -> JobResult:
    """Train the three-feature production forest on all rows, with no holdout.

    The result table has one row per class, with its row count, balanced weight and flagged count.
    """
    matrix = build_basic_matrix(load_readings(spark, input_path))
    model = fit(matrix, BASIC_FEATURES, learner)
    model_dir = store.save_model(spark, model, model_path, learner=learner)
    saved_model = store.load_model(spark, model_dir)
    class_stats = (
        saved_model.score(with_balanced_weights(matrix))
        .groupBy("inspected", "weight")
        .agg(
            *metrics.flag_count_aggregates(),
            lit(saved_model.tree_count).alias("tree_count"),
        )
    )
    class_stats = scratch.materialize_local(class_stats, 2, "classes")
    report = {"classes": [row.asDict() for row in class_stats.collect()]}
    log.info("%s: %s", model_dir, report)
    return JobResult(class_stats, report, model_dir)


def train_period(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    learner: Learner = BALANCED_FOREST,
    months: MonthRange = TRAINING_MONTHS,
    resume: bool = False,
    features: Sequence[str] = EXTENDED_FEATURES,
) -> JobResult:
    """Train the seven-feature forest on a range of months, and report its training metrics.

    Using `prior_violations` instead of `violation_count_6months` in `features` avoids leaking a
    row's own label. With `resume`, a model already saved for the same input and settings is
    reused, so a workflow that stopped after its training step restarts without retraining.
    """
    files.require_exists(spark, input_path, "readings")
    training_config = {
        "input": input_path,
        "input_state": files.fingerprint(spark, input_path),
        "months": str(months),
        "learner": str(learner),
        "features": list(features),
    }
    if not (
        resume
        and store.load_model_card(spark, model_path).get("recipe") == training_config
    ):
        readings = filter_period(load_readings(spark, input_path), months)
        matrix = build_extended_matrix(readings, features, keep=["row_no"])
        model = fit(matrix, features, learner)
        training_metrics = metrics.quality(model.score(matrix)).first().asDict()
        store.save_model(
            spark, model, model_path, recipe=training_config, training=training_metrics
        )

    model_card = store.load_model_card(spark, model_path)
    model_dir = store.resolve_model_dir(spark, model_path)
    report = {**model_card["training"], "tree_count": model_card["tree_count"]}
    log.info("%s: %s", model_dir, report)
    report_df = spark.createDataFrame(
        pa.Table.from_pylist([report]), TRAINING_REPORT_SCHEMA
    )
    return JobResult(report_df, report, model_dir)


def _run_holdout_experiment(
    matrix: DataFrame,
    learner: Learner,
    model_path: str,
    output_path: str,
    cross_validate: bool = True,
) -> JobResult:
    """Train on a stratified 90% split and save without refitting. Cross-validation uses all rows."""
    spark = matrix.sparkSession
    split_df = stratified_split(matrix)

    def compute_cv_metrics() -> dict:
        if not cross_validate:
            return {}
        folds = sorted(
            experiments.cross_validate(matrix, BASIC_FEATURES, learner).collect()
        )
        return {
            "fold_accuracies": [fold.accuracy for fold in folds],
            "mean_fold_accuracy": folds[0].mean_accuracy,
            "fold_accuracy_deviation": folds[0].accuracy_deviation,
        }

    train = partial(fit, split_df.filter(~col("is_test")), BASIC_FEATURES, learner)
    model, cv_metrics = run_in_parallel(spark, [train, compute_cv_metrics])
    store.save_model(spark, model, model_path, learner=learner)
    return _publish_holdout(
        split_df, model, exports.HOLDOUT_LAYOUT, output_path, **cv_metrics
    )


def _publish_holdout(
    split_df: DataFrame,
    model: TrainedModel,
    layout: exports.ExportLayout,
    output_path: str,
    **report_fields: object,
) -> JobResult:
    """Export the scored holdout set. The result table also includes the unscored training rows."""
    result = publish_scores(
        model.score(split_df.filter("is_test")), layout, output_path, **report_fields
    )
    train_df = split_df.filter(~col("is_test"))
    return replace(
        result, table=result.table.unionByName(train_df, allowMissingColumns=True)
    )
