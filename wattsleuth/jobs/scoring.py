"""Jobs that score an extract with a saved model, report metrics and export the predictions.

`model_path` is a model saved by a training job, or a catalogue directory used with `model_name`.
The model is loaded first so the job fails fast if it is missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattsleuth.functions.periods import SCORING_MONTHS, MonthRange
from wattsleuth.jobs.results import (
    SCORES,
    JobResult,
    publish_scores,
    read_stored_scores,
    workload_report,
    write_report,
)
from wattsleuth.models import experiments, store
from wattsleuth.operators import inspections, metrics
from wattsleuth.operators.cohort import VIOLATOR_COHORT, Cohort, cohort_features
from wattsleuth.operators.features import (
    basic_features,
    extended_features,
    unlabelled_features,
)
from wattsleuth.operators.selection import filter_period
from wattsleuth.schema import BASIC_FEATURES
from wattsleuth.sources import exports, extracts, scratch
from wattsleuth.sources.publishing import METADATA_DIR, publishing
from wattsleuth.sources.readings import load_readings

REQUIRED_SCORE_COLUMNS = ("row_no", "ca", "period", "probability", "predicted")


def score_labelled(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
) -> JobResult:
    """Score an extract labelled with inspection results using a three-feature model."""
    model = store.load_model(spark, model_path, model_name)
    scored_df = model.score(basic_features(load_readings(spark, input_path)))
    output_df = scored_df.select(
        *REQUIRED_SCORE_COLUMNS, *BASIC_FEATURES, "trsg", "inspected"
    )
    return publish_scores(output_df, exports.LABELLED_LAYOUT, output_path)


def score_unlabelled(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
) -> JobResult:
    """Score unlabelled readings, using consumption spikes as a proxy for violations."""
    model = store.load_model(spark, model_path, model_name)
    scored_df = model.score(
        unlabelled_features(load_readings(spark, input_path, labelled=False))
    )
    output_df = scored_df.select(
        *REQUIRED_SCORE_COLUMNS, *BASIC_FEATURES, "trsg", "mru"
    )
    return publish_scores(
        output_df, exports.UNLABELLED_LAYOUT, output_path, workload_report
    )


def score_period(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
    months: MonthRange = SCORING_MONTHS,
) -> JobResult:
    """Score a month range with a seven-feature model, ignoring history outside the range."""
    model = store.load_model(spark, model_path, model_name)
    scored_df = model.score(
        extended_features(filter_period(load_readings(spark, input_path), months))
    )
    output_df = scored_df.select(
        *REQUIRED_SCORE_COLUMNS, "trsg", "installation", "mru", "kwh_total", "inspected"
    )
    return publish_scores(output_df, exports.DATED_LAYOUT, output_path)


def score_cohort(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
    cohort: Cohort = VIOLATOR_COHORT,
) -> JobResult:
    """Score every reading of the violator cohort with a three-feature model."""
    model = store.load_model(spark, model_path, model_name)
    scored_df = model.score(cohort_features(load_readings(spark, input_path), cohort))
    output_df = scored_df.select(*REQUIRED_SCORE_COLUMNS, *BASIC_FEATURES, "inspected")
    return publish_scores(output_df, exports.HOLDOUT_LAYOUT, output_path)


def score_extract_files(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
) -> JobResult:
    """Score each unlabelled raw extract in a directory independently, with one export per file.

    The file name is part of the account key, so all files are processed in a single query plan.
    The output metadata lists `scored_files` (including empty files) with their flagged
    percentages, and `skipped_files`.
    """
    model = store.load_model(spark, model_path, model_name)
    lines_df = extracts.load_lines(spark, input_path)
    headers_df = scratch.materialize(extracts.parse_file_headers(lines_df))
    columns = ["file_name", "line_no", "trsg", "mru", "ca", "period", "kwh_total"]
    readings_df = extracts.read_readings(
        extracts.match_headers(lines_df, headers_df)
    ).select(*columns)
    features_df = unlabelled_features(
        scratch.materialize(readings_df), key=["file_name", "ca"], order=["line_no"]
    )
    with publishing(spark, output_path) as staging_dir:
        scored_df = model.score(features_df).select(
            *columns, "probability", "predicted"
        )
        stored_df = scratch.store(scored_df, f"{staging_dir}/{SCORES}")
        exports.write_predictions(stored_df, exports.PER_FILE_LAYOUT, staging_dir)

        metadata_dir = f"{staging_dir}/{METADATA_DIR}"
        counts_df = stored_df.groupBy("file_name").agg(*metrics.flag_count_aggregates())
        usable_files_df = headers_df.filter("is_usable").select("file_name")
        file_stats_df = usable_files_df.join(counts_df, "file_name", "left").fillna(0)
        exports.write_csv(
            file_stats_df.select("*", metrics.flagged_percent()),
            f"{metadata_dir}/scored_files",
        )
        skipped_files_df = headers_df.filter(~col("is_usable")).select("file_name")
        exports.write_csv(skipped_files_df, f"{metadata_dir}/skipped_files")
        report = {
            **workload_report(stored_df),
            "skipped_files": skipped_files_df.count(),
        }
        write_report(spark, metadata_dir, report)
    return JobResult(read_stored_scores(spark, output_path), report, output_path)


def promote_best_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    candidates: Sequence[str],
    months: MonthRange = SCORING_MONTHS,
) -> JobResult:
    """Evaluate a catalogue's candidate models on the same months and save the best by F1.

    Ties go to the candidate listed first. Nothing is saved if no candidate has an F1 above 0.
    """
    catalogue = store.load_catalogue(spark, model_path)
    models = {name: catalogue.model(name) for name in candidates}
    features_df = extended_features(
        filter_period(load_readings(spark, input_path), months)
    )
    leaderboard_df = scratch.materialize_local(
        experiments.compare_models(features_df, models), len(models), "leaderboard"
    )
    entries = [entry.asDict() for entry in leaderboard_df.collect()]
    best_model_name = next(
        (entry["model_name"] for entry in entries if entry["is_best"]), None
    )
    output_dir = (
        None
        if best_model_name is None
        else store.save_catalogue(catalogue.only(best_model_name), output_path)
    )
    return JobResult(
        leaderboard_df, {"winner": best_model_name, "leaderboard": entries}, output_dir
    )


def write_shortlist(
    spark: SparkSession,
    scores_path: str,
    output_path: str,
    length: int = inspections.SHORTLIST_LENGTH,
) -> JobResult:
    """Write a CSV of the highest-risk accounts per route from a scoring job's output."""
    shortlist_df = inspections.build_inspection_shortlist(
        read_stored_scores(spark, scores_path), length
    )
    return publish_shortlist(shortlist_df, output_path)


def publish_shortlist(shortlist_df: DataFrame, output_path: str) -> JobResult:
    """Publish the shortlist to `output_path`, replacing any previous version."""
    spark = shortlist_df.sparkSession
    relative_path = f"{METADATA_DIR}/shortlist.parquet"
    with publishing(spark, output_path) as staging_dir:
        stored_df = scratch.store(shortlist_df, f"{staging_dir}/{relative_path}")
        exports.write_csv(stored_df, staging_dir)
        report = {"accounts_listed": stored_df.count()}
        write_report(spark, f"{staging_dir}/{METADATA_DIR}", report)
    return JobResult(
        spark.read.parquet(f"{output_path}/{relative_path}"), report, output_path
    )
