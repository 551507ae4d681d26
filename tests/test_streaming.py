"""Tests that streaming jobs match batch results, even when interrupted during a micro-batch."""

import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import substring_index

from tests import sample_data
from tests.helpers import assert_same_rows, typed, values, write_files
from wattsleuth.jobs.scoring import score_labelled
from wattsleuth.jobs.training import build_basic_matrix
from wattsleuth.models.store import load_model, load_model_card
from wattsleuth.models.training import Forest
from wattsleuth.operators import accounts, features, metrics, monitoring
from wattsleuth.sources import extracts, files, versions
from wattsleuth.streaming import backfill, jobs
from wattsleuth.streaming.batches import load_readings_stream
from wattsleuth.streaming.ingest import ExtractIngest
from wattsleuth.streaming.retraining import (
    LatestModelScorer,
    ModelRetrainer,
    ScoringWithRetraining,
)
from wattsleuth.streaming.scoring import DetectionRates, LabelledScoring
from wattsleuth.streaming.totals import MonthlyTotals

ROWS = sample_data.readings(51, accounts=8)
COLUMNS = ["ca", "period", "kwh_total", "inspected", "office_code"]


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run_with_stops(landing, monkeypatch):
    """Return a runner that, per batch, fails a job after its first table commit and restarts it."""

    def run(job, batches):
        write_text = files.write_text

        def fail_after_commit(spark, path, text):
            write_text(spark, path, text)
            if path.endswith(versions.COMPLETION_MARKER):
                raise InterruptedError

        for batch in batches:
            write_landing_batch(landing, batch)
            with monkeypatch.context() as patch:
                patch.setattr(files, "write_text", fail_after_commit)
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    job()
            result = job()
        return result.table

    return run


def write_landing_batch(landing, batch):
    batch_id = len(list(landing.iterdir()))
    if isinstance(batch, dict):
        write_files(landing / f"day {batch_id}", batch)
    else:
        sample_data.write_readings(landing / f"{batch_id}.parquet", batch, COLUMNS)


def test_account_profiles_match_batch_result(spark, landing, folder, run_with_stops):
    result_df = run_with_stops(
        lambda: jobs.stream_account_profiles(spark, str(landing), folder),
        [ROWS[100:], ROWS[:100]],
    )
    assert_same_rows(result_df, accounts.build_incremental_profile(typed(spark, ROWS)))


def test_monthly_totals_include_late_rows_and_quarantine_null_keys(
    spark, landing, folder
):
    for rows in (ROWS[100:], ROWS[:100]):
        write_landing_batch(landing, rows)
        result_df = jobs.stream_monthly_totals(spark, str(landing), folder).table
    readings_df = typed(spark, ROWS)
    assert_same_rows(result_df, monitoring.compute_monthly_totals(readings_df))
    null_key_row_nos = values(
        readings_df.filter("office_code IS NULL OR period IS NULL"), "row_no"
    )
    assert (
        values(MonthlyTotals(spark, folder).quarantine.read(), "row_no")
        == null_key_row_nos
    )


def test_account_enters_cohort_then_exits_permanently(spark, landing, folder):
    cohort_snapshots = []
    for labels in ([0, None], [1] * 7, [1], [0]):
        write_landing_batch(
            landing, [{"row_no": 0, "ca": 5, "inspected": label} for label in labels]
        )
        result_df = jobs.stream_cohort(spark, str(landing), folder).table
        cohort_snapshots.append(result_df.select("row_count", "violations").collect())
    assert cohort_snapshots == [[], [(9, 7)], [], []]


def test_labelled_scoring_keeps_history_across_batches(
    spark, odd_dir, landing, folder, run_with_stops
):
    result_df = run_with_stops(
        lambda: jobs.stream_score_labelled(
            spark, str(landing), odd_dir, folder, "basic_forest"
        ),
        [ROWS[:100], ROWS[100:105], ROWS[105:]],
    )
    model = load_model(spark, odd_dir, "basic_forest")
    expected = model.score(features.basic_features(typed(spark, ROWS)))
    assert_same_rows(result_df, expected.select(*result_df.columns))


def test_detection_rates_revise_earlier_predictions(
    spark, odd_dir, landing, folder, run_with_stops
):
    result_df = run_with_stops(
        lambda: jobs.stream_detection_rates(
            spark, str(landing), odd_dir, folder, "basic_forest"
        ),
        [ROWS[::3], [row for index, row in enumerate(ROWS) if index % 3]],
    )
    model = load_model(spark, odd_dir, "basic_forest")
    expected = model.score(features.unlabelled_features(typed(spark, ROWS)))
    counts_df = (
        expected.dropna(subset="period")
        .groupBy("period")
        .agg(*metrics.flag_count_aggregates())
    )
    assert_same_rows(result_df, counts_df.select("*", metrics.flagged_percent()))

    predictions = DetectionRates(spark, folder, model.score).predictions
    assert values(predictions.read(), "predicted") == values(expected, "predicted")
    revised_df = predictions.changes(1).dropna(subset="replaces")
    assert 0 < revised_df.count() < len(ROWS[::3])


def test_ingest_deduplicates_redelivered_files(
    spark, tmp_path, landing, folder, run_with_stops
):
    extract_files = sample_data.make_extract_files(52)
    extract_files["odd [name] {1}.csv"] = extract_files["clean.csv"]
    first_batch = {
        name: extract_files[name]
        for name in ("ragged.csv", "commas.csv", "big export+1.csv")
    }
    result_df = run_with_stops(
        lambda: jobs.stream_ingest(spark, str(landing), folder),
        [first_batch, extract_files],
    )

    deduplicated_dir = write_files(tmp_path / "all", extract_files)
    matched = extracts.match_headers(extracts.load_lines(spark, deduplicated_dir))
    base_name = {"file_name": substring_index("file_name", "/", -1)}
    assert_same_rows(result_df.withColumns(base_name), extracts.read_readings(matched))
    quarantined_df = ExtractIngest(spark, folder).quarantine.read()
    assert_same_rows(
        quarantined_df.withColumns(base_name), extracts.get_skipped_lines(matched)
    )


def test_files_with_same_basename_are_ingested_and_scored(
    spark, odd_dir, tmp_path, landing, folder
):
    file_names = []
    for regions in (["north", "south"], ["west"]):
        for region in regions:
            lines = ["ca;period;kwh_total;inspected", f"{len(file_names)};202401;5;0"]
            write_files(landing / region, {"data.csv": lines})
            file_names.append(f"{region}/data.csv")
        result_df = jobs.stream_ingest(spark, str(landing), folder).table
    assert values(result_df, "file_name", by="ca") == file_names
    output_path = str(tmp_path / "output")
    scored_df = score_labelled(
        spark, f"{folder}/readings", odd_dir, output_path, "basic_forest"
    ).table
    assert values(scored_df, "ca") == [0, 1, 2]


def test_running_totals_use_changelog_checkpointing(spark, landing, folder):
    write_landing_batch(landing, ROWS)
    jobs.stream_cohort(spark, str(landing), folder)
    assert list(Path(folder).glob("checkpoint/state/**/*.changelog"))


def test_running_stream_reloads_retrained_model(
    spark, odd_dir, tmp_path, landing, folder
):
    model_path = str(tmp_path / "model")
    learner = Forest(trees=3, max_depth=3)

    def retrain(min_new_results):
        paths = (f"{odd_dir}/legacy_readings.parquet", model_path, folder)
        return jobs.retrain_on_stream(spark, *paths, learner, min_new_results).report[
            "replaced"
        ]

    assert retrain(min_new_results=1)
    write_landing_batch(landing, ROWS[:100])
    job = LabelledScoring(spark, folder, LatestModelScorer(spark, model_path).score)
    query = job.start(load_readings_stream(spark, str(landing)), every="1 second")
    try:
        query.processAllAvailable()
        assert not retrain(min_new_results=101)
        assert retrain(min_new_results=100)
        write_landing_batch(landing, ROWS[100:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.predictions.read(), "model_version") == [0] * 100 + [1] * (
        len(ROWS) - 100
    )


def test_retraining_does_not_block_scoring(
    spark, tmp_path, landing, folder, monkeypatch
):
    matrix = build_basic_matrix(typed(spark, sample_data.readings(53)))
    model_path = str(tmp_path / "m")
    job = ScoringWithRetraining(
        spark, folder, ModelRetrainer(matrix, model_path, Forest(trees=3))
    )
    resume_event = threading.Event()
    original_run = ModelRetrainer.run
    monkeypatch.setattr(
        ModelRetrainer,
        "run",
        lambda *args: resume_event.wait(300) and original_run(*args),
    )
    try:
        for rows in (ROWS[:100], ROWS[100:200], ROWS[200:]):
            write_landing_batch(landing, rows)
            job.start(load_readings_stream(spark, str(landing))).awaitTermination()
        assert values(job.predictions.read(), "model_version") == [0] * len(ROWS)
    finally:
        resume_event.set()
    job.await_retraining()
    assert load_model_card(spark, model_path)["last_row_no"] == ROWS[99]["row_no"]


def test_restart_resumes_from_saved_model(spark, odd_dir, tmp_path, landing, folder):
    paths = (
        str(landing),
        f"{odd_dir}/legacy_readings.parquet",
        str(tmp_path / "model"),
        folder,
    )
    for rows in (ROWS[:100], ROWS[100:200], ROWS[200:]):
        write_landing_batch(landing, rows)
        result_df = jobs.stream_score_with_retraining(
            spark, *paths, Forest(trees=3, max_depth=3)
        ).table
    assert values(result_df, "model_version") == [0] * 200 + [1] * (len(ROWS) - 200)


def test_clearly_worse_model_is_not_promoted(spark, tmp_path):
    matrix, results_df = (
        build_basic_matrix(typed(spark, sample_data.readings(seed)))
        for seed in (53, 54)
    )
    strong_retrainer = ModelRetrainer(
        matrix, str(tmp_path), Forest(trees=5, max_depth=4)
    )
    weak_retrainer = ModelRetrainer(matrix, str(tmp_path), Forest(trees=1, max_depth=0))
    assert strong_retrainer.run(None)["replaced"]

    report = weak_retrainer.run(results_df)
    assert (report["replaced"], report["new_f1"]) == (False, 0)
    assert load_model(spark, str(tmp_path)).tree_count == 5
    assert strong_retrainer.run(results_df)["replaced"]
    assert strong_retrainer.run(results_df)["new_results"] == 0


def test_backfill_batches_contain_each_row_exactly_once(spark):
    readings_df = typed(spark, ROWS)
    ordered = [
        values(batch_df, "row_no")
        for batch_df in backfill.split_by_row_order(readings_df)
    ]
    shuffled = [
        values(batch_df, "row_no") for batch_df in backfill.split_shuffled(readings_df)
    ]
    assert all(ordered + shuffled)
    assert (
        sum(ordered, []) == sorted(sum(shuffled, [])) == values(readings_df, "row_no")
    )


def test_split_by_file_keeps_files_intact_and_separates_duplicates(spark, odd_dir):
    lines_df = extracts.load_lines(spark, f"{odd_dir}/extract_lines.parquet")
    batches = backfill.split_by_file(lines_df)
    actual = [
        tuple(row)
        for batch_df in batches
        for row in batch_df.groupBy("file_name").count().collect()
    ]
    line_counts = {
        name: len(lines) for name, lines in sample_data.make_extract_files(6).items()
    }
    assert sorted(actual) == sorted(
        [*line_counts.items(), ("ragged.csv", line_counts["ragged.csv"])]
    )
