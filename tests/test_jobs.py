"""End-to-end job tests, from semicolon-delimited files to saved models, exports and tables."""

import json
from pathlib import Path

import pandas as pd
import pytest

from tests import sample_data
from tests.helpers import assert_same_rows, typed, values, write_files
from wattsleuth import cli
from wattsleuth.jobs import explanation, history, scoring, training
from wattsleuth.jobs.feature_tables import FeatureTable, refresh_feature_table
from wattsleuth.models import store
from wattsleuth.models.training import BoostedTrees, Forest
from wattsleuth.operators.cohort import Cohort
from wattsleuth.operators.features import extended_features
from wattsleuth.schema import ALL_FEATURES
from wattsleuth.sources import files, versions
from wattsleuth.sources.extracts import InvalidExtractError
from wattsleuth.sources.readings import load_readings
from wattsleuth.sources.tables import MonthlyTable

QUICK_FOREST = Forest(trees=5, max_depth=4, balanced=True)
QUICK_BOOSTER = BoostedTrees(trees=2, max_depth=3)
HOLDOUT_HEADER = (
    "KWH_TOT,kwh_mean_6months,violation_count_6months,INSkey,period2,Actual,Predicted"
)


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    rows = sample_data.readings(41, accounts=40)
    headers = {
        "older.csv": "id;mru;INSkey;period2;KWH_TOT;inspected",
        "newer.csv": "office_code;trsg;ca;installation;mru;period;kwh_total;inspected",
    }
    lines_by_file = {
        name: sample_data.format_extract_lines(rows, header)
        for name, header in headers.items()
    }
    return write_files(tmp_path_factory.mktemp("extracts"), lines_by_file)


@pytest.fixture
def paths(tmp_path):
    return str(tmp_path / "model"), str(tmp_path / "output")


@pytest.fixture
def stop_before_completing(monkeypatch):
    """Interrupt the next write under a given path just before its version is committed."""

    def inject_failure(path):
        original_write_text = files.write_text

        def failing_write_text(spark, target, text):
            if target.startswith(path) and target.endswith(versions.COMPLETION_MARKER):
                monkeypatch.undo()
                raise InterruptedError
            original_write_text(spark, target, text)

        monkeypatch.setattr(files, "write_text", failing_write_text)
        return pytest.raises(InterruptedError)

    return inject_failure


def read_exported_csv(export_dir, subdir=""):
    part_files = sorted(Path(export_dir, subdir).glob("*.csv"))
    return pd.concat(
        pd.read_csv(path, dtype=str, keep_default_na=False) for path in part_files
    )


def run(capsys, command):
    cli.main(command.split())
    return json.loads(capsys.readouterr().out)


def test_forest_experiment_report_matches_saved_model(spark, extracts, paths):
    result = training.forest_experiment(
        spark, f"{extracts}/older.csv", *paths, QUICK_FOREST
    )
    holdout_df = result.table.where("is_test")
    rescored_df = store.load_model(spark, paths[0]).score(holdout_df.drop("predicted"))
    assert values(rescored_df, "predicted") == values(holdout_df, "predicted")

    export_pdf = read_exported_csv(result.folder)
    report = json.loads(Path(result.folder, "_details", "report.json").read_text())
    assert ",".join(export_pdf.columns) == HOLDOUT_HEADER
    assert export_pdf.period2.str.fullmatch(r"(\d{4}-\d\d-01)?").all()
    assert report["row_count"] == len(export_pdf)
    assert report["accuracy"] == (export_pdf.Actual == export_pdf.Predicted).mean()
    assert report["recall"] == report["classes"]["1"]["recall"]
    assert report["mean_fold_accuracy"] == pytest.approx(
        sum(report["fold_accuracies"]) / 5
    )


def test_boosted_experiment_raises_on_malformed_periods_unless_excluded(
    spark, extracts, paths
):
    args = (spark, f"{extracts}/older.csv", *paths, QUICK_BOOSTER)
    with pytest.raises(InvalidExtractError, match="malformed period"):
        training.boosted_experiment(*args)
    assert not Path(paths[0]).exists()
    training.boosted_experiment(*args, set_aside_malformed=True, cross_validate=False)
    result = scoring.score_cohort(*args[:4])
    assert ",".join(read_exported_csv(result.folder).columns) == HOLDOUT_HEADER
    assert len(read_exported_csv(paths[1])) == result.table.count()


def test_model_selection_exports_best_feature_set(spark, extracts, paths):
    feature_sets = {
        "blind": ["month_counts"],
        "seeing": ["prior_violations", "kwh_total"],
    }
    result = training.select_best_model(
        spark, f"{extracts}/newer.csv", *paths, QUICK_FOREST, feature_sets
    )
    assert result.report["best_set"] == "seeing"
    assert store.load_model(spark, paths[0]).features == (
        "prior_violations",
        "kwh_total",
    )
    header = "prior_violations,kwh_total,office_code,ca,period,Actual,Predicted"
    assert ",".join(read_exported_csv(result.folder).columns) == header


def test_nothing_is_saved_if_no_model_detects_a_violation(
    spark, odd_dir, tmp_path, paths
):
    no_violations_path = str(tmp_path / "clean.parquet")
    rows = [{**row, "inspected": 0} for row in sample_data.readings(42, accounts=6)]
    sample_data.write_readings(
        no_violations_path, rows, ["ca", "period", "kwh_total", "inspected"]
    )
    with pytest.raises(ValueError, match="nothing was saved"):
        training.select_best_model(spark, no_violations_path, *paths, QUICK_FOREST)
    result = scoring.promote_best_model(
        spark, no_violations_path, odd_dir, paths[0], ["total_forest"]
    )
    assert result.report["winner"] is None
    assert not any(Path(path).exists() for path in paths)
    score_result = scoring.score_labelled(
        spark, no_violations_path, odd_dir, paths[1], "basic_forest"
    )
    assert score_result.report["recall"] is None


def test_promoted_model_reproduces_best_f1(spark, odd_dir, paths):
    recent_path = f"{odd_dir}/recent_readings.parquet"
    candidates = ["extended_forest", "total_forest"]
    leaderboard_df = scoring.promote_best_model(
        spark, recent_path, odd_dir, paths[0], candidates
    ).table
    best_f1 = max(values(leaderboard_df, "f1", by="f1"))
    assert scoring.score_period(spark, recent_path, *paths).report["f1"] == best_f1


def test_cli_trains_scores_and_explains_period_model(spark, extracts, paths, capsys):
    model_path, output_path = paths
    common_args = f"--input {extracts}/newer.csv --model {model_path}"
    train_command = f"train-period {common_args} --months 202301-202406 --trees 5 --max-depth 4 --resume"
    train_result = run(capsys, train_command)
    assert train_result["report"]["tree_count"] == 5
    assert run(capsys, train_command) == train_result
    assert run(capsys, f"{train_command} --seed 1")["folder"] != train_result["folder"]

    score_result = run(
        capsys,
        f"score-period {common_args} --output {output_path} --months 202407-202412",
    )
    export_pdf = read_exported_csv(score_result["folder"])
    assert (
        ",".join(export_pdf.columns)
        == "trsg,ca,installation,mru,kwh_total,period,Actual,Predicted"
    )
    sort_keys = [
        (ca == "", int(ca or 0), period)
        for ca, period in zip(export_pdf.ca, export_pdf.period)
    ]
    assert sort_keys == sorted(sort_keys)
    assert score_result["report"]["f1"] > 0.5

    explain_result = run(
        capsys, f"explain-model --model {model_path} --output {output_path}"
    )
    assert sum(
        row["importance"] for row in explain_result["report"]["features"]
    ) == pytest.approx(1)
    (rules_file,) = Path(explain_result["folder"]).glob("*/*.txt")
    assert all(
        line[:-1].endswith(" => class ") for line in rules_file.read_text().splitlines()
    )


def test_production_forest_scores_labelled_and_unlabelled_extracts(
    spark, extracts, paths, tmp_path
):
    extract_path = f"{extracts}/older.csv"
    training.train_on_all(spark, extract_path, paths[0], QUICK_FOREST)
    labelled_pdf = read_exported_csv(
        scoring.score_labelled(spark, extract_path, *paths).folder
    )
    header = "KWH_TOT,kwh_mean_6months,violation_count_6months,trsg,INSkey,period2,Actual,Predicted"
    assert ",".join(labelled_pdf.columns) == header
    assert labelled_pdf.INSkey.str.fullmatch(r"\d*").all()
    assert labelled_pdf.period2.str.fullmatch(r"(\d{6})?").all()

    result = scoring.score_unlabelled(spark, extract_path, *paths)
    unlabelled_pdf = read_exported_csv(result.folder)
    assert (
        ",".join(unlabelled_pdf.columns) == "trsg,INSkey,period2,KWH_TOT,Predicted,mru"
    )
    assert result.report["flagged_percent"] == pytest.approx(
        100 * (unlabelled_pdf.Predicted == "1").mean()
    )

    shortlist = scoring.write_shortlist(
        spark, paths[1], str(tmp_path / "shortlist"), length=2
    )
    assert set(read_exported_csv(shortlist.folder).place) == {"1", "2"}


def test_export_is_partitioned_by_extract_file(spark, odd_dir, tmp_path, paths):
    lines_by_file = {
        **sample_data.make_extract_files(43),
        "bare.csv": ["ca;period;kwh_total"],
    }
    landing_dir = write_files(tmp_path / "in", lines_by_file)
    result = scoring.score_extract_files(
        spark, landing_dir, odd_dir, paths[1], "basic_forest"
    )
    partition_pdf = read_exported_csv(result.folder, "file_name=clean.csv")
    keys_in_file_order = [
        line.split(";")[1:3] for line in lines_by_file["clean.csv"][1:]
    ]
    assert (
        partition_pdf[["INSkey", "period2"]].to_numpy().tolist() == keys_in_file_order
    )
    invalid_files = {"commas.csv", "no_kwh.csv"}
    assert (
        set(read_exported_csv(result.folder, "_details/skipped_files").file_name)
        == invalid_files
    )
    file_stats_pdf = read_exported_csv(
        result.folder, "_details/scored_files"
    ).set_index("file_name")
    assert (
        int(file_stats_pdf.flagged["clean.csv"])
        == (partition_pdf.Predicted == "1").sum()
    )
    assert file_stats_pdf.loc["bare.csv"].tolist() == ["0", "0", ""]


def test_jobs_raise_on_missing_model(spark, odd_dir, extracts, paths):
    with pytest.raises(FileNotFoundError, match="no complete model"):
        scoring.score_labelled(spark, extracts, *paths)
    with pytest.raises(LookupError, match="no forest cohort_booster"):
        explanation.explain_model(spark, odd_dir, paths[1], "cohort_booster")


def test_merge_is_atomic_and_idempotent(spark, tmp_path, stop_before_completing):
    header = "ca;period;kwh_total;inspected"
    old_lines = [
        header,
        "1;202401;1;0",
        "1;202402;2;0",
        "1;202402;3;0",
        "2;202402;4;0",
        ";202402;5;0",
    ]
    new_lines = [
        header,
        "1;20242;6;1",
        "1;202403;7;0",
        "1;202403;7;0",
        "1;x;8;0",
        ";202402;9;0",
    ]
    input_dir = write_files(
        tmp_path / "in", {"old.csv": old_lines, "new.csv": new_lines}
    )
    history_path = str(tmp_path / "history")
    quarantine_path = str(tmp_path / "quarantine")
    initial_df = history.start_history(
        spark, f"{input_dir}/old.csv", history_path, "old"
    ).table
    with stop_before_completing(history_path):
        history.merge_readings(
            spark, f"{input_dir}/new.csv", history_path, quarantine_path, "new"
        )
    assert_same_rows(MonthlyTable(spark, history_path).read(), initial_df)

    for _ in range(2):
        result = history.merge_readings(
            spark, f"{input_dir}/new.csv", history_path, quarantine_path, "new"
        )
        assert values(result.table, "kwh_total", "merge_action", by="kwh_total") == [
            *((kwh, "kept") for kwh in (1, 4, 5)),
            (6, "replaced"),
            *[(7, "inserted")] * 2,
        ]
    quarantined_df = spark.read.parquet(
        versions.get_current_version(spark, quarantine_path).folder
    )
    assert values(quarantined_df, "kwh_total") == [8, 9]
    extract_path = str(tmp_path / "extract")
    history.export_history(spark, history_path, extract_path)
    assert values(load_readings(spark, extract_path), "kwh_total") == [1, 6, 4, 5, 7, 7]


def test_refresh_is_atomic_and_idempotent(spark, tmp_path, stop_before_completing):
    readings_df = typed(spark, sample_data.readings(44, accounts=6))
    incoming_df = readings_df.where("ca <= 2 AND period >= '2024-10-01'")
    table = FeatureTable(spark, str(tmp_path))
    table.start(readings_df.exceptAll(incoming_df))
    with stop_before_completing(str(tmp_path)):
        table.refresh(incoming_df)
    assert set(values(table.read(), "row_change")) == {"kept"}

    table.refresh(incoming_df)
    first_refresh_df = table.read()
    table.refresh(incoming_df)
    assert_same_rows(table.read(), first_refresh_df)
    columns = ["row_no", *ALL_FEATURES]
    assert_same_rows(
        first_refresh_df.select(columns), extended_features(readings_df).select(columns)
    )
    assert set(values(first_refresh_df.where("row_change != 'kept'"), "ca")) == {1, 2}


def test_feature_table_loads_files_incrementally_and_idempotently(spark, tmp_path):
    header = "ca;period;kwh_total;inspected"
    table_path = str(tmp_path / "features")
    batches = [
        ["1;202401;10;0", "2;202401;20;1", "3;202401;30;0"],
        ["3;202402;50;1", "4;202402;;"],
    ]
    for lines, new_row_count in zip([*batches, *batches], [3, 2, 0, 0]):
        input_dir = write_files(tmp_path / "in", {"month.csv": [header, *lines]})
        result = refresh_feature_table(spark, f"{input_dir}/month.csv", table_path)
        assert result.report["rows_read"] == new_row_count
    combined_dir = write_files(
        tmp_path / "all", {"all.csv": [header, *batches[0], *batches[1]]}
    )
    columns = ["ca", "period", *ALL_FEATURES]
    expected_df = extended_features(load_readings(spark, combined_dir)).select(columns)
    assert_same_rows(result.table.select(columns), expected_df)


def test_refresh_rejects_row_number_used_by_another_account(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path))
    table.start(typed(spark, [(1, "202401", 10.0, 0)]))
    with pytest.raises(
        InvalidExtractError, match="row 1 is stored with another account"
    ):
        table.refresh(typed(spark, [(2, "202401", 20.0, 0)]))
    assert values(table.read(), "ca") == [1]


def test_period_model_supports_features_without_label_leakage(
    spark, extracts, paths, capsys
):
    common_args = f"--input {extracts}/newer.csv --model {paths[0]}"
    run(
        capsys,
        f"train-period {common_args} --trees 3 --features kwh_total prior_violations",
    )
    assert store.load_model(spark, paths[0]).features == (
        "kwh_total",
        "prior_violations",
    )
    assert (
        run(capsys, f"score-period {common_args} --output {paths[1]}")["report"]["f1"]
        > 0
    )


def test_cli_runs_query(spark, odd_dir, paths, capsys):
    command = f"run-query --query evaluation.threshold_sweep --data-dir {odd_dir} --output {paths[1]}"
    assert spark.read.parquet(run(capsys, command)["folder"]).count() == 19


def test_cli_runs_yearly_backtest(spark, extracts, paths, capsys):
    command = (
        f"yearly-backtest --input {extracts}/newer.csv --output {paths[1]} --trees 3"
    )
    (trial,) = run(capsys, f"{command} --first-year 2023 --test-years 2024")["report"][
        "trials"
    ]
    assert trial["test_year"] == 2024
    assert trial["f1"] > 0.5


def test_cli_parses_options_into_job_arguments():
    command = "boosted-experiment --input i --model m --output o --cohort 2-3 --learning-rate 0.1"
    job, job_kwargs = cli.parse_job([*command.split(), "--no-cross-validate"])
    assert job is training.boosted_experiment
    assert job_kwargs == {
        "input_path": "i",
        "model_path": "m",
        "output_path": "o",
        "learner": BoostedTrees(learning_rate=0.1),
        "cohort": Cohort(2, 3),
        "set_aside_malformed": False,
        "cross_validate": False,
    }
