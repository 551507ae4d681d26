"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import importlib
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import SparkSession

from wattsleuth.functions.periods import MonthRange
from wattsleuth.jobs import (
    explanation,
    feature_tables,
    history,
    ingest,
    scoring,
    studies,
    training,
)
from wattsleuth.jobs.results import JobResult
from wattsleuth.operators.cohort import Cohort
from wattsleuth.sources import scratch, versions
from wattsleuth.streaming import jobs as streams

SESSION_SETTINGS = {
    "spark.app.name": "wattsleuth",
    "spark.ui.enabled": "false",
    # The JVM won't JIT-compile larger methods, so falling back from whole-stage codegen is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Large enough for the window buffer to hold a default-sized slice in memory.
    "spark.sql.windowExec.buffer.in.memory.threshold": "65536",
}


def run_query(
    spark: SparkSession, query: str, data_dir: str, output_path: str
) -> JobResult:
    """Run a predefined query on a data directory and write the result as Parquet."""
    module_name, _, query_name = query.rpartition(".")
    df = getattr(
        importlib.import_module(f"wattsleuth.plans.{module_name}"), query_name
    )(spark, data_dir)
    with versions.replacing(spark, output_path) as output_dir:
        stored_df = scratch.store(df, output_dir)
    return JobResult(
        stored_df,
        {"row_count": stored_df.count(), "columns": stored_df.columns},
        output_dir,
    )


JOBS: Sequence[Callable[..., JobResult]] = (
    ingest.validate_extracts,
    ingest.quarantine_bad_lines,
    ingest.ingest_extracts,
    history.start_history,
    history.merge_readings,
    history.export_history,
    feature_tables.build_feature_matrix,
    feature_tables.refresh_feature_table,
    training.forest_experiment,
    training.boosted_experiment,
    training.account_holdout_experiment,
    training.select_best_model,
    training.train_on_all,
    training.train_period,
    studies.cross_validate_forest,
    studies.cross_validate_boosted,
    studies.compare_learners,
    studies.compare_feature_sets,
    studies.label_leakage_check,
    studies.yearly_backtest,
    scoring.score_labelled,
    scoring.score_unlabelled,
    scoring.score_period,
    scoring.score_cohort,
    scoring.score_extract_files,
    scoring.promote_best_model,
    scoring.write_shortlist,
    explanation.explain_model,
    explanation.export_model,
    streams.stream_ingest,
    streams.stream_account_profiles,
    streams.stream_cohort,
    streams.stream_monthly_totals,
    streams.stream_score_labelled,
    streams.stream_detection_rates,
    streams.retrain_on_stream,
    streams.stream_score_with_retraining,
    run_query,
)

BOOLEAN_FLAG_KWARGS = {"action": argparse.BooleanOptionalAction}
# argparse settings for each job parameter. `input_path` becomes the option `--input`, and so on.
OPTIONS = {
    "input_path": {
        "help": "an extract: a semicolon file, a folder of them, or a Parquet table"
    },
    "training_path": {
        "help": "the extract that every model is trained on, besides the stream"
    },
    "output_path": {"help": "where the results replace those of the run before"},
    "model_path": {"help": "where the model is saved, or a catalogue folder"},
    "model_name": {"help": "the model to use, if the catalogue has several"},
    "table_path": {"help": "the folder of the table that the job keeps"},
    "history_path": {"help": "the folder of the reading history"},
    "quarantine_path": {"help": "where rows that can't be merged go"},
    "scores_path": {
        "help": "the output path of a scoring job that keeps reading routes"
    },
    "source_name": {"help": "the name under which the extract's rows are recorded"},
    "data_dir": {"help": "a data folder, as described in wattsleuth.plans.inputs"},
    "query": {
        "help": "a query of wattsleuth.plans, such as evaluation.threshold_sweep"
    },
    "months": {
        "type": MonthRange.parse,
        "help": "first and last month (default: %(default)s)",
    },
    "cohort": {
        "type": Cohort.parse,
        "help": "fewest and most violations (default: %(default)s)",
    },
    "features": {
        "nargs": "+",
        "help": "the model's inputs, in order (default: %(default)s)",
    },
    "feature_sets": {
        "type": json.loads,
        "help": "JSON that maps names to lists of features",
    },
    "candidates": {"nargs": "+", "help": "names of models; the earlier one wins a tie"},
    "folds": {"type": int, "help": "default: %(default)s"},
    "first_year": {"type": int, "help": "where training starts (default: %(default)s)"},
    "test_years": {"type": int, "nargs": "+", "help": "default: %(default)s"},
    "length": {"type": int, "help": "accounts per route (default: %(default)s)"},
    "min_new_results": {
        "type": int,
        "help": "keep the model until this many rows have arrived",
    },
    "max_f1_drop": {"type": float, "help": "the loss of F1 that a new model may bring"},
    "every": {
        "help": "keep running and look for rows this often, such as '10 minutes'"
    },
    "strict": {**BOOLEAN_FLAG_KWARGS, "help": "fail on a file that validation refuses"},
    "resume": {
        **BOOLEAN_FLAG_KWARGS,
        "help": "keep a model that was saved for the same input and settings",
    },
    "cross_validate": {
        **BOOLEAN_FLAG_KWARGS,
        "help": "also run the five-fold cross-validation",
    },
    "set_aside_malformed": {
        **BOOLEAN_FLAG_KWARGS,
        "help": "leave out rows with a malformed period",
    },
    "follow_retraining": {
        **BOOLEAN_FLAG_KWARGS,
        "help": "switch to each newly saved model",
    },
}
LEARNER_HELP = {
    "trees": "the number of trees",
    "max_depth": "the most splits on the way to a leaf",
    "learning_rate": "the weight of each further tree",
    "balanced": "give both classes the same total weight",
    "bins": "the most ranges that a feature is cut into",
    "seed": "the seed of all random choices",
    "max_rows": "fit on a weighted draw of about this many rows if there are more; 0 fits on all",
    "merge_above": "merge like rows and bag them within their groups if there are more than this",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattsleuth",
        description="Find likely electricity theft in monthly meter readings.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0]
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def parse_job(argv: Sequence[str] | None) -> tuple[Callable[..., JobResult], dict]:
    """Parse the command line and return the selected job and its keyword arguments."""
    arguments = vars(build_parser().parse_args(argv))
    if learner := arguments.get("learner"):
        arguments["learner"] = replace(
            learner, **{field: arguments.pop(field) for field in asdict(learner)}
        )
    return arguments.pop("job"), arguments


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its output directory and report as JSON."""
    job, arguments = parse_job(argv)
    spark = SparkSession.builder.config(map=SESSION_SETTINGS).getOrCreate()
    with scratch.scratch_scope(spark):
        result = job(spark, **arguments)
    print(
        json.dumps(
            {"folder": result.folder, "report": result.report}, indent=2, default=str
        )
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    if name == "learner":
        parser.set_defaults(learner=default)
        for field, value in asdict(default).items():
            kwargs = (
                BOOLEAN_FLAG_KWARGS
                if isinstance(value, bool)
                else {"type": type(value)}
            )
            help_text = f"{LEARNER_HELP[field]} (default: %(default)s)"
            parser.add_argument(
                _flag_name(field), default=value, help=help_text, **kwargs
            )
    elif default is inspect.Parameter.empty:
        parser.add_argument(_flag_name(name), dest=name, required=True, **OPTIONS[name])
    else:
        parser.add_argument(
            _flag_name(name), dest=name, default=default, **OPTIONS[name]
        )


def _flag_name(name: str) -> str:
    return "--" + name.removesuffix("_path").replace("_", "-")
