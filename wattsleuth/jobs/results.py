"""Job results, reports and score publishing.

Export files go directly under the output path, with the job's tables and `report.json` in the
`_details` subdirectory. Together they replace the previous output, but only if the run succeeds.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattsleuth.operators import metrics
from wattsleuth.sources import exports, files, scratch
from wattsleuth.sources.publishing import METADATA_DIR, publishing, require_export

REPORT = "report.json"
SCORES = f"{METADATA_DIR}/scores.parquet"

log = logging.getLogger("wattsleuth")


@dataclass(frozen=True)
class JobResult:
    """A job's report, along with its main output table and output directory, if any."""

    table: DataFrame | None
    report: dict
    folder: str | None


def quality_report(scored: DataFrame) -> dict:
    """Return confusion counts, accuracy, F1, recall (None if no violations) and class metrics."""
    quality_df = scratch.materialize_local(metrics.quality(scored), 1, "quality")
    class_metrics = [
        row.asDict()
        for row in metrics.build_classification_report(quality_df).collect()
    ]
    return {
        **quality_df.first().asDict(),
        "classes": {row.pop("label"): row for row in class_metrics},
    }


def workload_report(scored: DataFrame) -> dict:
    """Return the total row count, flagged row and account counts, and percentage flagged."""
    return metrics.compute_detection_rate(scored).first().asDict()


def write_report(spark: SparkSession, output_dir: str, report: dict) -> None:
    files.write_json(spark, f"{output_dir}/{REPORT}", report)
    log.info("%s: %s", output_dir, report)


def publish_scores(
    scored: DataFrame,
    layout: exports.ExportLayout,
    output_path: str,
    report_fn: Callable[[DataFrame], dict] = quality_report,
    **report_fields: object,
) -> JobResult:
    """Write scored rows, then export and summarise the stored copy so scoring runs only once."""
    spark = scored.sparkSession
    with publishing(spark, output_path) as staging_dir:
        stored_df = scratch.store(scored, f"{staging_dir}/{SCORES}")
        exports.write_predictions(stored_df, layout, staging_dir)
        report = {**report_fn(stored_df), **report_fields}
        write_report(spark, f"{staging_dir}/{METADATA_DIR}", report)
    published_df = spark.read.schema(stored_df.schema).parquet(
        f"{output_path}/{SCORES}"
    )
    return JobResult(published_df, report, output_path)


def read_stored_scores(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the scored rows from the latest successful run at `output_path`."""
    require_export(spark, output_path)
    return spark.read.parquet(f"{output_path}/{SCORES}")
