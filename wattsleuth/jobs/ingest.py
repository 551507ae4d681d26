"""Jobs that validate raw extracts and load them into a typed table.

`input_path` is a UTF-8 extract file, a directory of such files, or a Parquet table of their lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from wattsleuth.jobs.results import JobResult, write_report
from wattsleuth.sources import extracts, scratch, versions
from wattsleuth.sources.readings import READINGS_TABLE


def ingest_extracts(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> JobResult:
    """Load extracts of any layout into a single readings table and record the skipped lines.

    If `strict` is set, an invalid file fails the job before anything is written.
    """
    matched = extracts.match_headers(extracts.load_lines(spark, input_path))
    if strict:
        extracts.require_valid_files(matched)
    with versions.replacing(spark, output_path) as output_dir:
        readings_df = scratch.store(
            extracts.read_readings(matched), f"{output_dir}/{READINGS_TABLE}"
        )
        skipped_df = scratch.store(
            extracts.get_skipped_lines(matched), f"{output_dir}/skipped.parquet"
        )
        counts_df = skipped_df.groupBy("reason").agg(
            count_distinct("file_name"), count("*")
        )
        report = {
            "readings": readings_df.count(),
            "skipped": {
                reason: {"files": n_files, "lines": n_lines}
                for reason, n_files, n_lines in counts_df.collect()
            },
        }
        write_report(spark, output_dir, report)
    return JobResult(readings_df, report, output_dir)


def quarantine_bad_lines(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Record lines that are dropped or lose a value during parsing, so the source can be fixed."""
    matched = extracts.match_headers(extracts.load_lines(spark, input_path))
    return _publish_findings(extracts.find_line_errors(matched), "fault", output_path)


def validate_extracts(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Validate each extract file and report whether it is usable for training."""
    matched = extracts.match_headers(extracts.load_lines(spark, input_path))
    return _publish_findings(
        extracts.get_file_statuses(matched), "verdict", output_path
    )


def _publish_findings(
    findings_df: DataFrame, category_column: str, output_path: str
) -> JobResult:
    """Write the findings and report row counts by the low-cardinality `category_column`."""
    spark = findings_df.sparkSession
    with versions.replacing(spark, output_path) as output_dir:
        stored_df = scratch.store(
            findings_df, f"{output_dir}/{category_column}s.parquet"
        )
        report = dict(sorted(stored_df.groupBy(category_column).count().collect()))
        write_report(spark, output_dir, report)
    return JobResult(stored_df, report, output_dir)
