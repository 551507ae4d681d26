"""Load an extract with legacy or current column names as typed readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wattsleuth.functions.numbers import finite_or_null
from wattsleuth.functions.periods import format_period, parse_period
from wattsleuth.operators.series import Running, Series
from wattsleuth.operators.skew import SkewAwareLookup
from wattsleuth.schema import READING_TYPES, REQUIRED_FIELDS, current_name
from wattsleuth.sources import extracts, files, scratch, versions
from wattsleuth.sources.tables import AppendTable

# Path of the readings table, relative to a job's output directory.
READINGS_TABLE = "readings.parquet"
LINE_ORDER = ("file_name", "line_no")


def load_readings(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Load readings from a semicolon-delimited file with a header, a directory of them, or Parquet.

    Parquet inputs include the output of an ingest or history export, and the `readings` directory
    of a streaming ingest. Columns are resolved by name. Raises if the path does not exist, the key,
    period or consumption column is missing, the label column is missing when `labelled` is true,
    or a line has too many fields.
    """
    df = load_table(spark, path, labelled)
    return normalize_readings(
        number_rows_across_files(df) if is_keyed_by_file_line(df) else df, labelled
    )


def load_table(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Load the source rows for `load_readings`, keyed by `row_no` or by file and line number."""
    files.require_exists(spark, path, "readings")
    if versions.has_versions(spark, path):
        table_path = (
            f"{versions.get_current_version(spark, path).folder}/{READINGS_TABLE}"
        )
        if not files.exists(spark, table_path):
            return AppendTable(spark, path).read()
        path = table_path
    if files.is_parquet(spark, path):
        return spark.read.parquet(path)
    lines_df = extracts.number_lines(spark.read.text(path), path)
    matched_df = extracts.match_headers(
        lines_df, extracts.parse_file_headers(lines_df, _get_required_fields(labelled))
    )
    if skipped := extracts.get_skipped_lines(matched_df).orderBy(*LINE_ORDER).first():
        raise extracts.InvalidExtractError(
            f"{skipped.file_name}, line {skipped.line_no}: {skipped.reason}"
        )
    return scratch.materialize(extracts.parse_lines(matched_df))


def is_keyed_by_file_line(df: DataFrame) -> bool:
    """Return whether rows are keyed by file and line number and have no `row_no` yet."""
    return "row_no" not in df.columns and set(LINE_ORDER) <= set(df.columns)


def normalize_readings(
    df: DataFrame, labelled: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert batch or streaming readings to the standard schema and clean their values.

    Requires a unique `row_no` that increases in file order. `period` can be a string or a date.
    """
    df = df.toDF(*map(current_name, df.columns))
    dtypes = dict(df.dtypes)
    if missing := [
        name
        for name in ("row_no", *_get_required_fields(labelled))
        if name not in dtypes
    ]:
        raise extracts.InvalidExtractError(
            f"the readings lack these columns: {', '.join(missing)}"
        )

    columns = {
        name: col(name) if name in dtypes else lit(None) for name in READING_TYPES
    }
    if dtypes["period"] != "date":
        columns["period_text"] = col("period").cast("string")
        columns["period"] = parse_period(columns["period_text"])
    elif "period_text" not in dtypes:
        columns["period_text"] = format_period(col("period"))
    columns["kwh_total"] = finite_or_null(col("kwh_total").cast("double"))
    typed_columns = (
        columns[name].cast(dtype).alias(name) for name, dtype in READING_TYPES.items()
    )
    return df.select(*typed_columns, *keep)


def number_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign a global, 1-based `row_no`. The `order_by` columns must uniquely identify each row."""
    numbered_df = _with_running_total(df, order_by, lit(1))
    return numbered_df.withColumn("row_no", col("_total")).drop("_total")


def number_rows_across_files(df: DataFrame) -> DataFrame:
    """Assign a global `row_no`, as if the files were concatenated in name order.

    Only a per-file summary is sorted, which avoids sorting the rows themselves.
    """
    first_line = F.min("line_no")
    last_line = F.max("line_no")
    spans_df = df.groupBy("file_name").agg(
        (last_line - first_line + 1).alias("span"), last_line.alias("last")
    )
    cumulative_df = _with_running_total(
        scratch.materialize(spans_df), ["file_name"], col("span")
    )
    offsets_df = cumulative_df.select(
        "file_name", (col("_total") - col("last")).alias("_offset")
    )
    joined_df = SkewAwareLookup(offsets_df, ["file_name"]).join(
        df, identity=["line_no"]
    )
    return joined_df.withColumn("row_no", col("line_no") + col("_offset")).drop(
        "_offset"
    )


def _with_running_total(
    df: DataFrame, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add `_total`, the cumulative sum of `value` over the entire DataFrame."""
    series = Series.of(df.withColumn("_table", lit("all")), ["_table"], order_by)
    return series.with_running(_total=Running.sum(value)).rows().drop("_table")


def _get_required_fields(labelled: bool) -> tuple[str, ...]:
    return (*REQUIRED_FIELDS, "inspected") if labelled else REQUIRED_FIELDS
