"""Exports for users and downstream systems: predictions as CSV and tree rules as text."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, format_string, when

from wattsleuth.functions.periods import format_period
from wattsleuth.schema import READING_TYPES, current_name
from wattsleuth.sources.publishing import publishing, require_export

# RFC 4180 quoting. Spark's defaults would escape with backslashes and trim surrounding whitespace.
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Data types of exported columns. Unlisted features default to double.
EXPORT_TYPES = {
    **READING_TYPES,
    "violation_count_6months": "bigint",
    "violation_count": "bigint",
    "month_counts": "bigint",
    "actual": "int",
    "predicted": "int",
}


@dataclass(frozen=True)
class ExportLayout:
    """An export's columns, period format, sort order and partition columns."""

    header: str
    period_as_date: bool = False
    order: tuple[str, ...] = ()
    apart_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.header.split(",")


# Downstream consumers of each export depend on these headers.
HOLDOUT_LAYOUT = ExportLayout(
    "KWH_TOT,kwh_mean_6months,violation_count_6months,INSkey,period2,Actual,Predicted",
    period_as_date=True,
)
LABELLED_LAYOUT = ExportLayout(
    "KWH_TOT,kwh_mean_6months,violation_count_6months,trsg,INSkey,period2,Actual,Predicted"
)
UNLABELLED_LAYOUT = ExportLayout("trsg,INSkey,period2,KWH_TOT,Predicted,mru")
PER_FILE_LAYOUT = ExportLayout(
    UNLABELLED_LAYOUT.header, order=("file_name", "line_no"), apart_by=("file_name",)
)
DATED_LAYOUT = ExportLayout(
    "trsg,ca,installation,mru,kwh_total,period,Actual,Predicted",
    order=("ca", "period", "row_no"),
)


def build_best_model_layout(features: Sequence[str]) -> ExportLayout:
    """Build the model selection export layout, with the best model's features first."""
    header = ",".join([*features, "office_code,ca,period,Actual,Predicted"])
    return ExportLayout(header, period_as_date=True)


def prediction_table(
    scored_df: DataFrame, layout: ExportLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns followed by the layout's export columns."""
    period = col("period") if layout.period_as_date else format_period(col("period"))
    derived_columns = {"actual": col("inspected"), "period": period}

    def resolve_column(header: str) -> Column:
        name = current_name(header)
        return derived_columns.get(name, col(name)).alias(header)

    return scored_df.select(*keep, *map(resolve_column, layout.columns))


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append comma-delimited CSV files to `path`, partitioned by the `partition_by` columns."""
    df.write.options(**CSV_FORMAT, emptyValue="").partitionBy(*partition_by).csv(
        path, mode="append"
    )


def write_predictions(
    scored_df: DataFrame, layout: ExportLayout, publish_dir: str
) -> None:
    """Write predictions to `publish_dir`, the directory of an in-progress publish."""
    if layout.order:
        scored_df = scored_df.orderBy(*map(asc_nulls_last, layout.order))
    export_df = prediction_table(scored_df, layout, keep=layout.apart_by)
    write_csv(export_df, publish_dir, layout.apart_by)


def replace_predictions(
    scored_df: DataFrame, layout: ExportLayout, output_path: str
) -> None:
    """Publish `scored_df` to `output_path`, replacing any existing export."""
    with publishing(scored_df.sparkSession, output_path) as publish_dir:
        write_predictions(scored_df, layout, publish_dir)


def read_predictions(
    spark: SparkSession, output_path: str, layout: ExportLayout
) -> DataFrame:
    """Read the current export at `output_path` with an explicit schema and lowercase names."""
    types = {**EXPORT_TYPES, "period": "date" if layout.period_as_date else "string"}
    schema = ", ".join(
        f"{header.lower()} {types.get(current_name(header), 'double')}"
        for header in layout.columns
    )
    require_export(spark, output_path)
    reader = spark.read.options(
        **CSV_FORMAT, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.schema(schema).csv(output_path)


def write_rules(rules_df: DataFrame, path: str) -> None:
    """Write tree rules as UTF-8 text, one line per leaf, partitioned by model."""
    condition = when(col("rule_text") == "", "always").otherwise(col("rule_text"))
    line = format_string("%s => class %d", condition, "predicted")
    sorted_df = rules_df.repartition("model_name").sortWithinPartitions(
        "model_name", "node_id"
    )
    sorted_df.select("model_name", line.alias("line")).write.partitionBy(
        "model_name"
    ).text(path)
