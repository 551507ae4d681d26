"""Jobs that maintain the reading history, where each account-month comes from a single extract.

Merges are atomic and idempotent: a merge interrupted before its final commit leaves the history
unchanged, and rerunning a merge produces the same table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when

from wattsleuth.jobs.results import JobResult
from wattsleuth.operators.features import ACCOUNT_MONTH_KEY
from wattsleuth.operators.series import Series
from wattsleuth.operators.skew import has_key
from wattsleuth.sources import scratch, versions
from wattsleuth.sources.readings import READINGS_TABLE, load_readings, number_rows
from wattsleuth.sources.tables import MonthlyTable

HISTORY_KEY = ("source_table", "row_no")
HISTORY_COLUMNS = (
    *HISTORY_KEY,
    "ca",
    "period",
    "kwh_total",
    "inspected",
    "merge_action",
)


def start_history(
    spark: SparkSession, input_path: str, history_path: str, source_name: str
) -> JobResult:
    """Create or overwrite the history from a single extract, tagged with `source_name`."""
    history = MonthlyTable(spark, history_path)
    history.replace(
        _to_history_rows(load_readings(spark, input_path), source_name, "kept")
    )
    return JobResult(history.read(), {"source": source_name}, history_path)


def merge_readings(
    spark: SparkSession,
    input_path: str,
    history_path: str,
    quarantine_path: str,
    source_name: str,
) -> JobResult:
    """Upsert a newer extract into the history, replacing all rows of matching account-months.

    Only the month partitions covered by the extract are read and rewritten. Rows with a null
    account or month can't be matched and are quarantined.
    """
    history = MonthlyTable(spark, history_path)
    extract_df = load_readings(spark, input_path)
    incoming_df = _to_history_rows(
        extract_df.filter(has_key(ACCOUNT_MONTH_KEY)), source_name, "inserted"
    )
    # Safe to collect: four-digit years allow at most 108,000 distinct months.
    months = [row.period for row in incoming_df.select("period").distinct().collect()]
    merged_df = merge_account_months(history.read(months), incoming_df, source_name)

    with versions.replacing(spark, quarantine_path) as quarantine_dir:
        quarantined_df = scratch.store(
            extract_df.filter(~has_key(ACCOUNT_MONTH_KEY)), quarantine_dir
        )
    history.replace_months(merged_df)
    report = {
        "source": source_name,
        "months_merged": len(months),
        "set_aside": quarantined_df.count(),
    }
    return JobResult(history.read(), report, history_path)


def merge_account_months(
    stored_df: DataFrame, incoming_df: DataFrame, source_name: str
) -> DataFrame:
    """Return all incoming rows, plus stored rows whose account-month is not in `incoming_df`."""
    is_incoming = col("is_incoming")
    combined_df = stored_df.withColumn("is_incoming", lit(False)).unionByName(
        incoming_df.withColumn("is_incoming", lit(True))
    )
    # For idempotency, rows inserted by an earlier merge of this extract don't count as replaced.
    is_same_source_insert = (col("source_table") == source_name) & (
        col("merge_action") == "inserted"
    )
    account_months = Series.of(
        combined_df, ACCOUNT_MONTH_KEY, ["is_incoming", *HISTORY_KEY]
    ).with_totals(
        is_covered=bool_or(is_incoming), was_known=bool_or(~is_same_source_insert)
    )
    action = when(is_incoming & col("was_known"), "replaced").otherwise(
        col("merge_action")
    )
    merged_df = account_months.rows().filter(
        is_incoming | ~col("is_covered").eqNullSafe(True)
    )
    return merged_df.withColumn("merge_action", action).select(*HISTORY_COLUMNS)


def export_history(
    spark: SparkSession, history_path: str, output_path: str
) -> JobResult:
    """Export the history as a single training extract, with rows numbered in month order."""
    numbered_df = number_rows(
        MonthlyTable(spark, history_path).read(), ["period", *HISTORY_KEY]
    )
    with versions.replacing(spark, output_path) as output_dir:
        extract_df = scratch.store(
            numbered_df.drop("merge_action"), f"{output_dir}/{READINGS_TABLE}"
        )
    return JobResult(extract_df, {"row_count": extract_df.count()}, output_dir)


def _to_history_rows(
    readings_df: DataFrame, source_name: str, action: str
) -> DataFrame:
    audit_columns = {"source_table": lit(source_name), "merge_action": lit(action)}
    return readings_df.withColumns(audit_columns).select(*HISTORY_COLUMNS)
