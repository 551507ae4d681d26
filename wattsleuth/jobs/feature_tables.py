"""Jobs that build and refresh tables of extended (second-generation) features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, struct, to_json, xxhash64

from wattsleuth.functions.periods import TRAINING_MONTHS, MonthRange
from wattsleuth.jobs.results import JobResult
from wattsleuth.operators.accounts import ACCOUNT_KEY
from wattsleuth.operators.features import extended_features
from wattsleuth.operators.selection import filter_period, select_features
from wattsleuth.operators.skew import SkewAwareLookup
from wattsleuth.schema import ALL_FEATURES, EXTENDED_FEATURES
from wattsleuth.sources import scratch, versions
from wattsleuth.sources.extracts import InvalidExtractError
from wattsleuth.sources.readings import (
    number_rows_across_files,
    is_keyed_by_file_line,
    load_readings,
    load_table,
    normalize_readings,
)
from wattsleuth.sources.tables import KeyedTable


class FeatureTable:
    """A table of `extended_features` for all ingested readings, updated incrementally by account.

    `row_change` records the last operation on a row. `kwh_as_read` preserves consumption before
    nulls are filled with zero, so a refresh needs only this table and the incoming rows.
    `delivery` identifies the row's source file, if any.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, key=["row_no"])

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read()

    def start(self, readings_df: DataFrame) -> None:
        """Overwrite the table with features computed from `readings_df`."""
        self._table.replace(_features(_inputs(readings_df, col("kwh_total"), "kept")))

    def refresh(self, incoming_df: DataFrame) -> None:
        """Atomically upsert incoming rows and recompute features for the affected accounts.

        Other accounts are neither recomputed nor rewritten. A redelivered row replaces its stored
        version, so the refresh is idempotent. Raises `InvalidExtractError` if an incoming `row_no`
        is already stored with a different account or month.
        """
        stored_df = self.read().select("row_no", struct("ca", "period").alias("stored"))
        matched_df = incoming_df.join(stored_df, "row_no")
        if conflict := matched_df.filter(
            struct("ca", "period") != col("stored")
        ).first():
            raise InvalidExtractError(
                f"row {conflict.row_no} is stored with another account or month"
            )
        affected_df = self._table.read(
            only=SkewAwareLookup(
                incoming_df.select("ca").distinct(), ACCOUNT_KEY
            ).filter
        )
        existing_df = affected_df.join(
            incoming_df.select("row_no"), "row_no", "left_anti"
        )
        combined_df = _inputs(existing_df, col("kwh_as_read"), "refreshed").unionByName(
            _inputs(incoming_df, col("kwh_total"), "inserted")
        )
        self._table.upsert(_features(scratch.materialize(combined_df)))

    def new_readings(self, lines_df: DataFrame) -> DataFrame:
        """Return readings from files not yet ingested, numbered after the highest stored `row_no`.

        Files are identified by a hash of their name and content. The hashes are stored in the
        table itself, so ingestion state stays consistent with the data if a job is interrupted.
        """
        file_hash = bit_xor(
            xxhash64(to_json(struct(*lines_df.drop("period_text").columns)))
        )
        deliveries_df = lines_df.groupBy("file_name").agg(file_hash.alias("delivery"))
        max_row_no = 0
        if self.exists():
            stored_df = self.read()
            deliveries_df = deliveries_df.join(
                stored_df.select("delivery").distinct(), "delivery", "anti"
            )
            max_row_no = stored_df.agg(F.max("row_no")).first()[0] or 0
        new_df = number_rows_across_files(
            SkewAwareLookup(deliveries_df, ["file_name"]).join(
                lines_df, identity=["line_no"]
            )
        )
        return normalize_readings(
            new_df.withColumn("row_no", col("row_no") + max_row_no), keep=["delivery"]
        )


def refresh_feature_table(
    spark: SparkSession, input_path: str, table_path: str
) -> JobResult:
    """Refresh a feature table from an incremental extract, creating the table if needed.

    Rows from raw files are appended, skipping files that were already ingested.
    Parquet extracts that supply their own `row_no` must share a single numbering sequence.
    """
    table = FeatureTable(spark, table_path)
    source_df = load_table(spark, input_path)
    readings_df = (
        table.new_readings(source_df)
        if is_keyed_by_file_line(source_df)
        else normalize_readings(source_df)
    )
    is_initial_load = not table.exists()
    if is_initial_load:
        table.start(readings_df)
    else:
        table.refresh(readings_df)
    return JobResult(
        table.read(),
        {"started": is_initial_load, "rows_read": readings_df.count()},
        table_path,
    )


def build_feature_matrix(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    months: MonthRange = TRAINING_MONTHS,
) -> JobResult:
    """Filter readings to a month range, then build and write the seven-feature training matrix."""
    features_df = extended_features(
        filter_period(load_readings(spark, input_path), months)
    )
    with versions.replacing(spark, output_path) as output_dir:
        matrix_df = scratch.store(
            select_features(features_df, EXTENDED_FEATURES), output_dir
        )
    return JobResult(
        matrix_df, {"months": months, "features": EXTENDED_FEATURES}, output_dir
    )


def _inputs(df: DataFrame, kwh: Column, change_type: str) -> DataFrame:
    columns = {"kwh_total": kwh, "kwh_as_read": kwh, "row_change": lit(change_type)}
    delivery = col("delivery") if "delivery" in df.columns else lit(None)
    columns["delivery"] = delivery.cast("bigint")
    return df.withColumns(columns).select(
        "row_no", "ca", "period", "inspected", *columns
    )


def _features(df: DataFrame) -> DataFrame:
    passthrough_columns = (
        "row_no",
        "ca",
        "period",
        "kwh_as_read",
        "row_change",
        "delivery",
    )
    return select_features(extended_features(df), ALL_FEATURES, passthrough_columns)
