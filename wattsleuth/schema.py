"""Column names and feature sets shared across the library.

Operators work on *typed readings*: one row per line of a billing extract, with the schema in
`READING_TYPES`. `row_no` is unique and defines the file order; all other columns are nullable.
"""

from pyspark.sql import DataFrame

READING_TYPES = {
    "row_no": "bigint",
    "ca": "bigint",
    "period_text": "string",
    "period": "date",
    "kwh_total": "double",
    "inspected": "int",
    "office_code": "string",
    "trsg": "string",
    "mru": "string",
    "installation": "string",
}

REQUIRED_FIELDS = ("ca", "period", "kwh_total")
CODE_FIELDS = ("office_code", "trsg", "mru", "installation")
EXTRACT_FIELDS = (*REQUIRED_FIELDS, "inspected", *CODE_FIELDS)

# Maps lowercase legacy column names to their current names.
LEGACY_COLUMN_NAMES = {
    "inskey": "ca",
    "period2": "period",
    "kwh_tot": "kwh_total",
    "id": "trsg",
}

# Feature columns, in the order the models expect.
BASIC_FEATURES = ("kwh_total", "kwh_mean_6months", "violation_count_6months")
RATIO_FEATURES = (
    "kwh_max_min_ratio",
    "kwh_mean_high_vs_low_ratio",
    "kwh_prev_next_diff_ratio",
)
EXTENDED_FEATURES = (*BASIC_FEATURES, "month_counts", *RATIO_FEATURES)
TOTAL_FEATURES = (
    "kwh_total",
    "kwh_mean_6months",
    "violation_count",
    "month_counts",
    *RATIO_FEATURES,
)
ALL_FEATURES = (*BASIC_FEATURES, "violation_count", "month_counts", *RATIO_FEATURES)
FEATURE_SETS = {
    "with_violation_count_6months": EXTENDED_FEATURES,
    "with_violation_count_total": TOTAL_FEATURES,
}


def current_name(name: str) -> str:
    """Return the canonical name for a legacy or current column name, ignoring case."""
    return LEGACY_COLUMN_NAMES.get(name.lower(), name.lower())


def with_legacy_column_names(df: DataFrame) -> DataFrame:
    """Rename the key, period and consumption columns for consumers of the legacy schema."""
    return df.withColumnsRenamed(
        {
            current: legacy
            for legacy, current in LEGACY_COLUMN_NAMES.items()
            if current in REQUIRED_FIELDS
        }
    )
