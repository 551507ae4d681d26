"""Row filters and projections that do not require a shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nanvl, raise_error, when

from wattsleuth.functions.numbers import finite_or_null
from wattsleuth.functions.periods import MonthRange


def label() -> Column:
    """Return the class label: 1 if a violation was found, otherwise 0 (including uninspected)."""
    return when(col("inspected") == 1, 1).otherwise(0)


def filter_period(readings_df: DataFrame, months: MonthRange) -> DataFrame:
    """Filter readings to the given month range, dropping those with a null period."""
    return readings_df.filter(col("period").between(months.first, months.last))


def filter_positive_cases(readings_df: DataFrame) -> DataFrame:
    """Return the readings where a violation was found."""
    return readings_df.filter(col("inspected") == 1)


def fill_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null, NaN and infinite values in the given numeric columns with 0.

    Apply this as the last feature engineering step. Otherwise, missing readings would count as
    zeros in the rolling means of neighbouring rows.
    """
    zero = lit(0)
    return df.withColumns(
        {name: coalesce(finite_or_null(col(name)), zero) for name in columns}
    )


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise a `ValueError` listing any feature columns missing from `df`."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in features if name not in existing_cols]:
        raise ValueError(f"the rows lack these features: {', '.join(missing_cols)}")


def known_value(feature: str) -> Column:
    """Cast a feature to double, failing the query if a value is null or NaN."""
    missing_error = raise_error(f"a row lacks a value for the feature {feature}")
    return coalesce(nanvl(col(feature).cast("double"), lit(None)), missing_error)


def select_features(
    df: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str] = ("row_no", "ca", "period"),
) -> DataFrame:
    """Select the identifier columns, the features in model order, and the label."""
    require_features(df, features)
    return df.select(*id_cols, *features, "inspected")
