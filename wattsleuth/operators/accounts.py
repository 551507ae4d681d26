"""Account-level aggregates and profiles.

The aggregate expressions at the top are defined once and reused in window, grouped and streaming
aggregations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    stddev_samp,
    when,
)

from wattsleuth.functions.periods import month_index
from wattsleuth.functions.usage import (
    SPIKE_FACTOR,
    above_mean,
    high_low_ratio,
    range_ratio,
)
from wattsleuth.operators.selection import fill_missing
from wattsleuth.operators.series import Running, Series

ACCOUNT_KEY = ("ca",)
FILE_ORDER = ("row_no",)
MONTH_ORDER = ("period", "row_no")


def month_counts() -> Column:
    """Count rows with a non-null `period`. Multiple rows in the same month are all counted."""
    return count("period")


def total_violations() -> Column:
    """Count rows where a violation was found."""
    return count_if(col("inspected") == 1)


def usage_min_max() -> dict[str, Column]:
    return {"kwh_min": F.min("kwh_total"), "kwh_max": F.max("kwh_total")}


def usage_mean() -> Column:
    return avg("kwh_total")


def usage_mean_stddev() -> dict[str, Column]:
    return {"kwh_mean": usage_mean(), "kwh_deviation": stddev_samp("kwh_total")}


def usage_high_low_means() -> dict[str, Column]:
    """Return the mean of the readings above `kwh_mean` and the mean of the rest.

    Requires the `kwh_mean` and `kwh_min` columns. The minimum reading never counts as high, even if
    rounding error puts the mean of a long constant series slightly below it.
    """
    kwh = col("kwh_total")
    is_high = above_mean(kwh, greatest("kwh_mean", "kwh_min"))
    return {"kwh_high": avg(when(is_high, kwh)), "kwh_low": avg(when(~is_high, kwh))}


def usage_ratios() -> dict[str, Column]:
    """Derive the two account-level ratios from `usage_min_max` and `usage_high_low_means`."""
    return {
        "kwh_max_min_ratio": range_ratio(col("kwh_max"), col("kwh_min")),
        "kwh_mean_high_vs_low_ratio": high_low_ratio(col("kwh_high"), col("kwh_low")),
    }


def aggregate_by_account(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per account, excluding readings with a null account."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return readings.filter(col("ca").isNotNull()).groupBy("ca").agg(*agg_exprs)


def build_account_profile(readings: DataFrame) -> DataFrame:
    """Build one row per account with history length, violations, and min/max and high/low usage."""
    series = Series.of(readings, ACCOUNT_KEY, FILE_ORDER)
    profile_df = aggregate_by_account(
        series.with_totals(kwh_mean=usage_mean(), **usage_min_max()).rows(),
        month_counts=month_counts(),
        violation_count=total_violations(),
        **usage_min_max(),
        kwh_mean=F.max("kwh_mean"),
        **usage_high_low_means(),
    )
    ratios = usage_ratios()
    return fill_missing(profile_df.withColumns(ratios), ratios)


def build_incremental_profile(
    readings: DataFrame, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Build a partial profile in one pass with fixed-size state, so it also supports streaming."""
    profile_df = aggregate_by_account(
        readings,
        month_counts=month_counts(),
        last_month=F.max("period"),
        violation_count=total_violations(),
        **usage_min_max(),
        kwh_mean=usage_mean(),
        spike_limit=usage_mean() + spike_factor * stddev_samp("kwh_total"),
        kwh_max_min_ratio=range_ratio(F.max("kwh_total"), F.min("kwh_total")),
    )
    return fill_missing(profile_df, ["kwh_max_min_ratio"])


def audit_account_series(readings: DataFrame) -> DataFrame:
    """Count, per account, the data quality issues that break the assumptions of row-based features.

    These are rows with a null month, extra rows within a month, missing months, and out-of-order
    rows that follow a later month in the file.
    """
    period = col("period")
    series = Series.of(readings, ACCOUNT_KEY, FILE_ORDER).with_running(
        latest=Running.max(period)
    )
    monthly_df = (
        series.rows()
        .groupBy("ca", "period")
        .agg(count("*").alias("rows"), count_if(period < col("latest")).alias("late"))
    )
    month_span = month_index(F.max(period)) - month_index(F.min(period)) + 1
    audit_df = aggregate_by_account(
        monthly_df,
        row_count=F.sum("rows"),
        undated_rows=F.sum(when(period.isNull(), col("rows")).otherwise(0)),
        first_month=F.min(period),
        last_month=F.max(period),
        extra_rows=F.sum(when(period.isNotNull(), col("rows") - 1).otherwise(0)),
        missing_months=coalesce(month_span - count(period), lit(0)),
        late_rows=F.sum("late"),
    )
    issue_count = sum(
        map(col, ("undated_rows", "extra_rows", "missing_months", "late_rows"))
    )
    return audit_df.withColumn("is_regular", issue_count == 0)
