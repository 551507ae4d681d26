"""Derive model features from typed readings.

"Six months" means six rows of the account, regardless of their months, except in
`compute_calendar_month_features`. Null consumption is ignored, and is filled with 0 only after all
features have been derived. Readings with a null account are kept, with 0 for each derived feature.
Where a function takes a `key`, any columns can replace the account key, such as `installation`.

Models name their third input `violation_count_6months`, but that column has three different
definitions: `prior_violations`, `recent_violations` and `rolling_spike_count`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from wattsleuth.functions.periods import month_index
from wattsleuth.functions.usage import (
    SPIKE_FACTOR,
    neighbour_ratio,
    range_ratio,
    spike_flag,
)
from wattsleuth.operators import accounts
from wattsleuth.operators.accounts import ACCOUNT_KEY, FILE_ORDER, MONTH_ORDER
from wattsleuth.operators.selection import fill_missing, label
from wattsleuth.operators.series import Running, Series
from wattsleuth.operators.skew import SkewAwareLookup, has_key
from wattsleuth.schema import ALL_FEATURES, BASIC_FEATURES

WINDOW_SIZE = 6
ACCOUNT_MONTH_KEY = ("ca", "period")


def rolling_mean(series: Series, width: int = WINDOW_SIZE) -> Column:
    """Return mean consumption over the last `width` rows, including the current row."""
    return avg("kwh_total").over(series.frame(1 - width, 0))


def prior_violations(series: Series, width: int = WINDOW_SIZE) -> Column:
    """Count violations in the `width` rows preceding the current row."""
    return F.sum("inspected").over(series.frame(-width, -1))


def recent_violations(series: Series, width: int = WINDOW_SIZE) -> Column:
    """Count violations in the last `width` rows. Includes the current row, so it leaks the label."""
    return F.sum("inspected").over(series.frame(1 - width, 0))


def rolling_spike_count(series: Series, width: int = WINDOW_SIZE) -> Column:
    """Count spikes in the last `width` rows, including the current row. Requires `with_spikes`."""
    return F.sum("spike").over(series.frame(1 - width, 0))


def previous_usage(series: Series) -> Column:
    return series.neighbour("kwh_total", -1)


def next_usage(series: Series) -> Column:
    return series.neighbour("kwh_total", 1)


def with_spikes(series: Series, factor: float = SPIKE_FACTOR) -> Series:
    """Add the account's `kwh_mean` and `kwh_deviation`, and a `spike` flag for high outliers."""
    spike = spike_flag(col("kwh_total"), col("kwh_mean"), col("kwh_deviation"), factor)
    return series.with_totals(**accounts.usage_mean_stddev()).with_columns(spike=spike)


def filter_spike_readings(
    readings: DataFrame, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return readings more than `factor` sample standard deviations above their account's mean."""
    valid_df = readings.filter(has_key(["ca", "kwh_total"]))
    flagged_df = with_spikes(
        Series.of(valid_df, ACCOUNT_KEY, FILE_ORDER), factor
    ).rows()
    return flagged_df.filter(col("spike") == 1).drop("spike")


def with_position_and_adjacent_usage(readings: DataFrame) -> DataFrame:
    """Add the row number and the previous and next consumption, per account in month order."""
    series = Series.of(readings, ACCOUNT_KEY, MONTH_ORDER, reach=1)
    return (
        series.with_columns(
            kwh_prev=previous_usage(series), kwh_next=next_usage(series)
        )
        .with_running(reading_no=Running.count_if(lit(True)))
        .rows()
    )


def basic_features(
    readings: DataFrame,
    width: int = WINDOW_SIZE,
    key: Sequence[str] = ACCOUNT_KEY,
    **account_totals: Column
) -> DataFrame:
    """Compute the three first-generation features in file order.

    They depend on neither later rows nor the current row's label. Any `account_totals` are computed
    in the same shuffle.
    """
    series = Series.of(readings, key, FILE_ORDER, reach=width)
    series = series.with_columns(
        kwh_mean_6months=rolling_mean(series, width),
        violation_count_6months=prior_violations(series, width),
    ).with_totals(**account_totals)
    return fill_missing(series.rows(), [*BASIC_FEATURES, "inspected"])


def unlabelled_features(
    readings: DataFrame,
    width: int = WINDOW_SIZE,
    factor: float = SPIKE_FACTOR,
    key: Sequence[str] = ACCOUNT_KEY,
    order: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Compute `basic_features` without labels, using spikes as a proxy for past violations."""
    series = with_spikes(Series.of(readings, key, order, reach=width), factor)
    series = series.with_columns(
        kwh_mean_6months=rolling_mean(series, width),
        violation_count_6months=rolling_spike_count(series, width),
    )
    return fill_missing(series.rows(), [*BASIC_FEATURES, "spike"])


def extended_features(
    readings: DataFrame, width: int = WINDOW_SIZE, key: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Compute all second-generation features in month order.

    They are not point-in-time correct: the account totals and the neighbour ratio use later rows,
    and both violation counts include the current row's label. `prior_violations` is added as the
    leak-free alternative to `violation_count_6months`. Unused columns are pruned, not computed.
    """
    series = Series.of(readings, key, MONTH_ORDER, reach=width)
    series = (
        series.with_columns(
            kwh_mean_6months=rolling_mean(series, width),
            violation_count_6months=recent_violations(series, width),
            prior_violations=prior_violations(series, width),
            kwh_prev=previous_usage(series),
            kwh_next=next_usage(series),
        )
        # Aggregating plain columns lets Spark compute these totals and the windows in one pass.
        .with_totals(
            violation_count=F.sum("inspected"),
            month_counts=accounts.month_counts(),
            kwh_mean=accounts.usage_mean(),
            **accounts.usage_min_max(),
        )
        .with_totals(**accounts.usage_high_low_means())
        .with_columns(
            **accounts.usage_ratios(),
            kwh_prev_next_diff_ratio=neighbour_ratio(col("kwh_prev"), col("kwh_next")),
        )
    )
    return fill_missing(series.rows(), [*ALL_FEATURES, "prior_violations", "inspected"])


def point_in_time_features(readings: DataFrame, width: int = WINDOW_SIZE) -> DataFrame:
    """Compute features as of each reading, without using later rows or the reading's own label.

    Readings with a null account or month cannot be placed in a time series and are dropped.
    """
    kwh = col("kwh_total")
    series = Series.of(
        readings.filter(has_key(ACCOUNT_MONTH_KEY)),
        ACCOUNT_KEY,
        MONTH_ORDER,
        reach=width,
    )
    series = (
        series.with_columns(
            kwh_mean_6months=rolling_mean(series, width),
            violation_count_6months=prior_violations(series, width),
        )
        .with_running(
            month_counts=Running.count_if(lit(True)),
            violations_so_far=Running.count_if(col("inspected") == 1),
            kwh_min=Running.min(kwh),
            kwh_max=Running.max(kwh),
        )
        .with_columns(
            violation_count=col("violations_so_far") - label(),
            kwh_max_min_ratio=range_ratio(col("kwh_max"), col("kwh_min")),
        )
    )
    features_df = series.rows().drop("violations_so_far")
    return fill_missing(
        features_df, [*BASIC_FEATURES, "kwh_max_min_ratio", "inspected"]
    )


def compute_calendar_month_features(
    readings: DataFrame, months: int = WINDOW_SIZE
) -> DataFrame:
    """Compute the rolling features over calendar months rather than a fixed number of rows.

    Readings are pre-aggregated to one row per account and month, so the number of months bounds the
    window size. Readings with a null account or month are dropped.
    """
    valid_df = readings.filter(has_key(ACCOUNT_MONTH_KEY))
    account_window = Window.partitionBy("ca").orderBy(month_index(col("period")))
    recent_window = account_window.rangeBetween(1 - months, 0)
    prior_window = account_window.rangeBetween(-months, -1)
    mean_kwh = try_divide(
        F.sum("kwh").over(recent_window), F.sum("measured").over(recent_window)
    )
    monthly_df = (
        valid_df.groupBy(*ACCOUNT_MONTH_KEY)
        .agg(
            count("*").alias("rows"),
            count("kwh_total").alias("measured"),
            F.sum("kwh_total").alias("kwh"),
            accounts.total_violations().alias("violations"),
        )
        .select(
            *ACCOUNT_MONTH_KEY,
            F.sum("rows").over(recent_window).alias("rows_6months"),
            mean_kwh.alias("kwh_mean_6months"),
            F.sum("violations").over(prior_window).alias("violation_count_6months"),
        )
    )
    monthly_df = fill_missing(
        monthly_df, ["kwh_mean_6months", "violation_count_6months"]
    )
    return SkewAwareLookup(monthly_df, ACCOUNT_MONTH_KEY).join(valid_df)
