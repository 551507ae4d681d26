"""Consumption feature expressions. Ratios are null if an operand is null or the divisor is zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

# Added to the divisor of every consumption ratio. Saved models depend on this exact value.
DIVISOR_OFFSET = 1e-5
# Spike threshold, in sample standard deviations above the account's mean.
SPIKE_FACTOR = 1.5
# Relative differences below this are treated as floating-point error caused by summation order.
ROUNDING_TOLERANCE = 1e-13


def above_mean(kwh: Column, mean: Column, margin: Column | float = 0.0) -> Column:
    """Check whether `kwh` exceeds `mean` by strictly more than `margin`.

    Exact ties are common: given three equal readings and a higher one, the higher one is always
    1.5 standard deviations above the mean. The tolerance preserves ties in any summation order.
    """
    return kwh - mean - margin > ROUNDING_TOLERANCE * (F.abs(mean) + margin)


def spike_flag(
    kwh: Column, mean: Column, stddev: Column, factor: float = SPIKE_FACTOR
) -> Column:
    """Return 1 if `kwh` exceeds `mean + factor * stddev`, otherwise 0 (including null inputs)."""
    has_variance = stddev > ROUNDING_TOLERANCE * F.abs(mean)
    return when(has_variance & above_mean(kwh, mean, factor * stddev), 1).otherwise(0)


def range_ratio(max_kwh: Column, min_kwh: Column) -> Column:
    """Return an account's consumption range as a fraction of its maximum."""
    return try_divide(max_kwh - min_kwh, max_kwh + DIVISOR_OFFSET)


def neighbour_ratio(prev_kwh: Column, next_kwh: Column) -> Column:
    """Return the absolute change from the previous to the next reading, relative to the former."""
    return try_divide(F.abs(prev_kwh - next_kwh), prev_kwh + DIVISOR_OFFSET)


def high_low_ratio(high_mean: Column, low_mean: Column) -> Column:
    """Return the absolute difference of the means relative to `low_mean`, or null if that is 0."""
    return when(
        low_mean != 0,
        try_divide(F.abs(high_mean - low_mean), low_mean + DIVISOR_OFFSET),
    )
