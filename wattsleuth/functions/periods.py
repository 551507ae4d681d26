"""Convert billing periods between external `yyyyMM` strings and internal first-of-month dates."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    make_date,
    month,
    octet_length,
    overlay,
    raise_error,
    substring_index,
    trim,
    when,
    year,
)

# A four-digit year, a one- or two-digit month, and an optional ".0" suffix added by spreadsheets.
MONTH_PATTERN = r"\A *[1-9][0-9]{3}(?:0?[1-9]|1[0-2])(?:\.0)? *\z"


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of billing months."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the month range {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first:%Y%m}-{self.last:%Y%m}"

    @classmethod
    def parse(cls, text: str) -> "MonthRange":
        """Parse a range such as `202001-202412`."""
        first, last = (
            datetime.strptime(bound, "%Y%m").date() for bound in text.split("-")
        )
        return cls(first, last)


TRAINING_MONTHS = MonthRange.parse("202001-202412")
SCORING_MONTHS = MonthRange.parse("202409-202503")


def parse_period(text: Column) -> Column:
    """Parse a period into the first day of its month, or null if it is invalid."""
    # Fast path: nearly every period is exactly six digits, and an integer cast is several times
    # cheaper than a regex match.
    number = text.try_cast("int")
    is_yyyymm = (
        (octet_length(text) == 6) & (number > 100_000) & (number % 100).between(1, 12)
    )
    month_start = make_date((number / 100).cast("int"), number % 100, lit(1))
    hyphenated = overlay(substring_index(trim(text), ".", 1), lit("-"), 5, 0)
    return when(is_yyyymm, month_start).when(
        text.rlike(MONTH_PATTERN), hyphenated.try_cast("date")
    )


def is_malformed_period(text: Column) -> Column:
    """Check whether `text` is a malformed period. Null and blank values count as absent instead."""
    return text.isNotNull() & (trim(text) != "") & ~text.rlike(MONTH_PATTERN)


def period_status(text: Column) -> Column:
    """Classify a period string as `valid`, `malformed` or `absent`."""
    return (
        when(text.rlike(MONTH_PATTERN), "valid")
        .when(trim(text) != "", "malformed")
        .otherwise("absent")
    )


def parse_period_strict(text: Column) -> Column:
    """Parse a period like `parse_period`, but fail the query on malformed input."""
    error = raise_error(concat(lit("malformed period: "), text))
    return when(is_malformed_period(text), error).otherwise(parse_period(text))


def format_period(period: Column) -> Column:
    """Format a period as `yyyyMM`, using arithmetic to avoid depending on the session time zone."""
    return (year(period) * 100 + month(period)).cast("string")


def month_index(period: Column) -> Column:
    """Return a sequential month index, where consecutive months differ by one."""
    return year(period) * 12 + month(period)
