"""Parse numeric fields in raw extracts. Invalid values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, substring_index, when

# An ASCII decimal with optional sign, fraction, exponent and surrounding spaces.
NUMBER_PATTERN = r"\A *[+-]?(?=\.?[0-9])[0-9]*+\.?[0-9]*+(?:[eE][+-]?[0-9]++)? *\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse `text` as a finite double. A plain cast would also accept `12d` or `0x1p3`."""
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_label(text: Column) -> Column:
    """Parse an inspection label, accepting any numeric representation of 0 or 1."""
    number = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN), when(number == 0, 0).when(number == 1, 1))


def integer_key(text: Column) -> Column:
    """Parse `text` as a bigint key, truncating towards zero (`7.0` becomes 7); null on overflow.

    The key is never cast from a double, since precision loss would make keys above 2^53 collide.
    """
    magnitude = F.abs(text.try_cast("double"))
    has_exponent = text.contains("e") | text.contains("E")
    integer_part = when(~has_exponent, substring_index(text, ".", 1))
    decimal_value = when(magnitude < 0.5, 0).when(
        magnitude < 1e19, text.try_cast("decimal(38,19)")
    )
    key = coalesce(integer_part.try_cast("bigint"), decimal_value.try_cast("bigint"))
    return when(text.rlike(NUMBER_PATTERN), key)
