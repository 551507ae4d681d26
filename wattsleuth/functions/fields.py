"""Parse semicolon-delimited lines into fields.

Each extract file has its own header, and a line's field count is needed for validation, so lines
are split into arrays instead of being read with a fixed schema by Spark's CSV reader.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_replace,
    replace,
    split,
    substr,
    translate,
    when,
)

# Matches a delimiter followed by a quoted or unquoted field. Possessive quantifiers prevent a
# stack overflow in the regex engine on long fields.
FIELD_PATTERN = r';(?:"((?:[^"]++|"")*+)"(?=;|\z)|([^;]*+))'
BYTE_ORDER_MARK = "\ufeff"


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields. Most lines have no quotes and take the fast path."""
    # Fields never contain newlines, so a newline can safely replace each unquoted delimiter.
    newline_delimited = regexp_replace(concat(lit(";"), line), FIELD_PATTERN, "\n$1$2")
    unquoted = replace(substr(newline_delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ";"))


def header_names(line: Column) -> Column:
    """Parse a header line into lowercase column names, stripping any byte-order mark."""
    # Known names are ASCII, and `lower` would cost each executor seconds loading Unicode tables.
    lowercased = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return split_fields(ltrim(lowercased, lit(BYTE_ORDER_MARK)))
