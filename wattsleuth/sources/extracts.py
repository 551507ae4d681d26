"""Parse raw billing extracts: semicolon-delimited files with varying headers, quality and size.

All functions operate on *lines*, a DataFrame of `file_name`, `line_no` and `line_text` in which
each file's lowest-numbered line is its header. This distributes large files across tasks.
`match_headers` produces *matched lines*, the input for readings, line errors and file statuses.
"""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import dropwhile
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    url_decode,
    when,
)

from wattsleuth.functions.fields import header_names, split_fields
from wattsleuth.functions.numbers import integer_key, parse_label, parse_number
from wattsleuth.functions.periods import is_malformed_period, parse_period
from wattsleuth.operators.skew import SkewAwareLookup
from wattsleuth.schema import (
    CODE_FIELDS,
    EXTRACT_FIELDS,
    LEGACY_COLUMN_NAMES,
    REQUIRED_FIELDS,
)
from wattsleuth.sources import files, scratch

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
GLOB_CHARACTERS = re.compile(r"[*?\[\]{}\\]")
# Maps each typed field to its parser and the error code for an unparsable value.
TYPED_FIELDS = {
    "ca": (integer_key, "bad_key"),
    "period": (parse_period, "bad_period"),
    "kwh_total": (parse_number, "bad_kwh"),
    "inspected": (parse_label, "bad_label"),
}


class InvalidExtractError(ValueError):
    """Raised when an input fails validation for the job reading it."""


def load_lines(spark: SparkSession, path: str) -> DataFrame:
    """Load lines from a UTF-8 file, a directory of such files, or a Parquet table of lines."""
    files.require_exists(spark, path, "extract")
    if files.is_parquet(spark, path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return number_lines(spark.read.text(path), path)


def number_lines(text_df: DataFrame, root: str) -> DataFrame:
    """Convert a text file scan into lines, numbered from 1 within each file.

    `file_name` is relative to `root`, so same-named files in different directories stay distinct.
    Spark reads large files in blocks and assigns consecutive IDs within each, so offsetting by the
    line counts of preceding blocks gives the line number without a sort. The scan is materialized
    first because the IDs are not stable across scans.
    """
    scanned_df = scratch.materialize(
        text_df.select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("counter"),
            col("value").alias("line_text"),
        )
    )
    cumulative_window = Window.partitionBy("file").orderBy("block")
    offset = F.sum("lines").over(cumulative_window) - col("last_counter")
    file_name = _relative_path(
        col("file"), files.depth(text_df.sparkSession, root), root
    )
    block_offsets_df = (
        scanned_df.groupBy("file", "block")
        .agg(count("*").alias("lines"), F.max("counter").alias("last_counter"))
        .select("file", "block", file_name.alias("file_name"), offset.alias("offset"))
    )
    line_no = (col("counter") + col("offset")).alias("line_no")
    joined_df = SkewAwareLookup(block_offsets_df, ["file", "block"]).join(
        scanned_df, identity=["counter"]
    )
    return joined_df.select("file_name", line_no, "line_text")


def _relative_path(uri: Column, root_depth: int, root: str) -> Column:
    """Return the path relative to `root`'s non-glob prefix, or the base name if `root` is the file."""
    parts = root.rstrip("/").split("/")
    prefix_depth = root_depth - len(
        list(dropwhile(lambda part: not GLOB_CHARACTERS.search(part), parts))
    )
    segments = split(regexp_replace(uri, "^[^/]*(//[^/]*)?/", ""), "/")
    relative_segments = F.slice(
        segments, least(lit(prefix_depth + 1), size(segments)), size(segments)
    )
    # A plus sign in a URI is literal, so escape it to avoid decoding it as a space.
    return url_decode(replace(array_join(relative_segments, "/"), lit("+"), lit("%2B")))


def parse_file_headers(
    lines_df: DataFrame, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return one row per file with its header's line number, width and known field positions.

    Positions are zero-based, with -1 for a missing field. `is_usable` is true if all
    `required_fields` are present, and `has_copies` is true if any line number is duplicated.
    """
    rename_map = map_from_arrays(
        lit(list(LEGACY_COLUMN_NAMES)), lit(list(LEGACY_COLUMN_NAMES.values()))
    )
    header = header_names(min_by("line_text", "line_no"))
    names = transform(
        header, lambda name: coalesce(try_element_at(rename_map, name), name)
    )
    positions = {
        name: (array_position("names", name) - 1).cast("int") for name in EXTRACT_FIELDS
    }
    # The maximum header line number can be found without reading text, and lets the scan skip later lines.
    line_stats_df = scratch.materialize(_summarize_line_numbers(lines_df))
    return (
        lines_df.filter(
            col("line_no") <= line_stats_df.agg(F.max("header_line")).scalar()
        )
        .groupBy("file_name")
        .agg(names.alias("names"))
        .join(line_stats_df, "file_name")
        .select(
            "file_name",
            "header_line",
            "has_copies",
            size("names").alias("header_width"),
            struct(
                *(position.alias(name) for name, position in positions.items())
            ).alias("places"),
            reduce(and_, (positions[name] >= 0 for name in required_fields)).alias(
                "is_usable"
            ),
        )
    )


def _summarize_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line number and a duplicate flag. Bitmaps avoid shuffling the lines."""
    distinct_count = bitmap_count(bitmap_construct_agg(bitmap_bit_position("line_no")))
    return (
        lines_df.groupBy("file_name", bitmap_bucket_number("line_no"))
        .agg(
            F.min("line_no").alias("lowest"),
            (count("*") > distinct_count).alias("repeats"),
        )
        .groupBy("file_name")
        .agg(
            F.min("lowest").alias("header_line"), bool_or("repeats").alias("has_copies")
        )
    )


def match_headers(
    lines_df: DataFrame, headers_df: DataFrame | None = None
) -> DataFrame:
    """Split each line using its file's header, for the files in `headers_df` (default: all files).

    Adds the file's `header_width`, `is_usable` and `has_copies`, plus `is_data` (neither header nor
    blank), `extra_fields` (negative for a short line) and each known field's text (null if empty
    or missing).

    A file delivered twice may still have duplicate lines. The functions below deduplicate as their
    last step to minimize the data shuffled.
    """
    header_lookup = SkewAwareLookup(
        parse_file_headers(lines_df) if headers_df is None else headers_df,
        ["file_name"],
    )
    matched_df = header_lookup.join(lines_df, identity=["line_no"])
    text = col("line_text")
    # Use a generator so the split runs once per line. A plain column is re-evaluated in each filter.
    fields_df = matched_df.withColumn(
        "fields", explode(array(split_fields(text)))
    ).select(
        "file_name",
        "line_no",
        "line_text",
        "header_width",
        "is_usable",
        "has_copies",
        ((col("line_no") > col("header_line")) & (trim(text) != "")).alias("is_data"),
        (size("fields") - col("header_width")).alias("extra_fields"),
        *(get("fields", f"places.{name}").alias(name) for name in EXTRACT_FIELDS),
    )
    return fields_df.withColumns(
        {name: nullif(name, lit("")) for name in EXTRACT_FIELDS}
    )


def _has_extra_fields() -> Column:
    return col("extra_fields") > 0


def _filter_data_lines(matched_df: DataFrame) -> DataFrame:
    return matched_df.filter(col("is_usable") & col("is_data"))


def filter_parsable_lines(matched_df: DataFrame) -> DataFrame:
    """Return the data lines of usable files. Lines with extra fields are dropped as unreliable."""
    return _filter_data_lines(matched_df).filter(~_has_extra_fields())


def parse_lines(matched_df: DataFrame) -> DataFrame:
    """Parse each line from `filter_parsable_lines` into a typed row. Unparsable values become null."""
    return filter_parsable_lines(matched_df).select(
        "file_name",
        "line_no",
        *(parse(col(name)).alias(name) for name, (parse, _) in TYPED_FIELDS.items()),
        *CODE_FIELDS,
        col("period").alias("period_text"),
    )


def read_readings(matched_df: DataFrame) -> DataFrame:
    """Return the deduplicated output of `parse_lines`. Only files with duplicates are shuffled."""
    deduplicated_df = (
        parse_lines(matched_df.filter("has_copies")).drop("period_text").distinct()
    )
    return (
        parse_lines(matched_df.filter("NOT has_copies"))
        .drop("period_text")
        .union(deduplicated_df)
    )


def find_line_errors(matched_df: DataFrame) -> DataFrame:
    """Return one row per data line and error that drops the line or nulls one of its values."""

    def get_parse_error(name: str) -> Column:
        parse, error_code = TYPED_FIELDS[name]
        has_value = ~trim(name).isin("", "NaN")
        return when(has_value & parse(col(name)).isNull(), error_code)

    too_few_fields = when(col("extra_fields") < 0, "too_few_fields")
    errors = when(_has_extra_fields(), array(lit("too_many_fields"))).otherwise(
        array(too_few_fields, *map(get_parse_error, TYPED_FIELDS))
    )
    return (
        _filter_data_lines(matched_df)
        .select("file_name", "line_no", explode(errors).alias("fault"), "line_text")
        .filter(col("fault").isNotNull())
        .distinct()
    )


def get_skipped_lines(matched_df: DataFrame) -> DataFrame:
    """Return all lines of unusable files and lines with extra fields, each with its skip `reason`."""
    reason = when(~col("is_usable"), "missing_column").when(
        col("is_data") & _has_extra_fields(), "too_many_fields"
    )
    # Pre-filter on the delimiter count, which rules out nearly every line without splitting it.
    delimiter_count = octet_length("line_text") - octet_length(
        replace("line_text", lit(";"))
    )
    candidates_df = matched_df.filter(
        ~col("is_usable") | (delimiter_count >= col("header_width"))
    )
    skipped_df = candidates_df.select(
        "file_name", "line_no", reason.alias("reason"), "line_text"
    )
    return skipped_df.filter(col("reason").isNotNull()).distinct()


def get_file_statuses(matched_df: DataFrame) -> DataFrame:
    """Return each file's bad line counts and status: `accepted` or the first rejection reason."""
    is_data = col("is_data")
    is_usable = col("is_usable")
    has_extra_fields = col("overlong")
    is_malformed = col("malformed")
    flagged_df = matched_df.select(
        "file_name",
        "line_no",
        "is_usable",
        "is_data",
        (is_data & _has_extra_fields()).alias("overlong"),
        (is_data & ~_has_extra_fields() & is_malformed_period(col("period"))).alias(
            "malformed"
        ),
    ).distinct()
    first_bad_line = F.min(when(has_extra_fields | is_malformed, col("line_no")))
    counts_df = flagged_df.groupBy("file_name", "is_usable").agg(
        count_if(is_data).alias("data_lines"),
        when(is_usable, count_if(has_extra_fields)).alias("overlong_lines"),
        when(is_usable, count_if(is_malformed)).alias("malformed_periods"),
        when(is_usable, first_bad_line).alias("first_bad_line"),
    )
    status = (
        when(~is_usable, "missing_column")
        .when(col("data_lines") == 0, "no_rows")
        .when(col("overlong_lines") > 0, "too_many_fields")
        .when(col("malformed_periods") > 0, "bad_period")
        .otherwise("accepted")
    )
    return counts_df.withColumn("verdict", status).drop("is_usable")


def require_valid_files(matched_df: DataFrame) -> None:
    """Raise `InvalidExtractError` with the name and reason of the first rejected file, if any."""
    rejected_df = get_file_statuses(matched_df).filter(col("verdict") != "accepted")
    if first := rejected_df.orderBy("file_name").first():
        line_hint = (
            ""
            if first.first_bad_line is None
            else f" (first bad line: {first.first_bad_line})"
        )
        raise InvalidExtractError(
            f"{first.file_name} is refused: {first.verdict}{line_hint}"
        )
