"""Tests for raw text parsing against pure Python equivalents. All malformed values are synthetic."""

import csv
import io
import itertools
import math
import random
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import frame, values
from wattsleuth.functions import fields, numbers, periods
from wattsleuth.functions.periods import MonthRange


def apply(spark, column_func, texts):
    df = frame(spark, list(enumerate(texts)), "row_no int, text string")
    return values(df, column_func(F.col("text")))


def all_texts(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def test_parse_period_matches_reference_for_all_short_suffixes(spark):
    years = [
        "2024",
        "1000",
        "9999",
        "0999",
        " 2024",
        "+202",
        "-202",
        "202",
        "\t2024",
        "๒๐๒๔",
    ]
    texts = [year + suffix for year in years for suffix in all_texts("0123. \n", 4)]

    def expected(text):
        match = re.fullmatch(r"([0-9]{4})([0-9]{1,2})(\.0)?", text.strip(" "))
        if match and int(match[1]) >= 1000 and 1 <= int(match[2]) <= 12:
            return date(int(match[1]), int(match[2]), 1)
        return None

    assert apply(spark, periods.parse_period, texts) == [
        expected(text) for text in texts
    ]


def test_period_status_distinguishes_absent_from_malformed(spark):
    texts = ["20241", None, "", "  ", "\t", "202413", "NaN"]
    statuses = ["valid", *["absent"] * 3, *["malformed"] * 3]
    assert apply(spark, periods.period_status, texts) == statuses
    assert apply(spark, periods.is_malformed_period, texts) == [
        s == "malformed" for s in statuses
    ]


def test_period_round_trip_is_independent_of_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Apia")
    texts = ["100001", "158210", "202401", "999912", None]
    assert (
        apply(
            spark, lambda col: periods.format_period(periods.parse_period(col)), texts
        )
        == texts
    )


def test_strict_parsing_fails_on_malformed_periods_only(spark):
    parsed = apply(spark, periods.parse_period_strict, ["20241", "", None])
    assert parsed == [date(2024, 1, 1), None, None]
    with pytest.raises(PySparkException, match="malformed period: 2024-01"):
        apply(spark, periods.parse_period_strict, ["202401", "2024-01"])


def test_month_range_parses_and_validates_bounds():
    assert MonthRange.parse("202409-202503") == MonthRange(
        date(2024, 9, 1), date(2025, 3, 1)
    )
    with pytest.raises(ValueError, match="ends before it starts"):
        MonthRange.parse("202503-202409")


NUMBER_TEXTS = [
    *all_texts("017.e- ", 5),
    *[
        "NaN",
        "inf",
        "Infinity",
        "12d",
        "1f",
        "0x1p3",
        "1,234",
        "1_0",
        "12 kWh",
        "๑",
        "1\n",
        "\t1",
    ],
    *[
        "+7",
        "+.5E+1",
        "1e400",
        "1e-400",
        "7e-999999",
        "0e999999",
        "0" * 50 + "7",
        "7." + "9" * 50,
    ],
    *["9007199254740993", "9007199254740993.0", "9.007199254740993e15", "9" * 5000],
    *[
        "9223372036854775807.9",
        "9223372036854775808",
        "-9223372036854775808",
        "-9.3e18",
    ],
]


def parse_exact_decimal(text):
    match = re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text)
    return Decimal(text) if match else None


def test_number_parsing_accepts_only_finite_ascii_decimals(spark):
    def expected(number):
        return float(number) if number is not None and math.isfinite(number) else None

    floats = [expected(parse_exact_decimal(text)) for text in NUMBER_TEXTS]
    assert apply(spark, numbers.parse_number, NUMBER_TEXTS) == floats
    labels = [number if number in (0, 1) else None for number in floats]
    assert apply(spark, numbers.parse_label, NUMBER_TEXTS) == labels


def test_integer_key_truncates_towards_zero_without_precision_loss(spark):
    def expected(number):
        return (
            int(number)
            if number is not None and -(2**63) - 1 < number < 2**63
            else None
        )

    keys = [expected(parse_exact_decimal(text)) for text in NUMBER_TEXTS]
    assert apply(spark, numbers.integer_key, NUMBER_TEXTS) == keys


def test_split_fields_round_trips_csv_records(spark):
    rng = random.Random(1)
    texts = [*all_texts('a;" \\', 3), 'ลุม;"ñ"' * 10_000]
    records = [rng.choices(texts, k=rng.randint(2, 5)) for _ in range(2000)] + [
        texts[-2:]
    ]

    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";", lineterminator="").writerow(record)
        return buffer.getvalue()

    assert (
        apply(spark, fields.split_fields, [to_csv_line(record) for record in records])
        == records
    )


def test_header_names_ignore_case_quotes_and_byte_order_mark(spark):
    assert apply(spark, fields.header_names, ['\ufeff"INSkey";KWH_TOT']) == [
        ["inskey", "kwh_tot"]
    ]
