"""Test reading extract files from disk, using synthetic data that includes malformed records."""

import gzip
from datetime import date

import pytest

from tests import sample_data
from tests.helpers import assert_same_rows, frame, typed, values, write_files
from wattsleuth.jobs import ingest
from wattsleuth.sources import extracts
from wattsleuth.sources.extracts import InvalidExtractError
from wattsleuth.sources.readings import load_readings

HEADER = "ca;period;kwh_total;inspected"


def match_line_headers(spark, *lines):
    rows = [
        ("a.csv", line_no, text) for line_no, text in enumerate([HEADER, *lines], 1)
    ]
    return extracts.match_headers(frame(spark, rows * 2, extracts.LINE_SCHEMA))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_are_preserved_across_file_splits(
    spark, configure, tmp_path, line_end
):
    configure("spark.sql.files.maxPartitionBytes", 3000)
    configure("spark.sql.files.openCostInBytes", 1)
    files = {
        "long 100%+.csv": [f"line {i}" * (i % 4) for i in range(2000)],
        "ลุม.csv": ["a", "", "b"],
    }
    lines_df = extracts.load_lines(spark, write_files(tmp_path, files, line_end))
    expected = [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], 1)
    ]
    assert sorted(lines_df.collect()) == sorted(expected)


def test_unparseable_values_become_null_and_are_reported(spark):
    lines_df = match_line_headers(
        spark,
        "7.0;20241; 1e2 ;1.0",
        "x;x;inf;2",
        "NaN; ;;NaN",
        "8;202402",
        "9;x;1;0;",
        " ",
        HEADER,
    )
    null_row = (None,) * 4
    assert values(
        extracts.read_readings(lines_df), *HEADER.split(";"), by="line_no"
    ) == [
        (7, date(2024, 1, 1), 100, 1),
        null_row,
        null_row,
        (8, date(2024, 2, 1), None, None),
        null_row,
    ]
    all_field_errors = ["bad_key", "bad_kwh", "bad_label", "bad_period"]
    assert sorted(
        extracts.find_line_errors(lines_df).select("line_no", "fault").collect()
    ) == [
        *((3, error) for error in all_field_errors),
        (5, "too_few_fields"),
        (6, "too_many_fields"),
        *((8, error) for error in all_field_errors),
    ]
    assert extracts.get_file_statuses(lines_df).collect() == [
        ("a.csv", 6, 1, 2, 3, "too_many_fields")
    ]


def test_ingest_reports_skipped_files_and_lines(spark, tmp_path):
    files = sample_data.make_extract_files(21)
    landing_dir = write_files(tmp_path / "in", files)
    result = ingest.ingest_extracts(spark, landing_dir, str(tmp_path / "out"))
    assert result.report["skipped"] == {
        "missing_column": {
            "files": 2,
            "lines": len(files["no_kwh.csv"] + files["commas.csv"]),
        },
        "too_many_fields": {"files": 1, "lines": 1},
    }
    assert (
        result.table.filter("file_name = 'older.csv'").count()
        == len(files["older.csv"]) - 1
    )
    in_file_order = values(result.table, "ca", "kwh_total", by=["file_name", "line_no"])
    assert (
        values(load_readings(spark, str(tmp_path / "out")), "ca", "kwh_total")
        == in_file_order
    )

    statuses_df = ingest.validate_extracts(
        spark, landing_dir, str(tmp_path / "verdicts")
    ).table
    accepted_df = statuses_df.filter("verdict = 'accepted'")
    assert "clean.csv" in values(accepted_df, "file_name", by="file_name")


@pytest.mark.parametrize(
    ("lines", "reason"),
    [
        (["ca;period", "1;202401"], "missing_column"),
        ([HEADER, " "], "no_rows"),
        (
            [HEADER, "1;x;5;0", "1;202401;5;0;0"],
            r"too_many_fields \(first bad line: 2\)",
        ),
        ([HEADER, "1;;5;0", "1;202413;5;0"], r"bad_period \(first bad line: 3\)"),
    ],
)
def test_strict_ingest_raises_with_file_name_and_reason(spark, tmp_path, lines, reason):
    landing_dir = write_files(
        tmp_path / "in", {"a.csv": [HEADER, "1;202401;x;0"], "b.csv": lines}
    )
    with pytest.raises(InvalidExtractError, match=f"b.csv is refused: {reason}"):
        ingest.ingest_extracts(spark, landing_dir, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


@pytest.mark.usefixtures("at_scale")
def test_current_and_legacy_files_load_in_name_and_line_order(spark, tmp_path):
    rows = sample_data.readings(22, accounts=6)
    legacy_lines = sample_data.format_extract_lines(
        rows[100:], "inspected;KWH_TOT;remark;period2;INSkey"
    )
    write_files(
        tmp_path, {"a.csv": sample_data.format_extract_lines(rows[:100], HEADER)}
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(legacy_lines).encode("utf-8-sig"))
    )
    expected_df = typed(
        spark, [{**row, "row_no": row_no} for row_no, row in enumerate(rows, 1)]
    )
    columns = ["row_no", *HEADER.split(";")]
    assert_same_rows(
        load_readings(spark, str(tmp_path)).select(columns), expected_df.select(columns)
    )


def test_loads_partitioned_parquet_table(spark, odd_dir, tmp_path):
    source_path = f"{odd_dir}/legacy_readings.parquet"
    partitioned_path = str(tmp_path / "table")
    spark.read.parquet(source_path).write.partitionBy("inspected").parquet(
        partitioned_path
    )
    assert_same_rows(
        load_readings(spark, partitioned_path), load_readings(spark, source_path)
    )


def test_label_column_is_required_only_for_labelled_loads(spark, odd_dir, tmp_path):
    landing_dir = write_files(
        tmp_path, {"a.csv": ["INSkey;period2;KWH_TOT", "1;202401;5"]}
    )
    assert load_readings(spark, landing_dir, labelled=False).count() == 1
    with pytest.raises(InvalidExtractError, match="missing_column"):
        load_readings(spark, landing_dir)
    with pytest.raises(InvalidExtractError, match="lack these columns: inspected"):
        load_readings(spark, f"{odd_dir}/unlabelled_readings.parquet")


def test_load_raises_on_line_with_too_many_fields(spark, tmp_path):
    landing_dir = write_files(
        tmp_path, {"a.csv": [HEADER, "1;202401;5;0", "", "1;202402;5;0;0"]}
    )
    with pytest.raises(InvalidExtractError, match="a.csv, line 4: too_many_fields"):
        load_readings(spark, landing_dir)


@pytest.mark.parametrize("load", [load_readings, extracts.load_lines])
def test_missing_input_raises_file_not_found(spark, tmp_path, load):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        load(spark, str(tmp_path / "nowhere.csv"))
