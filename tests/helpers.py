"""Helpers for building small test DataFrames and comparing results."""

import contextlib
import io
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from tests.sample_data import COLUMN_TYPES
from wattsleuth import settings
from wattsleuth.sources.readings import normalize_readings

LARGE_SCALE_CONF = {
    settings.SLICE_ROWS.name: 20,
    settings.BROADCAST_ROWS.name: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def frame(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to keep Python workers out of the query plan."""
    spark_schema = spark.createDataFrame([], schema).schema
    arrow_schema = to_arrow_schema(spark_schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def typed(spark, rows):
    """Build normalized readings from dicts or (ca, period, kwh, label) tuples in file order."""
    columns = ["row_no", "ca", "period", "kwh_total", "inspected"]
    if rows and isinstance(rows[0], dict):
        columns = list(rows[0])
    else:
        rows = [
            dict(zip(columns, (row_no, *row))) for row_no, row in enumerate(rows, 1)
        ]
    schema = pa.schema(
        [(name, COLUMN_TYPES.get(name, pa.string())) for name in columns]
    )
    return normalize_readings(spark.createDataFrame(pa.Table.from_pylist(rows, schema)))


def write_files(directory, lines_by_file, line_end="\n"):
    """Write each list of lines to its named file and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in lines_by_file.items():
        (directory / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(directory)


def values(df, *columns, by="row_no"):
    """Collect the columns ordered by `by`, as tuples or as scalars for a single column."""
    rows = df.orderBy(by).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(actual, expected):
    """Assert equal columns, types and rows in any order, tolerating float summation-order error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    columns = [(field.name, field.type) for field in actual.schema]
    assert columns == [(field.name, field.type) for field in expected.schema]
    assert actual.num_rows == expected.num_rows
    floats_last = sorted(columns, key=lambda column: pa.types.is_floating(column[1]))
    sort_keys = [(name, "ascending") for name, _ in floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, dtype in columns:
        if pa.types.is_floating(dtype):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def f1(tp, fp, violations):
    return 2 * tp / (tp + fp + violations)


def assert_beats_all_positive_baseline(scored):
    """Assert pandas `predicted` vs. `actual` scores at least twice the all-positive F1."""
    violations = scored.actual.sum()
    tp = (scored.actual * scored.predicted).sum()
    baseline = f1(violations, len(scored) - violations, violations)
    assert f1(tp, scored.predicted.sum() - tp, violations) >= 2 * baseline
