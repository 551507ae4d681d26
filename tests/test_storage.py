"""Tests for CSV exports, versioned outputs, stored tables and scratch storage."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull, lit, raise_error, rand

from tests.helpers import frame, values
from tests.sample_data import EDGE_CASE_CODES
from wattsleuth.sources import exports, scratch, tables, versions
from wattsleuth.sources.publishing import UnexpectedFilesError, publishing
from wattsleuth.sources.tables import AppendTable, KeyedTable, MonthlyTable

# Synthetic identifiers that exercise CSV quoting, escaping and null handling.
CSV_EDGE_CASE_STRINGS = [
    *EDGE_CASE_CODES,
    " ",
    "\t",
    '"',
    '""',
    ",",
    "\n",
    "a\r\nb",
    "a\rb",
    "\\",
    '\\"',
    "#x",
    "null",
]
SCORED_SCHEMA = (
    "row_no bigint, trsg string, ca bigint, installation string, mru string, kwh_total double, "
    "period date, inspected int, predicted int"
)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def make_key_value_df(spark, *rows):
    return frame(spark, rows, "key int, value string")


def make_failing_df(df):
    """Simulate an interrupted job with a DataFrame of the same schema that fails on evaluation."""
    return df.repartition(2).filter(raise_error(rand().cast("string")).isNull())


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    kwh_values = [0.1, 1e-7, 123456789.25, -0.0]
    rows = [
        (
            n,
            text,
            2**62 - n if n % 5 else None,
            text,
            text,
            kwh_values[n % 4],
            JANUARY,
            n % 2,
            1,
        )
        for n, text in enumerate(CSV_EDGE_CASE_STRINGS * 2)
    ]
    previous_df = frame(
        spark, [(0, "old", 1, "old", "old", 1.0, JANUARY, 0, 0)], SCORED_SCHEMA
    )
    exports.replace_predictions(previous_df, exports.DATED_LAYOUT, str(tmp_path))
    exports.replace_predictions(
        frame(spark, rows, SCORED_SCHEMA), exports.DATED_LAYOUT, str(tmp_path)
    )

    sorted_rows = sorted(rows, key=lambda row: (row[2] is None, row[2], row[0]))
    expected = [
        (text or None, ca, text or None, text or None, kwh, "202401", actual, predicted)
        for _, text, ca, _, _, kwh, _, actual, predicted in sorted_rows
    ]
    loaded_rows = exports.read_predictions(
        spark, str(tmp_path), exports.DATED_LAYOUT
    ).collect()
    assert sorted(map(tuple, loaded_rows), key=repr) == sorted(expected, key=repr)
    raw_df = spark.read.csv(str(tmp_path), header=True, multiLine=True, escape='"')
    assert raw_df.count() == len(rows)

    (part_file,) = tmp_path.glob("**/*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file, strict=True)
    assert header == exports.DATED_LAYOUT.columns
    assert [record[:2] for record in records] == [
        [r[0] or "", str(r[1] or "")] for r in expected
    ]


def test_interrupted_publish_preserves_previous_export(spark, tmp_path):
    path = str(tmp_path / "export")
    with publishing(spark, path) as output_dir:
        exports.write_csv(make_key_value_df(spark, (1, "old")), output_dir)
    with pytest.raises(KeyboardInterrupt), publishing(spark, path) as output_dir:
        exports.write_csv(make_key_value_df(spark, (2, "new")), output_dir)
        raise KeyboardInterrupt
    assert spark.read.csv(path, header=True).collect() == [("1", "old")]


@pytest.mark.parametrize("has_export", [False, True])
def test_publish_rejects_path_with_unexpected_files(spark, tmp_path, has_export):
    if has_export:
        with publishing(spark, str(tmp_path)) as output_dir:
            exports.write_csv(make_key_value_df(spark, (1, "old")), output_dir)
    (tmp_path / "notes.txt").write_text("not ours")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(UnexpectedFilesError, match="notes.txt"), publishing(
            spark, str(path)
        ):
            pass
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_compaction_limits_directory_count_and_preserves_earlier_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 4)
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 3)

    def write_batches(batch_ids):
        append_table = AppendTable(spark, str(tmp_path / "log"))
        keyed_table = KeyedTable(spark, str(tmp_path / "latest"), ["key"])
        for batch_id in batch_ids:
            append_table.append(make_key_value_df(spark, (batch_id, "row")), batch_id)
            keyed_table.upsert(
                make_key_value_df(spark, (batch_id % 2, str(batch_id))), batch_id
            )
            assert all(
                len(list(table_dir.iterdir())) <= 16 for table_dir in tmp_path.iterdir()
            )
        return append_table, keyed_table

    write_batches(range(1))
    first_run_paths = list(tmp_path.glob("*/*"))
    append_table, keyed_table = write_batches(range(1, 40))
    assert values(append_table.read(), "key", by="key") == list(range(40))
    assert values(append_table.read(before=39), "key", by="key") == list(range(39))
    assert sorted(keyed_table.read().collect()) == [(0, "38"), (1, "39")]
    assert all(path.exists() for path in first_run_paths)


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="no complete output"):
        versions.get_current_version(spark, path)
    (tmp_path / "notes.txt").write_text("not ours")
    with versions.replacing(spark, path) as initial_dir:
        scratch.store(make_key_value_df(spark, (1, "a")), initial_dir)
    with pytest.raises(KeyboardInterrupt), versions.replacing(
        spark, path
    ) as interrupted_dir:
        scratch.store(make_key_value_df(spark, (2, "b")), interrupted_dir)
        raise KeyboardInterrupt
    assert versions.get_current_version(spark, path) == (0, initial_dir)
    with versions.replacing(spark, path) as retry_dir:
        scratch.store(make_key_value_df(spark, (2, "b")), retry_dir)
    assert versions.get_current_version(spark, path) == (1, retry_dir)
    assert (tmp_path / "notes.txt").exists()


def test_append_is_idempotent_on_batch_replay(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(make_key_value_df(spark, (1, "a")), 0)
    with pytest.raises(PySparkException):
        table.append(make_failing_df(make_key_value_df(spark, (2, "b"))), 1)
    for _ in range(2):
        table.append(make_key_value_df(spark, (2, "b")), 1)
    assert values(table.read(), "key", by="key") == [1, 2]
    assert values(table.read(before=1), "key", by="key") == [1]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 3)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    batches = [
        {1: "a", 2: "a"},
        {2: "b", 3: "b"},
        {1: None, 3: "c"},
        {4: "d"},
        {},
        {1: "e", 4: None},
    ]
    for batch_id, changes in enumerate(batches):
        previous_state = expected
        table.upsert(
            make_key_value_df(spark, *changes.items()),
            batch_id,
            delete_where=isnull("value"),
        )
        expected = {
            key: value for key, value in {**previous_state, **changes}.items() if value
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert sorted(table.read(before=batch_id).collect()) == sorted(
            previous_state.items()
        )
        assert sorted(table.changes(batch_id).collect()) == [
            c for c in changes.items() if c[1]
        ]
    assert len({Path(name).parent for name in table.read().inputFiles()}) <= 3

    table.replace(make_key_value_df(spark, (9, "z")))
    assert table.read().collect() == [(9, "z")]


def test_monthly_table_overwrites_and_reads_only_matching_partitions(spark, tmp_path):
    def make_monthly_df(*rows):
        return frame(spark, rows, "period date, value string")

    table = MonthlyTable(spark, str(tmp_path))
    table.replace(make_monthly_df((JANUARY, "a"), (FEBRUARY, "b"), (None, "c")))
    january_files = table.read([JANUARY]).inputFiles()
    table.replace_months(make_monthly_df((FEBRUARY, "d"), (date(1000, 1, 1), "e")))
    assert values(table.read(), "value", by="value") == ["a", "c", "d", "e"]
    assert table.read([JANUARY, date(1999, 1, 1)]).inputFiles() == january_files
    assert table.read([]).isEmpty()


def test_large_month_partition_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure("spark.sql.adaptive.enabled", False)
    table = MonthlyTable(spark, str(tmp_path))
    table.replace(spark.range(8000).withColumn("period", lit(JANUARY)))
    assert len(table.read().inputFiles()) == 8


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(make_key_value_df(spark, (1, "a")))
    with scratch.scratch_scope(spark):
        scoped_path = Path(scratch.scratch_path(spark, "table"))
        scratch.store(outer_df, str(scoped_path))
    assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_path.exists()
    assert outer_df.count() == 1


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "spark://localhost:7077"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_materialize_local_enforces_row_limit(spark):
    assert scratch.materialize_local(spark.range(3), 3, "numbers").count() == 3
    with pytest.raises(ValueError, match="numbers: more than the 3 rows allowed"):
        scratch.materialize_local(spark.range(4), 3, "numbers")
