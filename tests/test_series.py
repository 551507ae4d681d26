"""Tests that sliced windows and salted joins match native Spark results and spread skewed keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.helpers import assert_same_rows, frame, physical_plan
from wattsleuth import settings
from wattsleuth.operators import skew
from wattsleuth.operators.series import Running, Series
from wattsleuth.operators.skew import SkewAwareLookup


def make_skewed_df(spark, num_rows):
    """Build a DataFrame split into thirds: hot key 0, null keys and many low-frequency keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 1000 + 1)
    return spark.range(num_rows).select(
        row_id.alias("row_no"),
        key.alias("ca"),
        when(row_id % 11 > 0, pmod(xxhash64(row_id), lit(4))).alias("month"),
        when(row_id % 7 > 0, pmod(xxhash64(row_id, row_id), lit(1000))).alias("x"),
    )


def max_partition_size(df):
    sizes = df.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
    return max(sizes.field("counts").to_pylist())


@pytest.mark.parametrize(
    ("size", "slice_rows", "reach"),
    [
        (600, 1, 0),
        (600, 1, 6),
        (600, 13, 1),
        (600, 50, 40),
        (30_000, 1024, 6),
        (600, 10_000, 6),
    ],
)
def test_sliced_windows_match_native_windows(spark, configure, size, slice_rows, reach):
    configure(settings.SLICE_ROWS.name, slice_rows)
    df, x = make_skewed_df(spark, size), col("x")
    series = Series.of(df, ["ca"], ["month", "row_no"], reach)
    above_mean_count = count_if(x * col("n") > col("total"))
    actual = (
        series.with_columns(
            around=F.sum(x).over(series.frame(-reach, reach)),
            behind=series.neighbour("x", -reach),
            ahead=series.neighbour("x", reach),
        )
        .with_totals(total=F.sum(x), n=count(x))
        .with_totals(above=above_mean_count)
        .with_running(
            place=Running.count_if(lit(True)),
            so_far=Running.sum(x),
            least=Running.min(x),
            most=Running.max(x),
        )
    ).rows()

    key_window = Window.partitionBy("ca")
    ordered_window = key_window.orderBy(asc_nulls_last("month"), "row_no")
    native_df = df.filter(col("ca").isNotNull()).withColumns(
        {
            "around": F.sum(x).over(ordered_window.rowsBetween(-reach, reach)),
            "behind": lag(x, reach).over(ordered_window),
            "ahead": lead(x, reach).over(ordered_window),
            "total": F.sum(x).over(key_window),
            "n": count(x).over(key_window),
            "place": count("*").over(ordered_window),
            "so_far": F.sum(x).over(ordered_window),
            "least": F.min(x).over(ordered_window),
            "most": F.max(x).over(ordered_window),
        }
    )
    null_key_df = df.filter(col("ca").isNull())
    expected = native_df.withColumn(
        "above", above_mean_count.over(key_window)
    ).unionByName(null_key_df, True)
    assert_same_rows(actual, expected.select(*actual.columns))


def test_hot_and_null_keys_are_spread_across_partitions(spark, configure):
    configure(settings.SLICE_ROWS.name, 500)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    series = Series.of(
        make_skewed_df(spark, 90_000), ["ca"], ["month", "row_no"], reach=6
    )
    windowed = series.with_columns(s=F.sum("x").over(series.frame(-6, 0))).with_totals(
        t=F.sum("x")
    )
    assert max_partition_size(windowed.rows()) < 1.5 * 90_000 / 8
    assert physical_plan(windowed.rows()).count("Exchange hashpartitioning") == 1


def test_slice_count_is_capped_for_large_tables(spark, configure, monkeypatch):
    configure(settings.SLICE_ROWS.name, 1)
    monkeypatch.setattr(skew, "MAX_SLICES", 40)
    single_key_df = spark.range(50_000).withColumn("ca", lit("all"))
    num_slices = (
        Series.of(single_key_df, ["ca"], ["id"])
        .sliced.select("_slice")
        .distinct()
        .count()
    )
    assert 10 < num_slices <= 40


def test_rejects_window_offsets_beyond_configured_reach(spark):
    series = Series.of(make_skewed_df(spark, 10), ["ca"], ["row_no"], reach=2)
    with pytest.raises(ValueError, match="reaches 2 rows"):
        series.frame(-3, 0)
    with pytest.raises(ValueError, match="reaches 2 rows"):
        series.neighbour("x", 3)


@pytest.fixture
def names(spark):
    keys = [0, None, *random.Random(1).sample(range(1, 2000), 500)]
    return frame(
        spark, [(key, f"name {key}") for key in keys], "ca bigint, name string"
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(spark, names, how):
    df = make_skewed_df(spark, 3000)
    assert_same_rows(
        SkewAwareLookup(names, ["ca"]).join(df, how), df.join(names, "ca", how)
    )


@pytest.mark.usefixtures("at_scale")
def test_salted_lookup_spreads_hot_key_across_partitions(spark, configure, names):
    configure("spark.sql.adaptive.enabled", False)
    joined_df = SkewAwareLookup(names, ["ca"]).join(
        make_skewed_df(spark, 30_000), "left"
    )
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert max_partition_size(joined_df) < 1.5 * 30_000 / 8


def test_small_lookup_is_broadcast(spark, names):
    plan = physical_plan(
        SkewAwareLookup(names, ["ca"]).join(make_skewed_df(spark, 100))
    )
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
