"""Drift and data quality monitoring for training and scoring data."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from wattsleuth.functions.periods import format_period
from wattsleuth.operators.accounts import total_violations
from wattsleuth.operators.features import ACCOUNT_MONTH_KEY
from wattsleuth.operators.series import Running, Series
from wattsleuth.operators.skew import has_key
from wattsleuth.sources import scratch

OFFICE_MONTH_KEY = ("office_code", "period")
# This sketch size keeps the normalized rank error within 0.04% at 99% confidence.
KLL_SIZE = 8_192
MERGE_GROUPS = 512
# HyperLogLog sketches with 2^14 registers estimate distinct counts with a 0.8% standard error.
SKETCH_BITS = 14
# Consumption totals are compared at watt-hour precision.
KWH_DECIMALS = 3


def compute_feature_drift(
    training_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare two datasets by each feature's mean, stddev and Kolmogorov-Smirnov distance.

    The distance is exact. It needs cumulative counts over a feature's distinct values, whose
    cardinality grows with the data, so `Series` is used to avoid computing them in a single task.
    """
    datasets = {"train": training_df, "score": scoring_df}
    tagged_dfs = [
        df.select(lit(side).alias("side"), *features) for side, df in datasets.items()
    ]
    counts_df = scratch.materialize(
        DataFrame.unionByName(*tagged_dfs)
        .unpivot(
            "side", [col(name).cast("double") for name in features], "feature", "value"
        )
        .groupBy("feature", "value")
        .agg(*(count_if(col("side") == side).alias(side) for side in datasets))
    )

    def weighted_mean(value: Column, side: str) -> Column:
        return try_divide(F.sum(value * col(side)), F.sum(side))

    def weighted_stddev(side: str) -> Column:
        mean = try_divide(f"{side}_sum", f"{side}_rows")
        return sqrt(weighted_mean((col("value") - mean) ** 2, side))

    def empirical_cdf(side: str) -> Column:
        return try_divide(col(f"{side}_so_far"), col(f"{side}_rows"))

    series = (
        Series.of(counts_df, ["feature"], ["value"])
        .with_totals(
            **{f"{side}_rows": F.sum(side) for side in datasets},
            **{f"{side}_sum": F.sum(col("value") * col(side)) for side in datasets},
        )
        .with_running(**{f"{side}_so_far": Running.sum(col(side)) for side in datasets})
    )
    drift_df = (
        series.rows()
        .groupBy("feature")
        .agg(
            *(
                weighted_mean(col("value"), side).alias(f"{side}_mean")
                for side in datasets
            ),
            *(weighted_stddev(side).alias(f"{side}_deviation") for side in datasets),
            F.max(F.abs(empirical_cdf("train") - empirical_cdf("score"))).alias(
                "ks_distance"
            ),
        )
    )
    all_features_df = training_df.sparkSession.tvf.explode(lit(list(features))).toDF(
        "feature"
    )
    return all_features_df.join(drift_df, "feature", "left")


def approx_feature_quantiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1 to 99 of each feature from KLL sketches built in a single pass.

    Partial sketches are merged in two stages so that no single task has to read them all.
    """
    merge_group = pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("group")
    sketches = (kll_sketch_agg_double(name, KLL_SIZE).alias(name) for name in features)
    merged_df = (
        df.select(merge_group, *(col(name).cast("double") for name in features))
        .groupBy("group")
        .agg(count("*").alias("row_count"), *sketches)
        .unpivot("row_count", list(features), "feature", "part")
        .groupBy("feature")
        .agg(
            F.sum("row_count").alias("row_count"),
            kll_merge_agg_double("part").alias("sketch"),
        )
    )
    quantiles = kll_sketch_get_quantile_double("sketch", lit(np.arange(1, 100) / 100))
    return merged_df.select(
        "*", posexplode(quantiles).alias("position", "feature_value")
    ).select(
        "feature",
        (col("position") + 1).alias("percentile_no"),
        "feature_value",
        "row_count",
    )


def approx_account_counts(readings_df: DataFrame) -> DataFrame:
    """Estimate distinct accounts and violating accounts per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    violating_account = when(col("inspected") == 1, col("ca"))
    monthly_df = (
        readings_df.filter(has_key(ACCOUNT_MONTH_KEY))
        .groupBy("period")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("ca", SKETCH_BITS).alias("accounts"),
            hll_sketch_agg(violating_account, SKETCH_BITS).alias("violating_accounts"),
        )
    )
    time_spans = array(
        format_period(col("period")), year("period").cast("string"), lit("all")
    )
    # Ensure the overall row is present even when there are no monthly rows.
    placeholder_df = readings_df.sparkSession.sql(
        "SELECT 'all' AS time_span, 0L AS row_count"
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("accounts", "violating_accounts")
    )
    return (
        monthly_df.withColumn("time_span", explode(time_spans))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("time_span")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def compute_monthly_totals(readings_df: DataFrame) -> DataFrame:
    """Total the rows, missing values, kWh and violations per office and month. Streaming-safe."""
    return (
        readings_df.filter(has_key(OFFICE_MONTH_KEY))
        .groupBy(*OFFICE_MONTH_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("kwh_total")).alias("missing_kwh"),
            coalesce(F.sum("kwh_total"), lit(0.0)).alias("kwh_sum"),
            total_violations().alias("violations"),
        )
    )


def count_overlap_conflicts(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Count, per month, the accounts present in both extracts and those whose totals differ.

    This shows what merging the later extract into the history would change.
    """

    def summarize(readings_df: DataFrame, name: str) -> DataFrame:
        metrics = struct(
            count("*").alias("rows"),
            F.round(F.sum("kwh_total"), KWH_DECIMALS).alias("kwh"),
            total_violations().alias("violations"),
        )
        valid_df = readings_df.filter(has_key(ACCOUNT_MONTH_KEY))
        return valid_df.groupBy(*ACCOUNT_MONTH_KEY).agg(metrics.alias(name))

    def count_mismatches(metric: str) -> Column:
        is_equal = col("earlier")[metric].eqNullSafe(col("later")[metric])
        return count_if(~is_equal).alias(f"{metric}_differ")

    return (
        summarize(earlier_df, "earlier")
        .join(summarize(later_df, "later"), list(ACCOUNT_MONTH_KEY))
        .groupBy("period")
        .agg(
            count("*").alias("shared_accounts"),
            *map(count_mismatches, ("rows", "kwh", "violations")),
        )
    )
