"""Measure how sensitive a trained model's predictions are to its inputs and storage format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    isnull,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wattsleuth.functions.periods import MonthRange
from wattsleuth.models.store import Model
from wattsleuth.operators import features, metrics
from wattsleuth.operators.accounts import ACCOUNT_KEY, FILE_ORDER
from wattsleuth.operators.sampling import SEED
from wattsleuth.operators.selection import fill_missing, filter_period, label
from wattsleuth.operators.series import Series

PARITY_TOLERANCE = 1e-6
SHUFFLE_BUCKET_ROWS = 1_000


def compute_spike_proxy_agreement(readings: DataFrame, model: Model) -> DataFrame:
    """Cross-tabulate labels against predictions from actual violation history and from spikes."""
    series = features.with_spikes(
        Series.of(readings, ACCOUNT_KEY, FILE_ORDER, reach=features.WINDOW_SIZE)
    )
    variants = {
        "with_history": features.prior_violations(series),
        "with_spikes": features.rolling_spike_count(series),
    }
    df = series.with_columns(
        kwh_mean_6months=features.rolling_mean(series), **variants
    ).rows()
    df = fill_missing(df, ["kwh_total", "kwh_mean_6months", *variants])
    for variant in variants:
        scored_df = model.score(df.withColumn("violation_count_6months", col(variant)))
        df = scored_df.withColumn(variant, col("predicted"))
    counts_df = df.groupBy(label().alias("actual"), *variants).agg(
        count("*").alias("row_count")
    )
    # The unpartitioned window is safe because there are at most eight groups.
    total_rows = F.sum("row_count").over(Window.partitionBy())
    return counts_df.withColumn("row_share", col("row_count") / total_rows)


def compute_history_truncation_effect(
    readings: DataFrame, model: Model, months: MonthRange
) -> DataFrame:
    """Compare each month's flags with history truncated to `months` and with full history."""
    truncated_df = model.score(
        features.extended_features(filter_period(readings, months))
    )
    full_df = model.score(filter_period(features.extended_features(readings), months))
    return (
        truncated_df.select("row_no", "period", col("predicted").alias("cut"))
        .join(full_df.select("row_no", col("predicted").alias("full")), "row_no")
        .groupBy("period")
        .agg(
            count("*").alias("row_count"),
            F.sum("cut").alias("flagged_cut"),
            F.sum("full").alias("flagged_full"),
            count_if(col("cut") != col("full")).alias("changed"),
        )
    )


def check_export_parity(
    df: DataFrame, model: Model, exported_model: Model
) -> DataFrame:
    """Compare the scores of a model and its export on `df`. `predicted` comes from the export."""
    scored_df = model.score(df).withColumnRenamed("probability", "model_probability")
    comparison_df = exported_model.score(scored_df).withColumnRenamed(
        "probability", "table_probability"
    )
    abs_diff = F.abs(col("model_probability") - col("table_probability"))
    return comparison_df.withColumn("agrees", abs_diff <= PARITY_TOLERANCE)


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add `donor`, a struct of `columns` from another random row. Each row is used exactly once.

    Rows are hashed into buckets of bounded size, and the values are shifted cyclically by one row
    within each bucket.
    """
    num_buckets = max(1, df.count() // SHUFFLE_BUCKET_ROWS)
    row_hash = xxhash64(lit(seed), "row_no")
    bucket_window = Window.partitionBy("_ring").orderBy("_ticket")
    donor = coalesce(
        lead("donor").over(bucket_window), first("donor").over(bucket_window)
    )
    helper_cols = {
        "_ticket": row_hash,
        "_ring": pmod(row_hash, lit(num_buckets)),
        "donor": struct(*columns),
    }
    return (
        df.withColumns(helper_cols).withColumn("donor", donor).drop("_ticket", "_ring")
    )


def compute_permutation_importance(
    df: DataFrame, model: Model, seed: int = SEED
) -> DataFrame:
    """Compute the drop in F1 when each feature in turn is permuted across rows.

    Impurity-based importance reflects what the model relied on in training and favours
    high-cardinality features. Permutation importance shows what drives performance on new readings.
    """

    def build_variant(permuted_feature: str | None) -> Column:
        inputs = (
            col(f"donor.{n}" if n == permuted_feature else n).alias(n)
            for n in model.features
        )
        return struct(lit(permuted_feature).cast("string").alias("feature"), *inputs)

    variants = inline(array(*map(build_variant, [None, *model.features])))
    variants_df = with_permuted_columns(df, model.features, seed).select(
        "inspected", variants
    )
    # The unpartitioned window holds one row per feature, plus a baseline row with a null feature.
    baseline_f1 = F.max(when(isnull("feature"), col("f1"))).over(Window.partitionBy())
    return (
        metrics.quality(model.score(variants_df), ["feature"])
        .select(
            "feature", baseline_f1.alias("intact_f1"), col("f1").alias("shuffled_f1")
        )
        .filter(col("feature").isNotNull())
        .withColumn("importance", col("intact_f1") - col("shuffled_f1"))
    )
