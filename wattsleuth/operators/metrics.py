"""Evaluation metrics for binary classification.

A *scored DataFrame* has `inspected`, `predicted` (0 or 1) and, for ranking metrics, `probability`.
Most metrics are expressions over `compute_confusion_counts`, so they share a single aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from wattsleuth.operators.accounts import aggregate_by_account
from wattsleuth.operators.selection import label

# Probabilities are compared at this precision, which leaves at most 1,000,001 distinct values.
PROBABILITY_DECIMALS = 6
CUTOFF_PERCENTS = tuple(range(5, 100, 5))
BUDGET_PERCENTS = (1, 2, 5, 10, 20, 50, 100)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def confusion_aggregates(prediction_col: str = "predicted") -> list[Column]:
    """Return the `row_count`, `tp`, `fp`, `fn` and `tn` aggregates for a prediction column."""
    is_violation = label() == 1
    is_flagged = col(prediction_col) == 1
    return [
        count("*").alias("row_count"),
        count_if(is_violation & is_flagged).alias("tp"),
        count_if(~is_violation & is_flagged).alias("fp"),
        count_if(is_violation & ~is_flagged).alias("fn"),
        count_if(~is_violation & ~is_flagged).alias("tn"),
    ]


def compute_confusion_counts(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion matrix counts, overall or per group."""
    return scored_df.groupBy(*group_cols).agg(*confusion_aggregates())


def accuracy() -> Column:
    """Return the fraction of correct predictions, or null if there are no rows."""
    return try_divide(col("tp") + col("tn"), col("row_count"))


def recall_score() -> Column:
    """Return recall for the violation class, or null if there are no violations."""
    return try_divide(col("tp"), col("tp") + col("fn"))


def f1_score() -> Column:
    """Return the F1 score for the violation class, or 0 if it is undefined."""
    return ratio_or_zero(2 * col("tp"), 2 * col("tp") + col("fp") + col("fn"))


def quality(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrix counts along with `accuracy`, `f1` and `recall`."""
    metrics = {"accuracy": accuracy(), "f1": f1_score(), "recall": recall_score()}
    return compute_confusion_counts(scored_df, group_cols).withColumns(metrics)


def build_classification_report(counts_df: DataFrame) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus accuracy and averages.

    Expects one row of confusion counts. A class is included if it occurs as a label or prediction.
    """
    tp, fp, fn, tn, total = map(col, ("tp", "fp", "fn", "tn", "row_count"))

    def class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        return [
            ratio_or_zero(true_pos, true_pos + false_pos),
            ratio_or_zero(true_pos, true_pos + false_neg),
            ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        ]

    def build_row(
        name: str, values: list[Column], support: Column, include: Column
    ) -> Column:
        fields = (
            value.alias(n) for n, value in zip(("precision", "recall", "f1"), values)
        )
        return struct(
            lit(name).alias("label"),
            *fields,
            support.alias("support"),
            include.alias("listed")
        )

    negative_metrics = class_metrics(tn, fn, fp)
    has_negative = total > tp
    positive_metrics = class_metrics(tp, fp, fn)
    has_positive = total > tn
    num_classes = has_negative.cast("int") + has_positive.cast("int")
    pairs = list(zip(negative_metrics, positive_metrics))
    macro_avg = [try_divide(neg + pos, num_classes) for neg, pos in pairs]
    weighted_avg = [
        try_divide(neg * (tn + fp) + pos * (tp + fn), total) for neg, pos in pairs
    ]
    null_metric = lit(None).cast("double")
    report_rows = array(
        build_row("0", negative_metrics, tn + fp, has_negative),
        build_row("1", positive_metrics, tp + fn, has_positive),
        build_row("accuracy", [null_metric, null_metric, accuracy()], total, total > 0),
        build_row("macro avg", macro_avg, total, total > 0),
        build_row("weighted avg", weighted_avg, total, total > 0),
    )
    return counts_df.select(inline(report_rows)).filter("listed").drop("listed")


def flag_count_aggregates() -> list[Column]:
    """Return the `row_count` and `flagged` aggregates."""
    return [
        count("*").alias("row_count"),
        count_if(col("predicted") == 1).alias("flagged"),
    ]


def flagged_percent() -> Column:
    return try_divide(100 * col("flagged"), col("row_count")).alias("flagged_percent")


def compute_detection_rate(scored_df: DataFrame) -> DataFrame:
    """Count flagged rows and accounts to measure inspection workload. Labels are not required."""
    account_count = count_distinct(when(col("predicted") == 1, col("ca")))
    counts_df = scored_df.agg(
        *flag_count_aggregates(), account_count.alias("flagged_accounts")
    )
    return counts_df.select(
        "row_count", "flagged", flagged_percent(), "flagged_accounts"
    )


def with_cv_summary(folds_df: DataFrame) -> DataFrame:
    """Add the mean and population standard deviation of `accuracy`, given one row per fold."""
    all_folds = Window.partitionBy()
    return folds_df.withColumns(
        {
            "mean_accuracy": avg("accuracy").over(all_folds),
            "accuracy_deviation": stddev_pop("accuracy").over(all_folds),
        }
    )


def mark_best_candidate(
    leaderboard_df: DataFrame, name_col: str, tie_break_order: Sequence[str]
) -> DataFrame:
    """Add `is_best`, marking the candidate with the highest `f1` if that score is above 0.

    Expects one row per candidate. Ties go to the `name_col` value earliest in `tie_break_order`.
    """
    priority = array_position(lit(list(tie_break_order)), col(name_col))
    is_top_ranked = row_number().over(Window.orderBy(desc("f1"), priority)) == 1
    return leaderboard_df.withColumn("is_best", is_top_ranked & (col("f1") > 0))


def _count_by_probability(scored_df: DataFrame) -> DataFrame:
    """Count rows and violations per rounded probability. Rounding bounds the result size."""
    level = F.round("probability", PROBABILITY_DECIMALS).alias("level")
    return scored_df.groupBy(level).agg(
        count("*").alias("rows"), F.sum(label()).alias("hits")
    )


def _total(values: Column) -> Column:
    return coalesce(F.sum(values), lit(0))


def threshold_sweep(
    scored_df: DataFrame, percents: Sequence[int] = CUTOFF_PERCENTS
) -> DataFrame:
    """Compute flagged count, precision, recall and F1 when flagging rows above each threshold."""

    def counts_at_threshold(percent: int) -> Column:
        above_threshold = col("level") > percent / 100
        return struct(
            lit(percent).alias("cutoff_percent"),
            _total(when(above_threshold, col("rows"))).alias("flagged"),
            _total(when(above_threshold, col("hits"))).alias("tp"),
            _total(col("hits")).alias("violations"),
        )

    flagged, tp, violations = map(col, ("flagged", "tp", "violations"))
    cutoffs_df = _count_by_probability(scored_df).agg(
        array(*map(counts_at_threshold, percents)).alias("cutoffs")
    )
    return cutoffs_df.select(inline("cutoffs")).withColumns(
        {
            "precision": ratio_or_zero(tp, flagged),
            "recall": ratio_or_zero(tp, violations),
            "f1": ratio_or_zero(2 * tp, flagged + violations),
        }
    )


def compute_ranking_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute threshold-independent metrics: exact ROC AUC and average precision."""
    cumulative_window = Window.orderBy(desc("level")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    levels_df = _count_by_probability(scored_df).withColumns(
        {
            "flagged": F.sum("rows").over(cumulative_window),
            "tp": F.sum("hits").over(cumulative_window),
        }
    )
    positives = col("hits").cast("double")
    tp = col("tp")
    negatives = col("rows") - positives
    # Count positive-negative pairs in which the positive scores higher. Ties count as half.
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    return levels_df.agg(
        _total(col("rows")).alias("row_count"),
        _total(col("hits")).alias("violations"),
        try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "roc_auc"
        ),
        try_divide(F.sum(positives * tp / col("flagged")), F.sum(positives)).alias(
            "average_precision"
        ),
    )


def compute_probability_calibration(scored_df: DataFrame, bands: int = 10) -> DataFrame:
    """Compare mean predicted probability with the observed violation rate per probability band.

    This shows how much a model trained with balanced classes overestimates probabilities.
    """
    level = F.round("probability", PROBABILITY_DECIMALS)
    band = least(floor(level * bands), lit(bands - 1))
    return scored_df.groupBy((band / bands).alias("band_start")).agg(
        count("*").alias("row_count"),
        F.sum(label()).alias("violations"),
        avg("probability").alias("mean_probability"),
        avg(label()).alias("violation_share"),
    )


def compute_cumulative_gains(
    scored_df: DataFrame, percents: Sequence[int] = BUDGET_PERCENTS
) -> DataFrame:
    """Count the violators found by inspecting each top percentage of accounts by probability.

    Accounts tied at the budget cutoff are prorated by the fraction of them inspected.
    `lift` compares the result with inspecting the same number of accounts at random.
    """
    accounts_df = aggregate_by_account(
        scored_df, probability=F.max("probability"), inspected=F.max(label())
    )
    rank_window = Window.orderBy(desc("level"))
    levels_df = _count_by_probability(accounts_df).withColumns(
        {
            "ahead": F.sum("rows").over(rank_window) - col("rows"),
            "accounts": F.sum("rows").over(Window.partitionBy()),
        }
    )
    visits = ceil(col("accounts") * col("budget_percent") / 100)
    remaining_visits = greatest(col("visits") - col("ahead"), lit(0))
    violators_found = F.sum(col("hits") * least(remaining_visits / col("rows"), lit(1)))
    share_found = try_divide(violators_found, F.sum("hits"))
    return (
        levels_df.withColumn("budget_percent", explode(lit(list(percents))))
        .withColumn("visits", visits)
        .groupBy("budget_percent", "visits")
        .agg(
            violators_found.alias("violators_found"),
            share_found.alias("share_found"),
            (share_found * try_divide(F.sum("rows"), "visits")).alias("lift"),
        )
    )
