"""Prioritize field inspections from scored readings and report the outcomes of earlier flags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping,
    lit,
    row_number,
    when,
)

from wattsleuth.functions.periods import month_index
from wattsleuth.operators.features import ACCOUNT_MONTH_KEY
from wattsleuth.operators.metrics import (
    PROBABILITY_DECIMALS,
    flag_count_aggregates,
    flagged_percent,
)
from wattsleuth.operators.selection import filter_positive_cases
from wattsleuth.operators.skew import has_key

SHORTLIST_LENGTH = 10


def attach_identifiers(
    scores_df: DataFrame, readings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join the given `columns` of `readings` onto scores that are keyed only by `row_no`."""
    return scores_df.join(readings.select("row_no", *columns), "row_no", "left")


def build_inspection_shortlist(
    scored_df: DataFrame, length: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return the top `length` flagged accounts per reading route, ranked by maximum probability."""
    top_probability = F.round(F.max("probability"), PROBABILITY_DECIMALS)
    flagged_accounts_df = (
        scored_df.filter((col("predicted") == 1) & has_key(["mru", "ca"]))
        .groupBy("mru", "ca")
        .agg(top_probability.alias("top_probability"), count("*").alias("flagged"))
    )
    # Spark also applies the rank filter before the shuffle, so a huge route does not cause skew.
    rank_window = Window.partitionBy("mru").orderBy(
        desc("top_probability"), desc("flagged"), "ca"
    )
    return (
        flagged_accounts_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= length)
        .select("mru", "place", "ca", "top_probability", "flagged")
    )


def compute_route_detection_rates(scored_df: DataFrame) -> DataFrame:
    """Roll up flagged rows and accounts by route, district and overall. `grain` gives the level."""
    flagged_account = when(col("predicted") == 1, col("ca")).alias("suspect")
    # The rollup triples its input, so pre-aggregate to one row per route and flagged account.
    counts_df = scored_df.groupBy("trsg", "mru", flagged_account).agg(
        *flag_count_aggregates()
    )
    # A rollup of empty input has no grand total, so add a row with zero counts.
    placeholder_df = scored_df.sparkSession.sql("SELECT 0L AS row_count, 0L AS flagged")
    counts_df = counts_df.unionByName(placeholder_df, allowMissingColumns=True)
    grain = get(lit(["route", "district", "total"]), grouping("trsg") + grouping("mru"))
    rollup_df = counts_df.rollup("trsg", "mru").agg(
        grain.alias("grain"),
        F.sum("row_count").alias("row_count"),
        F.sum("flagged").alias("flagged"),
        count_distinct("suspect").alias("flagged_accounts"),
    )
    return rollup_df.filter((col("row_count") > 0) | (col("grain") == "total")).select(
        "grain",
        "trsg",
        "mru",
        "row_count",
        "flagged",
        flagged_percent(),
        "flagged_accounts",
    )


def match_flags_to_inspections(
    scored_df: DataFrame, inspections_df: DataFrame
) -> DataFrame:
    """Join each scored account-month to any inspection results and classify the outcome."""
    flags_df = (
        scored_df.filter(has_key(ACCOUNT_MONTH_KEY))
        .groupBy(*ACCOUNT_MONTH_KEY)
        .agg(count("*").alias("scored_rows"), F.max("predicted").alias("predicted"))
    )
    results_df = (
        inspections_df.filter(has_key(ACCOUNT_MONTH_KEY))
        .groupBy(*ACCOUNT_MONTH_KEY)
        .agg(F.max("inspected").alias("inspected"))
    )
    is_flagged = col("predicted") == 1
    is_violation = col("inspected") == 1
    outcome = (
        when(is_violation.isNull(), "unchecked")
        .when(is_flagged & is_violation, "confirmed")
        .when(is_flagged, "false_alarm")
        .when(is_violation, "missed")
        .otherwise("clear")
    )
    return flags_df.join(results_df, list(ACCOUNT_MONTH_KEY), "left").withColumn(
        "outcome", outcome
    )


def find_violation_episodes(scored_df: DataFrame) -> DataFrame:
    """Find runs of consecutive violation months and the model's detection delay for each."""
    violation_months_df = (
        filter_positive_cases(scored_df)
        .filter(has_key(ACCOUNT_MONTH_KEY))
        .groupBy(*ACCOUNT_MONTH_KEY)
        .agg((F.max("predicted") == 1).alias("caught"))
    )
    month = month_index(col("period"))
    # Gaps and islands: month index minus row number is constant across consecutive months.
    episode_id = month - row_number().over(Window.partitionBy("ca").orderBy("period"))
    return (
        violation_months_df.withColumn("episode", episode_id)
        .groupBy("ca", "episode")
        .agg(
            F.min("period").alias("first_month"),
            F.max("period").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            count_if("caught").cast("int").alias("caught_months"),
            (F.min(when(col("caught"), month)) - F.min(month)).alias("delay_months"),
        )
        .drop("episode")
    )
